"""fleetwatch: Spark-native analytics for server-fleet telemetry.

The package splits wide telemetry samples into per-metric message streams,
lands those streams as tables, joins metric pairs by server and event time,
aggregates them over sliding windows and labels threshold breaches.  Every
step is a DataFrame transformation, so Catalyst plans the whole pipeline and
the work is spread over the cluster by Spark's own shuffles.

Modules:

* ``config``     -- metric families, alert rules and report presets.
* ``session``    -- session settings the jobs rely on (UTC, work folders).
* ``functions``  -- column expressions: time parsing, number parsing,
                    message decoding, rounding, id canonicalisation.
* ``sources``    -- readers for the telemetry tables and message streams,
                    and the report / table sinks.
* ``operators``  -- reusable DataFrame operators: paired windows, alert
                    reports, latest-row selection, as-of join, sessions,
                    per-message lateness.
* ``plans``      -- the analytic jobs, one function per job.
* ``streaming``  -- Structured Streaming landing and continuous jobs.
"""

__version__ = "0.1.0"
