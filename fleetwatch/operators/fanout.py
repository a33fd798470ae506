"""Fan-out of wide samples into per-family metric messages.

One wide row becomes four messages (one per metric topic) in a single narrow
projection: ``inline`` over an array of four structs, so the wide table is
scanned once and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import FAMILY_METRICS, METRICS
from fleetwatch.functions.numbers import is_metric_text, parse_metric_text
from fleetwatch.functions.timeparse import event_time

HEADER_REASON = "header"


def all_metrics_numeric(prefix: str = "") -> Column:
    """True when all five metric texts of a wide row are numbers."""
    checks = [is_metric_text(F.col(prefix + m)) for m in METRICS]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def wide_reject_reason(base_date: str) -> Column:
    """First reason a wide line fails validation, or null when it is valid.

    'header' (every column holds its own name), then 'bad_number:<column>'
    for the first metric that is not a number, 'null_server_id', 'bad_time'.
    """
    cols = ["ts", "server_id", *METRICS]
    header = F.lit(True)
    for c in cols:
        header = header & F.coalesce(F.col(c) == F.lit(c), F.lit(False))
    reason = F.when(header, F.lit(HEADER_REASON))
    for m in METRICS:
        reason = reason.when(~is_metric_text(m), F.lit(f"bad_number:{m}"))
    reason = reason.when(F.col("server_id").isNull(), F.lit("null_server_id"))
    reason = reason.when(event_time("ts", base_date).isNull(), F.lit("bad_time"))
    return reason


def publish_reason() -> Column:
    """Why a wide line is not published (a metric is not a number), else null."""
    reason = None
    for m in METRICS:
        cond = ~is_metric_text(m)
        reason = F.when(cond, F.lit(f"bad_number:{m}")) if reason is None else reason.when(cond, F.lit(f"bad_number:{m}"))
    return reason


def parsed_wide(wide: DataFrame) -> DataFrame:
    """Wide rows whose five metrics are numbers, with the metrics as doubles."""
    return wide.where(all_metrics_numeric()).select(
        "ts", "server_id", *[parse_metric_text(m).alias(m) for m in METRICS]
    )


def _json_number(c: Column) -> Column:
    """A double as a JSON number token.

    Spark prints doubles as ``0.1``, ``1.0E20``, ``NaN``, ``Infinity`` and
    ``-Infinity``: valid JSON numbers, and the bare non-finite tokens that
    lenient JSON readers accept.
    """
    return c.cast("string")


def _json_text(c: Column) -> Column:
    """A string as a JSON string token (escaped), or ``null``."""
    return F.regexp_extract(F.to_json(F.array(c)), r"(?s)^\[(.*)\]$", 1)


def family_message(topic: str) -> Column:
    """Struct (topic, key, value) of one family's message for a parsed wide row."""
    parts = [F.lit('{"ts": '), _json_text(F.col("ts")), F.lit(', "server_id": '), _json_text(F.col("server_id"))]
    for m in FAMILY_METRICS[topic]:
        parts += [F.lit(f', "{m}": '), _json_number(F.col(m))]
    parts.append(F.lit("}"))
    return F.struct(F.lit(topic).alias("topic"), F.col("server_id").alias("key"), F.concat(*parts).alias("value"))


def fan_out(parsed: DataFrame) -> DataFrame:
    """Four ``(topic, key, value)`` messages per parsed wide row."""
    return parsed.select(F.inline(F.array(*[family_message(t) for t in FAMILY_METRICS])))
