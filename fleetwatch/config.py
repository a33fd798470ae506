"""Metric families, alert rules and report presets.

The values here define what the telemetry means; they are kept together so a
team can review them in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

# A bare ``HH:mm:ss`` time written by older agents is that time on this date.
DEFAULT_BASE_DATE = "2026-03-09"

# Topic of each metric family and the metric keys its messages carry.
FAMILY_METRICS: dict[str, tuple[str, ...]] = {
    "topic-cpu": ("cpu_pct",),
    "topic-mem": ("mem_pct",),
    "topic-net": ("net_in", "net_out"),
    "topic-disk": ("disk_io",),
}

TOPICS: tuple[str, ...] = tuple(FAMILY_METRICS)

# Every metric column, in the order wide samples carry them.
METRICS: tuple[str, ...] = ("cpu_pct", "mem_pct", "net_in", "net_out", "disk_io")

# Short family name of each topic, used to name landed tables.
FAMILY_NAMES: dict[str, str] = {
    "topic-cpu": "cpu",
    "topic-mem": "mem",
    "topic-net": "net",
    "topic-disk": "disk",
}


@dataclass(frozen=True)
class AlertRule:
    """Two thresholds over two aggregates and the label for each breach.

    A window breaches a threshold when its aggregate is strictly greater than
    it (NaN is greater than every number).  Each label tests both aggregates,
    so a null aggregate leaves the window unlabelled ('').
    """

    first: str
    second: str
    first_limit: float
    second_limit: float
    both_label: str
    first_label: str
    second_label: str


# CPU / memory stress: average CPU above 83.45 % and average memory above 78.92 %.
CPU_MEM_RULE = AlertRule(
    first="avg_cpu",
    second="avg_mem",
    first_limit=83.45,
    second_limit=78.92,
    both_label="High CPU + Memory stress",
    first_label="CPU spike suspected",
    second_label="Memory saturation suspected",
)

# Network / disk trouble: peak inbound traffic above 4149.79 KB/s and peak disk
# I/O above 1925.47 IOPS.
NET_DISK_RULE = AlertRule(
    first="max_net_in",
    second="max_disk_io",
    first_limit=4149.79,
    second_limit=1925.47,
    both_label="Network flood + Disk thrash suspected",
    first_label="Possible DDoS",
    second_label="Disk thrash suspected",
)


@dataclass(frozen=True)
class ReportSpec:
    """How one alert report is computed.

    ``aggregate`` is ``"mean"`` or ``"max"``.  ``rounding`` is ``"binary"``
    (half-up on the exact binary value of the double) or ``"decimal"``
    (half-up on its shortest decimal form, Spark's ``round``).  Windows are
    ``size_s`` long and start every ``slide_s`` seconds on a grid anchored to
    the earliest paired sample; each server keeps ranks ``skip + 1`` to
    ``skip + keep`` of its non-empty windows (``keep=None`` keeps all).
    """

    name: str
    left_metric: str
    right_metric: str
    aggregate: str
    rule: AlertRule
    rounding: str
    size_s: int = 30
    slide_s: int = 10
    skip: int = 2
    keep: int | None = 720
    digits: int = 2
    narrow_to_float: bool = False


CPU_MEM_REPORT = ReportSpec(
    name="cpu_mem",
    left_metric="cpu_pct",
    right_metric="mem_pct",
    aggregate="mean",
    rule=CPU_MEM_RULE,
    rounding="binary",
    narrow_to_float=True,
)

NET_DISK_REPORT = ReportSpec(
    name="net_disk",
    left_metric="net_in",
    right_metric="disk_io",
    aggregate="max",
    rule=NET_DISK_RULE,
    rounding="decimal",
)

REPORTS: dict[str, ReportSpec] = {"cpu_mem": CPU_MEM_REPORT, "net_disk": NET_DISK_REPORT}

# Incident kinds that belong to each report.
REPORT_KINDS: dict[str, tuple[str, ...]] = {
    "cpu_mem": ("cpu", "memory", "cpu+memory"),
    "net_disk": ("network", "disk", "network+disk"),
}

# Incident kinds that label each report metric as positive.
METRIC_KINDS: dict[str, tuple[str, str, tuple[str, ...]]] = {
    "avg_cpu": ("cpu_mem", "avg_cpu", ("cpu", "cpu+memory")),
    "avg_mem": ("cpu_mem", "avg_mem", ("memory", "cpu+memory")),
    "max_net_in": ("net_disk", "max_net_in", ("network", "network+disk")),
    "max_disk_io": ("net_disk", "max_disk_io", ("disk", "network+disk")),
}
