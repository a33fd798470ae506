"""Column expressions shared by the jobs."""

from fleetwatch.functions.ids import canonical_server_id
from fleetwatch.functions.numbers import (
    is_metric_text,
    parse_metric_text,
    round_half_up_binary,
    round_half_up_decimal,
)
from fleetwatch.functions.timeparse import event_time

__all__ = [
    "canonical_server_id",
    "event_time",
    "is_metric_text",
    "parse_metric_text",
    "round_half_up_binary",
    "round_half_up_decimal",
]
