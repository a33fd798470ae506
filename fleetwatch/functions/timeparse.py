"""Event-time parsing.

Agents write sample times in two ways: older ones write a bare ``HH:mm:ss``
time of day, newer ones a full ``yyyy-MM-dd HH:mm:ss`` timestamp.  Either may
carry a fraction of 1 to 6 digits.  A bare time is taken on a configured base
date; anything else, including impossible times such as ``25:61:07``, is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_BASE_DATE

BARE_TIME = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
FULL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
DAY_US = 24 * 3600 * 1_000_000
PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def event_time(ts: Column | str, base_date: str = DEFAULT_BASE_DATE) -> Column:
    """Parse sample time text into a UTC timestamp (null when unreadable).

    Runs as native expressions (regex match plus ``try_to_timestamp``), so it
    stays inside whole-stage code generation.  The session zone must be UTC
    (see :func:`fleetwatch.session.use_utc`).
    """
    text = F.col(ts) if isinstance(ts, str) else ts
    full = (
        F.when(text.rlike(BARE_TIME), F.concat(F.lit(base_date + " "), text))
        .when(text.rlike(FULL_TIME), text)
    )
    return F.try_to_timestamp(full, F.lit(PATTERN))


def dated_time(ts: Column | str, near: Column | str) -> Column:
    """Like :func:`event_time`, but a bare time gets the date that puts it nearest to the timestamp ``near``.

    Of two equally near dates the earlier counts.  With the time a message
    reached the broker as ``near``, samples keep their order across midnight.
    """
    text, near = (F.col(c) if isinstance(c, str) else c for c in (ts, near))
    read = event_time(text, "1970-01-01")
    # Whole days from the time of day to the nearest moment, with a half rounded down.
    short = F.lit(DAY_US) - 2 * (F.unix_micros(near) - F.unix_micros(read))
    days = (F.pmod(short, F.lit(2 * DAY_US)) - short) / (2 * DAY_US)
    return F.when(text.rlike(BARE_TIME), F.timestamp_micros(F.unix_micros(read) + days.cast("long") * DAY_US)).otherwise(read)
