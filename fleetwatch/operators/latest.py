"""Latest-version selection without sorting whole groups.

``max_by`` over a struct ordering is an ordinary aggregate with a partial
(map-side) step, so picking the newest row of each key never gathers a key's
rows in one place, however many versions a hot key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` columns are compared left to right; the result keeps ``keys``
    followed by ``columns`` (default: all other columns).
    """
    keys = list(keys)
    cols = [c for c in (columns or df.columns) if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])
