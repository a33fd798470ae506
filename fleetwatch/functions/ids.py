"""Server id canonical form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_server_id(c: Column | str) -> Column:
    """Trim white space, lower-case, and write every '-' as '_'."""
    x = F.col(c) if isinstance(c, str) else c
    return F.replace(F.lower(F.regexp_replace(x, r"^\s+|\s+$", "")), F.lit("-"), F.lit("_"))
