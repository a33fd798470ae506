"""Metric text parsing and the two rounding rules of the alert reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A metric text is a number when, trimmed of white space, it is a decimal with
# optional sign, fraction and exponent, or nan / inf / infinity in any case.
METRIC_NUMBER = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"
# A decimal number written as text, as accepted inside JSON strings.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text with leading and trailing white space (spaces, tabs, breaks) removed."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_metric_text(c: Column | str) -> Column:
    """True when the text is a number by the metric rule; false for null."""
    return F.coalesce(trimmed(c).rlike(METRIC_NUMBER), F.lit(False))


def parse_metric_text(c: Column | str) -> Column:
    """The double a metric text stands for, or null when it is not a number.

    ``nan`` and ``inf``/``infinity`` (any case, optional sign) give NaN and
    the infinities.
    """
    t = trimmed(c)
    word = F.lower(F.regexp_replace(t, r"^\+", ""))
    return (
        F.when(~t.rlike(METRIC_NUMBER), F.lit(None).cast("double"))
        .when(word.isin("nan", "-nan"), F.lit(float("nan")))
        .when(word.isin("inf", "infinity"), F.lit(float("inf")))
        .when(word.isin("-inf", "-infinity"), F.lit(float("-inf")))
        .otherwise(t.try_cast("double"))
    )




def round_half_up_binary(c: Column | str, digits: int = 2) -> Column:
    """Round half up on the exact binary value of a double (2.675 -> 2.67).

    ``format_number`` rounds the exact binary value half-even; the two rules
    only differ on exact ties, which for ``digits`` places are the multiples
    of ``2**-(digits+1)``.  Those values print exactly in their shortest form,
    where Spark's ``round`` (half up) is right.  NaN and infinities pass
    through.
    """
    x = _col(c)
    scale = float(2 ** (digits + 1))
    pattern = "0." + "0" * digits if digits > 0 else "0"
    exact_tie_grid = (x * scale) == F.floor(x * scale)
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(~finite, x)
        .when(exact_tie_grid, F.round(x, digits))
        .otherwise(F.call_function("format_number", x, F.lit(pattern)).try_cast("double"))
    )


def round_half_up_decimal(c: Column | str, digits: int = 2) -> Column:
    """Round half up on the shortest decimal form of a double (2.675 -> 2.68)."""
    return F.round(_col(c), digits)
