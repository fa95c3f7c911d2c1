"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from epiclime.functions.text import wide_trim


def finite_or_zero(c: Column) -> Column:
    """Null, NaN and plus or minus infinity become 0.0; other values pass as doubles."""
    d = c.cast("double")
    bad = d.isNull() | F.isnan(d) | (d == F.lit(float("inf"))) | (d == F.lit(float("-inf")))
    return F.when(bad, F.lit(0.0)).otherwise(d)


def round_half_away(c: Column, digits: int) -> Column:
    """Round half away from zero on the value's shortest decimal form (1.005 gives 1.01).

    Spark's ``round`` rounds the decimal rendering of a double half-up, which
    is exactly this rule.
    """
    return F.round(c, digits)


def lenient_number(text: Column) -> Column:
    """Whitespace-trimmed text read as a double; unreadable or empty text gives 0.0."""
    return F.coalesce(wide_trim(text).try_cast("double"), F.lit(0.0))
