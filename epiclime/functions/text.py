"""String expressions: country normalisation, labels and lookups."""

from __future__ import annotations

import re

from pyspark.errors import PySparkValueError
from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing whitespace of any kind (spaces, tabs, newlines, ...).
_EDGE_WHITESPACE = r"^\s+|\s+$"


def normalise_country(c: Column) -> Column:
    """Lower-case after trimming spaces (U+0020 only; a tab stays).

    Spark's ``trim`` removes only the space character, which is the rule the
    topic consumers follow, so ``"\\tFrance"`` stays distinct from ``france``.
    """
    return F.lower(F.trim(c))


def wide_trim(c: Column) -> Column:
    """Trim every kind of leading and trailing whitespace."""
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def wide_normalise(c: Column) -> Column:
    """Whitespace-trimmed and lower-cased: the gazetteer's comparison rule."""
    return F.lower(wide_trim(c))


def fallback_label(c: Column, label: str) -> Column:
    """``label`` for a null or empty value, else the value unchanged."""
    return F.when(c.isNull() | (c == F.lit("")), F.lit(label)).otherwise(c)


def point_label(*parts: Column) -> Column:
    """Parts joined by ``-``; a null part prints as ``null``, an empty one stays empty.

    ``concat_ws`` skips nulls, so each part is coalesced first.
    """
    return F.concat_ws("-", *[F.coalesce(p, F.lit("null")) for p in parts])


def whole_text_match(c: Column, argument: str) -> Column:
    """Whole-value, case-insensitive, literal match.

    The argument is trimmed of surrounding whitespace; the stored value is
    not, so ``"x "`` never equals ``"x"``. Both sides are lower-cased by Spark
    so they follow the same Unicode rules. A null value never matches.
    """
    return F.lower(c) == F.lower(F.lit(argument.strip()))


def pattern_match(c: Column, pattern: str) -> Column:
    """Case-insensitive regular expression that must match the whole value.

    A pattern whose parentheses don't balance by themselves is an error.
    """
    pattern = pattern.strip()
    try:
        re.compile(pattern)
    except re.error as e:
        if "parenthesis" in str(e) or "subpattern" in str(e):
            raise PySparkValueError(f"invalid pattern {pattern!r}: {e}") from e
    return c.rlike(rf"(?iu)\A(?:{pattern})\z")
