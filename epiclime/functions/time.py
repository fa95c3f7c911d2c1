"""Time expressions: parsing event times, seasons and batch buckets.

Every expression here is independent of the session time zone: parsed text
always carries an explicit zone, and calendar fields are read from the UTC
wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 timestamp: a date, then optionally 'T' or one space and a time with
# an optional fraction, then optionally a zone Z, +hh, +hhmm or +hh:mm.
ISO_TIMESTAMP = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)
_DATE_LENGTH = len("yyyy-mm-dd")
_HAS_ZONE = r"(?:Z|[+-]\d{2}(?::?\d{2})?)$"

MICROS_PER_HOUR = 3600 * 1_000_000


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to a timestamp; anything else, including impossible dates, is null.

    Text without a zone is read as UTC. Fractions beyond microseconds are
    truncated.
    """
    zoned = (
        F.when(F.length(text) == _DATE_LENGTH, F.concat(text, F.lit("T00:00:00Z")))
        .when(text.endswith("Z") | text.rlike(_HAS_ZONE), text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(text.rlike(ISO_TIMESTAMP), zoned.try_cast("timestamp"))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as a TIMESTAMP_NTZ."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def utc_month(ts: Column) -> Column:
    return F.month(F.date_from_unix_date(hour_bucket(ts, 24).cast("int")))


def season_of(month: Column) -> Column:
    """Northern-calendar season of a month number (12-2 Winter, 3-5 Spring, 6-8 Summer, else Autumn)."""
    return (
        F.when(month.isin(12, 1, 2), F.lit("Winter"))
        .when(month.isin(3, 4, 5), F.lit("Spring"))
        .when(month.isin(6, 7, 8), F.lit("Summer"))
        .otherwise(F.lit("Autumn"))
    )


def hour_bucket(ts: Column, hours: int = 1) -> Column:
    """Whole windows of ``hours`` since 1970-01-01 UTC: the micro-batch id of a message."""
    width = F.lit(hours * MICROS_PER_HOUR)
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, width)) / width).cast("long")


def iso_utc_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffffZ`` in UTC."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def utc_date_text(ts: Column) -> Column:
    """``yyyy-MM-ddT00:00:00Z`` for an instant at UTC midnight."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")
