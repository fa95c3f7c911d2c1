"""Scores attached to every enriched (country, season, disease) row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Humidity level thresholds on the mean humidity: below 40 is Low, below 60 Medium.
LOW_HUMIDITY_BELOW = 40.0
MEDIUM_HUMIDITY_BELOW = 60.0

# Weather stress: one point each for a cold mean temperature, dry mean air and
# windy mean conditions. All comparisons are strict.
COLD_BELOW = 10.0
DRY_BELOW = 40.0
WINDY_ABOVE = 5.0


def humidity_level(
    avg_humidity: Column,
    low_below: float = LOW_HUMIDITY_BELOW,
    medium_below: float = MEDIUM_HUMIDITY_BELOW,
) -> Column:
    """``Low``, ``Medium`` or ``High``. Null and NaN fall through to ``High``."""
    return (
        F.when(avg_humidity < F.lit(low_below), F.lit("Low"))
        .when(avg_humidity < F.lit(medium_below), F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def weather_stress_index(
    avg_temperature: Column,
    avg_humidity: Column,
    avg_wind_speed: Column,
    cold_below: float = COLD_BELOW,
    dry_below: float = DRY_BELOW,
    windy_above: float = WINDY_ABOVE,
) -> Column:
    """0 to 3. A null mean scores nothing; Spark orders NaN above every number,
    so NaN wind scores a point and NaN temperature or humidity does not."""

    def point(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))

    return (
        point(avg_temperature < F.lit(cold_below))
        + point(avg_humidity < F.lit(dry_below))
        + point(avg_wind_speed > F.lit(windy_above))
    ).cast("int")
