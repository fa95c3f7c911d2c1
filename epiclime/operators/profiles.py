"""Seasonal profiles, the seasonal join and its scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiclime.config import DEFAULT_BROADCAST_ROW_LIMIT, fits_broadcast
from epiclime.functions import humidity_level, weather_stress_index
from epiclime.schemas import RESULT_COLUMNS, WEATHER_MEANS

PROFILE_KEYS = ["country", "season"]


def disease_profile(history: DataFrame) -> DataFrame:
    """Mean infection rate per (country, season, disease), pooling all years.

    Null rates are skipped; a null disease is a group of its own and disease
    case is kept.
    """
    return history.groupBy("country", "season", "disease").agg(
        F.avg("infection_rate").alias("avg_infection_rate")
    )


def weather_profile(weather: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Weather means per (country, season), plus any ``extra_keys`` such as a batch id.

    Each mean skips only its own measure's nulls; a NaN makes it NaN. The
    aggregate combines partially before the shuffle, so a country holding a
    large share of the rows reaches the exchange as one row per task.
    """
    keys = [*extra_keys, *PROFILE_KEYS]
    return weather.groupBy(*keys).agg(*[F.avg(src).alias(name) for name, src in WEATHER_MEANS])


def score(joined: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Add ``humidity_level``, ``weather_stress_index`` and ``ingested_at``."""
    return joined.withColumns(
        {
            "humidity_level": humidity_level(F.col("avg_humidity")),
            "weather_stress_index": weather_stress_index(
                F.col("avg_temperature"), F.col("avg_humidity"), F.col("avg_wind_speed")
            ),
            "ingested_at": ingested_at if ingested_at is not None else F.current_timestamp(),
        }
    )


def seasonal_join(
    weather_means: DataFrame,
    profile: DataFrame,
    extra_keys: tuple[str, ...] = (),
    ingested_at: Column | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join weather means to the disease profile on (country, season) and score.

    Inner join: each weather group fans out to one row per disease, and
    unmatched groups on either side are dropped. The profile is broadcast
    when a count shows it is small.
    """
    if fits_broadcast(profile, max_broadcast_rows):
        profile = F.broadcast(profile)
    joined = weather_means.join(profile, PROFILE_KEYS, "inner")
    return score(joined, ingested_at).select(*extra_keys, *RESULT_COLUMNS)
