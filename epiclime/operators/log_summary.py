"""A monthly summary of the result log, and the store-wide figures read from it alone.

Groups hold sums and counts, so summaries of parts of the log add up to the
summary of the whole. The figures equal those of ``operators.reports`` over the
log itself, but read a few rows a month instead of every result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiclime.functions import fallback_label, finite_or_zero
from epiclime.functions.time import utc_wall_clock
from epiclime.operators.reports import for_country, share_of_total

SUMMARY_KEYS = ["month", "country", "season", "disease", "humidity_level"]
SUMMARY = (
    "month date, country string, season string, disease string, humidity_level string, log_rows long, rate_count long, rate_sum double, "
    "stress_count long, stress_sum long, finite_rate_sum double, finite_temperature_sum double, finite_humidity_sum double"
)
_SUMS = [part.split()[0] for part in SUMMARY.split(", ")[len(SUMMARY_KEYS) :]]


def summarise_log(log: DataFrame) -> DataFrame:
    """Sums per month of storage, country, season, disease and humidity level, all as stored.

    ``rate_sum`` takes NaN and infinities as they are; the ``finite`` sums
    leave them out. A sum over nothing is 0.
    """
    month = F.trunc(utc_wall_clock(F.col("ingested_at")).cast("date"), "month").alias("month")

    def total(c: Column | str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0))

    return log.groupBy(month, *SUMMARY_KEYS[1:]).agg(
        F.count("*").alias("log_rows"),
        F.count("avg_infection_rate").alias("rate_count"),
        total("avg_infection_rate").cast("double").alias("rate_sum"),
        F.count("weather_stress_index").alias("stress_count"),
        total("weather_stress_index").cast("long").alias("stress_sum"),
        *[total(finite_or_zero(F.col(f"avg_{c}"))).alias(f"finite_{name}_sum") for c, name in (("infection_rate", "rate"), ("temperature", "temperature"), ("humidity", "humidity"))],
    )


def add_summaries(first: DataFrame, second: DataFrame) -> DataFrame:
    """The summary of two parts of the log together."""
    return first.unionByName(second).groupBy(*SUMMARY_KEYS).agg(*[F.sum(c).alias(c) for c in _SUMS])


def _mean(total: str, count: str) -> Column:
    return F.when(F.sum(count) > 0, F.sum(total) / F.sum(count))


def kpis(summary: DataFrame) -> DataFrame:
    """As ``reports.kpi_summary``."""
    means = {"avg_infection_rate": "finite_rate_sum", "avg_temperature": "finite_temperature_sum", "avg_humidity": "finite_humidity_sum", "avg_stress": "stress_sum"}
    return summary.agg(F.coalesce(F.sum("log_rows"), F.lit(0)).alias("total"), *[F.coalesce(_mean(c, "log_rows"), F.lit(0.0)).alias(name) for name, c in means.items()])


def country_map(summary: DataFrame) -> DataFrame:
    """As ``reports.country_map_summary``."""
    means = summary.groupBy("country").agg(_mean("rate_sum", "rate_count").alias("avg_infection_rate"), _mean("stress_sum", "stress_count").alias("avg_stress_index"))
    return means.orderBy(F.col("country").asc_nulls_first())


def ranking(summary: DataFrame, key: str, country: str | None = None) -> DataFrame:
    """As ``reports.infection_by_country`` and ``reports.infection_by_disease``."""
    means = for_country(summary, country).groupBy(fallback_label(F.col(key), "unknown").alias("name")).agg(_mean("finite_rate_sum", "log_rows").alias("avg_infection_rate"))
    return means.orderBy(F.col("avg_infection_rate").desc(), "name")


def label_counts(summary: DataFrame, key: str) -> DataFrame:
    """As ``reports.humidity_distribution``, for any key."""
    return summary.groupBy(fallback_label(F.col(key), "Unknown").alias("name")).agg(F.sum("log_rows").alias("value"))


def season_share(summary: DataFrame) -> DataFrame:
    """As ``reports.season_share``."""
    return share_of_total(label_counts(summary, "season"))


RESULT_LOG_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS month, country, season, disease, humidity_level,
    count(*) AS log_rows, count(avg_infection_rate) AS rate_count, coalesce(sum(avg_infection_rate), 0.0) AS rate_sum,
    count(weather_stress_index) AS stress_count, CAST(coalesce(sum(weather_stress_index), 0) AS BIGINT) AS stress_sum,
    coalesce(sum(avg_infection_rate) FILTER (isfinite(avg_infection_rate)), 0.0) AS finite_rate_sum,
    coalesce(sum(avg_temperature) FILTER (isfinite(avg_temperature)), 0.0) AS finite_temperature_sum,
    coalesce(sum(avg_humidity) FILTER (isfinite(avg_humidity)), 0.0) AS finite_humidity_sum
FROM seasonal_log GROUP BY ALL
"""
