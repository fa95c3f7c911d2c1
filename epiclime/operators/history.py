"""Questions to the disease history: how stale a snapshot is, what weather cases had, what comes next."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiclime.config import reliable_checkpoint
from epiclime.functions import finite_or_zero
from epiclime.functions.time import utc_wall_clock
from epiclime.schemas import WEATHER_MEANS


def history_drift(history: DataFrame, snapshot_at: str) -> DataFrame:
    """Rates of messages that arrived after ``snapshot_at``, against those before it.

    ``history`` carries the broker time in ``timestamp``; ``snapshot_at`` is
    ISO-8601 text with a zone. One row per country, season and disease with a
    later message. Both sides come from one aggregation.
    """
    before = F.coalesce(F.col("timestamp") <= F.lit(snapshot_at).cast("timestamp"), F.lit(False))
    rate = F.col("infection_rate")
    later_rate, snapshot_rate = F.col("later_infection_rate"), F.col("snapshot_infection_rate")
    return (
        history.groupBy("country", "season", "disease")
        .agg(
            F.count_if(~before).alias("later_messages"),
            F.avg(F.when(~before, rate)).alias("later_infection_rate"),
            F.count_if(before).alias("snapshot_messages"),
            F.avg(F.when(before, rate)).alias("snapshot_infection_rate"),
        )
        .where("later_messages > 0")
        .withColumn("rate_ratio", F.try_divide(later_rate, snapshot_rate))
    )


def utc_date(ts: Column) -> Column:
    return utc_wall_clock(ts).cast("date")


def weather_exposure(history: DataFrame, weather: DataFrame, lag_days: int = 28) -> DataFrame:
    """Cases per country, disease and day, with the country's weather of the ``lag_days`` days before.

    Readings are reduced to sums per country and day first. Each day with
    cases then looks up its earlier days by equality, so neither side repeats
    single readings, however many cases or readings a country has.
    """
    cases = history.groupBy("country", "disease", utc_date(F.col("event_time")).alias("case_date")).agg(
        F.count("*").alias("case_messages"), F.avg("infection_rate").alias("avg_infection_rate")
    )
    cases = reliable_checkpoint(cases)
    sources = [source for _, source in WEATHER_MEANS]
    daily = weather.groupBy("country", utc_date(F.col("event_time")).alias("day")).agg(
        F.count("*").alias("readings"),
        *[F.sum(s).alias(f"sum_{s}") for s in sources],
        *[F.count(s).alias(f"n_{s}") for s in sources],
    )
    days = cases.select("country", "case_date").distinct()
    lags = F.explode(F.sequence(F.lit(1), F.lit(lag_days)))
    exposure = (
        days.select("country", "case_date", lags.alias("lag"))
        .withColumn("day", F.date_sub("case_date", F.col("lag")))
        .join(daily, ["country", "day"])
        .groupBy("country", "case_date")
        .agg(
            F.sum("readings").alias("readings"),
            *[F.try_divide(F.sum(f"sum_{s}"), F.sum(f"n_{s}")).alias(name) for name, s in WEATHER_MEANS],
        )
    )
    return cases.join(exposure, ["country", "case_date"], "left").select(
        "country",
        "disease",
        "case_date",
        "case_messages",
        "avg_infection_rate",
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        *[name for name, _ in WEATHER_MEANS],
    )


#: Messages that a broader group's mean counts for when a narrower one is estimated.
PRIOR_MESSAGES = 20.0


def rate_forecast(history: DataFrame, cutoff: date, months: int = 12) -> DataFrame:
    """Monthly infection rates expected from ``cutoff`` on, beside those reported since.

    Each country and disease seen before ``cutoff`` (the first of a month)
    gets one row per month. The forecast is the mean of earlier years' rates
    in the same calendar month, drawn towards the disease's mean of that
    month over all countries, which is drawn towards all diseases' mean: the
    fewer messages a group has, the more the broader one counts. Nothing
    dated ``cutoff`` or later enters it. Rates that are null, NaN or infinite
    are left out.
    """
    rate = F.col("infection_rate")
    # One pass over the history; all that follows works on monthly sums.
    monthly = reliable_checkpoint(
        history.where(~F.isnan(rate) & (F.abs(rate) < F.lit(float("inf"))))
        .groupBy("country", "disease", F.trunc(utc_date(F.col("event_time")), "month").alias("month"))
        .agg(F.sum(rate).alias("total"), F.count(rate).alias("n"))
    )
    past = monthly.where(F.col("month") < F.lit(cutoff)).withColumn("season", F.month("month"))
    overall = past.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0]

    def sums(*keys: str) -> DataFrame:
        level = "_".join(keys)
        return past.groupBy(*keys).agg(F.sum("total").alias(f"total_{level}"), F.sum("n").alias(f"n_{level}"))

    def drawn(prior: Column, *keys: str) -> Column:
        level = "_".join(keys)
        total, n = F.coalesce(f"total_{level}", F.lit(0.0)), F.coalesce(f"n_{level}", F.lit(0))
        return (total + PRIOR_MESSAGES * prior) / (n + PRIOR_MESSAGES)

    def with_sums(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
        # A null disease is a group of its own, so keys compare null-safely.
        other = other.withColumnsRenamed({k: f"_{k}" for k in keys})
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        return rows.join(other, same, "left").drop(*[f"_{k}" for k in keys])

    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    rows = past.select("country", "disease").distinct().select("*", ahead.alias("ahead"))
    rows = rows.withColumn("month", F.add_months(F.lit(cutoff), F.col("ahead"))).withColumn("season", F.month("month"))
    levels = [("season",), ("disease", "season"), ("country", "disease", "season")]
    forecast = F.lit(overall).cast("double")
    for keys in levels:
        rows = with_sums(rows, sums(*keys), *keys)
        forecast = drawn(forecast, *keys)
    actual = monthly.select("country", "disease", "month", (F.col("total") / F.col("n")).alias("actual_rate"))
    return with_sums(rows, actual, "country", "disease", "month").select(
        "country", "disease", "month", "actual_rate", finite_or_zero(forecast).alias("forecast_rate")
    )
