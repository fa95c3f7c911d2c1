"""Outbreaks: months in which a disease was far more common than in earlier years' same season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epiclime.operators.history import utc_date

#: Months before a month that its baseline leaves out, so that an outbreak doesn't raise its own.
GAP_MONTHS = 6
#: Fewest earlier rates that make a baseline, and standard deviations above it that count as elevated.
LEAST_RATES = 6
DEVIATIONS = 2.0
#: Differences below this are rounding.
TOLERANCE = 1e-6


def outbreak_periods(history: DataFrame, least_rates: int = LEAST_RATES, deviations: float = DEVIATIONS) -> DataFrame:
    """One row for each unbroken run of elevated months of a country and disease.

    A month's rate is the mean of its messages' finite rates. It is compared
    with the mean and sample standard deviation of the same season's monthly
    rates up to ``GAP_MONTHS`` before, so later months never change the answer.
    After the first sum over messages, only monthly rows are sorted.
    """
    rate = F.col("infection_rate")
    finite = history.where(~F.isnan(rate) & (F.abs(rate) < F.lit(float("inf"))))
    monthly = finite.groupBy("country", "disease", "season", F.trunc(utc_date(F.col("event_time")), "month").alias("month")).agg(
        F.count("*").alias("messages"), F.avg(rate).alias("rate")
    )
    number = (12 * F.year("month") + F.month("month")).alias("number")
    same_season = Window.partitionBy("country", "disease", "season").orderBy("number").rangeBetween(Window.unboundedPreceding, -GAP_MONTHS)
    compared = monthly.select("*", number).withColumns(
        {"rates": F.count("rate").over(same_season), "usual": F.avg("rate").over(same_season), "spread": F.stddev_samp("rate").over(same_season)}
    )
    elevated = compared.where((F.col("rates") >= least_rates) & (F.col("rate") > F.col("usual") + deviations * F.col("spread") + TOLERANCE))
    # In an unbroken run, months and their ranks rise together.
    rank = F.row_number().over(Window.partitionBy("country", "disease").orderBy("number"))
    return (
        elevated.withColumn("run", F.col("number") - rank)
        .groupBy("country", "disease", "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.sum("messages").alias("messages"),
            F.max("rate").alias("peak_rate"),
            F.min_by("usual", "month").alias("usual_rate"),
        )
        .drop("run")
    )
