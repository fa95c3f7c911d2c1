"""Disease rates as they stood at each hour, from reports summed by the hour in which they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epiclime.config import DEFAULT_BROADCAST_ROW_LIMIT, fits_broadcast
from epiclime.functions import hour_bucket
from epiclime.operators.profiles import PROFILE_KEYS

GROUP = [*PROFILE_KEYS, "disease"]
REPORTS = "country string, season string, disease string, batch_id long, messages long, rates long, total double"


def reports_by_arrival(history: DataFrame, window_hours: int = 1) -> DataFrame:
    """Messages, non-null rates and their sum per country, season, disease and hour of arrival."""
    arrived = hour_bucket(F.col("timestamp"), window_hours).alias("batch_id")
    return history.groupBy(*GROUP, arrived).agg(
        F.count("*").alias("messages"), F.count("infection_rate").alias("rates"), F.coalesce(F.sum("infection_rate"), F.lit(0.0)).alias("total")
    )


def add_reports(*reports: DataFrame, settled_before: int | None = None) -> DataFrame:
    """Sums of several report tables; those that arrived before window ``settled_before`` become one row a group.

    No later question asks how rates stood before that window, so a settled
    history has one row for each country, season and disease.
    """
    rows = reports[0]
    for more in reports[1:]:
        rows = rows.unionByName(more)
    if settled_before is not None:
        rows = rows.withColumn("batch_id", F.greatest("batch_id", F.lit(settled_before - 1)))
    return rows.groupBy(*GROUP, "batch_id").agg(*[F.sum(c).alias(c) for c in ("messages", "rates", "total")])


def rates_as_of(weather_means: DataFrame, reports: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """``weather_means`` per window, one row for each disease reported by then, with its mean rate so far.

    Windows and reports of a country, season and disease are put in one order
    and summed as they pass, so that the work grows with the windows, not with
    windows times reports.
    """
    means = [c for c in weather_means.columns if c not in ("batch_id", *PROFILE_KEYS)]
    diseases = reports.select(*GROUP).distinct()
    if fits_broadcast(diseases, max_rows):
        diseases = F.broadcast(diseases)
    asked = weather_means.join(diseases, PROFILE_KEYS).select("batch_id", *GROUP, F.struct(*means).alias("_means"))
    rows = asked.unionByName(reports, allowMissingColumns=True)
    # Rows of the same window count as well: they arrived before its end.
    by_then = Window.partitionBy(*GROUP).orderBy("batch_id")
    sums = {c: F.sum(c).over(by_then) for c in ("messages", "rates", "total")}
    found = rows.withColumns(sums).where("_means IS NOT NULL AND messages > 0")
    rate = F.when(F.col("rates") > 0, F.col("total") / F.col("rates"))
    return found.select("batch_id", *GROUP, rate.alias("avg_infection_rate"), "_means.*")
