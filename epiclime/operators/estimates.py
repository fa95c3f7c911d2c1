"""Infection rates to expect where no cases are reported, learnt from other countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Groups of rates from the broadest to the narrowest; ``band`` is the season's mean temperature there.
LEVELS = [(), ("kind",), ("kind", "season"), ("kind", "season", "band")]
#: Width of a band in degrees.
BAND_DEGREES = 10
#: Rates that a broader group's mean counts for when a narrower one is estimated.
PRIOR_RATES = 4.0
#: Rates are added in this unit, a power of two, so that no sum of finite rates overflows.
UNIT = 2.0**64


def estimated_rates(weather_means: DataFrame, profile: DataFrame) -> DataFrame:
    """A rate for each country and season with weather and each disease, beside the reported one.

    The estimate is the mean rate of the same disease (in any case) in the same
    season and in similar warmth, drawn towards the means of broader groups:
    the fewer rates a group has, the more the broader one counts. Only rates of
    other countries enter, so the estimates of countries with history show how
    far the others can be trusted. Rates that are null, NaN or infinite are left
    out; the estimate is null if no other country has a rate.

    Both inputs are profiles, a few rows for each country however many messages
    there are. Only these are multiplied and sorted.
    """
    diseases = profile.where(F.col("disease").isNotNull()).select("disease").distinct()
    warmth = F.when(~F.isnan("avg_temperature"), F.floor(F.col("avg_temperature") / BAND_DEGREES)).alias("band")
    asked = weather_means.where("country <> ''").select("country", "season", warmth).crossJoin(diseases)
    both = asked.withColumns({"reported_rate": F.lit(None).cast("double"), "asked": F.lit(True)}).unionByName(
        profile.select("country", "season", "disease", F.col("avg_infection_rate").alias("reported_rate"), F.lit(False).alias("asked")),
        allowMissingColumns=True,
    )
    rows = both.groupBy("country", "season", "disease").agg(
        F.max("band").alias("band"), F.max("reported_rate").alias("reported_rate"), F.bool_or("asked").alias("asked")
    )
    rate = F.col("reported_rate")
    rows = rows.withColumns(
        {
            "kind": F.lower("disease"),
            "number": F.shiftright(F.xxhash64("country"), 1),
            "rate": F.when(~F.isnan(rate) & (F.abs(rate) < float("inf")), rate / UNIT),
        }
    )
    for keys in LEVELS:
        # The countries before and those after: taking the own rates off a total would leave rounding errors.
        others = [Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1) for order in (F.asc("number"), F.desc("number"))]
        total = sum((F.coalesce(F.sum("rate").over(w), F.lit(0.0)) for w in others), F.lit(0.0))
        n = sum((F.count("rate").over(w) for w in others), F.lit(0))
        rows = rows.withColumns({"total": total, "n": n})
        mean = (F.col("total") + PRIOR_RATES * F.col("estimate")) / (F.col("n") + PRIOR_RATES) if keys else F.try_divide("total", "n")
        rows = rows.withColumn("estimate", mean)
    return rows.where("asked").select("country", "season", "disease", "reported_rate", (F.col("estimate") * UNIT).alias("estimated_rate"))
