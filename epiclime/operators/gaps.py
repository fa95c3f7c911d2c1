"""Outages of the weather feed: polled countries that fell silent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epiclime.config import reliable_checkpoint
from epiclime.functions import normalise_country
from epiclime.operators.membership import semi_join_small


def feed_gaps(weather: DataFrame, locations: DataFrame, min_gap_hours: float = 24) -> DataFrame:
    """One row per polled country and silence longer than ``min_gap_hours``, by arrival time.

    A silence lies between two arrivals, or runs from a country's last one to
    the newest arrival of any polled country (``ongoing``). A country that
    never delivered has one ongoing row with a null start.

    Two arrivals in the same span of ``min_gap_hours`` cannot have a gap
    between them, so each task first reduces the readings to the first and
    last arrival per country and span; only these are sorted.
    """
    width = F.lit(round(min_gap_hours * 3_600_000_000))
    polled = locations.select(normalise_country(F.col("country")).alias("country")).where("country IS NOT NULL").distinct()
    arrivals = semi_join_small(weather.where("timestamp IS NOT NULL"), polled, "country")
    spans = reliable_checkpoint(
        arrivals.groupBy("country", F.floor(F.unix_micros("timestamp") / width).alias("span")).agg(
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
        )
    )
    in_order = Window.partitionBy("country").orderBy("span")
    silences = spans.select(
        "country", F.col("last").alias("gap_start"), F.lead("first").over(in_order).alias("gap_end")
    )
    # A left join keeps polled countries without any arrival, as one row of nulls.
    newest = spans.agg(F.max("last")).first()[0]
    ongoing = F.col("gap_end").isNull()
    end = F.coalesce("gap_end", F.lit(newest).cast("timestamp"))
    length = F.unix_micros(end) - F.unix_micros("gap_start")
    return (
        polled.join(silences, "country", "left")
        .where(F.col("gap_start").isNull() | (length > width))
        .select("country", "gap_start", end.alias("gap_end"), ongoing.alias("ongoing"))
    )
