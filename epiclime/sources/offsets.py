"""Which messages of a topic were seen, as ranges of offsets.

A topic partition without gaps is one range, however many messages it has, so
what has to be remembered grows with the gaps only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epiclime.config import fits_broadcast

PARTITION = ["topic", "partition"]
RANGES = "topic string, partition int, first long, last long, newest timestamp"

#: Offsets of one page are ordered by one task, so that a large partition is spread over many.
PAGE_OFFSETS = 1 << 18


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The gapless ranges of offsets among ``messages``, each with its newest broker time."""
    page = F.floor(F.col("offset") / PAGE_OFFSETS).alias("_page")
    seen = messages.groupBy(*PARTITION, page, "offset").agg(F.max("timestamp").alias("newest"))
    # Within a range, offsets and their ranks rise together.
    rank = F.row_number().over(Window.partitionBy(*PARTITION, "_page").orderBy("offset"))
    ranges = seen.withColumn("_range", F.col("offset") - rank).groupBy(*PARTITION, "_page", "_range")
    pages = ranges.agg(F.min("offset").alias("first"), F.max("offset").alias("last"), F.max("newest").alias("newest"))
    return merge_ranges(pages.drop("_page", "_range"))


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible: those that touch or overlap become one."""
    in_order = Window.partitionBy(*PARTITION).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce((F.col("first") > reached + 1).cast("int"), F.lit(1))
    numbered = ranges.withColumn("_new", new).withColumn("_range", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy(*PARTITION, "_range").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("newest").alias("newest"))
    return merged.select(*PARTITION, "first", "last", "newest")


def unseen(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """``messages`` whose offsets lie in none of ``ranges``, however late they are."""
    known = ranges.select(*[F.col(c).alias(f"_{c}") for c in (*PARTITION, "first", "last")])
    if fits_broadcast(known):
        known = F.broadcast(known)
    same = (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
    return messages.join(known, same & F.col("offset").between(F.col("_first"), F.col("_last")), "left_anti")
