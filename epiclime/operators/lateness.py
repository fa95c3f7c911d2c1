"""How late weather messages arrive, per hourly batch.

The enrichment counts a message in the batch where it arrives, under the
season of its own event time, so a batch that is mostly late data mixes
seasons. This report shows, per batch, how many messages arrived late and
how late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiclime.functions import hour_bucket

# A message is late when its broker time is this many hours after its event time.
DEFAULT_LATE_AFTER_HOURS = 24


def late_weather_by_batch(
    clean_weather: DataFrame, late_after_hours: int = DEFAULT_LATE_AFTER_HOURS, window_hours: int = 1
) -> DataFrame:
    """Per batch: messages, late messages, the share late, the largest delay, and the
    number of distinct seasons among the batch's messages.

    Input is clean weather (one row per message, with ``timestamp`` and
    ``event_time``). Delays are in hours; a message whose event time lies
    after its arrival has a negative delay and is not late.
    """
    delay = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(3600 * 1_000_000)
    late = delay > F.lit(float(late_after_hours))
    return (
        clean_weather.withColumn("batch_id", hour_bucket(F.col("timestamp"), window_hours))
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("messages"),
            F.count_if(late).cast("long").alias("late_messages"),
            F.max(delay).alias("max_delay_hours"),
            F.countDistinct("season").cast("long").alias("seasons"),
        )
        .withColumn("late_share", F.col("late_messages") / F.col("messages"))
        .select("batch_id", "messages", "late_messages", "late_share", "max_delay_hours", "seasons")
    )
