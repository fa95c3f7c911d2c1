"""The disease profile of a growing topic, carried over restarts: each start reads new messages only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.operators.clean import normalise_disease, require_rows
from epiclime.operators.live_history import REPORTS, add_reports, reports_by_arrival
from epiclime.sources.topics import distinct_messages, read_topic_stream
from epiclime.streaming.enrichment import run_until_caught_up
from epiclime.streaming.generations import Generations, SeenMessages


class HistoryWriter:
    """Adds each trigger's reports to sums and counts, one row per country, season and disease."""

    def __init__(self, path: str):
        self.seen = SeenMessages(f"{path}/seen")
        self.reports = Generations(f"{path}/reports", REPORTS)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        events = distinct_messages(normalise_disease(self.seen.take(batch, epoch_id), "timestamp"))
        new = reports_by_arrival(events).withColumn("batch_id", F.lit(0).cast("long"))
        self.reports.write(add_reports(self.reports.before(batch.sparkSession, epoch_id), new), epoch_id)


def carried_profile(spark: SparkSession, disease_source: str, out: str) -> DataFrame:
    """The disease profile of the whole topic, from the sums kept under ``out`` and the messages since.

    Equals ``plans.seasonal.profile_snapshot`` over the topic. Raises
    ``ValueError`` when no event survives validation.
    """
    writer = HistoryWriter(f"{out}/history")
    stream = read_topic_stream(spark, disease_source).writeStream.foreachBatch(writer)
    run_until_caught_up(stream.option("checkpointLocation", f"{out}/history_checkpoint").trigger(availableNow=True).start())
    rate = F.when(F.col("rates") > 0, F.col("total") / F.col("rates"))
    profile = writer.reports.before(spark, 1 << 62).select("country", "season", "disease", rate.alias("avg_infection_rate"))
    return require_rows(profile, "disease history")
