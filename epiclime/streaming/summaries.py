"""The monthly summary of the result log, brought up to date from newly appended rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiclime.config import run_folder
from epiclime.operators.log_summary import SUMMARY, add_summaries, summarise_log
from epiclime.plans import warehouse as wh
from epiclime.sources.results import read_result_log_stream
from epiclime.streaming.enrichment import run_until_caught_up
from epiclime.streaming.generations import Generations


class SummaryWriter:
    """Adds each trigger's rows to the summary; a trigger that runs again replaces what it added."""

    def __init__(self, path: str):
        self.summary = Generations(path, SUMMARY)
        self.latest: DataFrame | None = None

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        before = self.summary.before(batch.sparkSession, epoch_id)
        self.latest = self.summary.write(add_summaries(before, summarise_log(batch)), epoch_id)


def update_summary(spark: SparkSession, log_path: str, out: str) -> DataFrame:
    """Add the log rows that arrived since the last call with the same ``out``; returns the whole summary."""
    writer = SummaryWriter(f"{out}/summary")
    stream = read_result_log_stream(spark, log_path).writeStream.foreachBatch(writer)
    run_until_caught_up(stream.option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    # Without new rows, what the last trigger left still holds.
    return writer.latest if writer.latest is not None else writer.summary.before(spark, 1 << 62)


def result_log_summary_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarise the result log by month, country, season, disease and humidity level."""
    return update_summary(spark, wh.table_path(warehouse, wh.RESULT_LOG), run_folder(spark, "result_log_summary"))
