"""The two feeds as continuous jobs: landed responses and case lines to topics.

Each trigger cleans its rows exactly as the batch feeds do and writes them
under its epoch id, so a trigger replayed after a failure replaces its own
output and no fetch or line is published twice or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epiclime.operators.ingest import (
    accepted_readings,
    check_responses,
    clean_case_lines,
    disease_message_value,
    rejected_responses,
    weather_message_value,
)
from epiclime.plans.feeds import DISEASE_TOPIC_NAME, WEATHER_TOPIC_NAME, case_offset
from epiclime.sources.topics import envelopes
from epiclime.streaming.common import with_trigger, write_epoch


class WeatherFeedBatchWriter:
    """``foreachBatch`` of the weather feed: readings, topic envelopes and quarantine per epoch."""

    def __init__(self, locations: DataFrame, out: str):
        self.locations = locations
        self.out = out

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        checked = check_responses(batch, self.locations).persist()
        try:
            readings = accepted_readings(checked).persist()
            write_epoch(readings, f"{self.out}/weather_readings", epoch_id)
            write_epoch(
                envelopes(
                    readings,
                    WEATHER_TOPIC_NAME,
                    F.col("country"),
                    weather_message_value(readings),
                    F.col("event_time"),
                    offset=F.col("fetch_id"),
                ),
                f"{self.out}/weather_topic",
                epoch_id,
            )
            readings.unpersist()
            write_epoch(rejected_responses(checked), f"{self.out}/quarantine", epoch_id)
        finally:
            checked.unpersist()


class CaseFeedBatchWriter:
    """``foreachBatch`` of the case feed: cleaned events and topic envelopes per epoch."""

    def __init__(self, out: str):
        self.out = out

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        events = clean_case_lines(batch).persist()
        try:
            write_epoch(events, f"{self.out}/case_events", epoch_id)
            write_epoch(
                envelopes(
                    events,
                    DISEASE_TOPIC_NAME,
                    F.col("country"),
                    disease_message_value(events),
                    offset=case_offset(),
                ),
                f"{self.out}/disease_topic",
                epoch_id,
            )
        finally:
            events.unpersist()


def start_weather_feed(
    responses: DataFrame, locations: DataFrame, out: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamingQuery:
    writer = responses.writeStream.foreachBatch(WeatherFeedBatchWriter(locations, out))
    return with_trigger(writer.option("checkpointLocation", checkpoint_path), trigger).start()


def start_case_feed(lines: DataFrame, out: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(CaseFeedBatchWriter(out))
    return with_trigger(writer.option("checkpointLocation", checkpoint_path), trigger).start()
