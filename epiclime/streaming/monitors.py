"""Topic monitors: decode each message as sent and expose every micro-batch.

A monitor remembers the offsets that it has read, so that landed copies show
once. Its sink is either a Parquet table, in which a repeated trigger replaces
its own rows, or the console, printed untruncated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from epiclime.operators.decode import (
    DISEASE_MONITOR_COLUMNS,
    WEATHER_MONITOR_COLUMNS,
    decode_disease_events,
    decode_weather_readings,
)
from epiclime.sources.topics import distinct_messages
from epiclime.streaming.common import with_trigger, write_epoch
from epiclime.streaming.generations import SeenMessages


def weather_monitor(envelopes: DataFrame) -> DataFrame:
    """Every weather message's readings exactly as sent, one row per message."""
    return distinct_messages(decode_weather_readings(envelopes)).select(*WEATHER_MONITOR_COLUMNS)


def disease_monitor(envelopes: DataFrame) -> DataFrame:
    """Disease messages with a non-blank country, values as sent, one row per message."""
    return distinct_messages(decode_disease_events(envelopes)).select(*DISEASE_MONITOR_COLUMNS)


class MonitorWriter:
    """The ``foreachBatch`` function of a monitor: decodes and exposes each message once."""

    def __init__(self, decode: Callable[[DataFrame], DataFrame], seen_path: str, sink_path: str | None = None):
        self.decode = decode
        self.seen = SeenMessages(seen_path)
        self.sink_path = sink_path

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rows = self.decode(self.seen.take(batch, epoch_id))
        if self.sink_path:
            write_epoch(rows, self.sink_path, epoch_id)
        else:
            rows.show(2**31 - 1, truncate=False)


def start_monitor(
    envelopes: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    checkpoint_path: str,
    sink_path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Expose a topic's rows, decoded by ``decode``: appended to a Parquet table, or printed untruncated.

    One checkpoint per monitor; a restart resumes after the last committed
    offsets, so no message is lost or repeated.
    """
    writer = MonitorWriter(decode, checkpoint_path.rstrip("/") + "_seen", sink_path)
    stream = envelopes.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_path)
    return with_trigger(stream, trigger).start()
