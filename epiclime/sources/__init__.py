"""Readers and writers: topic envelopes, landing tables and the result store."""
from epiclime.sources.results import read_result_log, result_log_scan, write_batches
from epiclime.sources.topics import (
    distinct_messages,
    read_topic,
    read_topic_stream,
    write_topic,
)

__all__ = [
    "distinct_messages",
    "read_result_log",
    "read_topic",
    "read_topic_stream",
    "result_log_scan",
    "write_batches",
    "write_topic",
]
