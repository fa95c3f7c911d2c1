"""Rows must not depend on how late or in how many pieces the input arrives."""

from __future__ import annotations

import csv
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from epiclime.functions import is_json_object
from epiclime.functions.text import pattern_match
from epiclime.functions.time import iso_utc_text, parse_event_time
from epiclime.operators.reports import page_size
from epiclime.schemas import ENVELOPE
from epiclime.sources.topics import read_topic_stream
from epiclime.streaming.monitors import start_monitor, weather_monitor


def test_monitor_keeps_messages_far_behind_the_newest(spark, tmp_path):
    """Made-up messages: four topic partitions over the same 100 hours, landed one after another, one copied."""
    start = dt.datetime(2024, 1, 1)
    for part in (0, 1, 2, 3, 0):
        rows = [
            (None, bytearray(json.dumps({"country": "x", "temperature": i}), "utf-8"), "t", part, i, start + dt.timedelta(hours=i), 0) for i in range(100)
        ]
        by_name = {"key": 0, "value": 1, "topic": 2, "partition": 3, "offset": 4, "timestamp": 5, "timestampType": 6}
        rows = [tuple(r[by_name[f.name]] for f in ENVELOPE) for r in rows]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = read_topic_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    query = start_monitor(stream, weather_monitor, str(tmp_path / "check"), str(tmp_path / "out"), {"availableNow": True})
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 400


def test_small_rules(spark):
    texts = ['{"a": 1}', '{"a": 1} junk', '{"a": 1} {"a": 2}', '{"a": 1}, {"a": 2}', "[1]", '{"a": ']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_json_object(F.col("t")).alias("ok")).collect()
    assert [r.ok for r in rows] == [True] + [False] * 5
    row = spark.createDataFrame([("Winter\n", "2024-01-01\n", "Winter")], "a string, b string, c string")
    row = row.select(pattern_match(F.col("a"), "winter"), parse_event_time(F.col("b")).isNull(), pattern_match(F.col("c"), "winter")).first()
    assert tuple(row) == (False, True, True)
    with pytest.raises(ValueError):
        pattern_match(F.col("a"), r"a)|(?:b")
    assert (page_size(float("inf")), page_size(float("-inf"))) == (2000, 1)


def test_utc_text_across_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        text = spark.range(1).select(iso_utc_text(F.timestamp_micros(F.lit(1_730_615_400_000_000)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert text == "2024-11-03T06:30:00.000000Z"
