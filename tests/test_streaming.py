"""Streaming jobs: equal to their batch twins, across stops, restarts and replays."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from epiclime.plans import seasonal, warehouse as wh
from epiclime.schemas import ENVELOPE, RESULT_COLUMNS
from epiclime.streaming.jobs import run_case_feed, run_enrichment, run_monitor, run_weather_feed
from tests.helpers import assert_same_rows

RESULT = ["batch_id", *[c for c in RESULT_COLUMNS if c != "ingested_at"]]


def two_drops(spark, table, landing):
    """Land ``table`` as two drops split at the middle of its broker-time range."""
    env = spark.read.parquet(table)
    lo, hi = env.agg(F.min("timestamp"), F.max("timestamp")).first()
    cut = lo + (hi - lo) / 2
    return env.where(F.col("timestamp") < F.lit(cut)), env.where(F.col("timestamp") >= F.lit(cut))


def test_enrichment_stream_equals_hourly_batches_across_restart(spark, tiny):
    out = tempfile.mkdtemp(prefix="enrich-")
    landing = f"{out}/landing"
    early, late = two_drops(spark, wh.table_path(tiny, wh.WEATHER_TOPIC), landing)
    disease = wh.disease_topic(spark, tiny)
    early.write.parquet(landing)
    first = run_enrichment(spark, landing, disease, out).count()
    late.write.mode("append").parquet(landing)
    streamed = run_enrichment(spark, landing, disease, out)
    assert 0 < first <= streamed.count()
    batch = seasonal.hourly_seasonal_analysis_job(spark, tiny)
    assert_same_rows(streamed.select(*RESULT).collect(), batch.select(*RESULT).collect())
    assert streamed.groupBy("batch_id").agg(F.countDistinct("ingested_at").alias("n")).where("n > 1").count() == 0


def test_replayed_trigger_replaces_its_rows(spark, tiny):
    out = tempfile.mkdtemp(prefix="replay-")
    landing = f"{out}/landing"
    early, late = two_drops(spark, wh.table_path(tiny, wh.WEATHER_TOPIC), landing)
    disease = wh.disease_topic(spark, tiny)
    early.write.parquet(landing)
    run_enrichment(spark, landing, disease, out)
    late.write.mode("append").parquet(landing)
    clean = run_enrichment(spark, landing, disease, out).select(*RESULT).collect()
    commits = os.path.join(out, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    replayed = run_enrichment(spark, landing, disease, out)
    assert_same_rows(replayed.select(*RESULT).collect(), clean)
    assert replayed.groupBy("batch_id", "country", "season", "disease").count().where("count > 1").count() == 0


def test_empty_history_fails_before_starting(spark, tiny):
    empty = spark.createDataFrame([], ENVELOPE)
    out = tempfile.mkdtemp(prefix="empty-")
    with pytest.raises(ValueError):
        run_enrichment(spark, wh.table_path(tiny, wh.WEATHER_TOPIC), empty, out)
    assert not os.path.exists(f"{out}/checkpoint")


def _expected_monitor(path):
    seen = {}
    for r in pq.read_table(path).to_pylist():
        key = (r["topic"], r["partition"], r["offset"])
        if key in seen or r["value"] is None:
            continue
        text = r["value"].decode("utf-8", "replace")
        if not text.strip(" \t\n\r\x0b\x0c"):
            continue
        seen[key] = r
    return seen


def test_disease_monitor_keeps_values_as_sent(spark, odd):
    out = tempfile.mkdtemp(prefix="dmonitor-")
    rows = run_monitor(spark, wh.table_path(odd, wh.DISEASE_TOPIC), "disease", out).collect()
    assert rows and all(r["country"].strip(" ") for r in rows)
    assert len({(r["partition"], r["offset"]) for r in rows}) == len(rows)


@pytest.mark.parametrize("topic", [wh.WEATHER_TOPIC, wh.DISEASE_TOPIC])
def test_quarantine_lists_non_objects(spark, odd, topic):
    job = seasonal.weather_message_quarantine_job if topic == wh.WEATHER_TOPIC else seasonal.disease_message_quarantine_job
    quarantined = job(spark, odd)
    expected = set()
    for (_, p, o), r in _expected_monitor(wh.table_path(odd, topic)).items():
        try:
            obj = json.loads(r["value"].decode("utf-8", "replace"))
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            expected.add((p, o))
    assert {(r["partition"], r["offset"]) for r in quarantined.collect()} == expected


def test_feeds_publish_unique_message_ids_across_triggers(spark, tiny):
    from epiclime.operators.clean import normalise_disease, normalise_weather
    from epiclime.sources import read_topic

    out = tempfile.mkdtemp(prefix="feed-ids-")
    responses = spark.read.parquet(wh.table_path(tiny, wh.RESPONSES))
    lo, hi = responses.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    cut = lo + (hi - lo) / 2
    landing = f"{out}/responses"
    responses.where(F.col("fetched_at") < F.lit(cut)).write.parquet(landing)
    run_weather_feed(spark, landing, wh.locations(spark, tiny), f"{out}/w")
    responses.where(F.col("fetched_at") >= F.lit(cut)).write.mode("append").parquet(landing)
    readings = run_weather_feed(spark, landing, wh.locations(spark, tiny), f"{out}/w")
    topic = read_topic(spark, f"{out}/w/weather_topic")
    ids = topic.select("topic", "partition", "offset")
    assert ids.count() == ids.distinct().count() == readings.count()
    assert normalise_weather(topic).count() == readings.count()

    lines = spark.read.parquet(wh.table_path(tiny, wh.CASE_LINES))
    files = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    landing = f"{out}/lines"
    lines.where(F.col("file_name").isin(files[: len(files) // 2])).write.parquet(landing)
    run_case_feed(spark, landing, f"{out}/c")
    lines.where(~F.col("file_name").isin(files[: len(files) // 2])).write.mode("append").parquet(landing)
    events = run_case_feed(spark, landing, f"{out}/c")
    topic = read_topic(spark, f"{out}/c/disease_topic")
    ids = topic.select("topic", "partition", "offset")
    assert ids.count() == ids.distinct().count() == events.count()
    assert normalise_disease(topic).count() == events.where(F.length(F.trim("country")) > 0).count()


def _decoded(path, fields):
    """Plain-Python decode of a topic: one tuple per message with a non-blank payload."""
    from tests.pipeline_oracle import _integer, _number, _text

    kinds = {"text": _text, "number": _number, "integer": _integer}
    out = []
    for (_, p, o), r in _expected_monitor(path).items():
        try:
            obj = json.loads(r["value"].decode("utf-8", "replace"))
        except ValueError:
            obj = None
        obj = obj if isinstance(obj, dict) else {}
        key = r["key"].decode("utf-8", "replace") if r["key"] is not None else None
        out.append((p, o, key, *[kinds[k](obj.get(name)) for name, k in fields]))
    return out


def test_weather_monitor_values_as_sent(spark, odd):
    fields = [("country", "text"), ("temperature", "number"), ("feels_like", "number"), ("humidity", "integer"),
              ("pressure", "integer"), ("wind_speed", "number"), ("wind_deg", "integer"), ("cloudiness", "integer"),
              ("rain_1h", "number"), ("snow_1h", "number"), ("event_time", "text")]
    out = tempfile.mkdtemp(prefix="wvalues-")
    rows = run_monitor(spark, wh.table_path(odd, wh.WEATHER_TOPIC), "weather", out).collect()
    assert_same_rows([tuple(r) for r in rows], _decoded(wh.table_path(odd, wh.WEATHER_TOPIC), fields))


def test_disease_monitor_values_as_sent(spark, odd):
    fields = [("event_time", "text"), ("disease", "text"), ("country", "text"), ("infection_rate", "number")]
    expected = [r for r in _decoded(wh.table_path(odd, wh.DISEASE_TOPIC), fields) if r[5] and r[5].strip(" ")]
    out = tempfile.mkdtemp(prefix="dvalues-")
    rows = run_monitor(spark, wh.table_path(odd, wh.DISEASE_TOPIC), "disease", out).collect()
    assert_same_rows([tuple(r) for r in rows], expected)


def test_monitor_prints_to_the_console(spark, tiny, capsys):
    from epiclime.sources import read_topic_stream
    from epiclime.streaming.enrichment import run_until_caught_up
    from epiclime.streaming.monitors import disease_monitor, start_monitor

    out = tempfile.mkdtemp(prefix="console-")
    topic = wh.table_path(tiny, wh.DISEASE_TOPIC)
    run_until_caught_up(start_monitor(read_topic_stream(spark, topic), disease_monitor, f"{out}/checkpoint", trigger={"availableNow": True}))
    printed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("|") and "infection_rate" not in line]
    assert len(printed) == disease_monitor(spark.read.parquet(topic)).count()
    assert os.listdir(f"{out}/checkpoint/commits")
