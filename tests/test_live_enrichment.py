"""The live enrichment against a row-by-row statement of its rules, in one run, in many triggers and after restarts."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from epiclime.plans import seasonal, warehouse as wh
from epiclime.schemas import ENVELOPE, RESULT_COLUMNS
from epiclime.sources.offsets import merge_ranges, offset_ranges, unseen
from epiclime.streaming.enrichment import EnrichmentBatchWriter, LiveEnrichmentWriter
from epiclime.streaming.history import carried_profile
from epiclime.streaming.jobs import run_live_enrichment
from tests import pipeline_oracle as oracle
from tests.helpers import assert_same_rows

RESULT = ["batch_id", *[c for c in RESULT_COLUMNS if c != "ingested_at"]]
START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def hour(ts):
    ts = ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)
    return int(ts.timestamp() // 3600)


def expected_rows(weather_path, disease_path):
    """Rows of every hour before the newest one, each with the profile of the reports that had arrived."""
    reports = []
    for r, o in oracle.messages(disease_path):
        country, when = oracle._text(o.get("country")), oracle.parse_time(oracle._text(o.get("event_time")))
        if when is not None and country is not None and country.strip(" "):
            reports.append((hour(r["timestamp"]), {"country": country.strip(" ").lower(), "disease": oracle._text(o.get("disease")),
                                                   "infection_rate": oracle._number(o.get("infection_rate")), "season": oracle.season(when)}))
    import pyarrow.parquet as pq

    newest = max(map(hour, pq.read_table(weather_path)["timestamp"].to_pylist()))
    means = oracle.weather_profile(oracle.weather_clean(weather_path), lambda r: (hour(r["timestamp"]), r["country"], r["season"]))
    out = []
    for key, values in means.items():
        if key[0] < newest:
            known = [r for arrived, r in reports if arrived <= key[0] and (r["country"], r["season"]) == key[1:]]
            out += oracle.seasonal_rows(oracle.disease_profile(known), {key: values})
    return out


def in_order(spark, path, parts):
    """A topic in parts of rising broker time."""
    topic = spark.read.schema(ENVELOPE).parquet(path)
    seconds = topic.select(F.unix_seconds("timestamp").alias("s")).approxQuantile("s", [i / parts for i in range(parts)], 0.0)
    bounds = [*seconds[1:], float("inf")]
    low = float("-inf")
    for high in bounds:
        s = F.unix_seconds("timestamp")
        yield topic.where((s >= low) & (s < high)).coalesce(1)
        low = high


def test_live_enrichment_equals_its_rules(spark, tiny, odd):
    for folder in (tiny, odd):
        paths = [wh.table_path(folder, t) for t in (wh.WEATHER_TOPIC, wh.DISEASE_TOPIC)]
        found = run_live_enrichment(spark, *paths, tempfile.mkdtemp(prefix="live-"))
        assert_same_rows(found.select(*RESULT).collect(), expected_rows(*paths))


def test_triggers_and_restarts_change_nothing(spark, tiny):
    paths = [wh.table_path(tiny, t) for t in (wh.WEATHER_TOPIC, wh.DISEASE_TOPIC)]
    whole = run_live_enrichment(spark, *paths, tempfile.mkdtemp(prefix="live-")).select(*RESULT).collect()
    out = tempfile.mkdtemp(prefix="live-")
    spark.read.parquet(paths[1]).write.parquet(f"{out}/disease")
    parts = list(in_order(spark, paths[0], 4))
    for n in (2, 4):
        for part in parts[n - 2 : n]:
            part.write.mode("append").parquet(f"{out}/weather")
        found = run_live_enrichment(spark, f"{out}/weather", f"{out}/disease", out, weather_files=1)
    assert_same_rows(found.select(*RESULT).collect(), whole)
    assert found.groupBy("batch_id").agg(F.countDistinct("ingested_at").alias("n")).where("n > 1").isEmpty()


def weather(offset, minutes, temperature, country="X"):
    """A made-up weather message, ``minutes`` after the start."""
    when = START + timedelta(minutes=minutes)
    value = json.dumps({"country": country, "temperature": temperature, "event_time": when.isoformat()})
    return (bytearray(b"k"), bytearray(value.encode()), "weather", 0, offset, when, 0)


def report(offset, minutes, rate):
    when = START + timedelta(minutes=minutes)
    value = json.dumps({"country": "x", "disease": "flu", "infection_rate": rate, "event_time": "2020-03-01"})
    return (bytearray(b"k"), bytearray(value.encode()), "disease", 0, offset, when, 0)


def both(spark, messages):
    feed = F.col("topic")
    return spark.createDataFrame(messages, ENVELOPE).select(feed.alias("feed"), "value", "topic", "partition", "offset", "timestamp")


def test_an_hour_over_three_triggers_is_appended_once(spark):
    out = tempfile.mkdtemp(prefix="append-")
    writer = LiveEnrichmentWriter("unused", f"{out}/state", result_format="json", result_options={"path": f"{out}/docs"})
    writer(both(spark, [report(0, -90, 1.0), weather(0, 0, 1.0)]), 0)
    writer(both(spark, [weather(0, 0, 1.0), weather(1, 20, 3.0)]), 1)
    writer(both(spark, [weather(2, 59, 5.0), report(1, 30, 2.0), report(2, 60, 9.0)]), 2)
    writer(both(spark, [weather(3, 60, 50.0)]), 3)
    writer(both(spark, [weather(4, 10, 99.0), weather(1, 20, 3.0)]), 4)
    docs = spark.read.json(f"{out}/docs").select("avg_temperature", "avg_infection_rate").collect()
    assert [tuple(d) for d in docs] == [(3.0, 1.5)]
    late = spark.read.parquet(f"{out}/state/late").where("epoch = 4").select("sum_temperature", "n_temperature").collect()
    assert [tuple(r) for r in late] == [(99.0, 1)]
    # What is carried on: one open hour, one settled group and the report of the open hour, one range a topic.
    assert [spark.read.parquet(f"{out}/state/{t}/epoch=4").count() for t in ("open", "reports", "seen")] == [1, 2, 2]


def test_a_repeated_trigger_adds_nothing(spark):
    out = tempfile.mkdtemp(prefix="again-")
    writer = LiveEnrichmentWriter(f"{out}/results", f"{out}/state")
    writer(both(spark, [report(0, 0, 1.0), weather(0, 0, 1.0)]), 0)
    for _ in range(2):
        writer(both(spark, [weather(1, 30, 3.0), weather(2, 70, 5.0)]), 1)
    assert [tuple(r) for r in spark.read.parquet(f"{out}/results").select("avg_temperature", "avg_infection_rate").collect()] == [(2.0, 1.0)]


def test_a_trigger_reads_one_folder_a_day(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="sums-")
    profile = spark.createDataFrame([("x", "Spring", "flu", 1.0)], "country string, season string, disease string, avg_infection_rate double")
    writer = EnrichmentBatchWriter(profile, f"{out}/results", f"{out}/partials")
    for epoch in range(5):
        # Each trigger but the fourth brings a new message and a copy of the first one.
        events = [] if epoch == 3 else [weather(epoch, 10 * epoch, float(epoch)), weather(0, 0, 0.0)]
        writer(spark.createDataFrame(events, ENVELOPE), epoch)
    newest = spark.read.parquet(f"{out}/partials_newest/epoch=4").collect()
    assert [r.written for r in newest] == [4]
    sums = spark.read.parquet(f"{out}/partials/day={newest[0].day}/epoch=4").select("sum_temperature", "n_temperature").collect()
    assert [tuple(r) for r in sums] == [(7.0, 4)]
    assert [r[0] for r in spark.read.parquet(f"{out}/results").select("avg_temperature").collect()] == [7.0 / 4]


@pytest.mark.parametrize("page", [4, 1 << 18])
def test_ranges_of_offsets(spark, monkeypatch, page):
    monkeypatch.setattr("epiclime.sources.offsets.PAGE_OFFSETS", page)
    rows = [("t", 0, o, START) for o in [*range(20), 5, 5, 30, 31, 33]] + [("t", 1, 7, START + timedelta(1)), ("u", 0, 20, START)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    ranges = offset_ranges(messages)
    assert sorted((r.topic, r.partition, r.first, r.last) for r in ranges.select("topic", "partition", F.col("first"), F.col("last")).toPandas().itertuples()) == [
        ("t", 0, 0, 19), ("t", 0, 30, 31), ("t", 0, 33, 33), ("t", 1, 7, 7), ("u", 0, 20, 20)]
    more = offset_ranges(spark.createDataFrame([("t", 0, o, START) for o in (*range(15, 30), 32)], messages.schema))
    assert merge_ranges(ranges.unionByName(more)).where("topic = 't' AND partition = 0").count() == 1
    asked = spark.createDataFrame([("t", 0, o, START) for o in (19, 20, 32, 33, 34)] + [("t", 2, 0, START)], messages.schema)
    assert sorted((r["partition"], r["offset"]) for r in unseen(asked, ranges).collect()) == [(0, 20), (0, 32), (0, 34), (2, 0)]


def test_reports_before_the_weather_make_it_equal_the_backfill(spark, tiny):
    out = tempfile.mkdtemp(prefix="early-")
    early = spark.read.parquet(wh.table_path(tiny, wh.DISEASE_TOPIC)).withColumn("timestamp", F.lit("2000-01-01T00:00:00Z").cast("timestamp"))
    early.write.parquet(f"{out}/disease")
    found = run_live_enrichment(spark, wh.table_path(tiny, wh.WEATHER_TOPIC), f"{out}/disease", out)
    backfill = seasonal.hourly_seasonal_analysis(wh.weather_topic(spark, tiny), wh.disease_topic(spark, tiny))
    last = spark.read.parquet(wh.table_path(tiny, wh.WEATHER_TOPIC)).agg(F.max(F.floor(F.unix_seconds("timestamp") / 3600))).first()[0]
    assert_same_rows(found.select(*RESULT).collect(), backfill.where(F.col("batch_id") < last).select(*RESULT).collect())


def test_the_carried_profile_equals_a_full_read(spark, tiny, tmp_path):
    topic, landing = spark.read.schema(ENVELOPE).parquet(wh.table_path(tiny, wh.DISEASE_TOPIC)), str(tmp_path / "topic")
    half = F.pmod(F.xxhash64("offset"), F.lit(2))
    for n in range(2):
        # The second part repeats some messages of the first.
        topic.where((half == n) | (F.col("offset") % 7 == 0)).write.mode("append").parquet(landing)
        found = carried_profile(spark, landing, str(tmp_path / "out"))
        assert_same_rows(found.collect(), seasonal.profile_snapshot(spark.read.schema(ENVELOPE).parquet(landing)).collect())
    assert_same_rows(carried_profile(spark, landing, str(tmp_path / "out")).collect(), found.collect())


def test_the_newest_page_reads_the_newest_triggers(spark, tmp_path):
    from epiclime.plans.reporting import latest_appended

    rows = [(e, e, "b" if i else "a", "Winter", "flu", START + timedelta(minutes=e)) for e in range(20) for i in range(3)]
    table = spark.createDataFrame(rows, "epoch long, batch_id long, country string, season string, disease string, ingested_at timestamp")
    table.write.partitionBy("epoch").parquet(str(tmp_path / "results"))
    page = latest_appended(spark, str(tmp_path / "results"), 5)
    assert [(r["batch_id"], r["country"]) for r in page.collect()] == [(19, "a"), (19, "b"), (19, "b"), (18, "a"), (18, "b")]
    assert "epoch#" in page._jdf.queryExecution().toString() and ">= 18" in page._jdf.queryExecution().toString()
    assert [r["batch_id"] for r in latest_appended(spark, str(tmp_path / "results"), 25, "A ").collect()] == list(range(19, -1, -1))
