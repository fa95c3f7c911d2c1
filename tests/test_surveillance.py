"""Surveillance jobs against plain statements of their rules, on rows made up for the tests and on the tables."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from epiclime.operators.gaps import feed_gaps
from epiclime.operators.history import history_drift, rate_forecast, weather_exposure
from epiclime.operators.result_log import filed_states, without_retries
from epiclime.plans import seasonal, surveillance
from epiclime.schemas import ENVELOPE, LOG_COLUMNS, WEATHER_MEANS
from epiclime.streaming.jobs import run_prefilter
from tests.helpers import assert_same_rows

START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def hours(n: float) -> datetime:
    return START + timedelta(hours=n)


def test_feed_gaps_equal_a_walk_over_the_arrivals(spark):
    rng = random.Random(4)
    arrivals = [(c, rng.uniform(0, 600)) for c in "abcd" for _ in range(40)] + [("a", 24.0), ("a", 0.0), ("z", 900.0)]
    arrivals += [("e", 0.0), ("e", 24.0), ("e", 48.001)]
    weather = spark.createDataFrame([(c, hours(h)) for c, h in arrivals * 2] + [("a", None)], "country string, timestamp timestamp")
    polled = spark.createDataFrame([(c,) for c in ["A ", "a", "b", "c", "d", "e", "silent", None]], "country string")
    newest = max(h for c, h in arrivals if c != "z")
    expected = [("silent", None, hours(newest), True)]
    for country in "abcde":
        times = sorted({h for c, h in arrivals if c == country})
        for i, t in enumerate(times):
            end = times[i + 1] if i + 1 < len(times) else newest
            if hours(end) - hours(t) > timedelta(hours=24):
                expected.append((country, hours(t), hours(end), i + 1 == len(times)))
    got = feed_gaps(weather, polled).select(
        "country", F.unix_micros("gap_start"), F.unix_micros("gap_end"), "ongoing"
    )

    def micros(t):
        return t and (t - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)

    assert_same_rows(got.collect(), [(c, micros(a), micros(b), o) for c, a, b, o in expected])
    none = feed_gaps(weather.limit(0), polled).collect()
    assert {(r["country"], r["gap_start"], r["gap_end"], r["ongoing"]) for r in none} == {
        (c, None, None, True) for c in ["a", "b", "c", "d", "e", "silent"]
    }


def test_retries_are_found_by_comparing_all_pairs(spark):
    rng = random.Random(8)
    names = [name for name, _ in WEATHER_MEANS]
    rows = []
    for i in range(400):
        means = [rng.choice([1.0, 2.0, 2.0, None, float("nan"), float("inf")]) for _ in names]
        at = None if i % 50 == 0 else START + timedelta(seconds=rng.choice([0, 5, 30, 60, 61, 90, 120, 200]))
        rows.append((f"d{i % 390}", rng.choice(["x", " X", None]), rng.choice(["Winter", None]), "flu", float(i), *means, "Low", 1, at))
    order = ["doc_id", "country", "season", "disease", "avg_infection_rate", *names, "humidity_level", "weather_stress_index", "ingested_at"]
    types = {"weather_stress_index": "int", "ingested_at": "timestamp"}
    types |= {n: "double" for n in ["avg_infection_rate", *names]}
    log = spark.createDataFrame(rows, ", ".join(f"{n} {types.get(n, 'string')}" for n in order)).select(*LOG_COLUMNS)

    def key(r):
        return (r[1] and r[1].strip().lower(), *r[2:4])

    def is_retry(b, a):
        if key(a) != key(b) or None in (a[-1], b[-1]) or not timedelta(0) < b[-1] - a[-1] <= timedelta(seconds=60):
            return False
        both = [(p, q) for p, q in zip(a[5:11], b[5:11]) if p in (1.0, 2.0) and q in (1.0, 2.0)]
        return bool(both) and all(p == q for p, q in both)

    kept = sorted(b[4] for b in rows if not any(is_retry(b, a) for a in rows))
    once = without_retries(log)
    assert sorted(r["avg_infection_rate"] for r in once.collect()) == kept and len(kept) < 390
    assert without_retries(log.limit(0)).count() == 0


def test_only_rows_with_others_in_their_window_are_compared_once_for_each_mean(spark):
    names = [name for name, _ in WEATHER_MEANS]
    # Every pattern of missing means, each row an hour from the next; then one row and its copy.
    rows = [("x", "Winter", "flu", *[float(i) if i >> j & 1 else None for j in range(6)], hours(i)) for i in range(64)]
    near = [("x", "Winter", "flu", *[1.0] * 5, None, hours(100 + s / 3600)) for s in (0, 7)]
    schema = f"country string, season string, disease string, {', '.join(f'{n} double' for n in names)}, ingested_at timestamp"
    filed = filed_states(spark.createDataFrame(rows + near, schema), 60_000_000).collect()
    assert len(filed) == 2 * 5 and len({r["_key"] for r in filed}) == 5
    across_days = [("x", "Winter", "flu", *[1.0] * 6, hours(24 + s / 3600)) for s in (-1, 1)]
    log = spark.createDataFrame(across_days, schema)
    assert [r["ingested_at"] for r in without_retries(log).collect()] == [r["ingested_at"] for r in log.limit(1).collect()]


HISTORY = "country string, disease string, infection_rate double, event_time timestamp, season string, timestamp timestamp"


def test_drift_of_a_history(spark):
    rows = [
        ("x", "flu", 2.0, START, "Winter", hours(-1)), ("x", "flu", 4.0, START, "Winter", hours(0)),
        ("x", "flu", 6.0, START, "Winter", hours(1)), ("x", "flu", None, START, "Winter", hours(2)),
        ("x", None, 5.0, START, "Winter", hours(2)), ("y", "flu", 1.0, START, "Winter", hours(-5)),
        ("z", "flu", 0.0, START, "Winter", hours(-5)), ("z", "flu", 1.0, START, "Winter", hours(5)),
    ]
    got = history_drift(spark.createDataFrame(rows, HISTORY), "2025-01-01T00:00:00Z").collect()
    assert_same_rows(got, [
        ("x", "Winter", "flu", 2, 6.0, 2, 3.0, 2.0), ("x", "Winter", None, 1, 5.0, 0, None, None),
        ("z", "Winter", "flu", 1, 1.0, 1, 0.0, None),
    ])


def test_exposure_counts_the_readings_of_the_days_before(spark):
    cases = [("x", "flu", 2.0, hours(24 * 30 + 5)), ("x", "flu", None, hours(24 * 30)), ("x", None, 1.0, hours(24 * 30 + 23)),
             ("x", "flu", 1.0, hours(24 * 31)), ("y", "flu", 1.0, hours(0))]
    times = [24 * 2 - 0.01, 24 * 2, 24 * 20, 24 * 30 - 0.01, 24 * 30, 24 * 40]
    sources = [s for _, s in WEATHER_MEANS]
    readings = [("x", hours(h), *[float(i) if s != "pressure" else None for s in sources]) for i, h in enumerate(times)]
    history = spark.createDataFrame(cases, "country string, disease string, infection_rate double, event_time timestamp")
    weather = spark.createDataFrame(readings, "country string, event_time timestamp, " + ", ".join(f"{s} double" for s in sources))
    got = weather_exposure(history, weather).select(
        "country", "disease", "case_date", "case_messages", "avg_infection_rate", "readings", "avg_temperature", "avg_pressure"
    )
    day = (START + timedelta(days=30)).date()
    assert_same_rows(got.collect(), [
        ("x", "flu", day, 2, 2.0, 3, 2.0, None), ("x", None, day, 1, 1.0, 3, 2.0, None),
        ("x", "flu", day + timedelta(days=1), 1, 1.0, 3, 3.0, None), ("y", "flu", START.date(), 1, 1.0, 0, None, None),
    ])


def test_forecast_beats_the_mean_and_ignores_the_future(spark, small):
    rows = surveillance.infection_rate_forecast_job(spark, small).collect()
    history = seasonal.disease_history_snapshot_job(spark, small)
    past = history.where("event_time < '2024-01-01' AND abs(infection_rate) < double('inf')")
    mean = past.agg(F.avg("infection_rate")).first()[0]
    known = [(r["actual_rate"], r["forecast_rate"]) for r in rows if r["actual_rate"] is not None]
    assert len(known) > 100 and len(rows) == 12 * past.select("country", "disease").distinct().count()
    assert sum((a - f) ** 2 for a, f in known) < 0.9 * sum((a - mean) ** 2 for a, _ in known)
    blind = rate_forecast(past, date(2024, 1, 1)).collect()
    assert all(r["actual_rate"] is None for r in blind)
    keys = ["country", "disease", "month", "forecast_rate"]
    assert_same_rows([[r[k] for k in keys] for r in blind], [[r[k] for k in keys] for r in rows])


def test_streaming_prefilter_takes_late_messages_and_copies_once(spark, tmp_path):
    def message(topic, offset, hour, **fields):
        return None, json.dumps(fields).encode(), topic, 0, offset, hours(hour), 0

    time = "2025-01-01T00:00:00Z"
    disease = spark.createDataFrame([message("cases", 0, 0, country="France", disease="flu", event_time=time)], ENVELOPE)
    late = [message("weather", i, -100 * i, country="france ", temperature=1.0, event_time=time) for i in range(5)]
    other = [message("weather", 9, 0, event_time=time)]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for drop in (late[:2] + other, late[1:]):
        spark.createDataFrame(drop, ENVELOPE).write.mode("append").parquet(landing)
        rows = run_prefilter(spark, landing, disease, out).collect()
    assert sorted(r["offset"] for r in rows) == [0, 1, 2, 3, 4]
    with pytest.raises(ValueError):
        run_prefilter(spark, landing, disease.limit(0), str(tmp_path / "none"))
