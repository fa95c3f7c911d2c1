"""The topic pipeline compared with a plain-Python statement of the same rules."""

from __future__ import annotations

import os

import pytest

from epiclime.plans import seasonal
from epiclime.schemas import RESULT_COLUMNS
from tests import pipeline_oracle as oracle
from tests.helpers import assert_same_rows

RESULT = [c for c in RESULT_COLUMNS if c != "ingested_at"]


@pytest.fixture(scope="module", params=["tiny", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def paths(folder):
    return os.path.join(folder, "weather_messages.parquet"), os.path.join(folder, "disease_messages.parquet")


def test_weather_clean(spark, folder):
    weather, _ = paths(folder)
    cols = ["partition", "offset", "country", "temperature", "feels_like", "humidity", "pressure",
            "wind_speed", "cloudiness", "event_time", "season"]
    actual = seasonal.weather_clean_job(spark, folder).select(*cols).collect()
    expected = [tuple(r[c] for c in cols) for r in oracle.weather_clean(weather)]
    assert_same_rows([tuple(r) for r in actual], expected)


def test_disease_profile(spark, folder):
    _, disease = paths(folder)
    actual = seasonal.disease_profile_job(spark, folder).collect()
    expected = [(*k, v) for k, v in oracle.disease_profile(oracle.disease_history(disease)).items()]
    assert_same_rows([tuple(r) for r in actual], expected)


def test_disease_countries(spark, folder):
    _, disease = paths(folder)
    actual = {r[0] for r in seasonal.disease_countries_job(spark, folder).collect()}
    assert actual == {h["country"] for h in oracle.disease_history(disease)}


def test_weather_profile(spark, folder):
    weather, _ = paths(folder)
    actual = seasonal.weather_profile_job(spark, folder).collect()
    expected = [(*k, *v) for k, v in oracle.weather_profile(oracle.weather_clean(weather)).items()]
    assert_same_rows([tuple(r) for r in actual], expected)


def test_seasonal_analysis(spark, folder):
    actual = seasonal.seasonal_analysis_job(spark, folder)
    assert actual.columns == RESULT_COLUMNS
    expected = oracle.seasonal_analysis(*paths(folder))
    assert_same_rows([tuple(r) for r in actual.select(*RESULT).collect()], expected)
    assert actual.select("ingested_at").distinct().count() == 1


def test_hourly_seasonal_analysis(spark, folder):
    actual = seasonal.hourly_seasonal_analysis_job(spark, folder).select("batch_id", *RESULT).collect()
    expected = oracle.hourly_seasonal_analysis(*paths(folder))
    assert_same_rows([tuple(r) for r in actual], expected)


def test_exact_and_bloom_prefilters(spark, folder):
    exact = seasonal.weather_with_history_job(spark, folder)
    bloom = seasonal.weather_bloom_prefilter_job(spark, folder)
    exact_rows = {(r["partition"], r["offset"]) for r in exact.collect()}
    bloom_rows = {(r["partition"], r["offset"]): r["country"] for r in bloom.collect()}
    assert exact_rows <= set(bloom_rows)
    members = {r[0] for r in seasonal.disease_countries_job(spark, folder).collect()}
    clean = seasonal.weather_clean_job(spark, folder)
    outsiders = {r[0] for r in clean.select("country").distinct().collect()} - members
    false_positives = {c for c in bloom_rows.values()} - members
    assert len(false_positives) <= max(1, 0.05 * len(outsiders))


def test_late_weather_by_batch(spark, folder):
    from collections import defaultdict
    from datetime import timezone

    weather, _ = paths(folder)
    groups = defaultdict(list)
    for r in oracle.weather_clean(weather):
        ts = r["timestamp"] if r["timestamp"].tzinfo else r["timestamp"].replace(tzinfo=timezone.utc)
        delay = (ts - r["event_time"]).total_seconds() / 3600
        groups[int(ts.timestamp() // 3600)].append((delay, r["season"]))
    expected = [
        (b, len(v), sum(d > 24 for d, _ in v), sum(d > 24 for d, _ in v) / len(v), max(d for d, _ in v),
         len({s for _, s in v}))
        for b, v in groups.items()
    ]
    actual = seasonal.late_weather_by_batch_job(spark, folder).collect()
    assert_same_rows([tuple(r) for r in actual], expected)
