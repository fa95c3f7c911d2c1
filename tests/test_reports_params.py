"""Report queries with their parameters, on a small log made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from epiclime.operators import reports as R
from epiclime.plans import reporting
from epiclime.sources.results import result_log_scan

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def log(spark):
    # A made-up result log: padded and re-cased countries, blanks, NaN and infinities.
    t1, t2 = datetime(2024, 1, 1, 10), datetime(2024, 1, 2, 10)
    rows = [
        ("d1", "france ", "Winter", "influenza", 10.0, 5.0, 40.0, 1, "Low", t1),
        ("d2", "France", "Winter", "measles", 4.0, 5.0, 40.0, 2, "Low", t2),
        ("d3", "rovenna", "Summer", "influenza", NAN, 20.0, 70.0, 0, "High", t2),
        ("d4", "rovenna", "Summer", None, INF, None, 70.0, None, "", t2),
        ("d5", "", "Autumn", "dengue", 3.0, 15.0, 55.0, 3, None, t1),
        ("d6", None, None, "dengue", 5.0, 15.0, 55.0, 1, "Medium", t1),
    ]
    df = spark.createDataFrame(
        rows,
        "doc_id string, country string, season string, disease string, avg_infection_rate double, "
        "avg_temperature double, avg_humidity double, weather_stress_index int, humidity_level string, "
        "ingested_at timestamp",
    )
    return result_log_scan(df)


@pytest.fixture(scope="module")
def gazetteer(spark):
    # Made-up map names: one with a trailing space, one differing only by word order.
    return spark.createDataFrame([("France",), ("ROVENNA",), ("Korea, South",), ("Spaced ",)], "name string")


def test_coverage_with_and_without_selection(spark, log, gazetteer):
    got = {r["name"]: (r["in_data"], r["is_selected"]) for r in R.country_coverage(gazetteer, log, " rovenna\t").collect()}
    assert got == {"France": (True, False), "ROVENNA": (True, True), "Korea, South": (False, False),
                   "Spaced ": (False, False)}
    for selected in (None, "", "  ", "ALL"):
        flags = [r["is_selected"] for r in R.country_coverage(gazetteer, log, selected).collect()]
        assert flags == [False] * 4


def test_country_page_and_lookups(log):
    page = R.latest_results(log, "2", " FRANCE ")
    # "france " keeps its stored trailing space, so only "France" matches.
    assert [r["doc_id"] for r in page.collect()] == ["d2"]
    # Newest first; then country, season and disease ascending with nulls first.
    assert [r["doc_id"] for r in R.latest_results(log, None, "all").collect()] == ["d2", "d4", "d3", "d6", "d5", "d1"]
    assert [r["doc_id"] for r in R.lookup(log, "country", "FRANCE").collect()] == ["d2"]
    assert [r["doc_id"] for r in R.lookup(log, "country", "").collect()] == ["d5"]
    assert R.lookup(log, "season", ".*").count() == 0
    assert [r["doc_id"] for r in R.pattern_lookup(log, "season", " .* ").collect()] == ["d2", "d4", "d3", "d5", "d1"]
    assert [r["doc_id"] for r in R.pattern_lookup(log, "country", "FR.*").collect()] == ["d2", "d1"]


def test_invalid_pattern_is_an_error(log):
    with pytest.raises(PySparkException):
        R.pattern_lookup(log, "country", "(unclosed")


def test_rankings_and_kpis(log):
    by_disease = [(r["name"], r["avg_infection_rate"]) for r in R.infection_by_disease(log, "rovenna").collect()]
    assert by_disease == [("influenza", 0.0), ("unknown", 0.0)]
    by_country = [(r["name"], r["avg_infection_rate"]) for r in R.infection_by_country(log).collect()]
    assert by_country == [("france ", 10.0), ("France", 4.0), ("unknown", 4.0), ("rovenna", 0.0)]
    kpi = R.kpi_summary(log).first()
    assert kpi["total"] == 6 and kpi["avg_infection_rate"] == pytest.approx(22 / 6)
    assert kpi["avg_temperature"] == pytest.approx(60 / 6) and kpi["avg_stress"] == pytest.approx(7 / 6)
    empty = R.kpi_summary(log.where("false")).first()
    assert tuple(empty) == (0, 0.0, 0.0, 0.0, 0.0)


def test_dashboard_switches_ranking_key_on_selection(log):
    unselected = {r["name"] for r in reporting.dashboard_infection_ranking(log).collect()}
    assert unselected == {"france ", "France", "rovenna", "unknown"}
    selected = {r["name"] for r in reporting.dashboard_infection_ranking(log, None, "France").collect()}
    assert selected == {"measles"}
    donut = {r["name"]: r["value"] for r in reporting.dashboard_humidity_donut(log, 3).collect()}
    assert sum(donut.values()) == 3
