"""Report queries compared with their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from epiclime.plans import oracle, reporting, surveillance
from epiclime.streaming import summaries
from tests.helpers import assert_same_rows

ORDERED = {
    "latest_results",
    "latest_results_for_country",
    "results_by_country",
    "results_by_season",
    "results_by_disease",
    "results_pattern_lookup",
    "country_map_summary",
    "country_list",
    "weather_infection_correlation",
    "dashboard_table",
    "dashboard_country_options",
}


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("seasonal_log", "map_countries"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(oracle.ORACLE_SQL))
def test_report_matches_sql(spark, folder, duck, name):
    job = next(getattr(m, f"{name}_job") for m in (reporting, surveillance, summaries) if hasattr(m, f"{name}_job"))
    actual = [tuple(r) for r in job(spark, folder).collect()]
    expected = duck.execute(oracle.ORACLE_SQL[name]).fetchall()
    assert_same_rows(actual, expected)
    if name in ORDERED:
        key = [r[0] for r in actual]
        assert key == [r[0] for r in expected]


def test_read_defaults_fill_only_absent_columns(spark):
    from epiclime.sources.results import result_log_scan
    from epiclime.schemas import LOG_COLUMNS

    # An older export made up for the test: no humidity level, stress or pressure.
    old = spark.createDataFrame(
        [("a1", "x", None, "flu", None, 1.0, 2.0, float("nan"), 3.0, 4.0)],
        "doc_id string, country string, season string, disease string, avg_infection_rate double, "
        "avg_temperature double, avg_feels_like double, avg_humidity double, avg_wind_speed double, "
        "avg_cloudiness double",
    )
    row = result_log_scan(old).first()
    assert list(row.asDict()) == LOG_COLUMNS
    assert row["avg_infection_rate"] is None and row["avg_pressure"] == 0.0
    assert row["humidity_level"] == "" and row["weather_stress_index"] == 0 and row["ingested_at"] is None
    assert row["avg_humidity"] != row["avg_humidity"]


def test_read_defaults_apply_to_each_file_of_a_mixed_export(spark, tmp_path):
    from epiclime.sources.results import read_result_log

    # Two exports made up for the test: the older one lacks the level and the stress index.
    old = "doc_id string, country string, avg_infection_rate double"
    new = old + ", humidity_level string, weather_stress_index int"
    spark.createDataFrame([("a", "x", 1.0)], old).write.mode("append").parquet(str(tmp_path / "log"))
    rows = [("b", "y", 2.0, "High", 3), ("c", "z", None, None, None)]
    spark.createDataFrame(rows, new).write.mode("append").parquet(str(tmp_path / "log"))
    got = read_result_log(spark, str(tmp_path / "log")).orderBy("doc_id").select(*[f.split()[0] for f in new.split(", ")])
    assert [tuple(r) for r in got.collect()] == [("a", "x", 1.0, "", 0), *rows]


def test_dashboard_jobs_take_a_limit_and_a_country(spark, tiny):
    country = reporting.country_list_job(spark, tiny).first()["country"]
    table = reporting.dashboard_table_job(spark, tiny, limit=3, country=country).collect()
    assert len(table) <= 3 and {r["country"].lower() for r in table} == {country.lower()}
    assert reporting.dashboard_kpis_job(spark, tiny, 2).first()["total"] == 2
    selected = reporting.dashboard_world_map_job(spark, tiny, country=country).where("is_selected").collect()
    assert all(r["name"].strip().lower() == country.strip().lower() for r in selected)


def test_dashboard_page_holds_every_figure(spark, tiny):
    import json

    page = reporting.dashboard_page_job(spark, tiny, limit=50).collect()
    names = {r["figure"] for r in page}
    assert names == {"kpis", "infection_ranking", "humidity_donut", "world_map", "table", "scatter", "country_options"}
    for name in names - {"country_options"}:
        job = getattr(reporting, f"dashboard_{name}_job")
        expected = [json.loads(x) for x in job(spark, tiny, limit=50).toJSON().collect()]
        found = [json.loads(r["row"]) for r in page if r["figure"] == name]
        assert_same_rows(*[[tuple(v for item in sorted(row.items()) for v in item) for row in rows] for rows in (found, expected)])
    options = {json.loads(r["row"])["country"] for r in page if r["figure"] == "country_options"}
    assert options == {r[0] for r in reporting.dashboard_country_options_job(spark, tiny, limit=50).collect()}
