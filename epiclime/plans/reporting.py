"""Report queries over the result log of a warehouse folder, and the dashboard.

The store-wide reports read the whole log. The dashboard figures read one
page of it: the newest rows, optionally restricted to a selected country
before the limit.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.config import run_folder
from epiclime.operators import reports as R
from epiclime.plans import warehouse as wh
from epiclime.sources.results import read_partitioned


def result_log_scan_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return wh.result_log(spark, warehouse)


def latest_results_job(spark: SparkSession, warehouse: str, limit: object = None) -> DataFrame:
    return R.latest_results(wh.result_log(spark, warehouse), limit)


def latest_appended(spark: SparkSession, path: str, limit: object = None, country: str | None = None) -> DataFrame:
    """The newest page of a result table that triggers append to, without a scan of the whole table.

    Later triggers write later times, so the page is read from the newest
    trigger's folder back, until the folders read hold a full page: no older
    one can have a row of it.
    """
    table = read_partitioned(spark, path)
    epochs = sorted({int(e) for f in table.inputFiles() for e in re.findall(r"/epoch=(\d+)/", f)}, reverse=True)
    size, taken = R.page_size(limit), 1
    while True:
        rows = R.for_country(table.where(F.col("epoch") >= epochs[min(taken, len(epochs)) - 1]), country)
        if taken >= len(epochs) or rows.limit(size).count() == size:
            order = [F.col("ingested_at").desc(), *[F.col(c).asc_nulls_first() for c in ("country", "season", "disease", "batch_id")]]
            return rows.drop("epoch").orderBy(*order).limit(size)
        taken *= 2


def newest_value(log: DataFrame, field: str) -> str:
    """The ``field`` of the newest log row, padded with spaces: a lookup argument
    that exists in any log and exercises the argument trimming."""
    rows = R.latest_results(log.where(F.col(field).isNotNull()), 1).select(field).collect()
    return f"  {rows[0][field]}  " if rows else ""


def latest_results_for_country_job(
    spark: SparkSession, warehouse: str, country: str | None = None, limit: object = None
) -> DataFrame:
    """The newest page for ``country``; an absent country keeps every row."""
    return R.latest_results(wh.result_log(spark, warehouse), limit, country)


def results_by_country_job(spark: SparkSession, warehouse: str, country: str | None = None) -> DataFrame:
    log = wh.result_log(spark, warehouse)
    return R.lookup(log, "country", newest_value(log, "country") if country is None else country)


def results_by_season_job(spark: SparkSession, warehouse: str, season: str = " WINTER ") -> DataFrame:
    return R.lookup(wh.result_log(spark, warehouse), "season", season)


def results_by_disease_job(spark: SparkSession, warehouse: str, disease: str | None = None) -> DataFrame:
    log = wh.result_log(spark, warehouse)
    return R.lookup(log, "disease", newest_value(log, "disease") if disease is None else disease)


def results_pattern_lookup_job(
    spark: SparkSession, warehouse: str, field: str = "season", pattern: str = " (WINTER|spr.*) "
) -> DataFrame:
    return R.pattern_lookup(wh.result_log(spark, warehouse), field, pattern)


def country_map_summary_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return R.country_map_summary(wh.result_log(spark, warehouse))


def country_list_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return R.country_list(wh.result_log(spark, warehouse))


def kpi_summary_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return R.kpi_summary(wh.result_log(spark, warehouse))


def infection_by_country_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return R.infection_by_country(wh.result_log(spark, warehouse))


def infection_by_disease_job(spark: SparkSession, warehouse: str, country: str | None = None) -> DataFrame:
    return R.infection_by_disease(wh.result_log(spark, warehouse), country)


def humidity_distribution_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return R.humidity_distribution(wh.result_log(spark, warehouse))


def season_share_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return R.season_share(wh.result_log(spark, warehouse))


def temperature_infection_points_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return R.temperature_infection_points(wh.result_log(spark, warehouse))


def report_table_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return R.report_table(wh.result_log(spark, warehouse))


def weather_infection_correlation_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return R.weather_infection_correlation(wh.result_log(spark, warehouse))


def country_coverage_job(spark: SparkSession, warehouse: str, selected: str | None = None) -> DataFrame:
    return R.country_coverage(wh.gazetteer(spark, warehouse), wh.result_log(spark, warehouse), selected)


# Dashboard -------------------------------------------------------------------


def dashboard_rows(log: DataFrame, limit: object = None, country: str | None = None) -> DataFrame:
    """The page every dashboard figure is computed from."""
    return R.latest_results(log, limit, country)


def dashboard_kpis(log: DataFrame, limit: object = None, country: str | None = None) -> DataFrame:
    return R.kpi_summary(dashboard_rows(log, limit, country))


def dashboard_infection_ranking(log: DataFrame, limit: object = None, country: str | None = None) -> DataFrame:
    """By country without a selection; by disease once a country is selected."""
    page = dashboard_rows(log, limit, country)
    if R.selects_country(country):
        return R.infection_ranking(page, "disease")
    return R.infection_ranking(page, "country")


def dashboard_humidity_donut(log: DataFrame, limit: object = None, country: str | None = None) -> DataFrame:
    return R.humidity_distribution(dashboard_rows(log, limit, country))


def dashboard_scatter(log: DataFrame, limit: object = None, country: str | None = None) -> DataFrame:
    return R.temperature_infection_points(dashboard_rows(log, limit, country))


def dashboard_table(log: DataFrame, limit: object = None, country: str | None = None) -> DataFrame:
    return R.report_table(dashboard_rows(log, limit, country)).orderBy(*R.newest_first())


def dashboard_world_map(
    gazetteer: DataFrame, log: DataFrame, limit: object = None, country: str | None = None
) -> DataFrame:
    return R.country_coverage(gazetteer, dashboard_rows(log, limit, country), country)


def dashboard_country_options(log: DataFrame, limit: object = None) -> DataFrame:
    """Distinct countries of the unrestricted page: the selector never narrows itself."""
    return R.country_list(dashboard_rows(log, limit))


def dashboard_page(
    spark: SparkSession,
    gazetteer: DataFrame,
    log: DataFrame,
    limit: object = None,
    country: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """One dashboard refresh: fetch the page once, then compute every figure on it.

    The page is written once to the shared folder, so the figures read it
    instead of each re-running the top-k over the log. The answer is one row
    per figure row: ``figure`` and the row as JSON.
    """
    out = out or run_folder(spark, "dashboard_page")
    base = log.sparkSession
    dashboard_rows(log, limit, country).write.mode("overwrite").parquet(f"{out}/page")
    page = base.read.parquet(f"{out}/page")
    options = base.read.parquet(f"{out}/page") if not R.selects_country(country) else None
    if options is None:
        dashboard_rows(log, limit).write.mode("overwrite").parquet(f"{out}/unrestricted_page")
        options = base.read.parquet(f"{out}/unrestricted_page")
    ranking_key = "disease" if R.selects_country(country) else "country"
    figures = {
        "kpis": R.kpi_summary(page),
        "infection_ranking": R.infection_ranking(page, ranking_key),
        "humidity_donut": R.humidity_distribution(page),
        "world_map": R.country_coverage(gazetteer, page, country),
        "table": R.report_table(page),
        "scatter": R.temperature_infection_points(page),
        "country_options": R.country_list(options),
    }
    parts = [
        df.select(F.lit(name).alias("figure"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in figures.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def dashboard_kpis_job(
    spark: SparkSession, warehouse: str, limit: object = None, country: str | None = None
) -> DataFrame:
    return dashboard_kpis(wh.result_log(spark, warehouse), limit, country)


def dashboard_infection_ranking_job(
    spark: SparkSession, warehouse: str, limit: object = None, country: str | None = None
) -> DataFrame:
    return dashboard_infection_ranking(wh.result_log(spark, warehouse), limit, country)


def dashboard_humidity_donut_job(
    spark: SparkSession, warehouse: str, limit: object = None, country: str | None = None
) -> DataFrame:
    return dashboard_humidity_donut(wh.result_log(spark, warehouse), limit, country)


def dashboard_world_map_job(
    spark: SparkSession, warehouse: str, limit: object = None, country: str | None = None
) -> DataFrame:
    return dashboard_world_map(wh.gazetteer(spark, warehouse), wh.result_log(spark, warehouse), limit, country)


def dashboard_table_job(
    spark: SparkSession, warehouse: str, limit: object = None, country: str | None = None
) -> DataFrame:
    return dashboard_table(wh.result_log(spark, warehouse), limit, country)


def dashboard_scatter_job(
    spark: SparkSession, warehouse: str, limit: object = None, country: str | None = None
) -> DataFrame:
    return dashboard_scatter(wh.result_log(spark, warehouse), limit, country)


def dashboard_country_options_job(spark: SparkSession, warehouse: str, limit: object = None) -> DataFrame:
    return dashboard_country_options(wh.result_log(spark, warehouse), limit)


def dashboard_page_job(
    spark: SparkSession, warehouse: str, limit: object = None, country: str | None = None
) -> DataFrame:
    return dashboard_page(spark, wh.gazetteer(spark, warehouse), wh.result_log(spark, warehouse), limit, country)


# Reference SQL ---------------------------------------------------------------
# The same reports written for DuckDB over the tables registered as views under
# their names. Tests run both and compare rows. Rounded values are computed on
# decimals so that halves round away from zero as they do in Spark.

_ORDER = "ingested_at DESC, country ASC NULLS FIRST, season ASC NULLS FIRST, disease ASC NULLS FIRST, doc_id ASC NULLS FIRST"
_LOG = (
    "doc_id, country, season, disease, avg_infection_rate, avg_temperature, avg_feels_like, avg_humidity, "
    "avg_wind_speed, avg_pressure, avg_cloudiness, humidity_level, weather_stress_index, ingested_at"
)
_PAGE = f"(SELECT {_LOG} FROM seasonal_log ORDER BY {_ORDER} LIMIT 500)"


def _finite(c: str) -> str:
    return f"CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) ELSE 0.0 END"


def _round(c: str, d: int) -> str:
    return f"CAST(round(CAST({_finite(c)} AS DECIMAL(38,10)), {d}) AS DOUBLE)"


def _newest(field: str) -> str:
    return (
        f"(SELECT lower(trim({field})) FROM seasonal_log WHERE {field} IS NOT NULL "
        f"ORDER BY {_ORDER} LIMIT 1)"
    )


RESULT_LOG_SCAN_SQL = f"SELECT {_LOG} FROM seasonal_log"

LATEST_RESULTS_SQL = f"SELECT {_LOG} FROM seasonal_log ORDER BY {_ORDER} LIMIT 500"

LATEST_RESULTS_FOR_COUNTRY_SQL = f"SELECT {_LOG} FROM seasonal_log ORDER BY {_ORDER} LIMIT 500"

RESULTS_BY_COUNTRY_SQL = f"SELECT {_LOG} FROM seasonal_log WHERE lower(country) = {_newest('country')} ORDER BY {_ORDER}"

RESULTS_BY_SEASON_SQL = f"SELECT {_LOG} FROM seasonal_log WHERE lower(season) = 'winter' ORDER BY {_ORDER}"

RESULTS_BY_DISEASE_SQL = f"SELECT {_LOG} FROM seasonal_log WHERE lower(disease) = {_newest('disease')} ORDER BY {_ORDER}"

RESULTS_PATTERN_LOOKUP_SQL = (
    f"SELECT {_LOG} FROM seasonal_log WHERE regexp_full_match(season, '(?i)(?:(WINTER|spr.*))') ORDER BY {_ORDER}"
)

COUNTRY_MAP_SUMMARY_SQL = (
    "SELECT country, avg(avg_infection_rate) AS avg_infection_rate, "
    "avg(CAST(weather_stress_index AS DOUBLE)) AS avg_stress_index "
    "FROM seasonal_log GROUP BY country ORDER BY country NULLS FIRST"
)

COUNTRY_LIST_SQL = "SELECT DISTINCT country FROM seasonal_log WHERE country IS NOT NULL AND country <> '' ORDER BY country"


def _kpis(source: str) -> str:
    return (
        "SELECT CAST(count(*) AS BIGINT) AS total, "
        f"coalesce(avg({_finite('avg_infection_rate')}), 0.0) AS avg_infection_rate, "
        f"coalesce(avg({_finite('avg_temperature')}), 0.0) AS avg_temperature, "
        f"coalesce(avg({_finite('avg_humidity')}), 0.0) AS avg_humidity, "
        f"coalesce(avg({_finite('weather_stress_index')}), 0.0) AS avg_stress "
        f"FROM {source}"
    )


def _ranking(source: str, key: str) -> str:
    return (
        f"SELECT CASE WHEN {key} IS NULL OR {key} = '' THEN 'unknown' ELSE {key} END AS name, "
        f"avg({_finite('avg_infection_rate')}) AS avg_infection_rate FROM {source} GROUP BY 1 "
        "ORDER BY avg_infection_rate DESC, name ASC"
    )


def _counts(source: str, key: str) -> str:
    return (
        f"SELECT CASE WHEN {key} IS NULL OR {key} = '' THEN 'Unknown' ELSE {key} END AS name, "
        f"CAST(count(*) AS BIGINT) AS value FROM {source} GROUP BY 1"
    )


def _points(source: str) -> str:
    label = "concat_ws('-', coalesce(country, 'null'), coalesce(season, 'null'), coalesce(disease, 'null'))"
    return (
        f"SELECT doc_id, {label} AS label, {_finite('avg_temperature')} AS temperature, "
        f"{_finite('avg_infection_rate')} AS infection, {_finite('weather_stress_index')} AS stress FROM {source}"
    )


def _table(source: str) -> str:
    return (
        f"SELECT doc_id, country, season, disease, {_round('avg_infection_rate', 3)} AS avg_infection_rate, "
        f"{_round('avg_temperature', 2)} AS avg_temperature, {_round('avg_feels_like', 2)} AS avg_feels_like, "
        f"{_round('avg_humidity', 0)} AS avg_humidity, {_round('avg_wind_speed', 2)} AS avg_wind_speed, "
        f"{_round('avg_pressure', 0)} AS avg_pressure, {_round('avg_cloudiness', 0)} AS avg_cloudiness, "
        "CASE WHEN humidity_level IS NULL OR humidity_level = '' THEN 'Unknown' ELSE humidity_level END "
        "AS humidity_level, CAST(coalesce(weather_stress_index, 0) AS INTEGER) AS weather_stress_index, "
        f"ingested_at FROM {source}"
    )


def _coverage(source: str) -> str:
    norm = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
    return (
        "SELECT m.name, EXISTS (SELECT 1 FROM " + source + " l WHERE " + norm.format(c="l.country")
        + " = " + norm.format(c="m.name") + " AND " + norm.format(c="l.country")
        + " <> '') AS in_data, false AS is_selected FROM map_countries m"
    )


KPI_SUMMARY_SQL = _kpis("seasonal_log")
INFECTION_BY_COUNTRY_SQL = _ranking("seasonal_log", "country")
INFECTION_BY_DISEASE_SQL = _ranking("seasonal_log", "disease")
HUMIDITY_DISTRIBUTION_SQL = _counts("seasonal_log", "humidity_level")
SEASON_SHARE_SQL = (
    "SELECT name, value, CAST(round(CAST(100.0 * value / sum(value) OVER () AS DECIMAL(38,10)), 1) AS DOUBLE) AS pct "
    f"FROM ({_counts('seasonal_log', 'season')}) ORDER BY value DESC, name ASC"
)
TEMPERATURE_INFECTION_POINTS_SQL = _points("seasonal_log")
REPORT_TABLE_SQL = _table("seasonal_log")
COUNTRY_COVERAGE_SQL = _coverage("seasonal_log")
DASHBOARD_KPIS_SQL = _kpis(_PAGE)
DASHBOARD_INFECTION_RANKING_SQL = _ranking(_PAGE, "country")
DASHBOARD_HUMIDITY_DONUT_SQL = _counts(_PAGE, "humidity_level")
DASHBOARD_SCATTER_SQL = _points(_PAGE)
DASHBOARD_TABLE_SQL = _table(_PAGE) + f" ORDER BY {_ORDER}"
DASHBOARD_WORLD_MAP_SQL = _coverage(_PAGE)
DASHBOARD_COUNTRY_OPTIONS_SQL = (
    f"SELECT DISTINCT country FROM {_PAGE} WHERE country IS NOT NULL AND country <> '' ORDER BY country"
)


def _finite_or_null(c: str) -> str:
    return f"CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"


def _pearson(x: str, y: str) -> str:
    both = f"{_finite_or_null(x)} IS NOT NULL AND {_finite_or_null(y)} IS NOT NULL"
    r = (
        f"corr(CASE WHEN {both} THEN {_finite_or_null(x)} END, CASE WHEN {both} THEN {_finite_or_null(y)} END)"
    )
    return f"CASE WHEN isnan({r}) THEN NULL ELSE {r} END"


WEATHER_INFECTION_CORRELATION_SQL = (
    "SELECT country, "
    f"CAST(count(CASE WHEN {_finite_or_null('avg_infection_rate')} IS NOT NULL AND "
    f"{_finite_or_null('avg_temperature')} IS NOT NULL THEN 1 END) AS BIGINT) AS n_temperature, "
    f"{_pearson('avg_temperature', 'avg_infection_rate')} AS corr_temperature, "
    f"CAST(count(CASE WHEN {_finite_or_null('avg_infection_rate')} IS NOT NULL AND "
    f"{_finite_or_null('weather_stress_index')} IS NOT NULL THEN 1 END) AS BIGINT) AS n_stress, "
    f"{_pearson('weather_stress_index', 'avg_infection_rate')} AS corr_stress "
    "FROM seasonal_log GROUP BY country ORDER BY country NULLS FIRST"
)
