"""Queries over the result log: pages, lookups, summaries, rankings and display rows.

Each takes any DataFrame with the result-log schema: the whole log for the
store-wide figures, or a page from :func:`latest_results` for the dashboard.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epiclime.config import DEFAULT_BROADCAST_ROW_LIMIT, fits_broadcast
from epiclime.functions import (
    fallback_label,
    finite_or_zero,
    pattern_match,
    point_label,
    round_half_away,
    wide_normalise,
    whole_text_match,
)
from epiclime.schemas import LOG_COLUMNS

# Result page size: the default and the cap.
DEFAULT_PAGE = 500
MAX_PAGE = 2000


def page_size(limit: object = None) -> int:
    """Effective page size from a text or numeric argument.

    Absent, empty, 0 or text without a leading integer give the default; the
    leading integer is used otherwise (12 from ``"12.7"``), a negative value
    gives 1 and anything above the cap gives the cap.
    """
    if limit is None:
        return DEFAULT_PAGE
    if isinstance(limit, bool):
        limit = int(limit)
    if isinstance(limit, (int, float)):
        if limit != limit:
            return DEFAULT_PAGE
        limit = max(-1, min(limit, MAX_PAGE))  # infinities too
        n = int(limit)
    else:
        m = re.match(r"\s*([+-]?\d+)", str(limit))
        if not m:
            return DEFAULT_PAGE
        n = int(m.group(1))
    if n == 0:
        return DEFAULT_PAGE
    if n < 0:
        return 1
    return min(n, MAX_PAGE)


def newest_first() -> list[Column]:
    """Newest ``ingested_at`` first, then country, season, disease, doc_id ascending, nulls first."""
    return [
        F.col("ingested_at").desc_nulls_last(),
        F.col("country").asc_nulls_first(),
        F.col("season").asc_nulls_first(),
        F.col("disease").asc_nulls_first(),
        F.col("doc_id").asc_nulls_first(),
    ]


def selects_country(country: str | None) -> bool:
    """A country argument restricts rows unless absent, blank or ``all``."""
    return country is not None and country.strip() != "" and country.strip().lower() != "all"


def for_country(log: DataFrame, country: str | None) -> DataFrame:
    """Rows of one country (whole text, ignoring case); every row when none is selected."""
    if not selects_country(country):
        return log
    return log.where(whole_text_match(F.col("country"), country))


def latest_results(log: DataFrame, limit: object = None, country: str | None = None) -> DataFrame:
    """The newest N rows, optionally for one country, newest first.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own
    N best rows and only those reach the final merge.
    """
    return for_country(log, country).orderBy(*newest_first()).limit(page_size(limit))


def lookup(log: DataFrame, field: str, value: str) -> DataFrame:
    """All rows whose ``field`` equals ``value`` as whole text ignoring case, newest first."""
    _check_field(field)
    return log.where(whole_text_match(F.col(field), value)).orderBy(*newest_first())


def pattern_lookup(log: DataFrame, field: str, pattern: str) -> DataFrame:
    """All rows whose ``field`` matches the case-insensitive ``pattern`` as a whole, newest first.

    The pattern is compiled once up front, so an invalid one raises instead
    of returning nothing.
    """
    _check_field(field)
    spark = log.sparkSession
    spark.range(1).select(pattern_match(F.lit(""), pattern)).collect()
    return log.where(pattern_match(F.col(field), pattern)).orderBy(*newest_first())


def _check_field(field: str) -> None:
    if field not in ("country", "season", "disease"):
        raise ValueError(f"lookup field must be country, season or disease, not {field!r}")


def country_map_summary(log: DataFrame) -> DataFrame:
    """Per stored country: mean rate and mean stress, skipping nulls; ordered by country."""
    return (
        log.groupBy("country")
        .agg(
            F.avg("avg_infection_rate").alias("avg_infection_rate"),
            F.avg(F.col("weather_stress_index").cast("double")).alias("avg_stress_index"),
        )
        .orderBy(F.col("country").asc_nulls_first())
    )


def country_list(log: DataFrame) -> DataFrame:
    """Distinct non-empty stored countries in code-point order."""
    return (
        log.where(F.col("country").isNotNull() & (F.col("country") != ""))
        .select("country")
        .distinct()
        .orderBy("country")
    )


def kpi_summary(log: DataFrame) -> DataFrame:
    """One row: row count and means where null, NaN and infinities count as 0; zeros when empty."""

    def mean(c: str) -> Column:
        return F.coalesce(F.avg(finite_or_zero(F.col(c))), F.lit(0.0))

    return log.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        mean("avg_infection_rate").alias("avg_infection_rate"),
        mean("avg_temperature").alias("avg_temperature"),
        mean("avg_humidity").alias("avg_humidity"),
        mean("weather_stress_index").alias("avg_stress"),
    )


def infection_ranking(log: DataFrame, key: str) -> DataFrame:
    """Mean rate per ``key`` label (``unknown`` for null or empty), highest first."""
    return (
        log.groupBy(fallback_label(F.col(key), "unknown").alias("name"))
        .agg(F.avg(finite_or_zero(F.col("avg_infection_rate"))).alias("avg_infection_rate"))
        .orderBy(F.col("avg_infection_rate").desc(), F.col("name").asc())
    )


def infection_by_country(log: DataFrame) -> DataFrame:
    return infection_ranking(log, "country")


def infection_by_disease(log: DataFrame, country: str | None = None) -> DataFrame:
    return infection_ranking(for_country(log, country), "disease")


def label_counts(log: DataFrame, key: str) -> DataFrame:
    """Rows per ``key`` label (``Unknown`` for null or empty)."""
    return log.groupBy(fallback_label(F.col(key), "Unknown").alias("name")).agg(
        F.count(F.lit(1)).cast("long").alias("value")
    )


def humidity_distribution(log: DataFrame) -> DataFrame:
    return label_counts(log, "humidity_level")


def season_share(log: DataFrame) -> DataFrame:
    """Rows per season and each season's share of all rows, in percent to 1 decimal."""
    return share_of_total(label_counts(log, "season"))


def share_of_total(counts: DataFrame) -> DataFrame:
    """Add to counts their share of the total, in percent to 1 decimal; largest first.

    The total is a window over the already-aggregated counts (one row per
    label), so the single window partition stays tiny.
    """
    total = F.sum("value").over(Window.partitionBy())
    return counts.withColumn("pct", round_half_away(F.lit(100.0) * F.col("value") / total, 1)).orderBy(
        F.col("value").desc(), F.col("name").asc()
    )


def temperature_infection_points(log: DataFrame) -> DataFrame:
    """One scatter point per row, labelled ``country-season-disease``."""
    return log.select(
        "doc_id",
        point_label(F.col("country"), F.col("season"), F.col("disease")).alias("label"),
        finite_or_zero(F.col("avg_temperature")).alias("temperature"),
        finite_or_zero(F.col("avg_infection_rate")).alias("infection"),
        finite_or_zero(F.col("weather_stress_index")).alias("stress"),
    )


# Display decimals of each measure in the report table.
REPORT_DECIMALS = {
    "avg_infection_rate": 3,
    "avg_temperature": 2,
    "avg_feels_like": 2,
    "avg_wind_speed": 2,
    "avg_humidity": 0,
    "avg_pressure": 0,
    "avg_cloudiness": 0,
}


def report_table(log: DataFrame) -> DataFrame:
    """Display-ready rows: finite measures at fixed decimals, labelled blank levels."""
    cols = []
    for name in LOG_COLUMNS:
        if name in REPORT_DECIMALS:
            cols.append(round_half_away(finite_or_zero(F.col(name)), REPORT_DECIMALS[name]).alias(name))
        elif name == "weather_stress_index":
            cols.append(F.coalesce(F.col(name), F.lit(0)).cast("int").alias(name))
        elif name == "humidity_level":
            cols.append(fallback_label(F.col(name), "Unknown").alias(name))
        else:
            cols.append(F.col(name))
    return log.select(*cols)


def country_coverage(
    gazetteer: DataFrame,
    log: DataFrame,
    selected: str | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Per gazetteer name: whether the log holds data for it, and whether it is selected.

    Names and countries compare whitespace-trimmed and lower-cased, with no
    aliases. The log's distinct countries are first reduced to those the
    gazetteer knows, so the set joined back is no larger than the gazetteer.
    """
    names = gazetteer.select("name", wide_normalise(F.col("name")).alias("_norm"))
    known = names.select("_norm").where(F.col("_norm") != "").distinct()
    small = fits_broadcast(known, max_rows)
    if small:
        known = F.broadcast(known)
    present = (
        log.select(wide_normalise(F.col("country")).alias("_norm"))
        .where(F.col("_norm").isNotNull() & (F.col("_norm") != ""))
        .distinct()
        .join(known, "_norm", "left_semi")
        .withColumn("_hit", F.lit(True))
    )
    if small:
        present = F.broadcast(present)
    if selects_country(selected):
        is_selected = F.col("_norm") == wide_normalise(F.lit(selected))
    else:
        is_selected = F.lit(False)
    return names.join(present, "_norm", "left").select(
        "name",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("in_data"),
        F.coalesce(is_selected, F.lit(False)).alias("is_selected"),
    )


def weather_infection_correlation(log: DataFrame) -> DataFrame:
    """Per stored country: how mean temperature and weather stress move with infection rate.

    Pearson correlations over the country's rows where both values are
    finite (null, NaN and infinities are left out pairwise), with the number
    of rows each is computed from. Null when fewer than two rows remain or a
    side does not vary. Ordered by country, null first.
    """

    def finite(c: str) -> Column:
        d = F.col(c).cast("double")
        return F.when(~(d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf")))), d)

    rate, temp, stress = finite("avg_infection_rate"), finite("avg_temperature"), finite("weather_stress_index")

    def pearson(x: Column, y: Column) -> Column:
        # Covariance over the product of deviations; try_divide gives null
        # where a side does not vary instead of failing under ANSI mode.
        both = x.isNotNull() & y.isNotNull()
        px, py = F.when(both, x), F.when(both, y)
        return F.try_divide(F.covar_pop(px, py), F.stddev_pop(px) * F.stddev_pop(py))

    return (
        log.groupBy("country")
        .agg(
            F.count(F.when(rate.isNotNull() & temp.isNotNull(), F.lit(1))).cast("long").alias("n_temperature"),
            pearson(temp, rate).alias("corr_temperature"),
            F.count(F.when(rate.isNotNull() & stress.isNotNull(), F.lit(1))).cast("long").alias("n_stress"),
            pearson(stress, rate).alias("corr_stress"),
        )
        .orderBy(F.col("country").asc_nulls_first())
    )
