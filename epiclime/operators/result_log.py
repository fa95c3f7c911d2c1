"""Upkeep of the append-only result log: its current state, and copies left by retried batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiclime.config import fits_broadcast, reliable_checkpoint
from epiclime.functions import normalise_country
from epiclime.schemas import LOG_COLUMNS, WEATHER_MEANS

#: A retried micro-batch appends its rows again within this many seconds.
RETRY_WINDOW_SECONDS = 60
_DAY_MICROS = 86_400_000_000


def current_status(log: DataFrame) -> DataFrame:
    """The newest row of each country and disease, whatever its season.

    Countries compare space-trimmed and lower-cased; rows without one are
    left out. Equal times are settled by the greatest ``doc_id``. The row is
    taken whole: its nulls are not filled from older rows. Each task keeps
    one row a group, so a hot country costs one row a task in the shuffle.
    """
    rest = [c for c in LOG_COLUMNS if c not in ("country", "disease", "ingested_at", "doc_id")]
    newest = F.max(F.struct("ingested_at", "doc_id", *rest)).alias("_row")
    return (
        log.withColumn("country", normalise_country(F.col("country")))
        .where(F.length("country") > 0)
        .groupBy("country", "disease")
        .agg(newest)
        .select(*[F.col(c) if c in ("country", "disease") else F.col(f"_row.{c}") for c in LOG_COLUMNS])
    )


CURRENT_STATUS_SQL = """
SELECT * REPLACE (lower(trim(country, ' ')) AS country) FROM seasonal_log
WHERE lower(trim(country, ' ')) <> ''
QUALIFY row_number() OVER (
    PARTITION BY lower(trim(country, ' ')), disease ORDER BY ingested_at DESC NULLS LAST, doc_id DESC NULLS LAST
) = 1
"""


def _finite(name: str) -> Column:
    c = F.col(name)
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def _state() -> Column:
    """What tells a row from its retry copies: its keys, its time and its finite means."""
    return F.struct(
        normalise_country(F.col("country")).alias("country"),
        "season",
        "disease",
        F.unix_micros("ingested_at").alias("at"),
        *[_finite(name).alias(name) for name, _ in WEATHER_MEANS],
    )


def filed_states(log: DataFrame, width: int) -> DataFrame:
    """``_key`` and ``_s`` for each finite mean of the rows that have others at most ``width`` microseconds away.

    Rows alone in their window of time can't be copies and are left out. Rows
    that agree in a mean share a key; a key is a hash, so others may share it.
    """
    # Rows at the end of a span of time also stand in the next one, where their copies may be.
    length = max(width, _DAY_MICROS)
    spans = F.array_distinct(F.array(*[F.floor((F.col("_s.at") + ahead) / length) for ahead in (0, width)]))
    group = ["_s.country", "_s.season", "_s.disease", "_span"]
    around = Window.partitionBy(*group).orderBy("_s.at").rangeBetween(-width, width)
    states = log.select(_state().alias("_s")).where("_s.at IS NOT NULL").select("_s", F.explode(spans).alias("_span"))
    near = states.select("*", F.min("_s.at").over(around).alias("_first"), F.max("_s.at").over(around).alias("_last"))
    near = near.where("_first < _last").select("_s", "_span").distinct()
    # Adding 0.0 makes one zero of both.
    keys = [F.when(F.col(f"_s.{m}").isNotNull(), F.xxhash64(*group, F.lit(m), F.col(f"_s.{m}") + 0.0)) for m, _ in WEATHER_MEANS]
    return near.select(F.explode(F.array_compact(F.array(*keys))).alias("_key"), "_s")


def without_retries(log: DataFrame, window_seconds: float = RETRY_WINDOW_SECONDS) -> DataFrame:
    """The log without the rows that a retried micro-batch appended a second time.

    A row is a retry copy when, at most ``window_seconds`` earlier, a row of
    the same country, season and disease was stored whose weather means agree
    with it: at least one mean is finite in both rows, and all such means are
    equal. The infection rate may differ, since a restart reloads the
    history. Rows stored at the same time never remove each other.

    Most rows are alone in their window of time and are set aside after one
    pass over keys, times and means. The others are filed under each mean that
    they hold, so copies meet in an equality join on one mean and a day, not
    on the country alone.
    """
    width = round(window_seconds * 1_000_000)
    filed = reliable_checkpoint(filed_states(log, width))
    same = [F.col(f"_s.{c}").eqNullSafe(F.col(f"_a.{c}")) for c in ("country", "season", "disease")]
    agree = [F.coalesce(F.col(f"_s.{m}") == F.col(f"_a.{m}"), F.lit(True)) for m, _ in WEATHER_MEANS]
    # A shared key alone may be chance; a mean that both hold makes it certain.
    shared = [(F.col(f"_s.{m}") == F.col(f"_a.{m}")) for m, _ in WEATHER_MEANS]
    copies = filed.join(filed.withColumnRenamed("_s", "_a"), "_key").where(
        (F.col("_s.at") > F.col("_a.at"))
        & (F.col("_s.at") - F.col("_a.at") <= width)
        & reduce(Column.__and__, same + agree)
        & F.coalesce(*shared)
    )
    copies = reliable_checkpoint(copies.select("_s").distinct())
    few = F.broadcast(copies) if fits_broadcast(copies) else copies
    return log.withColumn("_s", _state()).join(few, "_s", "left_anti").select(*log.columns)


RESULT_LOG_WITHOUT_RETRIES_SQL = """
SELECT * FROM seasonal_log b WHERE NOT EXISTS (
    SELECT 1 FROM seasonal_log a
    WHERE lower(trim(a.country, ' ')) IS NOT DISTINCT FROM lower(trim(b.country, ' '))
    AND a.season IS NOT DISTINCT FROM b.season AND a.disease IS NOT DISTINCT FROM b.disease
    AND b.ingested_at > a.ingested_at AND b.ingested_at <= a.ingested_at + INTERVAL 60 SECONDS
    AND ({any_shared}) AND {all_equal}
)
""".format(
    any_shared=" OR ".join(f"coalesce(isfinite(a.{m}) AND isfinite(b.{m}), false)" for m, _ in WEATHER_MEANS),
    all_equal=" AND ".join(
        f"(NOT coalesce(isfinite(a.{m}) AND isfinite(b.{m}), false) OR a.{m} = b.{m})" for m, _ in WEATHER_MEANS
    ),
)
