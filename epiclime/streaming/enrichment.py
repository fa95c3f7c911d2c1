"""Streaming enrichment: hourly weather means joined to the disease history.

Micro-batch ``b`` of the result holds the weather messages whose broker
timestamp falls in window ``b`` (whole windows since 1970-01-01 UTC, one hour
by default). Spark's own micro-batches need not line up with those windows, so
sums are carried from trigger to trigger. There are two ways to write results:

- :func:`start_enrichment` joins to a snapshot of the history and replaces the
  result partitions of every window that a trigger touched. Messages may come
  in any order.
- :func:`start_live_enrichment` counts reported cases from the hour in which
  they arrive, and appends each window once, when a later one has begun. It
  suits stores that take appends only.

Either way, a trigger that runs again after a failure replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from epiclime.config import cluster_cores
from epiclime.functions import hour_bucket
from epiclime.operators.clean import normalise_disease, normalise_weather
from epiclime.operators.live_history import REPORTS, add_reports, rates_as_of, reports_by_arrival
from epiclime.operators.membership import disease_countries, semi_join_small, with_history
from epiclime.operators.profiles import PROFILE_KEYS, score, seasonal_join
from epiclime.schemas import MESSAGE_ID, RESULT, RESULT_COLUMNS, WEATHER_MEANS
from epiclime.sources.offsets import RANGES, merge_ranges, offset_ranges, unseen
from epiclime.sources.results import write_batches
from epiclime.sources.topics import distinct_messages
from epiclime.streaming.common import with_trigger, write_epoch
from epiclime.streaming.generations import Generations, SeenMessages

_KEYS = ["batch_id", *PROFILE_KEYS]
# What the sums read of a message, and what tells copies apart.
_SUMMED = [*MESSAGE_ID, "timestamp", *PROFILE_KEYS, *[src for _, src in WEATHER_MEANS]]


def partial_sums(events: DataFrame, window_hours: int = 1) -> DataFrame:
    """Per (batch_id, country, season): sum and count of each measure's non-null values.

    Sums carry NaN through, so a NaN reading still makes its mean NaN.
    """
    aggs = []
    for _, src in WEATHER_MEANS:
        aggs.append(F.sum(src).alias(f"sum_{src}"))
        aggs.append(F.count(src).alias(f"n_{src}"))
    return events.withColumn("batch_id", hour_bucket(F.col("timestamp"), window_hours)).groupBy(*_KEYS).agg(*aggs)


def means_from_partials(partials: DataFrame) -> DataFrame:
    """Combine partial sums into the weather means of each (batch_id, country, season)."""
    cols = []
    for name, src in WEATHER_MEANS:
        total, n = F.sum(f"sum_{src}"), F.sum(f"n_{src}")
        cols.append(F.when(n > 0, total / n).alias(name))
    return partials.groupBy(*_KEYS).agg(*cols)


def partial_day(batch_id, window_hours: int):
    """The UTC day a batch window starts in: the folder its partial sums live under."""
    return F.floor(batch_id * F.lit(window_hours) / F.lit(24)).cast("long")


SUMS = "batch_id long, country string, season string, " + ", ".join(f"sum_{src} double, n_{src} long" for _, src in WEATHER_MEANS)


def merge_partials(partials: DataFrame) -> DataFrame:
    """One row of sums for each (batch_id, country, season)."""
    names = [c for c in partials.columns if c.startswith(("sum_", "n_"))]
    return partials.groupBy(*_KEYS).agg(*[F.sum(c).alias(c) for c in names])


class DailySums:
    """Partial sums of all windows, under ``day=<d>/epoch=<e>``.

    The newest epoch of a day holds the sums of the whole day, so a trigger
    reads one folder for each day that it touches, however many triggers came
    before. Which epoch is the newest stands in a small table of its own.
    """

    def __init__(self, path: str, window_hours: int):
        self.path = path
        self.window_hours = window_hours
        self.newest = Generations(f"{path}_newest", "day long, written long")

    def add(self, partials: DataFrame, epoch_id: int) -> DataFrame:
        """Add ``partials`` to their days; returns the sums of the windows that they touch."""
        spark = partials.sparkSession
        day = partial_day(F.col("batch_id"), self.window_hours)
        # At most the days that one trigger spans.
        days = partials.select(day.alias("day")).distinct()
        newest = self.newest.before(spark, epoch_id).join(days, "day", "full").select("day", "written", F.lit(epoch_id).alias("now"))
        earlier = [f"{self.path}/day={r.day}/epoch={r.written}" for r in newest.join(days, "day", "left_semi").where("written IS NOT NULL").collect()]
        everything = partials
        if earlier:
            everything = partials.unionByName(spark.read.schema(SUMS).parquet(*earlier))
        (
            merge_partials(everything)
            .withColumn("day", day)
            .withColumn("epoch", F.lit(epoch_id).cast("long"))
            .repartitionByRange(cluster_cores(spark), "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "epoch")
            .parquet(self.path)
        )
        touched = [r.day for r in days.collect()]
        kept = self.newest.before(spark, epoch_id).join(days, "day", "left_anti")
        self.newest.write(kept.unionByName(days.select("day", F.lit(epoch_id).cast("long").alias("written"))).coalesce(1), epoch_id)
        written = spark.read.schema(SUMS).parquet(*[f"{self.path}/day={d}/epoch={epoch_id}" for d in touched])
        return semi_join_small(written, partials.select("batch_id").distinct(), "batch_id")

    def keep(self, spark, epoch_id: int) -> None:
        """Carry the table of newest epochs over a trigger that adds nothing."""
        self.newest.write(self.newest.before(spark, epoch_id), epoch_id)


class EnrichmentBatchWriter:
    """The ``foreachBatch`` function of the enrichment with a history snapshot.

    Takes a trigger's weather messages, adds their sums to those of their days,
    then replaces the result partitions of the windows it touched. A trigger
    with no usable weather leaves the results untouched.
    """

    def __init__(self, profile: DataFrame, result_path: str, partials_path: str, window_hours: int = 1):
        self.profile = profile
        self.result_path = result_path
        self.seen = SeenMessages(f"{partials_path}_seen")
        self.sums = DailySums(partials_path, window_hours)
        self.window_hours = window_hours

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        events = with_history(normalise_weather(self.seen.take(batch, epoch_id)), disease_countries(self.profile))
        partials = partial_sums(distinct_messages(events.select(*_SUMMED)), self.window_hours).persist()
        results = None
        try:
            if partials.isEmpty():
                self.sums.keep(batch.sparkSession, epoch_id)
                return
            means = means_from_partials(self.sums.add(partials, epoch_id))
            results = seasonal_join(means, self.profile, extra_keys=("batch_id",), ingested_at=F.current_timestamp()).persist()
            if not results.isEmpty():
                write_batches(results, self.result_path)
        finally:
            partials.unpersist()
            if results is not None:
                results.unpersist()


def start_enrichment(
    weather_stream: DataFrame,
    profile: DataFrame,
    result_path: str,
    checkpoint_path: str,
    partials_path: str | None = None,
    window_hours: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the enrichment stream.

    ``profile`` is the disease profile snapshot taken at start (see
    ``plans.seasonal.profile_snapshot``, or ``streaming.history.carried_profile``,
    which reads new messages only; both fail when the history has no country). Each result table is paired with one checkpoint: a new
    checkpoint would restart epoch ids and must get a new result table.
    """
    partials_path = partials_path or checkpoint_path.rstrip("/") + "_partials"
    writer = EnrichmentBatchWriter(profile, result_path, partials_path, window_hours)
    stream = weather_stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_path)
    return with_trigger(stream, trigger).start()


class LiveEnrichmentWriter:
    """The ``foreachBatch`` function of the live enrichment, over both topics in one stream.

    What it carries from trigger to trigger is small: the offsets seen, as
    ranges; the sums of windows still open; and the disease reports, one row a
    group once they are settled. A window is closed when weather of a later one
    has arrived, and appended then. Weather that arrives for a window closed
    before can't change it and is set aside, as sums, under ``late``.
    """

    def __init__(self, result_path: str, state_path: str, window_hours: int = 1, result_format: str = "parquet", result_options: dict[str, str] | None = None):
        self.result_path = result_path
        self.state_path = state_path
        self.window_hours = window_hours
        self.result_format = result_format
        self.result_options = result_options or {}
        self.seen = Generations(f"{state_path}/seen", f"feed string, {RANGES}")
        self.open = Generations(f"{state_path}/open", SUMS)
        self.reports = Generations(f"{state_path}/reports", REPORTS)

    def _newest_window(self, seen: DataFrame) -> int | None:
        newest = hour_bucket(F.max(F.when(F.col("feed") == "weather", F.col("newest"))), self.window_hours)
        return seen.agg(newest).first()[0]

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        before = self.seen.before(spark, epoch_id)
        fresh, ranges = {}, []
        for feed in ("weather", "disease"):
            known = before.where(F.col("feed") == feed).drop("feed")
            messages = batch.where(F.col("feed") == feed).drop("feed")
            fresh[feed] = unseen(messages, known)
            ranges.append(merge_ranges(known.unionByName(offset_ranges(messages))).select(F.lit(feed).alias("feed"), "*"))
        seen = self.seen.write(ranges[0].unionByName(ranges[1]).coalesce(1), epoch_id)
        closed_before, closing = self._newest_window(before), self._newest_window(seen)

        history = distinct_messages(normalise_disease(fresh["disease"], "timestamp"))
        reports = add_reports(self.reports.before(spark, epoch_id), reports_by_arrival(history, self.window_hours))
        weather = partial_sums(distinct_messages(normalise_weather(fresh["weather"])), self.window_hours)
        if closed_before is not None:
            write_epoch(weather.where(F.col("batch_id") < closed_before), f"{self.state_path}/late", epoch_id)
            weather = weather.where(F.col("batch_id") >= closed_before)
        sums = merge_partials(self.open.before(spark, epoch_id).unionByName(weather)).persist()
        reports = reports.persist()
        try:
            is_open = F.col("batch_id") >= F.lit(closing)
            if closing is not None and closing != closed_before:
                live = rates_as_of(means_from_partials(sums.where(~is_open)), reports)
                self._append(score(live, F.current_timestamp()).select("batch_id", *RESULT_COLUMNS), epoch_id)
            self.open.write(sums.where(is_open), epoch_id)
            self.reports.write(add_reports(reports, settled_before=closing), epoch_id)
        finally:
            sums.unpersist()
            reports.unpersist()

    def _append(self, results: DataFrame, epoch_id: int) -> None:
        """Append a trigger's windows. In a Parquet table a repeated trigger replaces its own rows.

        A store behind a connector takes its rows again if the trigger died between this write and its commit.
        """
        if self.result_format == "parquet":
            write_epoch(results, self.result_path, epoch_id)
        else:
            results.write.format(self.result_format).options(**self.result_options).mode("append").save()


def start_live_enrichment(
    weather_stream: DataFrame,
    disease_stream: DataFrame,
    result_path: str,
    checkpoint_path: str,
    window_hours: int = 1,
    trigger: dict | None = None,
    result_format: str = "parquet",
    result_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start the enrichment that never goes stale and appends each window once.

    Both topics are read by one query, in the order of their broker times. Rate
    limits may slow the weather, but not the disease topic: reports have to be
    there when the window that they arrived in is closed.
    """
    both = [s.select(F.lit(feed).alias("feed"), "value", *MESSAGE_ID, "timestamp") for feed, s in (("weather", weather_stream), ("disease", disease_stream))]
    writer = LiveEnrichmentWriter(result_path, checkpoint_path.rstrip("/") + "_state", window_hours, result_format, result_options)
    stream = both[0].unionByName(both[1]).writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_path)
    return with_trigger(stream, trigger).start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    try:
        query.awaitTermination()
    finally:
        # Deregisters the query at once, so a restart on the same checkpoint can begin.
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def enrichment_result_schema() -> T.StructType:
    """Schema of the enrichment result table: the batch id, then the result columns."""
    return T.StructType([T.StructField("batch_id", T.LongType()), *RESULT.fields])
