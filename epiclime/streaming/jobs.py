"""The continuous jobs run over a warehouse folder until they have caught up.

Each reads its source table as a stream, processes everything available
(``availableNow``), stops, and returns the table it wrote. Checkpoints and
outputs live under the shared checkpoint folder; every call takes a new run
folder, so a result table is always paired with its own checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epiclime.config import run_folder
from epiclime.operators.clean import normalise_weather, require_rows
from epiclime.operators.ingest import accepted_readings, check_responses, clean_case_lines
from epiclime.operators.membership import bloom_filter
from epiclime.plans import warehouse as wh
from epiclime.plans.seasonal import country_snapshot, profile_snapshot
from epiclime.schemas import CASE_LINE, CASE_EVENT_COLUMNS, CLEAN_WEATHER_COLUMNS, ENVELOPE, FEED_WEATHER_COLUMNS, LANDED_RESPONSE
from epiclime.sources import read_topic_stream
from epiclime.sources.topics import as_glob, distinct_messages
from epiclime.streaming.common import read_or_empty
from epiclime.streaming.enrichment import enrichment_result_schema, run_until_caught_up, start_enrichment, start_live_enrichment
from epiclime.streaming.feeds import start_case_feed, start_weather_feed
from epiclime.streaming.monitors import disease_monitor, start_monitor, weather_monitor

CAUGHT_UP = {"availableNow": True}


def run_enrichment(
    spark: SparkSession, weather_source: str, disease_envelopes: DataFrame, out: str, window_hours: int = 1
) -> DataFrame:
    """Snapshot the disease history, run the enrichment over ``weather_source`` until caught up.

    Calling it again with the same ``out`` resumes from the checkpoint and
    re-reads the disease history, as a restarted job does.
    """
    profile = profile_snapshot(disease_envelopes)
    query = start_enrichment(
        read_topic_stream(spark, weather_source),
        profile,
        result_path=f"{out}/results",
        checkpoint_path=f"{out}/checkpoint",
        partials_path=f"{out}/partials",
        window_hours=window_hours,
        trigger=CAUGHT_UP,
    )
    run_until_caught_up(query)
    return enrichment_results(spark, out)


def enrichment_results(spark: SparkSession, out: str) -> DataFrame:
    """The result table that the enrichment keeps under ``out``."""
    table = read_or_empty(spark, f"{out}/results", enrichment_result_schema())
    # Partition discovery puts the batch column last and may read it as INT.
    return table.select(
        *[table[f.name].cast(f.dataType).alias(f.name) for f in enrichment_result_schema().fields]
    )


def seasonal_enrichment_stream_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return run_enrichment(
        spark,
        wh.table_path(warehouse, wh.WEATHER_TOPIC),
        wh.disease_topic(spark, warehouse),
        run_folder(spark, "seasonal_enrichment_stream"),
    )


def run_live_enrichment(spark: SparkSession, weather_source: str, disease_source: str, out: str, weather_files: int | None = None) -> DataFrame:
    """Run the live enrichment over both topics until caught up; ``weather_files`` limits a trigger's weather.

    Calling it again with the same ``out`` resumes behind the last window appended.
    """
    query = start_live_enrichment(
        read_topic_stream(spark, weather_source, max_files_per_trigger=weather_files),
        read_topic_stream(spark, disease_source),
        result_path=f"{out}/results",
        checkpoint_path=f"{out}/checkpoint",
        trigger=CAUGHT_UP,
    )
    run_until_caught_up(query)
    return enrichment_results(spark, out)


def live_history_enrichment_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Hourly weather means with the disease rates known by the end of each hour, each hour appended once."""
    return run_live_enrichment(
        spark,
        wh.table_path(warehouse, wh.WEATHER_TOPIC),
        wh.table_path(warehouse, wh.DISEASE_TOPIC),
        run_folder(spark, "live_history_enrichment"),
    )


def run_monitor(spark: SparkSession, source: str, kind: str, out: str) -> DataFrame:
    """Run the weather or disease monitor over ``source`` into a table under ``out``."""
    return _run_monitor(spark, source, weather_monitor if kind == "weather" else disease_monitor, out)


def _run_monitor(spark: SparkSession, source: str, decode: Callable[[DataFrame], DataFrame], out: str) -> DataFrame:
    run_until_caught_up(start_monitor(read_topic_stream(spark, source), decode, f"{out}/checkpoint", f"{out}/rows", CAUGHT_UP))
    schema = decode(spark.createDataFrame([], ENVELOPE)).schema
    return read_or_empty(spark, f"{out}/rows", schema).select(*schema.names)


def weather_monitor_stream_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return run_monitor(
        spark, wh.table_path(warehouse, wh.WEATHER_TOPIC), "weather", run_folder(spark, "weather_monitor")
    )


def disease_monitor_stream_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return run_monitor(
        spark, wh.table_path(warehouse, wh.DISEASE_TOPIC), "disease", run_folder(spark, "disease_monitor")
    )


def run_prefilter(spark: SparkSession, weather_source: str, disease_envelopes: DataFrame, out: str) -> DataFrame:
    """Pass on clean weather events whose country may have disease history, until caught up.

    The countries are read once, at start, and an empty set is an error. A
    restart with the same ``out`` resumes from the checkpoint.
    """
    countries = require_rows(country_snapshot(disease_envelopes), "disease history")
    members = bloom_filter(countries)

    def decode(envelopes: DataFrame) -> DataFrame:
        return distinct_messages(members(normalise_weather(envelopes))).select(*CLEAN_WEATHER_COLUMNS)

    return _run_monitor(spark, weather_source, decode, out)


def weather_prefilter_stream_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return run_prefilter(
        spark,
        wh.table_path(warehouse, wh.WEATHER_TOPIC),
        wh.disease_topic(spark, warehouse),
        run_folder(spark, "weather_prefilter_stream"),
    )


def run_weather_feed(spark: SparkSession, responses_source: str, locations: DataFrame, out: str) -> DataFrame:
    """Run the weather feed over landed responses until caught up; return the published readings."""
    stream = spark.readStream.schema(LANDED_RESPONSE).parquet(as_glob(responses_source))
    run_until_caught_up(start_weather_feed(stream, locations, out, f"{out}/checkpoint", trigger=CAUGHT_UP))
    empty = accepted_readings(check_responses(spark.createDataFrame([], LANDED_RESPONSE), locations))
    return read_or_empty(spark, f"{out}/weather_readings", empty.schema).select(*FEED_WEATHER_COLUMNS)


def weather_feed_stream_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return run_weather_feed(
        spark,
        wh.table_path(warehouse, wh.RESPONSES),
        wh.locations(spark, warehouse),
        run_folder(spark, "weather_feed_stream"),
    )


def run_case_feed(spark: SparkSession, lines_source: str, out: str) -> DataFrame:
    """Run the case feed over landed case lines until caught up; return the published events."""
    stream = spark.readStream.schema(CASE_LINE).parquet(as_glob(lines_source))
    run_until_caught_up(start_case_feed(stream, out, f"{out}/checkpoint", trigger=CAUGHT_UP))
    empty = clean_case_lines(spark.createDataFrame([], CASE_LINE))
    return read_or_empty(spark, f"{out}/case_events", empty.schema).select(*CASE_EVENT_COLUMNS)


def case_feed_stream_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return run_case_feed(spark, wh.table_path(warehouse, wh.CASE_LINES), run_folder(spark, "case_feed_stream"))
