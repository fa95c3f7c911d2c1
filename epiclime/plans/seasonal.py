"""The seasonal analysis: disease history, weather means, the join and its scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.config import reliable_checkpoint, run_folder
from epiclime.functions import hour_bucket
from epiclime.operators.clean import disease_history, normalise_disease, normalise_weather, require_rows, weather_clean
from epiclime.operators.decode import non_object_messages
from epiclime.operators.lateness import late_weather_by_batch
from epiclime.operators.membership import (
    bloom_prefilter,
    build_bloom_sketch,
    disease_countries,
    with_history,
)
from epiclime.operators.profiles import disease_profile, seasonal_join, weather_profile
from epiclime.schemas import CLEAN_WEATHER_COLUMNS, MESSAGE_ID, WEATHER_MEANS
from epiclime.sources.results import write_batches
from epiclime.sources.topics import distinct_messages
from epiclime.plans import warehouse as wh


def history_snapshot(disease_envelopes: DataFrame) -> DataFrame:
    """The disease history, read once and materialised in the shared checkpoint folder.

    The snapshot is what the job joins to for its whole life: later disease
    messages are not seen until a restart. Raises ``ValueError`` when no
    event survives validation.
    """
    snapshot = reliable_checkpoint(disease_history(disease_envelopes))
    return require_rows(snapshot, "disease history")


def profile_snapshot(disease_envelopes: DataFrame) -> DataFrame:
    """The disease profile of a one-time history snapshot, materialised.

    Raises ``ValueError`` when the history has no country.
    """
    events = distinct_messages(
        normalise_disease(disease_envelopes).select(*MESSAGE_ID, "country", "season", "disease", "infection_rate")
    )
    profile = reliable_checkpoint(disease_profile(events))
    return require_rows(profile, "disease history")


def country_snapshot(disease_envelopes: DataFrame) -> DataFrame:
    """The countries with disease history, read once and materialised.

    Copies of a message do not change the set, so they are not collapsed first.
    """
    return reliable_checkpoint(disease_countries(normalise_disease(disease_envelopes)))


def prefiltered_weather(
    weather_envelopes: DataFrame, countries: DataFrame, columns: list[str] | None = None
) -> DataFrame:
    """Clean weather events of countries with disease history.

    The semi-join runs before de-duplication so that only rows that can join
    reach the shuffle; copies of a message are identical, so filtering them
    first changes nothing. With ``columns``, only those (and the message id)
    are kept before de-duplicating, so the exchange carries nothing the
    caller does not read.
    """
    events = with_history(normalise_weather(weather_envelopes), countries)
    if columns is None:
        return distinct_messages(events).select(*CLEAN_WEATHER_COLUMNS)
    return distinct_messages(events.select(*MESSAGE_ID, *columns)).select(*columns)


# What the weather means read: the group keys and the six measures.
PROFILE_INPUT = ["country", "season", *[src for _, src in WEATHER_MEANS]]


def seasonal_analysis(weather_envelopes: DataFrame, disease_envelopes: DataFrame) -> DataFrame:
    """Weather means per (country, season) joined to the disease profile and scored."""
    profile = profile_snapshot(disease_envelopes)
    weather = prefiltered_weather(weather_envelopes, disease_countries(profile), PROFILE_INPUT)
    return seasonal_join(weather_profile(weather), profile)


def hourly_seasonal_analysis(
    weather_envelopes: DataFrame, disease_envelopes: DataFrame, window_hours: int = 1
) -> DataFrame:
    """The enrichment's hourly micro-batches computed in one pass.

    Batch ``b`` holds the weather messages whose broker timestamp falls in
    window ``b`` (whole windows since 1970-01-01 UTC); means restart in every
    batch. A batch without result rows contributes nothing.

    De-duplication runs before any exchange on the batch keys: each task
    first collapses the copies it holds (map-side), so even a message landed
    as a third of all rows reaches the shuffle once per task, and the means
    then combine partially before their own, much smaller, exchange.
    """
    profile = profile_snapshot(disease_envelopes)
    events = (
        with_history(normalise_weather(weather_envelopes), disease_countries(profile))
        .withColumn("batch_id", hour_bucket(F.col("timestamp"), window_hours))
        .select(*MESSAGE_ID, "batch_id", *PROFILE_INPUT)
    )
    means = weather_profile(distinct_messages(events), extra_keys=("batch_id",))
    return seasonal_join(means, profile, extra_keys=("batch_id",))


def _write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Jobs over a warehouse folder ------------------------------------------------


def seasonal_analysis_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the seasonal analysis from the two topic tables and write the result table."""
    result = seasonal_analysis(wh.weather_topic(spark, warehouse), wh.disease_topic(spark, warehouse))
    return _write_table(result, run_folder(spark, "seasonal_analysis") + "/results")


def hourly_seasonal_analysis_job(spark: SparkSession, warehouse: str, window_hours: int = 1) -> DataFrame:
    """Backfill the hourly enrichment batches into a new result table partitioned by batch.

    Returns the rows it wrote, from the shared checkpoint folder, rather than
    listing the thousands of batch folders it just created.
    """
    result = hourly_seasonal_analysis(
        wh.weather_topic(spark, warehouse), wh.disease_topic(spark, warehouse), window_hours
    )
    path = run_folder(spark, "hourly_seasonal_analysis") + "/results"
    result = reliable_checkpoint(result)
    write_batches(result, path, replace=False)
    return result


def disease_history_snapshot_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return history_snapshot(wh.disease_topic(spark, warehouse))


def disease_profile_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return profile_snapshot(wh.disease_topic(spark, warehouse))


def disease_countries_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return disease_countries(normalise_disease(wh.disease_topic(spark, warehouse)))


def weather_clean_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return weather_clean(wh.weather_topic(spark, warehouse))


def weather_profile_job(spark: SparkSession, warehouse: str) -> DataFrame:
    events = normalise_weather(wh.weather_topic(spark, warehouse)).select(*MESSAGE_ID, *PROFILE_INPUT)
    return weather_profile(distinct_messages(events))


def weather_with_history_job(spark: SparkSession, warehouse: str) -> DataFrame:
    countries = country_snapshot(wh.disease_topic(spark, warehouse))
    return prefiltered_weather(wh.weather_topic(spark, warehouse), countries)


def country_bloom_sketch_job(spark: SparkSession, warehouse: str) -> DataFrame:
    return build_bloom_sketch(disease_countries(normalise_disease(wh.disease_topic(spark, warehouse))))


def weather_bloom_prefilter_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Bloom-filter prefilter in one pass over each topic.

    As with the exact prefilter, rows are filtered before de-duplication so
    that only candidates reach the shuffle.
    """
    countries = country_snapshot(wh.disease_topic(spark, warehouse))
    events = bloom_prefilter(normalise_weather(wh.weather_topic(spark, warehouse)), countries)
    return distinct_messages(events).select(*CLEAN_WEATHER_COLUMNS)


def weather_message_quarantine_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Weather messages whose payload is not a JSON object, written to a quarantine table."""
    return _quarantine(spark, wh.weather_topic(spark, warehouse), "weather_message_quarantine")


def disease_message_quarantine_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Disease messages whose payload is not a JSON object, written to a quarantine table."""
    return _quarantine(spark, wh.disease_topic(spark, warehouse), "disease_message_quarantine")


def _quarantine(spark: SparkSession, envelopes: DataFrame, job: str) -> DataFrame:
    rows = distinct_messages(non_object_messages(envelopes)).select(
        "partition", "offset", "timestamp", "key", "value"
    )
    return _write_table(rows, run_folder(spark, job) + "/quarantine")


def late_weather_by_batch_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Lateness of the weather topic per hourly batch."""
    return late_weather_by_batch(weather_clean(wh.weather_topic(spark, warehouse)))
