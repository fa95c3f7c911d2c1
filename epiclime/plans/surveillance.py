"""Surveillance jobs over a warehouse folder: the current state, outages, drift, exposure and outlook."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.config import reliable_checkpoint
from epiclime.functions import normalise_country
from epiclime.operators.clean import disease_history, normalise_disease, normalise_weather, weather_clean
from epiclime.operators.country_names import name_mismatches
from epiclime.operators.estimates import estimated_rates
from epiclime.operators.gaps import feed_gaps
from epiclime.operators.history import history_drift, rate_forecast, weather_exposure
from epiclime.operators.outbreaks import DEVIATIONS, LEAST_RATES, outbreak_periods
from epiclime.operators.profiles import disease_profile, weather_profile
from epiclime.operators.result_log import RETRY_WINDOW_SECONDS, current_status, without_retries
from epiclime.plans import warehouse as wh
from epiclime.sources.topics import distinct_messages


def current_status_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The newest stored result of each country and disease."""
    return current_status(wh.result_log(spark, warehouse))


def result_log_without_retries_job(
    spark: SparkSession, warehouse: str, window_seconds: float = RETRY_WINDOW_SECONDS
) -> DataFrame:
    """The result log without the second copies of retried micro-batches."""
    return without_retries(wh.result_log(spark, warehouse), window_seconds)


def weather_feed_gaps_job(spark: SparkSession, warehouse: str, min_gap_hours: float = 24) -> DataFrame:
    """Silences of polled countries; copies of a message do not change them."""
    weather = normalise_weather(wh.weather_topic(spark, warehouse)).select("country", "timestamp")
    return feed_gaps(weather, wh.locations(spark, warehouse), min_gap_hours)


def disease_history_drift_job(
    spark: SparkSession, warehouse: str, snapshot_at: str = "2026-01-01T00:00:00Z"
) -> DataFrame:
    """How far disease rates moved since a history snapshot was taken."""
    history = distinct_messages(normalise_disease(wh.disease_topic(spark, warehouse), "timestamp"))
    return history_drift(history, snapshot_at)


def case_weather_exposure_job(spark: SparkSession, warehouse: str, lag_days: int = 28) -> DataFrame:
    """Reported cases with the weather of the weeks before them."""
    history = disease_history(wh.disease_topic(spark, warehouse))
    return weather_exposure(history, weather_clean(wh.weather_topic(spark, warehouse)), lag_days)


def infection_rate_forecast_job(
    spark: SparkSession, warehouse: str, cutoff: date = date(2024, 1, 1), months: int = 12
) -> DataFrame:
    """Expected monthly infection rates from ``cutoff`` on, beside those reported."""
    return rate_forecast(disease_history(wh.disease_topic(spark, warehouse)), cutoff, months)


def outbreak_periods_job(
    spark: SparkSession, warehouse: str, least_rates: int = LEAST_RATES, deviations: float = DEVIATIONS
) -> DataFrame:
    """Periods in which a country's rate of a disease stood well above earlier years' same season."""
    return outbreak_periods(disease_history(wh.disease_topic(spark, warehouse)), least_rates, deviations)


def country_name_mismatches_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Country names of the topics and the map that no polled location has, and the location each one means."""
    sources = {
        "disease": disease_history(wh.disease_topic(spark, warehouse)),
        "weather": weather_clean(wh.weather_topic(spark, warehouse)),
        "map": wh.gazetteer(spark, warehouse).select(normalise_country(F.col("name")).alias("country")),
    }
    return name_mismatches(sources, wh.locations(spark, warehouse))


def estimated_rates_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Infection rates to expect in every country with weather, those without reported cases included."""
    # Read twice: for its diseases and for its rates.
    profile = reliable_checkpoint(disease_profile(disease_history(wh.disease_topic(spark, warehouse))))
    return estimated_rates(weather_profile(weather_clean(wh.weather_topic(spark, warehouse))), profile)
