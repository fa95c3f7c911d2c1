"""Table locations inside a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiclime.sources import (
    read_case_lines,
    read_gazetteer,
    read_locations,
    read_responses,
    read_result_log,
    read_topic,
)

WEATHER_TOPIC = "weather_messages"
DISEASE_TOPIC = "disease_messages"
CASE_LINES = "case_lines"
RESPONSES = "weather_responses"
RESULT_LOG = "seasonal_log"
LOCATIONS = "locations"
GAZETTEER = "map_countries"


def table_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}.parquet"


def weather_topic(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_topic(spark, table_path(warehouse, WEATHER_TOPIC))


def disease_topic(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_topic(spark, table_path(warehouse, DISEASE_TOPIC))


def case_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_case_lines(spark, table_path(warehouse, CASE_LINES))


def responses(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_responses(spark, table_path(warehouse, RESPONSES))


def locations(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_locations(spark, table_path(warehouse, LOCATIONS))


def gazetteer(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_gazetteer(spark, table_path(warehouse, GAZETTEER))


def result_log(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_result_log(spark, table_path(warehouse, RESULT_LOG))
