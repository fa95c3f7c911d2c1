"""Topic envelopes to clean, typed, season-tagged events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiclime.functions import decode_json, normalise_country, parse_event_time, season_of, utc_month
from epiclime.functions.json import non_blank, utf8_text
from epiclime.schemas import CLEAN_WEATHER_COLUMNS, DISEASE_EVENT, MESSAGE_ID, WEATHER_ENRICHMENT_EVENT
from epiclime.sources.topics import distinct_messages

HISTORY_COLUMNS = ["partition", "offset", "country", "disease", "infection_rate", "event_time", "season"]


def payloads(envelopes: DataFrame, *keep: str) -> DataFrame:
    """Rows with a non-blank payload, its text in ``_text``.

    Bytes become text once, inside a one-element ``explode``: the optimizer
    inlines plain projections into pushed-down filters, which would validate
    each payload's UTF-8 again for every reference.
    """
    return (
        envelopes.select(*keep, F.explode(F.array(utf8_text(F.col("value")))).alias("_raw"))
        .select(*keep, non_blank(F.col("_raw")).alias("_text"))
        .where(F.col("_text").isNotNull())
    )


def decoded(envelopes: DataFrame, schema, *keep: str) -> DataFrame:
    """Non-blank payloads with their JSON decoded once into the struct ``_p``.

    The parse sits inside a one-element ``explode``. The optimizer pushes
    filters through plain projections by inlining their expressions, which
    would parse each payload again for every field a later filter reads; it
    does not push a filter on a generator's output below the generator, so
    the payload is parsed exactly once.
    """
    parsed = F.array(decode_json(F.col("_text"), schema))
    return payloads(envelopes, *keep).select(*keep, F.explode(parsed).alias("_p"))


def with_event_time(messages: DataFrame) -> DataFrame:
    """Add the parsed ``event_time`` of decoded messages; rows without one are dropped.

    It is parsed in a one-element ``explode`` for the same reason as the payload.
    """
    parsed = F.explode(F.array(parse_event_time(F.col("_p")["event_time"])))
    return messages.select("*", parsed.alias("event_time")).where(F.col("event_time").isNotNull())


def tag_season(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add ``season`` from the UTC month of ``time_col``."""
    return df.withColumn("season", season_of(utc_month(F.col(time_col))))


def normalise_weather(envelopes: DataFrame) -> DataFrame:
    """Decode and validate weather messages, without de-duplication.

    Country is space-trimmed and lower-cased (an empty country passes);
    humidity, pressure and cloudiness widen to double; the time is parsed as
    ISO-8601. Rows without a country or a time are dropped. Keeps ``topic``
    so that copies can be told apart from re-sent payloads.
    """
    p = F.col("_p")
    events = (
        with_event_time(decoded(envelopes, WEATHER_ENRICHMENT_EVENT, "topic", "partition", "offset", "timestamp"))
        .select(
            "topic",
            "partition",
            "offset",
            "timestamp",
            normalise_country(p["country"]).alias("country"),
            p["temperature"].alias("temperature"),
            p["feels_like"].alias("feels_like"),
            p["humidity"].cast("double").alias("humidity"),
            p["pressure"].cast("double").alias("pressure"),
            p["wind_speed"].alias("wind_speed"),
            p["cloudiness"].cast("double").alias("cloudiness"),
            "event_time",
        )
        .where(F.col("country").isNotNull())
    )
    return tag_season(events)


def weather_clean(envelopes: DataFrame) -> DataFrame:
    """One clean weather event per message (landed copies collapse; re-sent payloads count)."""
    return distinct_messages(normalise_weather(envelopes)).select(*CLEAN_WEATHER_COLUMNS)


def normalise_disease(envelopes: DataFrame, *keep: str) -> DataFrame:
    """Decode and validate disease messages, without de-duplication.

    Needs a non-empty normalised country and a parsed time; a null disease or
    rate passes, and disease case is kept. ``keep`` names further envelope
    columns to carry along.
    """
    p = F.col("_p")
    events = (
        with_event_time(decoded(envelopes, DISEASE_EVENT, *MESSAGE_ID, *keep))
        .select(
            *MESSAGE_ID,
            *keep,
            normalise_country(p["country"]).alias("country"),
            p["disease"].alias("disease"),
            p["infection_rate"].alias("infection_rate"),
            "event_time",
        )
        .where(F.length(F.col("country")) > 0)
    )
    return tag_season(events)


def disease_history(envelopes: DataFrame) -> DataFrame:
    """The disease history: one clean, season-tagged event per message."""
    return distinct_messages(normalise_disease(envelopes)).select(*HISTORY_COLUMNS)


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise ``ValueError`` when ``df`` is empty; otherwise return it unchanged."""
    if df.isEmpty():
        raise ValueError(f"{what} is empty; refusing to continue")
    return df
