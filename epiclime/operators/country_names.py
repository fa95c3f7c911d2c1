"""Country names that the joins lose, because their source spells them unlike the polled locations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiclime.config import fits_broadcast
from epiclime.functions import normalise_country


def name_words(name: Column) -> Column:
    """The words of a name in a fixed order: runs of letters, combining marks and digits, lower-cased."""
    return F.array_sort(F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)))


def name_mismatches(sources: dict[str, DataFrame], locations: DataFrame) -> DataFrame:
    """Names (``country``) that equal no location's, and the location that each one means.

    A name means the location with the same words, whatever their order and
    what stands between them; of several, the first by code point. ``uses``
    counts the source's rows with the name.
    """
    counted = [df.groupBy("country").count().select(F.lit(name).alias("source"), F.col("country").alias("name"), F.col("count").alias("uses")) for name, df in sources.items()]
    names = reduce(DataFrame.unionByName, counted).where(F.length("name") > 0)
    known = locations.select("country", normalise_country(F.col("country")).alias("name"))
    meant = known.select("country", name_words(F.col("country")).alias("words")).where(F.size("words") > 0).groupBy("words").agg(F.min("country").alias("location"))
    if fits_broadcast(locations):
        known, meant = F.broadcast(known), F.broadcast(meant)
    lost = names.join(known, "name", "left_anti").withColumn("words", name_words(F.col("name")))
    return lost.join(meant, "words", "left").select("source", "name", "uses", "location")
