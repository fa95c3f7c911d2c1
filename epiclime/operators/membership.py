"""Which weather countries have disease history: exact and Bloom-filter prefilters."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiclime.config import DEFAULT_BROADCAST_ROW_LIMIT, fits_broadcast, reliable_checkpoint

# Target false-positive rate of the country Bloom filter.
DEFAULT_FPP = 0.01


def disease_countries(history_or_profile: DataFrame) -> DataFrame:
    """Distinct normalised countries with disease history."""
    return history_or_profile.select("country").distinct()


def semi_join_small(df: DataFrame, keys: DataFrame, on: str, max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` rows whose ``on`` value appears in ``keys``.

    ``keys`` is broadcast only after a row count shows it is small; past the
    limit the semi-join shuffles both sides on the key instead.
    """
    if fits_broadcast(keys, max_rows):
        keys = F.broadcast(keys)
    return df.join(keys, on, "left_semi")


def with_history(weather: DataFrame, countries: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Exact prefilter: weather events whose country is a disease country."""
    return semi_join_small(weather, countries, "country", max_rows)


def _false_positives(keys_per_word: float, bits: int) -> float:
    """Expected share of other keys that a filter lets through, its keys falling into words at random."""
    total, share = 0.0, math.exp(-keys_per_word)
    for n in range(1, 64):
        share *= keys_per_word / n
        total += share * (1 - (63 / 64) ** (bits * n)) ** bits
    return total


def bloom_parameters(n_items: int, fpp: float = DEFAULT_FPP) -> tuple[int, int]:
    """Number of 64-bit words of a Bloom filter for ``n_items`` at ``fpp``, and of bits that a key sets in its word."""

    def most_keys(bits: int) -> float:
        low, high = 0.0, 32.0
        for _ in range(40):
            middle = (low + high) / 2
            low, high = (middle, high) if _false_positives(middle, bits) <= fpp else (low, middle)
        return low

    keys, bits = max((most_keys(b), b) for b in range(1, 11))
    return max(1, math.ceil(n_items / max(keys, 1e-6))), bits


def _word_and_bits(key: Column, n_words: Column | int, n_bits: int) -> tuple[Column, Column]:
    """The word of a key, and the bits that it sets there: six digits of one hash name each."""
    word = F.pmod(F.xxhash64(F.lit(0), key), F.lit(n_words).cast("long"))
    digits = F.xxhash64(F.lit(1), key)
    places = [F.shiftrightunsigned(digits, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(n_bits)]
    return word, reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in places])


def build_bloom_sketch(keys: DataFrame, col: str = "country", fpp: float = DEFAULT_FPP) -> DataFrame:
    """Blocked Bloom filter over the distinct non-null values of ``keys[col]``.

    Sized to the distinct count for the target false-positive rate. All bits of
    a key lie in one 64-bit word, so one look at that word tells whether it may
    be a member. The filter is a table, ``word, bits``, one row per word with
    any bit set, plus its parameters ``num_words, num_hashes, num_items, fpp``
    on every row. Words are OR-ed together by a grouped aggregate, so the
    build is distributed.
    """
    distinct = reliable_checkpoint(keys.select(col).where(F.col(col).isNotNull()).distinct())
    n = distinct.count()
    n_words, n_bits = bloom_parameters(n, fpp)
    word, bits = _word_and_bits(F.col(col), n_words, n_bits)
    return (
        distinct.select(word.alias("word"), bits.alias("bits"))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .select(
            "word",
            "bits",
            F.lit(n_words).cast("long").alias("num_words"),
            F.lit(n_bits).alias("num_hashes"),
            F.lit(n).cast("long").alias("num_items"),
            F.lit(fpp).alias("fpp"),
        )
    )


#: Most words of a filter that is sent along as a constant; larger ones are joined.
CONSTANT_WORDS = 1 << 16


def might_contain(key: Column, sketch: DataFrame) -> Column:
    """True where the sketch may contain ``key``; never false for a member, null for null.

    The sketch's words become one constant array, so the test is a plain
    column: it adds no join and no pass over the data, and filters streams
    too. An empty sketch contains nothing. For sketches of up to
    ``CONSTANT_WORDS`` words; see :func:`bloom_filter` for larger ones.
    """
    rows = sketch.select("word", "bits", "num_words", "num_hashes").collect()
    if not rows:
        return F.lit(False)
    words = ["0"] * int(rows[0]["num_words"])
    for row in rows:
        words[row["word"]] = str(row["bits"])
    table = F.split(F.lit(",".join(words)), ",").cast("array<bigint>")
    word, bits = _word_and_bits(key, len(words), int(rows[0]["num_hashes"]))
    return F.when(key.isNotNull(), F.get(table, word.cast("int")).bitwiseAND(bits) == bits)


def bloom_filter(
    countries: DataFrame, constant_words: int = CONSTANT_WORDS, max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT
) -> Callable[[DataFrame], DataFrame]:
    """A step that keeps rows whose ``country`` may be one of ``countries``, by a Bloom filter built once.

    A small filter is a constant of the test. A larger one is joined by word:
    each row meets one word of the filter, which is broadcast up to
    ``max_rows`` words. Works on batches and streams.
    """
    sketch = reliable_checkpoint(build_bloom_sketch(countries))
    first = sketch.first()
    if first is None or first["num_words"] <= constant_words:
        member = might_contain(F.col("country"), sketch)
        return lambda weather: weather.where(member)
    word, bits = _word_and_bits(F.col("country"), first["num_words"], first["num_hashes"])
    words = sketch.select(F.col("word").alias("_word"), F.col("bits").alias("_bits"))
    words = F.broadcast(words) if fits_broadcast(words, max_rows) else words
    return lambda weather: weather.join(words, word == F.col("_word")).where(F.col("_bits").bitwiseAND(bits) == bits).drop("_word", "_bits")


def bloom_prefilter(weather: DataFrame, countries: DataFrame) -> DataFrame:
    """Weather rows whose country may have disease history, by a Bloom filter of ``countries``.

    All rows of one country are kept or dropped together; null countries are
    dropped. False positives are removed later by the seasonal join.
    """
    return bloom_filter(countries)(weather)
