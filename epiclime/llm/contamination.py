"""Passages of benchmark items in documents, by a prefix-filtered set join.

An item is found where all words of one of its windows (a few consecutive words)
stand in a document in the same order. A window is a set of shingles, short runs
of words. As all of them must be there, the rarest one is the only prefix that
has to be joined: documents are joined with the windows by it alone. What is
left is tested for room before and behind the shingle, and then word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from epiclime.config import fits_broadcast, reliable_checkpoint, run_folder
from epiclime.llm.common import list_column, slices, table, text_bytes
from epiclime.llm.hashing import shingles, words

#: Words of a window, and of a shingle. An item with fewer is a single window or shingle.
WINDOW_WORDS = 10
SHINGLE_WORDS = 5
#: Bits of the filter of shingles that is sent to every task: 2 to the power of these at least and at most.
FILTER_BITS = (16, 28)

#: Words are runs of letters, digits and anything beyond ASCII.
_WORD_BYTES = np.ones(256, np.uint8)
_WORD_BYTES[:128] = [chr(b).isalnum() for b in range(128)]


def _runs(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words and their places in ``hashes``; a shorter row has none."""
    enough = counts >= size
    found, n = shingles(hashes, counts, size)
    row = np.repeat(np.arange(len(counts)), n)
    own = np.arange(len(found)) - np.repeat(np.cumsum(n) - n, n)
    place = (np.cumsum(counts) - counts)[row] + own
    return found[enough[row]], place[enough[row]]


def item_windows(items: DataFrame, key: str, text: str) -> DataFrame:
    """Distinct windows of all items: ``window`` (hashes of its words), ``shingles`` and ``items``, the keys that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                hashes, counts = words(*text_bytes(batch.column("text")), _WORD_BYTES, lower=True)
                starts = np.cumsum(counts) - counts
                rows, windows, parts = [], [], []
                for row, (start, n) in enumerate(zip(starts.tolist(), counts.tolist())):
                    size = min(n, WINDOW_WORDS)
                    for i in range(start, start + n - size + 1 if n else start):
                        rows.append(row)
                        windows.append(hashes[i : i + size])
                        parts.append(shingles(windows[-1], np.array([size]), min(size, SHINGLE_WORDS))[0])
                columns = [list_column(np.concatenate(x or [hashes[:0]]).view(np.int64), np.array([len(y) for y in x], int), pa.int64()) for x in (windows, parts)]
                yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(rows, pa.int64())), *columns], names=["key", "window", "shingles"])

    own = items.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    found = own.mapInArrow(run, "key string, window array<long>, shingles array<long>")
    return found.groupBy("window", "shingles").agg(F.collect_set("key").alias("items"))


def _shingle_filter(wanted: DataFrame) -> np.ndarray:
    """A table of bits, set where the first bits of a wanted shingle point to; of bounded size."""
    low, high = FILTER_BITS
    bits = min(high, max(low, math.ceil(math.log2(32 * max(1, wanted.count())))))
    placed = wanted.select(F.shiftrightunsigned("shingle", 64 - bits).alias("bit"))
    found = placed.groupBy(F.expr("bit div 8").alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, cast(bit % 8 AS int))")).alias("bits")).toArrow()
    out = np.zeros(1 << (bits - 3), np.uint8)
    out[found.column("byte").to_numpy()] = found.column("bits").to_numpy()
    return out


def shingle_matches(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` with ``n_words`` in place of ``text``, and ``matches``: the places where a wanted shingle may stand.

    ``wanted`` has ``shingle`` and ``size``, its words. Each match has the
    place of its first word and the hashes of the words around it, as many as
    a window with this shingle can reach. Zeros stand for words beyond an end.
    """
    sizes = sorted(r[0] for r in wanted.select("size").distinct().collect())  # at most SHINGLE_WORDS of them
    known = docs.sparkSession.sparkContext.broadcast(_shingle_filter(wanted))
    keep = [c for c in docs.columns if c != "text"]
    match = "matches array<struct<place: long, shingle: long, around: array<long>>>"
    schema = docs.select(*keep).schema.add("n_words", "long")
    schema = T.StructType([*schema.fields, *T.StructType.fromDDL(match).fields])
    before, behind = WINDOW_WORDS - SHINGLE_WORDS, WINDOW_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known.value
        shift = np.uint64(64 - (len(bits) * 8).bit_length() + 1)
        for whole in batches:
            for batch in slices(whole, "text"):
                hashes, counts = words(*text_bytes(batch.column("text")), _WORD_BYTES, lower=True)
                found, places = [hashes[:0]], [np.zeros(0, np.int64)]
                for size in sizes:
                    runs, place = _runs(hashes, counts, size)
                    at = runs >> shift
                    hit = (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 != 0
                    found.append(runs[hit])
                    places.append(place[hit])
                place = np.concatenate(places)
                order = np.argsort(place, kind="stable")
                place, shingle = place[order], np.concatenate(found)[order]
                ends = np.cumsum(counts)
                row = np.searchsorted(ends, place, side="right")
                around = place[:, None] + np.arange(-before, behind)
                inside = (around >= (ends - counts)[row][:, None]) & (around < ends[row][:, None])
                near = np.where(inside, hashes[np.clip(around, 0, max(0, len(hashes) - 1))], np.uint64(0)) if len(place) else np.zeros((0, before + behind), np.uint64)
                structs = pa.StructArray.from_arrays(
                    [pa.array(place - (ends - counts)[row], pa.int64()), pa.array(shingle.view(np.int64)), list_column(near.ravel().view(np.int64), np.full(len(place), before + behind), pa.int64())],
                    names=["place", "shingle", "around"],
                )
                offsets = np.searchsorted(row, np.arange(len(counts) + 1)).astype(np.int32)
                columns = [batch.column(c) for c in keep] + [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), structs)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*keep, "text").mapInArrow(run, schema)


def find_items(docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str) -> DataFrame:
    """Per document: ``key``, ``n_words``, ``n_hit``, the words inside a window's occurrence, and ``items``.

    ``items`` lists the keys, as sorted texts, of all items with a window in
    the document. Words are compared with A-Z lower-cased. Null and empty
    texts have no words and no windows; windows of items without a key count
    in ``n_hit`` only. Every row has its own result, even if keys repeat.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "contamination")
    windows = reliable_checkpoint(item_windows(items, item_key, item_text))
    size = F.least(F.size("window"), F.lit(SHINGLE_WORDS)).alias("size")
    wanted = reliable_checkpoint(windows.select(F.explode("shingles").alias("shingle"), size).distinct())
    # Two hashes tell rows apart, whatever their keys.
    own = docs.select(F.xxhash64(key, text).alias("row"), F.hash(key, text).alias("row_too"), F.col(key).alias("key"), F.col(text).alias("text"))
    shingle_matches(own, wanted).write.parquet(f"{folder}/matches")
    read = spark.read.parquet(f"{folder}/matches")
    matches = read.select("row", "row_too", "n_words", F.inline("matches"))

    # The rarest shingle of each window over all documents; one that no document has rules the window out.
    counts = matches.groupBy("shingle").agg(F.count("*").alias("n"))
    places = windows.select("window", "items", F.posexplode("shingles").alias("offset", "shingle"))
    prefix = F.min(F.struct("n", "offset", "shingle")).alias("prefix")
    rare = places.join(counts, "shingle").groupBy("window", "items").agg(prefix, F.count("*").alias("found"))
    rare = rare.filter(F.col("found") == F.greatest(F.size("window") - SHINGLE_WORDS + 1, F.lit(1)))
    rare = reliable_checkpoint(rare.select("window", "items", "prefix.offset", "prefix.shingle"))
    start, n = F.col("place") - F.col("offset"), F.size("window")
    candidates = matches.join(F.broadcast(rare) if fits_broadcast(rare) else rare, "shingle").filter((start >= 0) & (start + n <= F.col("n_words")))
    same = F.slice("around", WINDOW_WORDS - SHINGLE_WORDS + 1 - F.col("offset"), n) == F.col("window")
    found = candidates.filter(same).select("row", "row_too", start.alias("start"), (start + n).alias("end"), "items").distinct()

    # Overlapping windows share words: each adds those behind the furthest end so far.
    so_far = W.partitionBy("row", "row_too").orderBy("start", "end").rowsBetween(W.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(so_far), F.lit(0))))
    hits = found.withColumn("fresh", fresh).groupBy("row", "row_too").agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    hits = reliable_checkpoint(hits)
    joined = read.drop("matches").join(F.broadcast(hits) if fits_broadcast(hits) else hits, ["row", "row_too"], "left")
    return joined.select(F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Which benchmark items each document holds passages of, as a digest, and how many of its words they cover."""
    docs, items = table(spark, warehouse, "documents"), table(spark, warehouse, "benchmark")
    found = find_items(docs, "doc_id", "text", items, "item_id", "text")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
