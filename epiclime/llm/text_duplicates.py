"""Near-duplicate texts: an exact Jaccard join of shingle sets by PartEnum signatures.

Sets of similar size fall in one size band. Two sets that are similar enough
differ in few shingles, so if a band's domain of shingles is dealt into enough
partitions, some partition holds at most two differences. Each partition is cut
in four; whichever quarters hold the differences, two others agree. The
signatures are the contents of two quarters of each partition, and similar sets
share at least one. The fewer partitions there are, the more shingles stand
behind a signature, and the fewer sets share one for a common passage only.

Sets joined by signatures form families. Passages that very many texts share
can chain unrelated sets to one large family, so families are parted by their
sets' rarest shingles: similar sets have one of these in common.

Only sets that can have a partner at all get signatures: one with too many
shingles that no other set has is set aside first. The sets of a family are
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.config import fits_broadcast, reliable_checkpoint
from epiclime.llm.blocks import compare_groups
from epiclime.llm.common import list_column, slices, table, text_bytes
from epiclime.llm.components import connected_components
from epiclime.llm.hashing import PLAIN_WORDS, mix, shingles, words

SHINGLE_WORDS = 5

# Two sets link when 100 * intersection >= 80 * union. Sets of sizes a <= b then differ in at
# most (a + b) / 9 shingles, b is at most 1.25 * a, and each shares at least 0.8 of its shingles.

#: Share of the shingles' domain over which shingles of a single set are counted. It has to
#: exceed the 0.2 that a set with a partner may have for itself.
PROBED = 0.3
#: Sets below this size have one partition for each shingle.
SMALL = 64
#: The pairs of a partition's quarters.
FIRST, SECOND = np.triu_indices(4, 1)
#: Families of more sets are parted by rare shingles. Only pairs are left out, which one comparison settles:
#: families grow with the table, so a higher limit would let the share of parted sets grow too.
LARGE_FAMILY = 2
#: Most shingles whose frequency is broadcast: those that make up more than this part of all.
FREQUENT = 200_000
#: Total number of shingles in a block of sets that one task compares.
BLOCK_SHINGLES = 2_000_000


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, as sorted hashes one text after another, and their numbers.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of fewer words than a shingle is one shingle; without words it has none.
    """
    hashes, counts = shingles(*words(*text_bytes(column), PLAIN_WORDS, lower=True), SHINGLE_WORDS)
    row = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[: len(row)]
    return hashes[new], np.bincount(row[new], minlength=len(counts))


def _set_hashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)))])
    ends = np.cumsum(counts)
    return mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def bands(n: int) -> list[tuple[int, int]]:
    """(band, number of partitions) for each band in which a set of ``n`` shingles may meet a partner.

    A band spans sizes up to the square root of two times its least; a set
    belongs to its own and, if a larger partner can lie there, to the next ones.
    """
    own = -1 if n < SMALL else int(2 * np.log2(n / SMALL) + 1e-9)
    top = -1 if 1.25 * n < SMALL else int(2 * np.log2(1.25 * n / SMALL) + 1e-9)
    # At most (a + b) / 9 / 3 partitions can hold three differences; three more are to spare.
    return [(b, 0 if b < 0 else int(SMALL * 2 ** ((b + 1) / 2) / 13.5) + 3) for b in range(own, top + 1)]


def signatures(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of one set (sorted distinct hashes), and the band of each."""
    out, of = [], []
    for band, partitions in bands(len(hashes)):
        salt = np.uint64(band + 2)
        if not partitions:
            # Partitions in order, each with one shingle: n / 4 differences can't hit all of n / 4 + 1.
            out.append(mix(hashes[: len(hashes) // 4 + 1] * np.uint64(67) + salt))
            of.append(np.full(len(out[-1]), band, np.int8))
            continue
        quarter = (mix(hashes) % np.uint64(4 * partitions)).astype(np.int64)
        sums = np.zeros(4 * partitions, np.uint64)
        np.add.at(sums, quarter, mix(hashes ^ salt))
        used = np.bincount(quarter, minlength=4 * partitions).reshape(-1, 4) > 0
        sums = sums.reshape(-1, 4)
        place, pair = np.nonzero(used[:, FIRST] | used[:, SECOND])
        both = mix(sums[place, FIRST[pair]] + pair.astype(np.uint64)) + sums[place, SECOND[pair]] * np.uint64(31)
        out.append(mix(both + (place * 64 + band).astype(np.uint64)))
        of.append(np.full(len(place), band, np.int8))
    return np.concatenate(out).view(np.int64), np.concatenate(of)


def _per_text(docs: DataFrame, columns: list[str], schema: str, make) -> DataFrame:
    """Run ``make(batch, hashes, counts)`` over the shingle sets of ``docs.text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                yield make(batch, *shingle_sets(batch.column("text")))

    return docs.select(*columns, "text").mapInArrow(run, schema)


def _describe(batch, hashes, counts):
    return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), pa.array(_set_hashes(hashes, counts))], names=["id", "n", "node"])


def _probe(batch, hashes, counts):
    chosen = hashes < np.uint64(int(PROBED * 2**64))
    nodes = np.repeat(_set_hashes(hashes, counts), counts)
    return pa.RecordBatch.from_arrays([pa.array(hashes[chosen].view(np.int64)), pa.array(nodes[chosen])], names=["shingle", "node"])


def _sign(batch, hashes, counts):
    ends = np.cumsum(counts)
    signed = [signatures(hashes[e - c : e]) for e, c in zip(ends, counts)]
    nodes = np.repeat(batch.column("node").to_numpy(), [len(s) for s, _ in signed])
    return pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(x)) for x in zip(*signed)), pa.array(nodes)], names=["signature", "band", "node"])


def _count(batch, hashes, counts):
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], names=["shingle"])


def rarest(hashes: np.ndarray, counts: np.ndarray, frequent: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest fifth of each set's shingles and one more, and how many these are.

    ``frequent`` holds sorted hashes and ``times`` their frequencies; all others
    count as rarer. Of two similar sets, each has at most a fifth of its
    shingles for itself, so the rarest one in common is among these in both.
    """
    place = np.minimum(np.searchsorted(frequent, hashes), max(len(frequent) - 1, 0))
    known = frequent[place] == hashes if len(frequent) else np.zeros(len(hashes), bool)
    often = np.where(known, times[place], 0) if len(frequent) else np.zeros(len(hashes), np.int64)
    ordered = hashes[np.lexsort((hashes, often, np.repeat(np.arange(len(counts)), counts)))]
    n = np.where(counts > 0, counts // 5 + 1, 0)
    first = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts) < np.repeat(n, counts)
    return ordered[first], n


def _carry(batch, hashes, counts):
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
    return pa.RecordBatch.from_arrays([batch.column("buckets"), batch.column("node"), pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64)))], names=["buckets", "node", "shingles"])


def _link(table: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch | None:
    """Links between sets, as each set's smallest reachable node within the two blocks."""
    place = left if left is right else np.concatenate([left, right])
    some = table.slice(place.min(), place.max() + 1 - place.min()).take(pa.array(place - place.min()))
    sets, nodes = some.column("shingles").combine_chunks(), some.column("node").to_numpy()
    size = sets.value_lengths().to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(size)), size)
    _, shingle, spread = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    owners = owner[np.argsort(shingle, kind="stable")]  # of each shingle, one after another
    first = np.cumsum(spread) - spread
    start = np.cumsum(size) - size
    label = np.arange(len(size))
    for x in range(len(left)):
        mine = shingle[start[x] : start[x] + size[x]]
        mine = mine[spread[mine] > 1]
        n = spread[mine]
        at = np.repeat(first[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(owners[at], minlength=len(size))
        linked = np.flatnonzero(100 * common >= 80 * (size + size[x] - common))
        joined = np.unique(label[linked])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    least = np.full(len(size), np.iinfo(np.int64).max)
    np.minimum.at(least, label, nodes)
    least = least[label]
    moved = least != nodes
    return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(least[moved])], names=["a", "b"]) if moved.any() else None


def _sharing(signed: DataFrame) -> DataFrame:
    """The rows of ``signed`` (``signature``, ``member``, ...) whose signature others have too, with its ``least`` member instead."""
    shared = signed.groupBy("signature").agg(F.min("member").alias("least"), F.max("member").alias("most")).filter("least < most")
    return reliable_checkpoint(signed.join(shared, "signature").drop("signature", "most").distinct())


def _families(near: DataFrame) -> DataFrame:
    return connected_components(near.select(F.col("member").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "member")


def _part_by_rare_shingles(texts: DataFrame) -> DataFrame:
    """``member`` and ``part`` for sets that share one of their rarest shingles with others of a family.

    ``texts`` has each set's ``node`` and ``families``; a ``member`` is a hash of one of these and the node.
    """
    counted = reliable_checkpoint(_per_text(texts, [], "shingle long", _count).groupBy("shingle").agg(F.count("*").alias("times")))
    total = counted.agg(F.sum("times")).first()[0] or 0
    # No more than FREQUENT shingles can each make up more than this part of the total.
    often = counted.filter(F.col("times") > max(1, total / FREQUENT)).toArrow()
    hashes = often.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    frequent = texts.sparkSession.sparkContext.broadcast((hashes[order], often.column("times").to_numpy()[order]))

    def file(batch, hashes, counts):
        found, n = rarest(hashes, counts, *frequent.value)
        return pa.RecordBatch.from_arrays([batch.column("families"), batch.column("node"), list_column(found.view(np.int64), n, pa.int64())], names=["families", "node", "shingles"])

    filed = _per_text(texts, ["families", "node"], "families array<long>, node long, shingles array<long>", file)
    filed = filed.select(F.explode("families").alias("component"), "node", "shingles").select("component", "node", F.explode("shingles").alias("shingle"))
    # Each family is parted on its own, so that sets outside it can't chain its parts.
    signed = filed.select(F.xxhash64("component", "shingle").alias("signature"), F.xxhash64("component", "node").alias("member"))
    return _families(_sharing(signed)).toDF("member", "part")


def near_duplicate_texts(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Per document: ``key``, ``n_shingles`` and ``component_id``, the smallest key reachable by links.

    Texts link when the Jaccard similarity of their sets of five-word shingles
    is at least 0.8. Null and empty texts have no shingles and link with nothing.
    """
    own = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    described = reliable_checkpoint(_per_text(own, ["id"], "id long, n long, node long", _describe))
    # Texts with the same set are one node from here on, read from one of them.
    nodes = described.filter("n > 0").groupBy("node").agg(F.first("n").alias("n"), F.min("id").alias("id"))

    probes = _per_text(own, [], "shingle long, node long", _probe)
    alone = probes.groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("other")).filter("node = other")
    alone = alone.groupBy("node").agg(F.count("*").alias("n_alone"))
    able = reliable_checkpoint(nodes.join(alone, "node", "left").filter("n >= 4 AND 5 * coalesce(n_alone, 0) <= n").select("id", "node"))

    def texts_of(rows: DataFrame) -> DataFrame:
        return own.join(F.broadcast(rows) if fits_broadcast(rows) else rows, "id")

    # Sets that share signatures form a family, in each band apart: a pair that links meets in one band.
    signed = _per_text(texts_of(able), ["node"], "signature long, band byte, node long", _sign)
    near = _sharing(signed.select("signature", "node", F.xxhash64("node", "band").alias("member")))
    members = near.select("member", "node").distinct().join(_families(near), "member")
    large = members.groupBy("component").agg(F.count("*").alias("sets")).filter(F.col("sets") > LARGE_FAMILY).select("component", F.lit(True).alias("is_large"))
    members = reliable_checkpoint(members.join(large, "component", "left").select("node", "component", "is_large"))
    if not members.filter("is_large").isEmpty():
        parted = members.filter("is_large").groupBy("node").agg(F.collect_set("component").alias("families"))
        parts = _part_by_rare_shingles(texts_of(able.join(parted, "node")))
        # A set of a large family that shares no rare shingle has no partner there.
        members = members.withColumn("member", F.xxhash64("component", "node")).join(parts, "member", "left").filter("is_large IS NULL OR part IS NOT NULL")
        members = members.withColumn("component", F.when(F.col("is_large"), F.col("part")).otherwise(F.col("component")))
    members = reliable_checkpoint(members.groupBy("node").agg(F.collect_set("component").alias("buckets")).join(able, "node"))

    sets = _per_text(texts_of(members), ["buckets", "node"], "buckets array<long>, node long, shingles array<long>", _carry)
    links = compare_groups(sets.select(F.explode("buckets").alias("bucket"), "node", "shingles"), _link, "a long, b long", "size(shingles)", BLOCK_SHINGLES)
    classes = connected_components(links)

    joined = nodes.select("node", "id").join(classes, "node")
    named = joined.join(joined.groupBy("component").agg(F.min("id").alias("component_id")), "component").select("node", "component_id")
    copies = nodes.join(named, "node", "left").select("node", F.coalesce("component_id", "id").alias("component_id"))
    return described.join(copies, "node", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce(F.when(F.col("n") > 0, F.col("component_id")), "id").alias("component_id")
    )


def document_duplicates_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Near-duplicates among all documents."""
    return near_duplicate_texts(table(spark, warehouse, "documents"), "doc_id")
