"""Near-duplicate embeddings by lattice hashing.

Vectors are projected to eight random directions and hashed to the nearest
point of the E8 lattice, in several tables with directions of their own. Each
vector is filed under its cell and the next nearest one, so that neighbours on
both sides of a border still meet; the cosine then decides.

The more vectors there are, the more lattices make up a cell, and the more
tables there are to make up for it. So a vector meets about as many unrelated
ones in a large collection as in a small one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.config import reliable_checkpoint
from epiclime.llm.blocks import compare_groups, least_reachable
from epiclime.llm.common import list_column, table
from epiclime.llm.components import connected_components
from epiclime.llm.hashing import mix
from epiclime.llm.lattice import nearest_points

#: Cells of a lattice that a vector is filed under, and the spread of projected unit vectors in lattice units.
CELLS = 2
SPREAD = 0.5
#: With these, the likelihood that two vectors share a cell of one lattice: at a cosine of 0.93, and unrelated ones.
NEAR_MEET = 0.69
FAR_MEET = 0.015
#: Share of the pairs of cosine 0.93 that may be missed, and about the most unrelated vectors that each is compared with.
MISSED = 0.005
COMPARED = 2000


def lattices_and_tables(rows: int) -> tuple[int, int]:
    """Lattices that make up a cell, and tables of such cells, for groups of up to ``rows`` vectors."""
    lattices = 1
    while True:
        tables = math.ceil(math.log(MISSED) / math.log(1 - NEAR_MEET**lattices))
        if tables * FAR_MEET**lattices * rows <= COMPARED:
            return lattices, tables
        lattices += 1


def usable(vector: str) -> Column:
    """True for vectors that have a direction: no null or non-finite component, not all zero."""
    finite = f"forall({vector}, x -> x IS NOT NULL AND abs(x) < double('infinity') AND NOT isnan(x))"
    return F.expr(f"coalesce({vector} IS NOT NULL AND {finite} AND exists({vector}, x -> x <> 0), false)")


def unit_rows(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """A column of equally long lists as rows of unit length, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cell_keys(units: np.ndarray, group: np.ndarray, lattices: int, tables: int) -> np.ndarray:
    """Hashes of the cells of each vector: rows x tables x cells. ``group`` keeps groups apart."""
    choices = np.array(list(product(range(CELLS), repeat=lattices)))
    out = np.empty((len(units), tables, len(choices)), np.int64)
    for t in range(tables):
        key = mix(group.astype(np.uint64) * np.uint64(tables) + np.uint64(t))[:, None]
        for n in range(lattices):
            directions = np.random.default_rng([t, units.shape[1], n]).normal(0, SPREAD, (units.shape[1], 8))
            cells = nearest_points(units @ directions)[:, choices[:, n]].astype(np.uint64)
            for i in range(8):
                key = mix(key * np.uint64(31) + cells[:, :, i])
        out[:, t] = key.view(np.int64)
    return out


def vector_links(vectors: DataFrame, threshold: float, rows: int) -> DataFrame:
    """Pairs' counts and spanning links among ``node`` (long), ``label`` (long), ``vector``, ``copies``.

    ``rows`` is about the largest number of vectors of one label. Returns
    ``node``, ``n_links`` (copies of the linked vectors found in one group) and
    ``least`` (the smallest node reached there). Each linked pair counts in one
    group only, however many cells it shares.
    """
    lattices, tables = lattices_and_tables(rows)

    per_table = CELLS**lattices

    def find_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for n in np.unique(lengths):
                part = batch.filter(pa.array(lengths == n))
                units, label = unit_rows(part.column("vector"), n), part.column("label").to_numpy()
                cells = cell_keys(units, label * 4099 + n, lattices, tables).ravel()
                lists = list_column(cells, np.full(len(units), tables * per_table), pa.int64())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("node", "mark", "copies", "vector")), lists], names=["node", "mark", "copies", "vector", "cells"])

    def prepare(rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """The table, its vectors' components at unit length one after another, and where each vector starts."""
        vectors = rows.column("vector").combine_chunks()
        lengths, x = vectors.value_lengths().to_numpy(), np.empty(len(vectors.flatten()))
        starts = np.concatenate([[0], np.cumsum(lengths)])
        for n in np.unique(lengths):
            alike = lengths == n
            x[np.repeat(alike, lengths)] = unit_rows(vectors.filter(pa.array(alike)), n).ravel()
        return rows, x, starts

    def compare(ready: tuple[pa.Table, np.ndarray, np.ndarray], left: np.ndarray, right: np.ndarray) -> pa.RecordBatch | None:
        rows, x, starts = ready
        place = left if left is right else np.concatenate([left, right])
        first, last = place.min(), place.max() + 1
        units = x[starts[first] : starts[last]].reshape(last - first, -1)[place - first]
        linked = units @ units.T >= threshold
        np.fill_diagonal(linked, False)
        if left is not right:
            linked[: len(left), : len(left)] = linked[len(left) :, len(left) :] = False
        keep = np.flatnonzero(linked.any(axis=1))
        if not len(keep):
            return None
        linked, some = linked[np.ix_(keep, keep)], rows.slice(first, last - first).take(pa.array(place[keep] - first))
        nodes, copies = (some.column(c).to_numpy() for c in ("node", "copies"))
        cells = some.column("cells").combine_chunks().flatten().to_numpy().reshape(-1, tables, per_table)
        # A pair counts in the first cell that it shares: the smallest one of the first table.
        bucket, turn = some.column("bucket")[0].as_py(), some.column("turn")[0].as_py()
        a, b = np.nonzero(np.triu(linked))
        for t in range(turn + 1):
            earlier = np.zeros(len(a), bool)
            for c, d in product(range(per_table), repeat=2):
                mine = cells[a, t, c]
                earlier |= (mine == cells[b, t, d]) & ((t < turn) | (mine < bucket))
            a, b = a[~earlier], b[~earlier]
        n_links = np.zeros(len(nodes), np.int64)
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (nodes, n_links, least_reachable(linked, nodes))], names=["node", "n_links", "least"])

    # Only ids are filed; a vector follows to the cells where it meets others. Repeated ids are told apart by their marks.
    kind = vectors.schema["vector"].dataType.simpleString()
    marked = vectors.withColumn("mark", F.xxhash64("label", "vector"))
    contents = marked.mapInArrow(find_cells, f"node long, mark long, copies long, vector {kind}, cells array<long>")
    filed = contents.select("node", "mark", F.posexplode("cells").alias("turn", "bucket")).withColumn("turn", F.expr(f"turn div {per_table}"))
    return compare_groups(filed, compare, "node long, n_links long, least long", contents=contents, prepare=prepare)


def near_duplicate_vectors(rows: DataFrame, key: str, vector: str, label: str, threshold: float = 0.93) -> DataFrame:
    """Per row: ``key``, ``n_links``, ``component_id`` (smallest key reachable by links) and ``kept``.

    Rows link when their labels are equal and their cosine reaches the
    threshold. Rows without a label or with an unusable vector (null, zero, or
    with null or non-finite components) link with nothing. Equal vectors are
    handled as one, with their number.
    """
    own = rows.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    usable_rows = own.filter(usable("vector") & F.col("label").isNotNull())
    classes = usable_rows.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    most = usable_rows.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    found = vector_links(classes.select("node", F.xxhash64("label").alias("label"), "vector", "copies"), threshold, most)
    found = reliable_checkpoint(found.groupBy("node", "least").agg(F.sum("n_links").alias("n_links")))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    classes = classes.join(links, "node", "left").join(components, "node", "left")
    result = own.join(classes, ["label", "vector"], "left").select(
        F.col("id").alias(key),
        F.coalesce(F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component", "node", "id").alias("component_id"),
    )
    return result.withColumn("kept", F.col(key) == F.col("component_id"))


def embedding_duplicates_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Near-duplicates among all embeddings of the same label."""
    return near_duplicate_vectors(table(spark, warehouse, "embeddings"), "vec_id", "embedding", "label")
