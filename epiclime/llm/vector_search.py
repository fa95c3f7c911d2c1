"""Approximate nearest neighbours by beam search in graphs of shards.

Every vector lies in one shard, whose graph one task builds; the queries then
stream past it. Largest inner product becomes smallest distance by one more
coordinate, which brings all vectors of a shard to the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from epiclime.llm.common import table
from epiclime.llm.vector_duplicates import usable

#: About the number of vectors of a shard. Every query visits every shard, so shards grow with the table: there are
#: ``FEW_SHARDS`` of them until each is as large as a task's memory allows.
SHARD_ROWS = 4096
FEW_SHARDS = 32
LARGEST_SHARD = 65_536
#: The most queries answered at a time.
QUERY_ROWS = 1024


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)


class _Shard:
    """A graph over the distinct vectors of a shard, and the ids of each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        from epiclime.llm.vector_graph import VectorGraph

        self.vectors, node = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, node))
        self.ids = ids[order]
        self.count = np.bincount(node)
        self.start = np.cumsum(self.count) - self.count
        norms = (self.vectors**2).sum(axis=1)
        self.graph = VectorGraph(np.column_stack([self.vectors, np.sqrt(norms.max() - norms)]))

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
        nodes, _ = self.graph.search(np.column_stack([queries, np.zeros(len(queries))]))
        row, place = np.nonzero(nodes >= 0)
        node = nodes[row, place]
        score = (queries[row] * self.vectors[node]).sum(axis=1)
        # Of equal vectors, the k + 1 smallest ids are enough, one of which may be the query's own.
        n = np.minimum(self.count[node], k + 1)
        at = np.repeat(self.start[node] - np.cumsum(n) + n, n) + np.arange(n.sum())
        row, score, found = np.repeat(row, n), np.repeat(score, n), self.ids[at]
        other = found != ids[row]
        row, score, found = row[other], score[other], found[other]
        order = np.lexsort((found, -score, row))
        row, score, found = row[order], score[order], found[order]
        n = np.bincount(row, minlength=len(ids))
        keep = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) < k
        return pa.RecordBatch.from_arrays([pa.array(ids[row[keep]]), pa.array(found[keep]), pa.array(score[keep])], names=["query_id", "id", "score"])


def nearest_neighbours(rows: DataFrame, key: str, vector: str, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` of the ``k`` nearest found for each query.

    All rows but the query's own are candidates, nearest first by inner product
    in double precision, ties to the smaller key. Vectors that are null or zero
    or have null or non-finite components take no part, and vectors meet only
    those of their own length.
    """
    own = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks")).filter(usable("vector"))
    own = own.withColumn("length", F.size("vector"))
    n = F.count("*")
    shards = own.groupBy("length").agg(F.greatest(F.least(F.ceil(n / SHARD_ROWS), F.lit(FEW_SHARDS)), F.ceil(n / LARGEST_SHARD)).alias("shards"))
    own = own.join(shards, "length")
    stored = own.select("length", F.expr("pmod(xxhash64(id), shards)").alias("shard"), F.lit(False).alias("asks"), "id", "vector")
    # Every query visits every shard.
    queries = own.filter("asks").select("length", F.explode(F.expr("sequence(0, shards - 1)")).alias("shard"), F.lit(True).alias("asks"), "id", "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, shard, waiting = None, None, []
        for whole in batches:
            place = np.stack([whole.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "shard", "asks")])
            edges = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1), whole.num_rows]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                length, number, asks = place[:, start]
                if (length, number) != current:
                    current, shard, waiting = (length, number), None, []
                part = whole.slice(start, end - start)
                if not asks:
                    waiting.append((part.column("id").to_numpy(), _matrix(part)))
                    continue
                if shard is None and waiting:
                    shard = _Shard(np.concatenate([w[0] for w in waiting]), np.concatenate([w[1] for w in waiting]))
                    waiting = []
                for i in range(0, part.num_rows if shard else 0, QUERY_ROWS):
                    some = part.slice(i, QUERY_ROWS)
                    yield shard.nearest(some.column("id").to_numpy(), _matrix(some), k)

    # Sorted so, a task meets a shard's vectors before its queries and holds one shard at a time.
    meeting = stored.unionAll(queries).repartition("length", "shard").sortWithinPartitions("length", "shard", "asks", "id")
    found = meeting.mapInArrow(run, "query_id long, id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def embedding_neighbours_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = table(spark, warehouse, "embeddings")
    return nearest_neighbours(rows, "vec_id", "embedding", F.col("vec_id") % 20 == 0)
