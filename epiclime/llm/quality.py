"""Text quality by logistic regression over hashed words and word pairs.

The model is trained by follow-the-regularised-leader updates on a bounded
sample of labelled documents, in one pass after another over sparse rows, and
then scores every whole text as a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.llm.common import bounded_sample, crc_remainder, list_column, slices, table, text_bytes
from epiclime.llm.hashing import WORDS_AND_MARKS, mix, words


_REPEATED = np.uint64(1)


@dataclass(frozen=True)
class Settings:
    """``training_rows`` bounds the labelled rows that are learnt from.

    They are gone through again and again for about ``updates`` updates, but
    no more than ``most_passes`` times.
    """

    buckets: int = 1 << 18
    training_rows: int = 16_000
    updates: int = 96_000
    most_passes: int = 50
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.002
    l2: float = 0.01


def features(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and weight of each row's distinct features, and how many a row has.

    Features are words and pairs of neighbours; runs of punctuation are words.
    A word that follows itself makes the same pair whatever the word is.
    Weights are square roots of counts, scaled to unit length for each row, so
    that long and short texts weigh alike.
    """
    data, offsets = text_bytes(column)
    hashes, counts = words(data, offsets, WORDS_AND_MARKS, lower=False)
    row = np.repeat(np.arange(len(counts)), counts)
    same = row[1:] == row[:-1]
    pairs = np.where(hashes[:-1] == hashes[1:], _REPEATED, mix(hashes[:-1] * np.uint64(3) + hashes[1:]))[same]
    keys = np.concatenate([row, row[1:][same]]) * buckets + (np.concatenate([hashes, pairs]) % np.uint64(buckets)).astype(np.int64)
    keys, n = np.unique(keys, return_counts=True)
    row, weight = keys // buckets, np.sqrt(n)
    length = np.sqrt(np.bincount(row, n, len(counts)))
    return (keys % buckets).astype(np.int32), (weight / length[row]).astype(np.float32), np.bincount(row, minlength=len(counts))


def _learn(rows: list[tuple[np.ndarray, np.ndarray, int]], s: Settings) -> np.ndarray:
    """Weights by follow-the-regularised-leader; the last one is the bias."""
    z, n = np.zeros(s.buckets + 1), np.zeros(s.buckets + 1)

    def weights(i):
        zi = z[i]
        return np.where(np.abs(zi) <= s.l1, 0.0, -(zi - np.sign(zi) * s.l1) / ((s.beta + np.sqrt(n[i])) / s.alpha + s.l2))

    for _ in range(min(s.most_passes, -(-s.updates // max(1, len(rows))))):
        for i, x, y in rows:
            w = weights(i)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - y) * x
            root = np.sqrt(n[i])
            n[i] += gradient * gradient
            z[i] += gradient - (np.sqrt(n[i]) - root) / s.alpha * w
    return weights(np.arange(s.buckets + 1)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, key: str, label: str, settings: Settings = Settings()) -> np.ndarray:
    """Weights learnt from labelled documents (all zero, if there are none).

    Rows without a label of 0 or 1 are passed over; of a repeated key the
    largest label counts.
    """
    labelled = labels.filter(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("label"))
    # A broadcast side of at most about training_rows pairs of numbers.
    sample = F.broadcast(bounded_sample(labelled, key, settings.training_rows))
    buckets = settings.buckets

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                bucket, weight, n = features(batch.column("text"), buckets)
                yield pa.RecordBatch.from_arrays([batch.column(key), batch.column("label"), list_column(bucket, n, pa.int32()), list_column(weight, n, pa.float32())], names=[key, "label", "bucket", "weight"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for i in range(batch.num_rows):
                bucket, weight = (batch.column(c)[i].values.to_numpy() for c in ("bucket", "weight"))
                rows.append((np.append(bucket, np.int32(buckets)), np.append(weight, np.float32(1)), batch.column("label")[i].as_py()))
        yield pa.RecordBatch.from_arrays([pa.array([_learn(rows, settings).tobytes()], pa.binary())], names=["weights"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(key, "text").join(sample, key).mapInArrow(extract, f"`{key}` {kind}, label int, bucket array<int>, weight array<float>")
    # The updates follow one another, so one task makes them, over the bounded sample in a fixed order.
    model = rows.repartition(1).sortWithinPartitions(F.xxhash64(key), key).mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(model[0].weights, np.float32) if model else np.zeros(buckets + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray, keep: list[str] | None = None, name: str = "score") -> DataFrame:
    """The columns ``keep`` (all, if not given) and ``name``: the likelihood (0 to 1) of label 1.

    A null or empty text gets the score of a text without features.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)  # of a fixed size
    keep = [c for c in keep or docs.columns if c != name]
    schema = docs.select(*keep).schema.add(name, "double")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = model.value.astype(np.float64)
        for whole in batches:
            for batch in slices(whole, "text"):
                bucket, weight, n = features(batch.column("text"), len(w) - 1)
                total = np.bincount(np.repeat(np.arange(len(n)), n), w[bucket] * weight, len(n)) + w[-1]
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], names=schema.names)

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(apply, schema)


#: Documents that score below this are rejected.
LEAST_SCORE = 0.3


def document_quality_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score every document; a fifth of the documents is held out from training."""
    docs = table(spark, warehouse, "documents").select("doc_id", "text")
    labels = table(spark, warehouse, "labels").filter(crc_remainder("doc_id", 5) != 0)
    scored = score(docs, train(docs, labels, "doc_id", "quality"), keep=["doc_id"])
    return scored.select(
        "doc_id", (crc_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted")
    )
