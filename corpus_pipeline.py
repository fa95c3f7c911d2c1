"""From raw documents to token ids for training, in five stages.

``run(spark, warehouse)`` reads ``documents`` (and ``labels``) of a warehouse
folder. Every stage takes all rows that the one before it kept; its result is
written to the shared folder before the next one starts, so that a lost
executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.config import fits_broadcast, reliable_checkpoint, run_folder
from epiclime.llm import byte_bpe, language, mixing, quality, text_duplicates
from epiclime.llm.common import free_name, table

#: Power of a source's size that gives its weight in the mixture.
TEMPER = 0.5


def keep_good_texts(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on ``labels``, rejects."""
    weights = quality.train(docs, table(spark, warehouse, "labels"), "doc_id", "quality")
    name = free_name(docs, "score")
    return quality.score(docs, weights, name=name).filter(F.col(name) >= quality.LEAST_SCORE).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Drop documents without a letter, or unlike every language that the documents are marked with.

    Null and empty texts go here. Texts too short to be judged stay, if they have a letter. Without
    any marked document, all are unknown.
    """
    profiles = language.learn_profiles(docs, "doc_id")
    lang, cosine = free_name(docs, "lang_pred"), free_name(docs, "cosine")
    found = language.identify(docs, profiles, into=(lang, cosine))
    alike = (F.col(cosine) >= language.LEAST_SCORE) | (F.length("text") < language.LEAST_LENGTH)
    return found.filter((F.col(lang) != language.UNKNOWN) & alike).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Of each group of near-duplicate texts, keep the document with the smallest id.

    A document that was landed several times, with the same id and text, is kept once.
    """
    groups = text_duplicates.near_duplicate_texts(docs, "doc_id")
    extra = reliable_checkpoint(groups.filter("component_id <> doc_id").select("doc_id").distinct())
    kept = docs.join(F.broadcast(extra) if fits_broadcast(extra) else extra, "doc_id", "left_anti").select(*docs.columns)
    # Only ids that occur again are compared by text, so that the other texts aren't shuffled.
    again = reliable_checkpoint(docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id"))
    if again.isEmpty():
        return kept
    few = F.broadcast(again) if fits_broadcast(again) else again
    copies = kept.join(few, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(few, "doc_id", "left_anti").unionByName(copies).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Add ``mix_position``, by which the sources interleave at their target weights."""
    weights = mixing.tempered_weights(docs, "source", TEMPER)
    return mixing.mix_positions(docs, "doc_id", "source", weights).drop("mix_block")


def encode(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Token ids of each document in the order of the mixture, and whether they decode to its exact text."""
    # Sorted before they are encoded, since sorting reads its input twice.
    rows = docs.select("doc_id", "source", "mix_position", "text").orderBy("mix_position")
    rows = rows.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    decoded = byte_bpe.encode_documents(rows, byte_bpe.default_rank_file(), decode=True)
    return decoded.select("doc_id", "source", "mix_position", "n_tokens", "token_ids", (F.sha2("decoded", 256) == F.col("digest")).alias("exact"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, warehouse: str) -> DataFrame:
    """Apply all stages to the documents of a warehouse folder; the rows come in the order of the mixture."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = table(spark, warehouse, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, warehouse).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    # Files are read by size, not by name, so the order they were written in is restored.
    return docs.orderBy("mix_position")
