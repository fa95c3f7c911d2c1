"""The jobs on tables that are empty or hold only nulls, and the whole corpus pipeline."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from epiclime.llm import byte_bpe, contamination, html_text, language, licenses, mixing, quality, text_duplicates, token_alignment, urls, vector_duplicates, vector_search

JOBS = {
    html_text.page_text_job: "pages",
    urls.url_verdicts_job: "pages",
    licenses.document_licenses_job: "documents",
    text_duplicates.document_duplicates_job: "documents",
    byte_bpe.token_digests_job: "documents",
    language.document_language_job: "documents",
    quality.document_quality_job: "documents",
    mixing.mixed_documents_job: "documents",
    vector_duplicates.embedding_duplicates_job: "embeddings",
    token_alignment.token_alignment_job: "documents",
    contamination.contaminated_documents_job: "documents",
}


@pytest.fixture(scope="module", params=[0, 20])
def hollow(request, spark, tiny, tmp_path_factory):
    """A warehouse whose tables have the given number of rows, all columns but the ids null."""
    folder = str(tmp_path_factory.mktemp("hollow"))
    for name in ("documents", "labels", "pages", "embeddings", "benchmark"):
        rows = spark.read.parquet(os.path.join(tiny, f"{name}.parquet")).limit(request.param)
        ids = [f.name.endswith("_id") for f in rows.schema]
        columns = [F.col(f.name) if i else F.lit(None).cast(f.dataType).alias(f.name) for f, i in zip(rows.schema, ids)]
        rows.select(*columns).write.parquet(f"{folder}/{name}.parquet")
    return folder, request.param


def test_jobs_on_empty_and_null_tables(spark, hollow):
    folder, rows = hollow
    for job in JOBS:
        assert job(spark, folder).count() == rows, job.__name__
    assert vector_search.embedding_neighbours_job(spark, folder).count() == 0
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_pipeline_keeps_one_of_each_good_text(spark, tiny):
    rows = corpus_pipeline.run(spark, tiny).collect()
    kept = {r["doc_id"] for r in rows}
    assert len(kept) == len(rows) and all(r["exact"] for r in rows)
    assert [r["mix_position"] for r in rows] == sorted(r["mix_position"] for r in rows)
    groups = {r["doc_id"]: r["component_id"] for r in text_duplicates.document_duplicates_job(spark, tiny).collect()}
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(os.path.join(tiny, "labels.parquet")).collect()}
    good = {groups[d] for d, q in labels.items() if q == 1}
    assert good <= {groups[d] for d in kept}
    assert not [d for d in kept if labels.get(d) == 0]


def test_tokens_come_in_the_order_of_the_mixture(spark):
    texts = [(i, f"text {i}", "small" if i % 10 == 0 else "large") for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").cache()
    rows = corpus_pipeline.encode(spark, mixed.repartition(5, "doc_id"), "").collect()
    assert [r["doc_id"] for r in rows] == [r["doc_id"] for r in sorted(mixed.collect(), key=lambda r: r["mix_position"])]
    assert all(r["exact"] for r in rows)


def test_very_short_texts_stay_in_the_corpus(spark):
    words = {"fr": "avec les dans pour cette sont mais comme nous leur", "en": "with the from this have which their about water people"}
    texts = [(i, f"{text} {text}", lang) for i, (lang, text) in enumerate(words.items())] + [(2, "Xq.", None), (3, "12", None), (4, None, "en")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [0, 1, 2]


def test_texts_in_unknown_scripts_leave_the_corpus(spark):
    rng = random.Random(4)
    words = {"fr": "avec les dans pour cette sont mais comme nous leur", "en": "with the from this have which their about water people"}
    texts = [(i, " ".join(rng.choices(words[lang].split(), k=20)), lang) for i, lang in enumerate(["fr", "en"] * 20)]
    # Made up for the test: random letters of scripts that no document is marked with.
    texts += [(100 + i, "".join(rng.choices([" ", *map(chr, range(first, first + 25))], k=500)), None) for i, first in enumerate([0x3B1, 0x430, 0x5D0, 0x10D0] * 10)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == list(range(40))


def test_documents_landed_twice_are_kept_once(spark):
    texts = [(1, "one two three four five six"), (1, "one two three four five six"), (2, "one two three four five six"), (3, "another text"), (4, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()) == [1, 3, 4]
