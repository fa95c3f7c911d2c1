"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A run of three letters is bound
into one vector by rotating each letter's vector by its place and multiplying
them; a text is the weighted sum of its runs' vectors, a language the sum of
its texts. A text gets the language whose vector has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.llm.common import bounded_sample, crc_remainder, slices, table

UNKNOWN = "und"
#: Cosines of unrelated texts scatter around 0 with a standard deviation of 1 / sqrt(DIMENSIONS).
DIMENSIONS = 4096
#: A text with a smaller cosine resembles no learnt language: four of those standard deviations. Texts of
#: known languages score more from ``LEAST_LENGTH`` on, even if they only repeat one word.
LEAST_SCORE = 0.0625
#: Fewer characters than this are too little evidence to tell a known language from an unknown one.
LEAST_LENGTH = 50
_LETTERS = 4096  # letters whose code points agree modulo this share a vector
_RUNS_AT_ONCE = 2048  # bounds the memory that their vectors take


def _few_texts(whole: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that neither its texts nor their vectors take much memory."""
    for batch in slices(whole, "text", 1 << 19):
        for start in range(0, batch.num_rows, 1024):
            yield batch.slice(start, 1024)


@lru_cache(maxsize=1)
def _letter_vectors() -> list[np.ndarray]:
    """Letters' vectors for the first, second and third place of a run; row 0 is the gap between words."""
    plain = np.random.default_rng(7).integers(0, 2, (_LETTERS, DIMENSIONS), np.int8) * 2 - 1
    # Three views of one array, which begins with the last two columns once more.
    padded = np.concatenate([plain[:, -2:], plain], axis=1)
    return [padded[:, 2 - place : 2 - place + DIMENSIONS] for place in range(3)]


@lru_cache(maxsize=1)
def _letter_numbers() -> np.ndarray:
    """For each code point its letter's row, or 0 for anything but a letter."""
    points = np.arange(0x110000, dtype=np.int32)
    letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return np.where(letter, 1 + points % (_LETTERS - 1), 0).astype(np.int16)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One vector of unit length for each text; zero for a text without a letter."""
    row, run = [], []
    for i, text in enumerate(texts):
        letters = _letter_numbers()[np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)].astype(np.int64)
        letters = letters[np.append(True, (letters[1:] != 0) | (letters[:-1] != 0))]  # one gap between words
        if letters.any():
            runs, n = np.unique((letters[:-2] * _LETTERS + letters[1:-1]) * _LETTERS + letters[2:], return_counts=True)
            run.append(runs)
            row.append((i, np.sqrt(n)))
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    if run:
        runs, place = np.unique(np.concatenate(run), return_inverse=True)
        first, second, third = _letter_vectors()
        order = np.argsort(place, kind="stable")
        place, owner = place[order], np.repeat(np.arange(len(row)), [len(n) for _, n in row])[order]
        weight = np.concatenate([n for _, n in row])[order]
        sums = np.zeros((len(row), DIMENSIONS), np.float32)
        for start in range(0, len(runs), _RUNS_AT_ONCE):
            some = runs[start : start + _RUNS_AT_ONCE]
            bound = first[some // _LETTERS**2]
            bound *= second[some // _LETTERS % _LETTERS]
            bound *= third[some % _LETTERS]
            here = slice(*np.searchsorted(place, [start, start + len(some)]))
            weights = np.zeros((len(row), len(some)), np.float32)
            weights[owner[here], place[here] - start] = weight[here]
            sums += weights @ bound.astype(np.float32)
        sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        out[[i for i, _ in row]] = sums
    return out


def learn_profiles(docs: DataFrame, key: str, training_rows: int = 5_000) -> dict[str, np.ndarray]:
    """A vector for each language of ``docs.lang``, from a sample of about ``training_rows`` documents of each.

    A language with fewer documents is learnt from all of them. Rows without a language or without letters teach nothing.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for whole in batches:
            for batch in _few_texts(whole):
                for lang, vector in zip(batch.column("lang").to_pylist(), text_vectors(batch.column("text").to_pylist())):
                    sums[lang] = sums.get(lang, 0) + vector
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.astype(float) for v in sums.values()], pa.list_(pa.float64()))], names=["lang", "vector"])

    sample = bounded_sample(docs.select(key, "text", "lang").filter(F.col("lang").isNotNull()), key, training_rows, "lang")
    parts = sample.select("text", "lang").mapInArrow(add_up, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
    # A few thousand numbers for each language come back.
    profiles: dict[str, np.ndarray] = {}
    for lang, pos, x in sums.collect():
        profiles.setdefault(lang, np.zeros(DIMENSIONS))[pos] = x
    return {lang: v / norm for lang, v in sorted(profiles.items()) if (norm := np.linalg.norm(v)) > 0}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], keep: list[str] | None = None, into: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The columns ``keep`` (all, if not given) and, named by ``into``, the language and its cosine (0 to 1).

    A null text or one without a letter is ``und`` with score 0, as is every
    text where no language has been learnt. Equal cosines give the first
    language in alphabetical order.
    """
    names = list(profiles)
    matrix = docs.sparkSession.sparkContext.broadcast(np.array([profiles[n] for n in names], np.float32).reshape(len(names), DIMENSIONS))
    keep = [c for c in keep or docs.columns if c not in into]
    schema = docs.select(*keep).schema.add(into[0], "string").add(into[1], "double")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _few_texts(whole):
                vectors = text_vectors(batch.column("text").to_pylist())
                known = vectors.any(axis=1) & bool(names)
                cosines = vectors @ matrix.value.T if names else np.zeros((len(vectors), 1))
                best = cosines.argmax(axis=1)
                score = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0).astype(float)
                lang = [names[b] if k else UNKNOWN for b, k in zip(best, known)]
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [pa.array(lang, pa.string()), pa.array(score)], names=schema.names)

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(apply, schema)


def document_language_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out from learning."""
    docs = table(spark, warehouse, "documents").select("doc_id", "text", "lang")
    profiles = learn_profiles(docs.filter(crc_remainder("doc_id", 3) != 1), "doc_id")
    found = identify(docs.select("doc_id", "text"), profiles, keep=["doc_id"])
    return found.select("doc_id", (crc_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
