"""How two tokenizers cut the same texts: common boundaries, and which ids stand for each other.

Both tokenizers' ids stand for bytes of the text. Where a token of each ends at
the same byte, the two are linked, and a group of tokens ends that both sides
cut out alike. Within a task, all of it is work on Arrow columns: the lists of
ids are flattened, running sums of the tokens' lengths give the bytes they end
at, and a hash join on these ends finds the links. Links are counted by pair of
ids in each task first; Spark adds the counts up.

Of two tokens that end together, one ends with all of the other. A pair of
vocabularies has few such pairs of ids, whatever the number of texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiclime.config import run_folder
from epiclime.llm.byte_bpe import SPLIT_PATTERN, pieces
from epiclime.llm.common import list_column, slices, table

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

_SPACE = "▁"


def _byte_level_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it is visible, else one beyond U+00FF."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _byte_level(source: bytes):
    """The encoder of a byte-level BPE file, and the bytes of each id.

    Its merges are listed in the order of their ids, so that the ids serve as ranks.
    """
    import tiktoken

    model, letters = json.loads(source), _byte_level_letters()
    special = {t["content"] for t in model["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    tokens = [b""] * (1 + max(ranks.values()))
    for token, i in ranks.items():
        tokens[i] = token
    return tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), pa.array(tokens, pa.large_binary())


@lru_cache(maxsize=2)
def _piece_model(source: bytes):
    """The encoder of a piece model, and the bytes of each id."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=source)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace(_SPACE, " ").encode() for i, name in enumerate(names)]
    return model, pa.array(tokens, pa.large_binary())


def _encode(texts: list[str | None], byte_level, piece_model) -> list[pa.ListArray]:
    """Ids of a space and each text by both encoders. Long texts are cut where neither joins bytes across."""
    parts = [list(pieces(f" {text}")) if text else [] for text in texts]
    row = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
    parts = list(chain.from_iterable(parts))
    out = []
    # The piece model puts the space before a part itself.
    for ids in (map(byte_level.encode_ordinary, parts), piece_model.encode([p[1:] for p in parts], num_threads=1)):
        ids = [np.array(i, np.int64) for i in ids]
        counts = np.bincount(row, [len(i) for i in ids], len(texts)).astype(np.int64)
        out.append(list_column(np.concatenate([np.zeros(0, np.int64), *ids]), counts, pa.int64()))
    return out


def _spelled(texts: list[str | None], ids: pa.ListArray, tokens: pa.Array) -> np.ndarray:
    """Whether each text's tokens, joined, are a space and the text."""
    joined = tokens.take(ids.flatten())
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(joined).to_numpy())])[ids.offsets.to_numpy()]
    data = memoryview(joined.buffers()[2] or b"").cast("B")
    return np.array([bool(t) and data[a:b] == f" {t}".encode() for t, a, b in zip(texts, ends, ends[1:])], bool)


def _only(ids: pa.ListArray, rows: np.ndarray) -> pa.ListArray:
    """The same lists, but empty ones outside ``rows``."""
    if rows.all():
        return ids
    counts = ids.value_lengths().to_numpy()
    return list_column(ids.flatten().to_numpy()[np.repeat(rows, counts)], counts * rows, pa.int64())


def align(first: pa.ListArray, second: pa.ListArray, first_tokens: pa.Array, second_tokens: pa.Array) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Links between two lists of ids of each row, which stand for the same bytes.

    The table has ``end`` and, in order, the places ``first`` and ``second`` of
    linked tokens among all of their side. The arrays hold the group of each
    token, counted over all rows.
    """
    sides = []
    for name, ids, tokens in (("first", first, first_tokens), ("second", second, second_tokens)):
        # Rows before have as many bytes on both sides, so running sums over all rows agree; the row's number keeps rows apart.
        end = pc.cumulative_sum(pc.binary_length(tokens.take(ids.flatten())))
        sides.append(pa.table({"end": pc.add(end, pc.list_parent_indices(ids)), name: np.arange(len(end))}))
    links = sides[0].join(sides[1], "end", join_type="inner", use_threads=False)
    links = links.take(pa.array(np.lexsort([links.column(c).to_numpy() for c in ("second", "first")])))
    ends = links.column("end").to_numpy()
    ends = ends[np.append(True, ends[1:] != ends[:-1])[: len(ends)]]
    return links, *(np.searchsorted(ends, s.column("end").to_numpy()) for s in sides)


def _group_digests(first: pa.ListArray, second: pa.ListArray, groups: tuple[np.ndarray, np.ndarray], labels: pa.Array) -> list[str]:
    """SHA-256 of each row's groups, written ``a1,a2|b1;a3|b2,b3``; empty for a row without tokens."""
    a, b = (x.flatten().to_numpy() for x in (first, second))
    last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in groups)
    place_a = np.arange(len(a)) + np.searchsorted(groups[1], groups[0], side="left")
    place_b = np.arange(len(b)) + np.searchsorted(groups[0], groups[1], side="right")
    written = np.empty(len(a) + len(b), np.int64)
    written[place_a] = 3 * a + last_a
    written[place_b] = 3 * b + 2 * last_b
    text = labels.take(pa.array(written))
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False))])
    data = memoryview(text.buffers()[2] or b"").cast("B")
    last = first.offsets.to_numpy().astype(np.int64) + second.offsets.to_numpy()
    return [sha256(data[ends[x] : ends[y] - 1]).hexdigest() if y > x else "" for x, y in zip(last, last[1:])]


def align_tokenizers(docs: DataFrame, key: str, text: str, byte_level_file: str, piece_file: str) -> DataFrame:
    """Per row: ``key``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and ``links``.

    A is a byte-level BPE file, given a space and the text; B is a piece model,
    which puts the space there itself. Special tokens are never produced. Each
    link is the pair of ids as one number, ``pair_of``. Rows have no tokens if
    the text is null or empty, or can't be spelled by one of the tokenizers.
    """
    sources = []
    for path in (byte_level_file, piece_file):
        with open(path, "rb") as f:
            sources.append(docs.sparkSession.sparkContext.broadcast(f.read()))
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *T.StructType.fromDDL("n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_level, tokens_a = _byte_level(sources[0].value)
        piece_model, tokens_b = _piece_model(sources[1].value)
        # An id is followed by a comma, or ends its side of a group.
        labels = pa.array([f"{i}{mark}" for i in range(max(len(tokens_a), len(tokens_b))) for mark in ",|;"], pa.large_string())
        for whole in batches:
            for batch in slices(whole, "text", 1 << 19):
                texts = batch.column("text").to_pylist()
                ids = _encode(texts, byte_level, piece_model)
                rows = _spelled(texts, ids[0], tokens_a) & _spelled(texts, ids[1], tokens_b)
                lists = [_only(side, rows) for side in ids]
                links, *groups = align(*lists, tokens_a, tokens_b)
                a, b = (x.flatten().take(links.column(c).combine_chunks()) for x, c in zip(lists, ("first", "second")))
                row = pc.list_parent_indices(lists[0]).take(links.column("first").combine_chunks()).to_numpy()
                n_links = np.bincount(row, minlength=len(texts))
                ends = links.column("end").to_numpy()
                n_groups = np.bincount(row[np.append(True, ends[1:] != ends[:-1])[: len(ends)]], minlength=len(texts))
                pairs = a.to_numpy() * len(tokens_b) + b.to_numpy()
                columns = [batch.column(0), *(x.value_lengths().cast(pa.int64()) for x in lists), pa.array(n_groups, pa.int64())]
                columns += [pa.array(_group_digests(*lists, groups, labels), pa.string()), list_column(pairs, n_links, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(F.col(key), F.col(text).alias("text")).mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``n``, how many links of all texts are of this pair of ids.

    Each task counts its own links first; what it holds is bounded by the pairs that exist.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pa.table({"pair": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        for batch in batches:
            part = pa.table({"pair": batch.column("links").flatten()}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            both = pa.concat_tables([total, part.rename_columns(["pair", "n"])])
            total = both.group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])
        yield from total.combine_chunks().to_batches()

    return aligned.select("links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, n_second: int) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    A link's count is that of its pair over all texts, ``count_sum`` their sum.
    A link is best if no pair with the same id of the second tokenizer, which
    has ``n_second`` ids, counts more.
    """
    found = pair_counts(aligned).toArrow().sort_by("pair")  # bounded by the vocabularies
    pair, n = (found.column(c).to_numpy() for c in ("pair", "n"))
    most = np.zeros(n_second, np.int64)
    np.maximum.at(most, pair % n_second, n)
    known = aligned.sparkSession.sparkContext.broadcast((pair, n, n == most[pair % n_second]))
    keep = [c for c in aligned.columns if c != "links"]
    schema = aligned.select(*keep).schema.add("n_links", "long").add("n_best", "long").add("count_sum", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = known.value
        for batch in batches:
            links = batch.column("links")
            at = np.searchsorted(pair, links.flatten().to_numpy())
            ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[at].astype(np.int64))])[ends]) for x in (best, n)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), links.value_lengths().cast(pa.int64()), *map(pa.array, sums)], names=schema.names)

    return aligned.mapInArrow(run, schema)


def token_alignment_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per document: tokens of both tokenizers, the groups and links between them, and how common these links are."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL_FILE, PIECE_FILE)]
    folder = run_folder(spark, "token_alignment")
    # Both passes over the links read them from here, so that texts are encoded once.
    align_tokenizers(table(spark, warehouse, "documents"), "doc_id", "text", *files).write.parquet(f"{folder}/links")
    with open(files[1], "rb") as f:
        n_pieces = len(_piece_model(f.read())[1])
    scored = score_links(spark.read.parquet(f"{folder}/links"), n_pieces)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
