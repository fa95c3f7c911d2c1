"""Byte-level BPE: texts to token ids and back to the exact bytes.

The ranks come from a local rank file, read once and sent to the tasks (a
vocabulary has a fixed size). Long texts are cut at places that no match of
the split pattern can span, so that memory stays bounded and ids don't change.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiclime.llm.common import slices, table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A single space between two visible characters always starts a match of its own.
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
_PIECE_CHARS = 1 << 16


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def pieces(text: str, size: int = _PIECE_CHARS) -> Iterator[str]:
    """Cut a long text at safe places, each piece being at least ``size`` long where one follows."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text", pattern: str = SPLIT_PATTERN, decode: bool = False) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers) to ``docs``.

    The text column itself is left out; ``decode_tokens`` gives it back. A null
    or empty text has no tokens. Special tokens are never produced. With
    ``decode``, the ids are decoded again at once, into ``decoded``.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    keep = [c for c in docs.columns if c not in (text, "n_tokens", "token_ids", "decoded")]
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())]
    schema = T.StructType([docs.schema[c] for c in keep] + (added if decode else added[:2]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoding(ranks.value, pattern)
        for whole in batches:
            for batch in slices(whole, text, 1 << 20):
                ids = [np.array([i for p in pieces(t or "") for i in encoder.encode_ordinary(p)], "<u4") for t in batch.column(text).to_pylist()]
                columns = [batch.column(c) for c in keep] + [pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())]
                if decode:
                    columns.append(pa.array([encoder.decode_bytes(x.tolist()) for x in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*keep, text).mapInArrow(encode, schema)


def decode_tokens(tokens: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded``, the exact bytes that ``token_ids`` stand for (none for null)."""
    with open(rank_file, "rb") as f:
        ranks = tokens.sparkSession.sparkContext.broadcast(f.read())
    keep = [c for c in tokens.columns if c != "decoded"]
    schema = T.StructType([tokens.schema[c] for c in keep] + [T.StructField("decoded", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoding(ranks.value, pattern)
        for whole in batches:
            for batch in slices(whole, "token_ids", 1 << 20):
                texts = [encoder.decode_bytes(np.frombuffer(x or b"", "<u4").tolist()) for x in batch.column("token_ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [pa.array(texts, pa.binary())], names=schema.names)

    return tokens.select(*keep).mapInArrow(decode, schema)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the bytes they decode to."""
    docs = table(spark, warehouse, "documents").select("doc_id", "text")
    return encode_documents(docs, default_rank_file(), decode=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
