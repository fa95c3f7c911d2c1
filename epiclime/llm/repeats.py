"""Runs of words that repeat with a fixed period, by a dictionary of basic factors.

The dictionary names every stretch of 1, 2, 4, 8, ... words of a text so that
equal stretches have equal names; a name of one length is a pair of names of
the length before. Where a stretch follows itself within its own length, again
and again at the same distance, these places form an arithmetic progression,
whose difference is the period of a run. A run of four periods or more holds
such a progression for the one length that is its period or up to twice that;
it begins and ends exactly where the run does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiclime.llm.common import slices, text_bytes
from epiclime.llm.hashing import PLAIN_WORDS, mix, words

#: A run has at least so many words and repeats its period so often.
LEAST_WORDS = 6
LEAST_PERIODS = 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(names: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Row, start, length and period of every run, one below the other, by row, start and period.

    ``names`` holds the words of all rows as numbers, ``counts`` how many each
    row has. Runs are as long as they can be, and a run's period is its smallest.
    """
    row = np.repeat(np.arange(len(counts)), counts)
    # Names differ between rows, so that no stretch is taken for one of another row.
    name = mix(names + mix(row.astype(np.uint64)))
    place = np.arange(len(names))
    found, length = [np.zeros((4, 0), np.int64)], 1
    while len(place):
        order = np.argsort(name, kind="stable")
        name, place = name[order], place[order]
        again = name[1:] == name[:-1]
        step = np.where(again, place[1:] - place[:-1], 0)
        # Successors at half to all of the length; shorter periods were found before.
        near = (step > length // 2) & (step <= length)
        first, period = place[:-1][near], step[near]
        order = np.argsort(first)
        first, period = first[order], period[order]
        new = np.append(True, (first[1:] != first[:-1] + 1) | (period[1:] != period[:-1]))[: len(first)]
        starts = np.flatnonzero(new)
        last = np.append(starts[1:], len(first))[: len(starts)] - 1
        start, period = first[starts], period[starts]
        found.append(np.stack([row[start], start, first[last] + length + period - start, period]))
        # Only stretches that occur again can be part of longer ones that do.
        repeated = np.append(again, False) | np.append(False, again)
        repeated = repeated[: len(place)]
        name, place = np.cumsum(np.append(True, ~again)[: len(place)])[repeated], place[repeated]
        name_at = np.zeros(len(names) + length, np.int64)
        name_at[place] = name
        both = name_at[place + length] > 0
        name, place = name[both] * (len(names) + 1) + name_at[place + length][both], place[both]
        length *= 2
    runs = np.concatenate(found, axis=1)
    runs = runs[:, runs[2] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[3])]
    runs[1] -= (np.cumsum(counts) - counts)[runs[0]]
    return runs[:, np.lexsort((runs[3], runs[1], runs[0]))]


def without_repeats(text: str, runs: np.ndarray) -> str:
    """The words of ``text``, joined by one space, without those that repeat earlier ones of a run."""
    kept = text.encode().split()
    if runs.shape[1]:
        # Past its first period, each run takes its words away.
        change = np.zeros(len(kept) + 1, np.int64)
        np.add.at(change, runs[0] + runs[2], 1)
        np.add.at(change, runs[0] + runs[1], -1)
        kept = [w for w, covered in zip(kept, np.cumsum(change).tolist()) if not covered]
    return b" ".join(kept).decode()


def collapse_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed`` in place of the text.

    Words are runs of anything but ASCII white space, numbered from 0. ``runs``
    (``start``, ``length``, ``period``) come by start and period; ``collapsed``
    is the text with only the first period of each run. Null and empty texts
    have no words, no runs and an empty ``collapsed``.
    """
    added = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    added = T.StructType.fromDDL(added)
    keep = [c for c in docs.columns if c not in (text, *added.names)]
    schema = T.StructType([docs.schema[c] for c in keep] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text):
                names, counts = words(*text_bytes(batch.column(text)), PLAIN_WORDS, lower=False)
                found = periodic_runs(names, counts)
                offsets = np.searchsorted(found[0], np.arange(batch.num_rows + 1)).astype(np.int32)
                runs = pa.StructArray.from_arrays([pa.array(x) for x in found[1:]], fields=list(_RUN))
                texts = [without_repeats(t or "", found[1:, a:b]) for t, a, b in zip(batch.column(text).to_pylist(), offsets, offsets[1:])]
                columns = [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), runs), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *columns], names=schema.names)

    return docs.select(*[F.col(f"`{c}`") for c in (*keep, text)]).mapInArrow(run, schema)
