"""Compare the members of groups with one another, whatever the groups' sizes.

A group of many members is cut into blocks, and each pair of blocks is a piece
of work of its own, so that no task ever holds more than two blocks of a group
and a hot group is spread over the cluster. All pairs are compared, none is
written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: About the most members of a block, by number or by total weight.
BLOCK_ROWS = 1024


def whole_groups(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.Table]:
    """Tables that hold whole groups, from batches sorted by the integer ``columns``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in columns])
        change = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        first = [batch.column(c)[0].as_py() for c in columns]
        if waiting and first != [waiting[-1].column(c)[-1].as_py() for c in columns]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        if len(change):
            yield pa.Table.from_batches([*waiting, batch.slice(0, change[-1])])
            waiting = []
            batch = batch.slice(change[-1])
        waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def compare_groups(
    rows: DataFrame,
    compare: Callable[[Any, np.ndarray, np.ndarray], pa.RecordBatch | None],
    schema: str,
    weight: str = "1",
    block_weight: int = BLOCK_ROWS,
    contents: DataFrame | None = None,
    prepare: Callable[[pa.Table], Any] = lambda table: table,
) -> DataFrame:
    """Call ``compare(table, left, right)`` so that each pair of a group's rows meets once.

    ``rows`` has ``bucket`` (long), the group, and ``node`` (long), unique within
    it. ``left`` and ``right`` are places in ``table``: either the same ones,
    for all pairs among them, or two blocks, for all pairs across. A block's
    rows have a total of about ``block_weight`` by the expression ``weight``.
    Wide columns can be left to ``contents``: they are joined, by the columns
    that both have, only to members of groups that have others to meet.
    A table holds many groups; what ``prepare`` makes of it, once, is passed to
    ``compare`` in its place.
    """
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n_rows"), F.sum(F.expr(weight)).alias("n_blocks")).filter("n_rows > 1")
    sized = rows.join(sizes, "bucket").withColumn("n_blocks", F.ceil(F.col("n_blocks") / block_weight))
    sized = sized.withColumn("own", F.expr("pmod(xxhash64(node), n_blocks)")).withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
    work = sized.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("n_rows", "n_blocks", "other")
    if contents is not None:
        work = work.join(contents, [c for c in contents.columns if c in work.columns])
    keys = ["bucket", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            sides = np.stack([table.column(c).to_numpy() for c in keys])
            starts = np.flatnonzero(np.append(True, (sides[:, 1:] != sides[:, :-1]).any(axis=0)))
            own, ready, found = table.column("own").to_numpy(), prepare(table), []
            for start, end in zip(starts, [*starts[1:], table.num_rows]):
                place = np.arange(start, end)
                left = place[own[start:end] == sides[1, start]]
                right = left if sides[1, start] == sides[2, start] else place[own[start:end] == sides[2, start]]
                if len(left) and len(right) and end - start > 1 and (out := compare(ready, left, right)) is not None:
                    found.append(out)
            if found:  # Many groups give few rows each, and a batch costs more than its rows.
                yield from pa.Table.from_batches(found).combine_chunks().to_batches()

    return work.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def least_reachable(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest node that it reaches."""
    label = nodes.copy()
    a, b = np.nonzero(linked)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        if (new == label).all():
            return label
        label = new
