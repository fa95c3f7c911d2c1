"""Interleave sources to target weights by proportionate-fair scheduling.

Each source's rows form blocks. With weight w, a source's j-th block may start
at slot floor((j - 1) / w) and is due at slot ceil(j / w); giving each slot to
the released block that is due first keeps every source within one block of
its share at all times. For this, weights are whole shares of a cycle of slots,
whose order repeats for ever, so that each row finds its place by arithmetic.
What rounding the weights down leaves of a cycle are free slots. Those of all
cycles, in a row, are dealt to the sources in the same way by the fractions
that they are still due, and so on: no rounding error adds up. Each such step can
add less than one block to a source's distance from its share.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.llm.common import table

#: Slots of a cycle.
CYCLE = 1000
#: Rows of a block, and of a group that one task numbers at a time.
BLOCK_ROWS = 16
GROUP_ROWS = 8192


def whole_shares(weights: dict[str | None, float], slots: int = CYCLE) -> dict[str | None, int]:
    """Weights as whole numbers of slots that add up to ``slots``, at least one for each source.

    The slots left over by rounding down go to the largest remainders.
    """
    if len(weights) > slots:
        raise ValueError(f"{len(weights)} sources don't fit a cycle of {slots} slots")
    if not weights or min(weights.values()) <= 0:
        raise ValueError("weights must be positive")
    free, total = slots - len(weights), sum(weights.values())
    exact = {s: w / total * free for s, w in weights.items()}
    shares = {s: 1 + int(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], str(s)))[: slots - sum(shares.values())]:
        shares[s] += 1
    return shares


def cycle_order(shares: dict[str | None, int]) -> list[tuple[str | None, int, int]]:
    """(source, number of its block in the cycle, slot) for one cycle, the earliest deadline first."""
    slots = sum(shares.values())
    waiting = sorted(((j * slots // n, -(-(j + 1) * slots // n), str(s), j, s) for s, n in shares.items() for j in range(n)), key=lambda b: b[:4])
    released: list[tuple[int, str, int, str | None]] = []
    order, next_block = [], 0
    for slot in range(slots):
        while next_block < slots and waiting[next_block][0] <= slot:
            _, due, name, j, source = waiting[next_block]
            heapq.heappush(released, (due, name, j, source))
            next_block += 1
        _, _, j, source = heapq.heappop(released)
        order.append((source, j, slot))
    return order


def nested_cycles(weights: dict[str | None, float], slots: int, horizon: float) -> list[tuple[dict[str | None, tuple[float, list[int]]], list[int]]]:
    """Cycles that give every source its exact weight over ``horizon`` slots, each dealing the free slots of the one before.

    For each cycle: by source, the share of its blocks that go to free slots
    and the slots of the others; then the free slots.
    """
    free, cycles, span = object(), [], 1.0
    while True:
        total = sum(weights.values())
        exact = {s: w / total * slots for s, w in weights.items()}
        # Sums of weights are rounded in their last digits.
        shares = {s: round(x) if abs(x - round(x)) < 1e-9 * slots else int(x) for s, x in exact.items()}
        left = slots - sum(shares.values())
        last = span > horizon or left <= 0
        if last and (left or not all(shares.values())):
            shares, left = whole_shares(weights, slots), 0
        places: dict[object, list[int]] = {s: [] for s in [*weights, free]}
        for source, _, slot in cycle_order({s: n for s, n in [*shares.items(), (free, left)] if n}):
            places[source].append(slot)
        due = {s: max(0.0, exact[s] - n) if left and abs(exact[s] - n) >= 1e-9 * slots else 0.0 for s, n in shares.items()}
        cycles.append(({s: (due[s] / exact[s], places[s]) for s in weights}, places[free]))
        if not left:
            return cycles
        weights, span = {s: x for s, x in due.items() if x}, span * slots / left


def _slot(depth: int, free: list[list[int]], slots: int, block: str) -> str:
    """SQL for the slot of a source's block in the cycle at ``depth``, from the source's ``cycles`` and the ``free`` slots of all."""
    own, j = f"cycles[{depth}]", f"j{depth}"
    fixed = f"({j} - floor({j} * {own}.ratio))"
    share = f"greatest(size({own}.slots), 1)"
    found = f"{fixed} div {share} * {slots} + get({own}.slots, cast({fixed} % {share} AS int))"
    if depth + 1 < len(free):
        below = _slot(depth + 1, free, slots, f"floor({j} * {own}.ratio)")
        n_free = len(free[depth])
        # A constant that the optimizer turns into one array for all rows.
        places = f"cast(split('{','.join(map(str, free[depth]))}', ',') AS array<int>)"
        freed = f"transform(array({below}), v -> v div {n_free} * {slots} + get({places}, cast(v % {n_free} AS int)))[0]"
        found = f"if(floor(({j} + 1) * {own}.ratio) > floor({j} * {own}.ratio), {freed}, {found})"
    return f"transform(array({block}), {j} -> {found})[0]"


def tempered_weights(docs: DataFrame, source: str, power: float) -> dict[str | None, float]:
    """Weights in proportion to each source's number of rows to the given power.

    A power below 1 lifts small sources. One number for each source comes back.
    """
    return {s: n**power for s, n in docs.groupBy(source).count().collect()}


def mix_positions(docs: DataFrame, key: str, source: str, weights: dict[str | None, float]) -> DataFrame:
    """``docs`` with ``mix_block`` and ``mix_position``, the place of each row in the mixture.

    No row is dropped or repeated: once a source has run out, the others go on
    in the same order, and the positions of the missing blocks stay unused.
    Sources without a weight get the smallest one given. Null is a source like
    any other. Within a source, rows come in an order that depends on the
    hashes of their keys; rows with equal keys come in any order.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("mix_block", "mix_position")]
    # The row travels as one column, so that no name of it meets those used here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(key).alias("key"), F.col(source).alias("source"))
    counts = {s: n for s, n in rows.groupBy("source").count().collect()}
    weights = {s: weights.get(s, min(weights.values(), default=1.0)) for s in counts} or {None: 1.0}
    slots, total = max(CYCLE, 10 * len(weights)), sum(weights.values())
    horizon = max(counts.get(s, 1) / BLOCK_ROWS * total / w for s, w in weights.items())
    cycles = nested_cycles(weights, slots, horizon)
    # A row for each source with its own slots of a few cycles: at most ten numbers a source and cycle in all.
    plan = [(s, -(-counts.get(s, 1) // GROUP_ROWS), [own.get(s, (0.0, [])) for own, _ in cycles]) for s in weights]
    plan = F.broadcast(spark.createDataFrame(plan, "name string, n_groups long, cycles array<struct<ratio: double, slots: array<int>>>"))
    # A large source is numbered in groups of bounded size; each group starts where the one before it ends.
    rows = rows.join(plan.drop("cycles"), F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("part", F.expr("pmod(xxhash64(key), n_groups)"))
    starts = rows.groupBy(F.col("source").alias("name"), F.col("part").alias("of_part")).count()
    starts = starts.selectExpr("name", "of_part", "sum(count) OVER (PARTITION BY name ORDER BY of_part) - count AS start")
    rows = rows.selectExpr("*", "row_number() OVER (PARTITION BY source, part ORDER BY xxhash64('order', key), key) - 1 AS place")
    rows = rows.join(starts, F.col("source").eqNullSafe(F.col("name")) & (F.col("part") == F.col("of_part"))).drop("name")
    rows = rows.withColumn("number", F.col("start") + F.col("place")).withColumn("block", F.expr(f"number div {BLOCK_ROWS}"))
    rows = rows.join(plan.drop("n_groups"), F.col("source").eqNullSafe(F.col("name")))
    position = f"{_slot(0, [free for _, free in cycles], slots, 'block')} * {BLOCK_ROWS} + number % {BLOCK_ROWS}"
    return rows.selectExpr("row.*", "block AS mix_block", f"{position} AS mix_position")


def mixed_documents_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The place of every document in a mixture that lifts small sources."""
    docs = table(spark, warehouse, "documents").select("doc_id", "source")
    return mix_positions(docs, "doc_id", "source", tempered_weights(docs, "source", power=0.5))
