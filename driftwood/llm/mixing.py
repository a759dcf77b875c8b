"""Mixing sources to target weights by proportionate-fair scheduling of blocks of documents."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.tables import numbered, written

Source = str | None


def tempered(sizes: dict[Source, int], exponent: float = 0.5) -> dict[Source, float]:
    """Target weights that damp large sources: each size to the power ``exponent``."""
    return {source: size ** exponent for source, size in sizes.items()}


def shares(weights: dict[Source, float]) -> dict[Source, int]:
    """The weights as whole numbers in exactly the same ratio."""
    exact = {source: Fraction(weight) for source, weight in weights.items()}
    scale = math.lcm(*(weight.denominator for weight in exact.values()))
    return {source: int(weight * scale) for source, weight in exact.items()}


def period(slots: dict[Source, int], length: int | None = None, now: int = 0,
           done: dict[Source, int] | None = None) -> list[Source]:
    """Who is served in the ``length`` slots from ``now`` on, when ``done`` blocks of each source have been.

    Without a length it is one period, in which every source gets exactly its slots. Block k of a source with share u
    of n may not start before slot floor(k n / u) and must be done by slot ceil((k + 1) n / u). Of the blocks released,
    the one with the earliest deadline is served, which keeps every source within one block of its exact share at
    every moment.
    """
    n, order = sum(slots.values()), list(slots)
    waiting = [(k * n // slots[s], i, k) for i, s in enumerate(order) for k in [done[s] if done else 0]]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    served = []
    for at in range(now, now + (n if length is None else length)):
        while waiting and waiting[0][0] <= at:
            _, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * n // slots[order[i]]), i, k))
        _, i, k = heapq.heappop(ready)
        served.append(order[i])
        heapq.heappush(waiting, ((k + 1) * n // slots[order[i]], i, k + 1))
    return served


def timetable(blocks: dict[Source, int], slots: dict[Source, int],
              length: int = 10_000) -> Iterator[tuple[Source, int, int, int, int, list[int]]]:
    """Rows (source, from block, to block, first slot, length, slots from there on) that place every block.

    The schedule comes in stretches of at most ``length`` slots. When a source runs out, the others go on with the same
    ratio among themselves, counted from that slot.
    """
    left, placed, first = {s: n for s, n in blocks.items() if n > 0}, dict.fromkeys(blocks, 0), 0
    while left:
        ratio, now, done = {s: slots[s] for s in left}, 0, dict.fromkeys(left, 0)
        while all(left.values()):
            places: dict[Source, list[int]] = {}
            for slot, source in enumerate(period(ratio, min(length, sum(left.values())), now, done)):
                places.setdefault(source, []).append(slot)
                if len(places[source]) == left[source]:
                    break
            for source, at in places.items():
                yield source, placed[source], placed[source] + len(at), first, slot + 1, at
                done[source] += len(at)
                placed[source] += len(at)
                left[source] -= len(at)
            first, now = first + slot + 1, now + slot + 1
        left = {s: n for s, n in left.items() if n}


def stored(spark: SparkSession, rows: Iterable[tuple], slots: int = 1_000_000) -> DataFrame:
    """A timetable as a table with a row for each block, written whenever about ``slots`` of them are there."""
    def part() -> DataFrame:
        return written(spark.createDataFrame(
            held, "of string, from_block long, to_block long, first_slot long, length long, slots array<long>").select(
            "of", "from_block", "first_slot", F.posexplode("slots")).select(
            "of", (F.col("from_block") + F.col("pos")).alias("turn"), (F.col("first_slot") + F.col("col")).alias("slot")),
            "timetable")

    parts, held, size = [], [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if size >= slots:
            parts.append(part())
            held, size = [], 0
    return reduce(DataFrame.union, [*parts, part()])


def interleave(docs: DataFrame, weights: dict[Source, float] | None = None, block: int = 16, id: str = "doc_id",
               source: str = "source") -> DataFrame:
    """Give every document a place in one mixture in which sources appear by their target weights.

    ``weights`` has a positive number for each source; without it, large sources are damped by ``tempered``. All
    documents are placed: when a source runs out, the rest keep their ratio. At every slot each source is less than
    one block from its exact share. Only one count per source reaches the driver, which runs through the schedule of
    blocks once and holds about a million slots of it at a time.

    Returns one row per input row: ``id``, ``source``, ``block`` (of its source), ``slot`` (of that block in the
    mixture) and ``place`` (inside the block). A NULL source is a source of its own.
    """
    thin = docs.select(F.col(id).alias("id"), F.col(source).cast("string").alias("source"))
    sizes = {r.source: r.n for r in thin.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = dict(sorted(sizes.items(), key=lambda s: (s[0] is None, s[0] or "")))
    wanted = weights or tempered(sizes)
    if missing := [s for s in sizes if wanted.get(s, 0) <= 0]:
        raise ValueError(f"no positive weight for {missing}")
    ratio = shares({s: wanted[s] for s in sizes}) if sizes else {}
    table = stored(docs.sparkSession, timetable({s: -(-n // block) for s, n in sizes.items()}, ratio))
    number = F.col("number")
    blocks = numbered(thin, "source", ["id"], "number").select(
        "id", "source", F.floor(number / block).alias("block"), (number % block).cast("int").alias("place"))
    return blocks.join(table, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("turn"))).select(
        F.col("id").alias(id), F.col("source").alias(source), "block", "slot", "place")
