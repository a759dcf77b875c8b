"""Stretches of a text that repeat with a fixed period, such as looping generations and pasted lines."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class SuffixLinks:
    """The suffix automaton of a word sequence, whose links form a tree that is kept as a link-cut tree.

    Every state stands for suffixes up to ``length`` words. States on one preferred path have the same last
    occurrence, which is stored at the root of the path's splay tree.
    """

    def __init__(self, words: list[int]):
        self.length, self.up, follow, self.prefix = [0], [-1], [{}], []
        at = 0
        for word in words:
            new, state = len(follow), at
            self.length.append(self.length[at] + 1)
            self.up.append(0)
            follow.append({})
            while state >= 0 and word not in follow[state]:
                follow[state][word] = new
                state = self.up[state]
            if state >= 0:
                old = follow[state][word]
                if self.length[old] == self.length[state] + 1:
                    self.up[new] = old
                else:
                    copy = len(follow)
                    self.length.append(self.length[state] + 1)
                    self.up.append(self.up[old])
                    follow.append(dict(follow[old]))
                    self.up[old] = self.up[new] = copy
                    while state >= 0 and follow[state].get(word) == old:
                        follow[state][word] = copy
                        state = self.up[state]
            self.prefix.append(new)
            at = new
        self.above, self.below, self.last = ([-1] * len(follow) for _ in range(3))

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its path's splay tree; the path's last occurrence moves there."""
        up, above, below = self.up, self.above, self.below
        while True:
            p = up[x]
            if p < 0 or (above[p] != x and below[p] != x):
                return
            g = up[p]
            turns = (x,)
            if g >= 0 and (above[g] == p or below[g] == p):
                turns = (p, x) if (above[g] == p) == (above[p] == x) else (x, x)
            for child in turns:
                parent = up[child]
                top = up[parent]
                if top >= 0 and above[top] == parent:
                    above[top] = child
                elif top >= 0 and below[top] == parent:
                    below[top] = child
                else:
                    self.last[child] = self.last[parent]
                if above[parent] == child:
                    moved = above[parent] = below[child]
                    below[child] = parent
                else:
                    moved = below[parent] = above[child]
                    above[child] = parent
                if moved >= 0:
                    up[moved] = parent
                up[parent], up[child] = child, top

    def append(self, end: int) -> Iterator[tuple[int, int]]:
        """Give all suffixes that end at word ``end`` this last occurrence.

        Yields, per path segment that changes, where its suffixes ended last before and the length of the longest.
        """
        x, under = self.prefix[end], -1
        while x >= 0:
            self._splay(x)
            before = self.last[x]
            if self.below[x] >= 0:
                self.last[self.below[x]] = before
            if before >= 0:
                yield before, self.length[x]
            self.below[x] = under
            x, under = self.up[x], x
        self.last[under] = end
        self._splay(self.prefix[end])


def _dense(ids: np.ndarray, shortest: int, repeats: int) -> list[tuple[int, int]]:
    """Stretches outside of which no run can lie, as (start, end).

    All words of a run but the first ``period`` have occurred at most ``period`` words before. So for every power of
    two, words that recur within it must follow one another for as long as a run with such a period has at least.
    """
    n = len(ids)
    order = np.argsort(ids.astype(np.uint16) if n <= 65536 else ids, kind="stable")
    since = np.full(n, n)
    again = ids[order[1:]] == ids[order[:-1]]
    since[order[1:][again]] = np.diff(order)[again]
    found, least, most = [], 1, 1
    while least * repeats <= n:
        need = max(shortest - most, (repeats - 1) * least)
        breaks = np.concatenate(([-1], np.flatnonzero(since > most), [n]))
        for i in np.flatnonzero(np.diff(breaks) > need):
            found.append((max(int(breaks[i]) + 1 - most, 0), int(breaks[i + 1])))
        least, most = most + 1, 2 * most
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def runs(words: list, shortest: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """All runs of a word sequence as (start, length, period), in this order.

    A run is a stretch with smallest period ``period`` that cannot be extended and holds at least ``shortest`` words
    and ``repeats`` periods. Wherever the suffixes that end at a word ended last no further back than they are long,
    the text repeats with that distance as its period.
    """
    if len(words) < shortest:
        return []
    ids = np.fromiter(map(defaultdict(count().__next__).__getitem__, words), np.int64, len(words))
    found = []
    for first, stop in _dense(ids, shortest, repeats):
        part = ids[first:stop].tolist()
        links, reach = SuffixLinks(part), {}
        for end in range(len(part)):
            for before, longest in links.append(end):
                period = end - before
                if period > longest or end < reach.get(period, 0):
                    continue
                start, after = end - period, end + 1
                while start and part[start - 1] == part[start - 1 + period]:
                    start -= 1
                while after < len(part) and part[after] == part[after - period]:
                    after += 1
                reach[period] = after
                if after - start >= max(shortest, repeats * period):
                    found.append((first + start, after - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(docs: DataFrame, id: str = "doc_id", text: str = "text", shortest: int = 6, repeats: int = 4) -> DataFrame:
    """Find the runs of every text and keep one period of each.

    Words are separated by ASCII white space. Each text is searched inside one task, with memory in proportion to its
    words, and nothing is shuffled. Returns one row per input row: ``id``, ``runs`` (``start``, ``length`` and
    ``period`` in words, from word 0, ordered by start and period) and ``collapsed`` (the words outside of any run's
    repetitions, joined by single blanks). NULL and empty texts have no runs and collapse to an empty text.
    """
    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found, kept = [], []
                for value in part.column(1):
                    words = (value.as_buffer().to_pybytes() if value.is_valid else b"").split()
                    found.append(runs(words, shortest, repeats))
                    stay = np.ones(len(words), bool)
                    for start, length, period in found[-1]:
                        stay[start + period:start + length] = False
                    kept.append(b" ".join(words if stay.all() else [words[i] for i in np.flatnonzero(stay)]))
                listed = pa.array([[dict(zip(("start", "length", "period"), run)) for run in all] for all in found], RUNS)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), listed, pa.array(kept, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        collapsed, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    ).withColumnRenamed("id", id)
