"""Toxicity by the nearest labelled examples under exact TF-IDF cosine, found through a block-max inverted index."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")


def terms(text: str | None) -> dict[str, int]:
    """How often each term occurs in the whole text: words, and their first four letters with a dash.

    The second kind joins inflected forms.
    """
    words = Counter(WORD.findall((text or "").lower()))
    stems: dict[str, int] = {}
    for word, n in words.items():
        stem = word[:4] + "-"
        stems[stem] = stems.get(stem, 0) + n
    return {**words, **stems}


def numbered(found: Iterable[str], numbers: dict[str, int]) -> np.ndarray:
    """The number of every term, -1 for unknown ones."""
    return np.array([*map(numbers.get, found, repeat(-1))], int)


def spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after another."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class BlockMaxIndex:
    """Unit TF-IDF vectors of labelled examples as postings by term and block, with the largest weight of each such list.

    Examples with the same heaviest term stand together, so that blocks differ and bounds exclude many of them. Terms in
    more than one of 8 examples are rows of a matrix instead, as their lists would fill every block. ``search`` adds these
    rows up, then visits the lists of the most promising blocks, and at last those of every other block that can still reach
    the k-th best cosine, so its answer is exact.
    """

    numbers: dict[str, int]
    weights: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    size: int
    lists: np.ndarray  # per term, where its lists start
    blocks: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray  # per list, where its postings start
    at: np.ndarray
    values: np.ndarray
    rows: np.ndarray  # per term, its row in ``frequent`` or -1
    frequent: np.ndarray

    @classmethod
    def of(cls, examples: list[tuple[int, int, dict[str, int]]], weights: dict[str, float], size: int = 64) -> BlockMaxIndex:
        """Index (id, label, term counts) rows; ``weights`` holds the weight of a single occurrence of every term."""
        numbers = {term: i for i, term in enumerate(weights)}
        index = cls(numbers, np.fromiter(weights.values(), float, len(weights)), *[np.zeros(0)] * 2, size,
                    *[np.zeros(0, int)] * 8)
        vectors = [index.vector(counts) for _, _, counts in examples]
        order = sorted(range(len(examples)), key=lambda i: (
            vectors[i][0][vectors[i][1].argmax()] if len(vectors[i][0]) else -1, examples[i][0]))
        index.ids = np.array([examples[i][0] for i in order], np.int64)
        index.labels = np.array([examples[i][1] for i in order], float)
        term = np.concatenate([np.zeros(0, int), *(vectors[i][0] for i in order)])
        at = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        by_term = np.argsort(term, kind="stable")
        term, at = term[by_term], at[by_term]
        values = np.concatenate([np.zeros(0), *(vectors[i][1] for i in order)])[by_term]
        often = np.bincount(term, minlength=len(numbers)) * 8 > len(order)
        index.rows = np.where(often, np.cumsum(often) - 1, -1)
        index.frequent = np.zeros((often.sum(), len(order)), np.float32)
        index.frequent[index.rows[term[often[term]]], at[often[term]]] = values[often[term]]
        term, index.at, index.values = term[~often[term]], at[~often[term]], values[~often[term]]
        block = index.at // size
        first = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(block, prepend=-1))
        index.blocks, index.starts = block[first], np.append(first, len(term))
        index.bounds = np.maximum.reduceat(index.values, first) if len(first) else np.zeros(0)
        index.lists = np.searchsorted(term[first], np.arange(len(numbers) + 1))
        return index

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and unit weights with damped counts; terms that no example has play no part."""
        term, n = numbered(counts, self.numbers), np.array(list(counts.values()), float)
        term, n = term[term >= 0], n[term >= 0]
        raw = (1 + np.log(n)) * self.weights[term]
        return term, raw / (np.sqrt(raw @ raw) or 1.0)

    def search(self, queries: list[dict[str, int]], k: int) -> list[list[tuple[float, int]]]:
        """For each text's term counts, the k nearest examples that share a term, as (cosine, position), best first.

        Cosines are rounded to six places; ties go to the smaller id.
        """
        vectors = [self.vector(counts) for counts in queries]
        often = np.zeros((len(queries), len(self.frequent)), np.float32)
        for line, (term, weight) in zip(often, vectors):
            row = self.rows[term]
            line[row[row >= 0]] = weight[row >= 0]
        return [self._nearest(near, term[self.rows[term] < 0], weight[self.rows[term] < 0], k)
                for near, (term, weight) in zip((often @ self.frequent).astype(float), vectors)]

    def _nearest(self, near: np.ndarray, term: np.ndarray, weight: np.ndarray, k: int) -> list[tuple[float, int]]:
        """The k nearest by ``near``, what frequent terms add up to, and the lists of the other terms."""
        lists = spread(self.lists[term], self.lists[term + 1])
        weight = np.repeat(weight, self.lists[term + 1] - self.lists[term])
        edges = np.arange(0, len(near), self.size)
        upper = np.maximum.reduceat(near, edges) + np.bincount(self.blocks[lists], weight * self.bounds[lists], len(edges))

        def visit(chosen: np.ndarray) -> None:
            kept = chosen[self.blocks[lists]]
            starts, ends = self.starts[lists[kept]], self.starts[lists[kept] + 1]
            postings = spread(starts, ends)
            near[:] += np.bincount(self.at[postings], np.repeat(weight[kept], ends - starts) * self.values[postings], len(near))

        first = np.zeros(len(upper), bool)
        first[np.argsort(-upper, kind="stable")[:1 + k // self.size + len(upper) // 16]] = True
        visit(first)
        reached = np.partition(near, -k)[-k] if len(near) >= k else 0.0
        visit(~first & (upper >= reached - 1e-6))
        near = near.round(6)
        found = np.flatnonzero(near > 0)
        if len(found) > k:
            found = found[near[found] >= np.partition(near[found], -k)[-k]]
        return [(float(near[i]), int(i)) for i in found[np.lexsort((self.ids[found], -near[found]))][:k]]

    def score(self, texts: Iterable[str | None], k: int) -> list[tuple[float, list[int]]]:
        """For each text the share of label 1 among the k nearest, votes weighted by cosine, and their ids as evidence.

        Three tenths of a vote go to the share among all examples, so weak or few neighbours leave the score near it.
        """
        overall = self.labels.mean() if len(self.labels) else 0.0
        out, texts = [], list(texts)
        for at in range(0, len(texts), 64):
            queries = [terms(text) for text in texts[at:at + 64]]
            for near in self.search(queries, k) if len(self.ids) else [[]] * len(queries):
                votes = sum(cosine * self.labels[i] for cosine, i in near) + 0.3 * overall
                out.append((float(votes / (sum(c for c, _ in near) + 0.3)), [int(self.ids[i]) for _, i in near]))
        return out


def document_counts(docs: DataFrame, text: str, known: Iterable[str]) -> tuple[int, dict[str, int]]:
    """The number of rows, and in how many of them each known term occurs."""
    names = list(known)
    numbers = {term: i for i, term in enumerate(names)}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(numbers) + 1, np.int64)  # the last place counts rows
        for batch in batches:
            for words in batch.column(0):
                held = set(WORD.findall((words.as_py() or "").lower()))
                found = numbered(held | {word[:4] + "-" for word in held}, numbers)
                totals[found[found >= 0]] += 1
            totals[-1] += len(batch)
        kept = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(totals[kept])], ["term", "n"])

    rows = (docs.select(F.col(text).cast("string")).mapInArrow(counted, "term long, n long").groupBy("term")
            .agg(F.sum("n").alias("n")).toPandas())
    counts = dict(zip(rows["term"].tolist(), rows["n"].tolist()))
    return counts.get(len(names), 0), {term: counts.get(i, 0) for i, term in enumerate(names)}


def telling_weights(examples: list[tuple[int, int, dict[str, int]]], rows: int, counts: dict[str, int],
                    floor: float = 0.02, doubt: float = 10.0) -> dict[str, float]:
    """The weight of every term: its IDF over ``rows`` texts, times how far it raises the share of label 1.

    That share is drawn towards the overall one by ``doubt`` imagined examples. Terms that raise nothing keep ``floor``
    of their IDF, so ordinary words decide only between texts without telling ones.
    """
    ones = Counter(term for _, label, found in examples if label for term in found)
    held = Counter(term for _, _, found in examples for term in found)
    overall = sum(label for _, label, _ in examples) / max(len(examples), 1)
    names = sorted(held)
    a, n, seen = (np.array([c[term] for term in names], float) for c in (ones, held, counts))
    lift = np.maximum((a + doubt * overall) / (n + doubt) - overall, 0) / max(1 - overall, 1e-9)
    return dict(zip(names, (np.log1p(rows / np.maximum(seen, 1)) * (floor + lift ** 2)).tolist()))


def fit(docs: DataFrame, labels: DataFrame, label: str, id: str = "doc_id", text: str = "text",
        sample: int = 1500) -> BlockMaxIndex:
    """Index up to ``sample`` labelled documents, chosen by a hash of their ids, over all of their terms.

    IDF comes from all documents. Rows without an id or label are skipped; of contradictory labels the larger counts, and
    of several texts under one id the first in order. Texts of the sample reach the driver as term counts.
    """
    known = labels.select(F.col(id).alias("example"), F.col(label).cast("int").alias("label")).dropna().groupBy(
        "example").agg(F.max("label").alias("label"))
    texts = docs.select(F.col(id).alias("example"), F.col(text).alias("text"))
    chosen = known.join(texts.select("example"), "example", "left_semi").orderBy(F.xxhash64("example"), "example").limit(sample)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                found = terms(batch.column(2)[at].as_py())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(at, 1) for i in (0, 1)), pa.array([list(found)], pa.list_(pa.string())),
                     pa.array([list(found.values())], pa.list_(pa.int64()))], ["example", "label", "terms", "counts"])

    rows = (texts.join(F.broadcast(chosen), "example").groupBy("example", "label").agg(F.min("text").alias("text"))
            .mapInArrow(counted, "example long, label int, terms array<string>, counts array<long>").collect())
    examples = [(r.example, int(r.label == 1), dict(zip(r.terms, r.counts))) for r in rows]
    total, counts = document_counts(docs, text, {term for _, _, found in examples for term in found})
    return BlockMaxIndex.of(examples, telling_weights(examples, total, counts))


def scorer(index: BlockMaxIndex, k: int = 9) -> Callable[[Column], Column]:
    """A column function from a text to its ``score`` (0 to 1) and ``evidence`` (ids of the nearest labelled examples).

    NULL and empty texts, and texts that share no term with an example, get the overall share and no evidence.
    """
    @F.pandas_udf("score double, evidence array<long>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(index.score(texts, k), columns=["score", "evidence"])

    return scored


def score(docs: DataFrame, index: BlockMaxIndex, k: int = 9, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Returns per row ``id``, ``score`` and ``evidence``, as ``scorer`` has them."""
    return docs.select(F.col(id), scorer(index, k)(F.col(text)).alias("found")).select(id, "found.*")
