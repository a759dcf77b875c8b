"""Passage search over several sources: keyword and vector rankings, merged by rank."""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.operators.ordering import row_positions
from driftwood.session import cut_lineage

HITS = pa.schema([("item_id", pa.int64()), ("ranking", pa.string()), ("source", pa.string()), ("source_id", pa.int64()),
                  ("score", pa.float64())])


class _Scorer:
    """Scores batches of passages against one block of questions as two matrix products."""

    def __init__(self, questions: list, frequency: dict[str, int], n: int, length: float, keep: int, k1: float, b: float):
        self.ids = np.array([q.item_id for q in questions], np.int64)
        self.vocabulary = pa.array(sorted(frequency), pa.string())
        place = {t: i for i, t in enumerate(self.vocabulary.to_pylist())}
        self.keywords, self.vectors = np.zeros((2, len(place), len(questions)))
        for column, question in enumerate(questions):
            for term in question.terms:
                if term in place:
                    found = frequency[term]
                    self.keywords[place[term], column] = log(1 + (n - found + 0.5) / (found + 0.5))
                    self.vectors[place[term], column] += 1
            counts = np.unique(question.terms, return_counts=True)[1].astype(float)
            self.vectors[:, column] /= np.sqrt((counts ** 2).sum())
        self.length, self.keep, self.k1, self.b = length, keep, k1, b

    def scores(self, terms: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """BM25 and cosine of every passage (row) and question (column)."""
        lengths = terms.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        coded = terms.flatten().dictionary_encode()
        words = max(len(coded.dictionary), 1)
        cells, counts = np.unique(np.repeat(np.arange(len(terms)), lengths) * words + coded.indices.to_numpy(), return_counts=True)
        rows, codes = cells // words, cells % words
        norms = np.sqrt(np.bincount(rows, counts.astype(float) ** 2, len(terms)))
        known = pc.fill_null(pc.index_in(coded.dictionary, value_set=self.vocabulary), -1).to_numpy()[codes] if len(codes) else codes
        rows, columns, counts = rows[known >= 0], known[known >= 0], counts[known >= 0]
        longer = self.k1 * (1 - self.b + self.b * lengths / (self.length or 1))
        keywords, vectors = np.zeros((2, len(terms), len(self.ids)))
        for start in range(0, len(terms), 256):
            inside = (rows >= start) & (rows < start + 256)
            dense = np.zeros((min(256, len(terms) - start), len(self.vocabulary)))
            dense[rows[inside] - start, columns[inside]] = counts[inside]
            part = slice(start, start + len(dense))
            vectors[part] = dense @ self.vectors / np.maximum(norms[part, None], 1)
            keywords[part] = (dense * (self.k1 + 1) / (dense + longer[part, None])) @ self.keywords
        return keywords.round(9), vectors.round(9)

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best passages of each batch for every question and ranking; later ones of equal score go first."""
        for whole in batches:
            for at in range(0, len(whole), 4096):
                table = pa.Table.from_batches([whole.slice(at, 4096)]).sort_by(
                    [("source", "ascending"), ("source_id", "ascending")]).combine_chunks()
                for name, scores in zip(("keyword", "vector"), self.scores(table["terms"].combine_chunks())):
                    first = np.argsort(-scores, axis=0, kind="stable")[:self.keep]
                    columns = np.broadcast_to(np.arange(len(self.ids)), first.shape)
                    good = scores[first, columns] > 0
                    rows, columns = first[good], columns[good]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(self.ids[columns]), pa.array([name] * len(rows), pa.string()),
                        table["source"].take(pa.array(rows)).combine_chunks().cast(pa.string()),
                        table["source_id"].take(pa.array(rows)).combine_chunks(), pa.array(scores[rows, columns])], schema=HITS)


def ranked_passages(questions: DataFrame, passages: DataFrame, keep: int = 50, k1: float = 1.2, b: float = 0.75,
                    block: int = 512) -> DataFrame:
    """The ``keep`` best passages of every question by BM25 (``keyword``) and by cosine of term counts (``vector``).

    ``questions``: (``item_id``, ``terms``); ``passages``: (``source``, ``source_id``, ``terms``), all in one corpus. Only
    scores above 0 rank; ties go by source, then id. Questions are taken in blocks of ``block``, whose weights travel to the
    passages. Each task keeps its best candidates, so pairs of questions and passages are never shuffled.

    Returns (``item_id``, ``ranking``, ``source``, ``source_id``, ``score``, ``rank`` from 1).
    """
    passages = cut_lineage(passages.select("source", F.col("source_id").cast("long").alias("source_id"), "terms"))
    asked = cut_lineage(row_positions(questions.filter(F.size("terms") > 0).select(
        F.col("item_id").cast("long").alias("item_id"), "terms").distinct(), ["item_id", "terms"], name="place"))
    size = passages.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("terms")).alias("length")).first()
    found = cut_lineage(passages.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n")).join(asked.select(F.explode("terms").alias("term")).distinct(), "term"))
    hits = None
    for start in range(0, max(asked.count(), 1), block):
        part = asked.filter(F.col("place").between(start, start + block - 1))
        frequency = part.select(F.explode("terms").alias("term")).distinct().join(found, "term").collect()
        scorer = _Scorer(part.collect(), {r.term: r.n for r in frequency}, size.n, size.length, keep, k1, b)
        best = passages.mapInArrow(scorer.best, "item_id long, ranking string, source string, source_id long, score double")
        hits = best if hits is None else hits.union(best)
    order = Window.partitionBy("item_id", "ranking").orderBy(F.desc("score"), "source", "source_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def fused(hits: DataFrame, k: int = 10, constant: int = 60) -> DataFrame:
    """Merge several rankings: a passage scores the sum of ``1 / (constant + rank)`` over the rankings that hold it.

    Returns the ``k`` best per question as (``item_id``, ``rank``, ``source``, ``source_id``, ``rrf_score``).
    """
    scored = hits.groupBy("item_id", "source", "source_id").agg(F.sum(1 / (constant + F.col("rank"))).alias("rrf_score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("rrf_score"), "source", "source_id")
    return scored.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k).select(
        "item_id", "rank", "source", "source_id", "rrf_score")
