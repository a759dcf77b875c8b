"""Chunks at natural boundaries and passage search, against brute force and hand-computed cases."""

import random
from collections import Counter
from math import log, sqrt

import pytest

from driftwood.operators.retrieval import boundary_chunks
from driftwood.operators.search import fused, ranked_passages


def test_chunks_end_at_the_best_boundary(spark):
    text = " One two. three\nfour five\n\nsix seven! eight nine ten eleven"
    docs = spark.createDataFrame([(1, text), (2, None), (3, " \n "), (4, "a b")], "doc_id int, text string")
    got = boundary_chunks(docs, "doc_id", size=4).orderBy("doc_id", "chunk_index").collect()
    assert [(r.doc_id, r.content, r.n_tokens, r.boundary) for r in got] == [
        (1, "One two. three", 3, "line"), (1, "four five", 2, "paragraph"), (1, "six seven!", 2, "sentence"),
        (1, "eight nine ten eleven", 4, "end"), (4, "a b", 2, "end")]


def test_chunks_lose_no_text_and_keep_the_limit(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "é.", "b!", "cc"]) + rng.choice([" ", " ", "\n", "\n \n", "\t"]) for _ in range(rng.randint(0, 80)))
             for _ in range(40)]
    chunks = {}
    for r in boundary_chunks(spark.createDataFrame(enumerate(texts), "doc_id int, text string"), "doc_id", size=7).collect():
        chunks.setdefault(r.doc_id, {})[r.chunk_index] = r
    for doc, text in enumerate(texts):
        parts = [chunks[doc][i] for i in range(len(chunks.get(doc, {})))]
        assert [t for p in parts for t in p.content.split()] == text.split()
        assert all(0 < p.n_tokens <= 7 and p.content in text for p in parts)


def brute_force(questions, passages, keep, k):
    """Ranks by scoring every question with every passage, on word lists."""
    n, average = len(passages), sum(len(p[2]) for p in passages) / len(passages)
    frequency = Counter(t for p in passages for t in set(p[2]))
    result = []
    for item, terms in questions:
        scores = {}
        for source, id, words in passages:
            count, asked = Counter(words), Counter(terms)
            bm25 = sum(log(1 + (n - frequency[t] + 0.5) / (frequency[t] + 0.5)) * count[t] * 2.2
                       / (count[t] + 1.2 * (0.25 + 0.75 * len(words) / average)) for t in asked if count[t])
            norm = sqrt(sum(c * c for c in count.values()) * sum(c * c for c in asked.values()))
            scores[source, id] = (round(bm25, 9), round(sum(count[t] * c for t, c in asked.items()) / norm, 9) if norm else 0)
        merged = Counter()
        for ranking in range(2):
            order = sorted((p for p in scores if scores[p][ranking] > 0), key=lambda p: (-scores[p][ranking], p))[:keep]
            for rank, passage in enumerate(order, 1):
                merged[passage] += 1 / (60 + rank)
        for rank, passage in enumerate(sorted(merged, key=lambda p: (-merged[p], p))[:k], 1):
            result.append((item, rank, *passage, round(merged[passage], 12)))
    return sorted(result)


@pytest.mark.parametrize("block", [4, 512])
def test_search_matches_brute_force(spark, block):
    rng = random.Random(block)
    vocabulary = [f"w{i}" for i in range(40)]
    passages = [(rng.choice(["documents", "pages"]), i, rng.choices(vocabulary, range(1, 41), k=rng.randint(0, 30))) for i in range(150)]
    passages += [("documents", 1000 + i, passages[0][2]) for i in range(20)]
    questions = [(i, rng.choices(vocabulary + ["unseen"], k=rng.randint(0, 8))) for i in range(11)]
    hits = ranked_passages(spark.createDataFrame(questions, "item_id long, terms array<string>"),
                           spark.createDataFrame(passages, "source string, source_id long, terms array<string>").repartition(5),
                           keep=12, block=block)
    got = [(*r[:4], round(r.rrf_score, 12)) for r in fused(hits, 6).collect()]
    assert sorted(got) == brute_force(questions, passages, 12, 6)
