"""Periodic runs against a direct search for every period."""

import random

from driftwood.llm.runs import collapse, runs


def expected(words, shortest, repeats):
    found = []
    for q in range(1, len(words) // repeats + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            smaller = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, q))
            if end > start and length >= max(shortest, repeats * q) and not smaller:
                found.append((start, length, q))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_random_words_match_direct_search():
    rng = random.Random(3)
    for _ in range(3000):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            start, period = rng.randint(0, 60), rng.randint(1, 8)
            for i in range(start + period, min(len(words), rng.randint(start, 80))):
                words[i] = words[i - period]
        for shortest, repeats in ((6, 4), (2, 2)):
            assert runs(words, shortest, repeats) == expected(words, shortest, repeats)


def test_long_runs():
    cycle = [*range(3000)]
    assert runs(cycle * 6 + cycle[:500]) == [(0, 18_500, 3000)]
    assert runs(["x"] + ["ha"] * 30_000 + ["y"]) == [(1, 30_000, 1)]


def test_texts_and_odd_rows(spark):
    rows = [(1, "so on  and on and\ton and on and on."), (2, None), (3, ""), (4, "no no no no no"), (5, " no no no no no no "),
            (5, " no no no no no no "), (None, "a b " * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 runs", "2 id", "'x' collapsed")
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in collapse(docs).collect()]
    assert sorted(got, key=str) == sorted([
        (1, [(1, 8, 2)], "so on and on."), (2, [], ""), (3, [], ""), (4, [], "no no no no no"), (5, [(0, 6, 1)], "no"),
        (5, [(0, 6, 1)], "no"), (None, [(0, 6, 1)], "a b")], key=str)
    assert collapse(docs.limit(0)).collect() == []
