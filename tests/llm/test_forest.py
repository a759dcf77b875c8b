"""Nearest neighbours: recall against brute force, exact scores, ties and vectors that take no part."""

import numpy as np

from driftwood.llm.forest import neighbours


def exact(vectors, queries, k):
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], float)
    unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    out = {}
    for q in queries:
        cosine = unit @ unit[np.searchsorted(ids, q)]
        cosine[ids == q] = -2
        best = np.lexsort((ids, -cosine.round(12)))[:k]
        out[q] = [(int(ids[b]), cosine[b]) for b in best]
    return out


def test_recall_over_several_blocks(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 48))
    vectors = {i: (centres[i % 12] + 1.5 * rng.normal(size=48)).tolist() for i in range(6000)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    queries = range(0, 6000, 50)
    got = {}
    for r in neighbours(table, table.filter("vec_id % 50 = 0"), block=1600).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    truth = exact(vectors, queries, 5)
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in truth[q]}) / 5 for q in queries]) >= 0.9
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items()}
    assert all(np.isclose(score, unit[q] @ unit[i], atol=1e-12) for q in queries for i, score in got[q])


def test_ties_and_unusable_vectors(spark):
    same = [1.0, 2.0, 0.5]
    rows = [(i, same) for i in range(700)] + [(1000, None), (1001, [0.0, 0.0, 0.0]), (1002, [1.0, None, 1.0]),
                                              (1003, [float("nan"), 1.0, 1.0]), (1004, [float("inf"), 1.0, 1.0]),
                                              (1005, [1.0, 2.0]), (None, same), (3, same)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 id", "2 block", "'x' vector")
    got = neighbours(table, table.filter("vec_id in (0, 600) or vec_id >= 1000")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [
        (0, 1, 1), (0, 2, 2), (0, 3, 3), (0, 4, 4), (0, 5, 5), (600, 1, 0), (600, 2, 1), (600, 3, 2), (600, 4, 3), (600, 5, 4)]
    few = table.filter("vec_id < 3").limit(3)
    assert neighbours(few, few).count() == 6


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours(empty, empty).collect() == []
