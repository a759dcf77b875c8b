"""Shapley values of tree ensembles against all coalitions, and explanations of whole tables."""

import random
from itertools import combinations
from math import factorial

import numpy as np
import pytest

from driftwood.operators.explain import Encoder, TreeEnsemble, fit_trees, shapley_values


def random_tree(rng, depth, n_features):
    """Nodes of a tree in the layout of saved models; a feature may split several times on one path."""
    nodes = {}

    def grow(level):
        at = len(nodes)
        node = nodes[at] = {"leftChild": -1, "rightChild": -1, "prediction": rng.uniform(-1, 1), "rawCount": rng.randint(1, 9)}
        if level and rng.random() < 0.9:
            node["split"] = {"featureIndex": rng.randrange(n_features), "leftCategoriesOrThreshold": [rng.randint(0, 9)]}
            node["leftChild"], node["rightChild"] = grow(level - 1), grow(level - 1)
            node["rawCount"] = nodes[node["leftChild"]]["rawCount"] + nodes[node["rightChild"]]["rawCount"]
        return at

    grow(depth)
    return nodes


def worth(nodes, row, known, at=0):
    """The tree's value when only the features in ``known`` are: at other splits, the average over the training rows."""
    node = nodes[at]
    if node["leftChild"] < 0:
        return node["prediction"]
    left, right = node["leftChild"], node["rightChild"]
    if node["split"]["featureIndex"] in known:
        goes_left = row[node["split"]["featureIndex"]] <= node["split"]["leftCategoriesOrThreshold"][0]
        return worth(nodes, row, known, left if goes_left else right)
    return sum(worth(nodes, row, known, c) * nodes[c]["rawCount"] for c in (left, right)) / node["rawCount"]


def test_values_match_all_coalitions():
    rng, n = random.Random(1), 4
    trees = [(rng.uniform(0.1, 1), random_tree(rng, 4, n)) for _ in range(6)]
    ensemble = TreeEnsemble(trees, n + 1)
    x = np.array([[rng.randint(0, 10) for _ in range(n + 1)] for _ in range(30)], float)
    predictions, values = ensemble.explain(x)
    for row, prediction, got in zip(x, predictions, values):
        def total(known):
            return sum(weight * worth(nodes, row, known) for weight, nodes in trees)

        assert total({*range(n)}) == pytest.approx(prediction) and total(set()) == pytest.approx(ensemble.expected)
        for i in range(n):
            others = [j for j in range(n) if j != i]
            assert got[i] == pytest.approx(sum(
                factorial(size) * factorial(n - size - 1) / factorial(n) * (total({*known, i}) - total({*known}))
                for size in range(n) for known in combinations(others, size)), abs=1e-9)
        assert got[n] == 0


def test_explained_table(spark):
    rng = np.random.default_rng(0)
    rows = [(i, None if i % 7 == 0 else int(rng.integers(0, 20)), ["a", "B ", None][i % 3], bool(i % 2)) for i in range(300)]
    rows = [(*r, float((r[1] or 30) * (2 if r[2] == "a" else 1) + r[3])) for r in rows]
    df = spark.createDataFrame(rows, "id int, size int, kind string, flag boolean, score double")
    features = ["size", "kind", "flag"]
    encoder = Encoder(df, features, "score")
    ensemble = fit_trees(encoder.encoded(df, ["score"]), features, "score", rounds=15, depth=4, step=0.3)
    # A value that the training rows lack, and a row that is empty but for its id.
    more = df.drop("score").union(spark.createDataFrame([(900, 5, "new", True), (901, None, None, None)], df.drop("score").schema))
    got = {r.id: r for r in shapley_values(encoder.encoded(more, ["id"]), ensemble, features, "id").collect()}
    assert len(got) == 302
    for r in got.values():
        assert r.expected + r["size"] + r["kind"] + r["flag"] == pytest.approx(r.prediction, abs=1e-6)
    known = [got[r[0]].prediction for r in rows]
    truth = np.array([r[4] for r in rows])
    assert np.mean(known) == pytest.approx(got[0].expected, abs=1e-6)
    assert 1 - np.mean((truth - known) ** 2) / truth.var() > 0.9
