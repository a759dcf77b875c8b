"""Scores explained by their input features: boosted trees, and exact Shapley values from the paths of the trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from driftwood.session import cut_lineage, scratch_path

#: Stands for a missing number: below all others, so that trees can tell it apart.
MISSING = -1e300


class TreeEnsemble:
    """A weighted sum of regression trees as a list of leaves, each with what its path says about every feature on it.

    A leaf's share in a Shapley value depends only on which features of its path a record agrees with, so the shares of
    all combinations are worked out once. Features a record is not asked about follow the training rows at each split.
    """

    def __init__(self, trees: list[tuple[float, dict[int, dict]]], n_features: int):
        self.n_features, self.leaves, self.expected = n_features, [], 0.0
        for weight, nodes in trees:
            self._follow(nodes, 0, weight, {})

    def _follow(self, nodes: dict, at: int, weight: float, path: dict[int, tuple[float, float, float]]) -> None:
        """``path``: per feature its lower and upper bound and the share of training rows that stay with its splits."""
        node = nodes[at]
        if node["leftChild"] < 0:
            return self._leaf(weight * node["prediction"], path)
        feature, threshold = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
        low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
        for child, bounds in ((node["leftChild"], (low, min(high, threshold))), (node["rightChild"], (max(low, threshold), high))):
            part = share * nodes[child]["rawCount"] / node["rawCount"]
            self._follow(nodes, child, weight, path | {feature: (*bounds, part)})

    def _leaf(self, value: float, path: dict) -> None:
        features, m = list(path), len(path)
        low, high, share = np.array(list(path.values()), float).reshape(m, 3).T
        agrees = (np.arange(1 << m)[:, None] >> np.arange(m)) & 1
        table = np.zeros((1 << m, m))
        for i in range(m):
            others = [j for j in range(m) if j != i]
            for size in range(m):
                weight = factorial(size) * factorial(m - size - 1) / factorial(m)
                for known in combinations(others, size):
                    rest = [j for j in others if j not in known]
                    table[:, i] += weight * agrees[:, known].prod(axis=1) * share[rest].prod() * (agrees[:, i] - share[i])
        self.expected += value * share.prod()
        self.leaves.append((features, low, high, value, value * table))

    def explain(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Predictions of the rows of ``x``, and one Shapley value per row and feature."""
        predictions, values = np.zeros(len(x)), np.zeros((len(x), self.n_features))
        columns = np.ascontiguousarray(x.T)
        for features, low, high, value, table in self.leaves:
            agreed = np.zeros(len(x), np.int64)
            for i, feature in enumerate(features):
                agreed += ((columns[feature] > low[i]) & (columns[feature] <= high[i])).astype(np.int64) << i
            predictions += value * (agreed == len(table) - 1)
            values[:, features] += table[agreed]
        return predictions, values


class Encoder:
    """Features as numbers: a number stays, any other value becomes the mean target of its training rows.

    NULL is a value like any other. Values without training rows get the overall mean.
    """

    def __init__(self, rows: DataFrame, features: list[str], target: str):
        self.features = features
        self.numbers = [f for f in features if isinstance(rows.schema[f].dataType, NumericType)]
        self.overall = rows.agg(F.avg(target)).first()[0]
        self.means = {f: cut_lineage(rows.groupBy(F.col(f).alias("_value")).agg(F.avg(target).alias(f"_mean_{f}")))
                      for f in features if f not in self.numbers}

    def encoded(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` and the features as doubles."""
        for feature, means in self.means.items():
            rows = rows.join(means, F.col(feature).eqNullSafe(F.col("_value")), "left").drop("_value")
        numbers = {f: F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(None)), F.lit(MISSING)) for f in self.numbers}
        return rows.select(*keep, *[numbers[f].alias(f) if f in numbers else F.coalesce(f"_mean_{f}", F.lit(self.overall)).alias(f)
                                    for f in self.features])


def fit_trees(rows: DataFrame, features: list[str], target: str, rounds: int = 200, depth: int = 5, step: float = 0.1,
              seed: int = 0) -> TreeEnsemble:
    """Boosted regression trees for ``target`` over encoded features."""
    vectors = VectorAssembler(inputCols=features, outputCol="_features").transform(rows.select(*features, target))
    model = GBTRegressor(featuresCol="_features", labelCol=target, maxIter=rounds, maxDepth=depth, stepSize=step, seed=seed).fit(
        cut_lineage(vectors.select("_features", target)))
    path = scratch_path(rows.sparkSession, "trees")
    model.write().save(path)
    trees: dict[int, dict[int, dict]] = {}
    for row in rows.sparkSession.read.parquet(f"{path}/data").collect():
        trees.setdefault(row.treeID, {})[row.nodeData.id] = row.nodeData.asDict(recursive=True)
    return TreeEnsemble([(model.treeWeights[i], nodes) for i, nodes in sorted(trees.items())], len(features))


def shapley_values(rows: DataFrame, ensemble: TreeEnsemble, features: list[str], key: str) -> DataFrame:
    """Returns ``key``, ``prediction``, ``expected`` (the mean prediction over the training rows) and one value per feature."""
    def explained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            predictions, values = ensemble.explain(batch[features].to_numpy(float))
            yield pd.concat([pd.DataFrame({key: batch[key], "prediction": predictions, "expected": ensemble.expected}),
                             pd.DataFrame(values, batch.index, features)], axis=1)

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, *features).mapInPandas(
        explained, ", ".join([f"`{key}` {kind}", "prediction double", "expected double", *(f"`{f}` double" for f in features)]))
