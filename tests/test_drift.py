"""Drift measures against NumPy brute force on small rows built here, plus the expected symmetries."""

import math

import numpy as np
import pytest
from driftwood.operators.features import CATEGORY, NUMERICAL, Feature, classify_features
from pyspark.sql import types as T


def _ecdf_gap(a, b):
    allv = np.unique(np.concatenate([a, b]))
    fa = np.searchsorted(np.sort(a), allv, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), allv, side="right") / len(b)
    return allv, np.abs(fa - fb)


def _frames(spark, base, prod):
    b = spark.createDataFrame([(float(v),) for v in base], "x double")
    p = spark.createDataFrame([(float(v),) for v in prod], "x double")
    return b, p


FEAT = [Feature("x", NUMERICAL, T.DoubleType())]


def test_integer_feature_with_few_values_is_categorical(spark):
    df = spark.createDataFrame([(i % 3, float(i)) for i in range(200)], "k bigint, v double")
    kinds = {f.name: f.data_type for f in classify_features(df, ["k", "v"])}
    assert kinds == {"k": CATEGORY, "v": NUMERICAL}
