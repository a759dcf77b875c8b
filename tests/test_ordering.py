"""Bucketed positions, running totals and exact quantiles against pandas and NumPy."""

import numpy as np
import pytest

from driftwood.operators.ordering import exact_quantiles, row_positions, running_totals


def test_row_positions_global_and_grouped(spark):
    rng = np.random.default_rng(0)
    vals = rng.permutation(1000)
    df = spark.createDataFrame([(int(v), int(v) % 3) for v in vals], "k long, g int")
    pos = {r["k"]: r["position"] for r in row_positions(df, ["k"], buckets=7).collect()}
    assert pos == {k: k for k in range(1000)}
    grouped = row_positions(df, ["k"], ["g"], buckets=5).collect()
    for r in grouped:
        assert r["position"] == r["k"] // 3


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(1)
    xs = np.unique(rng.normal(size=300))
    w = rng.integers(0, 5, len(xs))
    df = spark.createDataFrame([(float(x), int(v)) for x, v in zip(xs, w)], "x double, w long")
    got = running_totals(df.withColumn("g", df.x * 0), ["g"], "x", ["w"], buckets=9, next_order="nx").toPandas()
    got = got.sort_values("x")
    assert np.array_equal(got["cum_w"].to_numpy(), np.cumsum(w))
    assert np.allclose(got["nx"].to_numpy()[:-1], xs[1:]) and np.isnan(got["nx"].to_numpy()[-1])


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    v = np.round(rng.exponential(10, 501), 2)
    df = spark.createDataFrame([(float(x), i % 2) for i, x in enumerate(v)], "v double, g int")
    q = exact_quantiles(df, "v", {"a": 0.1, "b": 0.5, "c": 0.99}).first()
    for name, p in (("a", 0.1), ("b", 0.5), ("c", 0.99)):
        assert q[name] == pytest.approx(np.quantile(v, p, method="linear"))
    per = {r["g"]: r for r in exact_quantiles(df, "v", {"m": 0.5}, ["g"]).collect()}
    for g in (0, 1):
        assert per[g]["m"] == pytest.approx(np.quantile(v[g::2], 0.5))
        assert per[g]["n"] == len(v[g::2])
