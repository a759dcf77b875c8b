"""Per-source drift against brute force: each source compared with the whole baseline separately."""

import os

import numpy as np
import pandas as pd

from driftwood.operators.sliced import distribution_gaps
from driftwood.plans import monitoring as M


def wasserstein(a, c):
    allv = np.unique(np.concatenate([a, c]))
    fa = np.searchsorted(np.sort(a), allv, side="right") / len(a)
    fc = np.searchsorted(np.sort(c), allv, side="right") / len(c)
    return np.sum(np.abs(fa - fc)[:-1] * np.diff(allv)) / max(np.std(a, ddof=1), 0.001)


def js(a, c):
    pa = pd.Series(a).astype(str).value_counts(normalize=True)
    pc = pd.Series(c).astype(str).value_counts(normalize=True)
    t = 0.0
    for k in set(pa.index) | set(pc.index):
        x, y = pa.get(k, 0.0), pc.get(k, 0.0)
        m = (x + y) / 2
        t += 0.5 * ((x * np.log2(x / m) if x else 0) + (y * np.log2(y / m) if y else 0))
    return np.sqrt(t)


def test_drift_by_source_matches_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = M.drift_by_source(spark, folder, min_rows=10).toPandas()
    base, prod, feats = M.complete_sides(spark, folder)
    b, p = base.toPandas(), prod.toPandas()
    kinds = {f.name: f.data_type for f in feats}
    assert len(got) > 0
    for r in got.itertuples():
        sub = p[p.source == r.source][r.feature_name].to_numpy()
        assert r.target_count == len(sub) and len(sub) >= 10
        if kinds[r.feature_name] == "numerical":
            expect = wasserstein(b[r.feature_name].astype(float).to_numpy(), sub.astype(float))
        else:
            expect = js(b[r.feature_name].to_numpy(), sub)
        assert np.isclose(r.metric_value, expect, rtol=1e-7, atol=1e-9), (r.source, r.feature_name)


def test_areas_and_gaps_over_many_ranges(spark):
    # Made-up values with many ties, so that ranges differ in size and some slices have none in a range.
    rng = np.random.default_rng(3)
    base = rng.integers(0, 60, 400).astype(float)
    slices = {"a": rng.normal(30, 9, 300), "b": np.full(5, 70.0), "c": rng.integers(-20, 10, 50).astype(float)}
    got = distribution_gaps(
        spark.createDataFrame([("f", float(x)) for x in base], "feature_name string, x double"),
        spark.createDataFrame([(s, "f", float(x)) for s, v in slices.items() for x in v], "source string, feature_name string, x double"), "source")
    found = {r.source: r for r in got.collect()}
    for name, values in slices.items():
        every = np.unique(np.concatenate([base, values]))
        gaps = np.abs(np.searchsorted(np.sort(base), every, "right") / 400 - np.searchsorted(np.sort(values), every, "right") / len(values))
        assert np.isclose(found[name].area, np.sum(gaps[:-1] * np.diff(every))) and np.isclose(found[name].gap, gaps.max())
        assert (found[name].baseline_count, found[name].target_count) == (400, len(values))
