"""Drift of each production slice (for example each deployment source) against one shared baseline.

Neither measure copies the baseline once per slice.

* Jensen-Shannon: baseline-only categories contribute ``p / 2`` each, so the per-slice sum needs only the
  categories the slice has, plus ``(1 - sum of their baseline shares) / 2``.
* Wasserstein and Kolmogorov-Smirnov: each feature's values are cut into ranges. A range holds the distinct values of the
  baseline and of every slice in it, and how many rows each of them has below it; that is enough for the area and the
  largest gap between two distribution functions inside the range. Sums and maxima over the ranges are exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.functions.stats import kolmogorov_pvalue
from driftwood.operators.drift import MIN_STDDEV, _kl_term
from driftwood.operators.ordering import _BUCKET, _default_buckets, _with_buckets
from driftwood.session import cut_lineage

FEATURE = "feature_name"


def sliced_js(base: DataFrame, prod: DataFrame, slice_col: str) -> DataFrame:
    """Jensen-Shannon distance per ``(slice, feature_name)``; inputs are long tables with a ``value`` column."""
    b = base.groupBy(FEATURE, "value").agg(F.count(F.lit(1)).alias("_b"))
    shares = b.join(b.groupBy(FEATURE).agg(F.sum("_b").alias("_nb")), FEATURE).select(
        FEATURE, "value", (F.col("_b") / F.col("_nb")).alias("p"))
    c = prod.groupBy(slice_col, FEATURE, "value").agg(F.count(F.lit(1)).alias("_c"))
    n = c.groupBy(slice_col, FEATURE).agg(F.sum("_c").alias("target_count"))
    j = c.join(n, [slice_col, FEATURE]).join(shares, [FEATURE, "value"], "left").fillna(0.0, ["p"])
    q = F.col("_c") / F.col("target_count")
    m = (F.col("p") + q) / 2
    term = 0.5 * (_kl_term(F.col("p"), m) + _kl_term(q, m))
    agg = j.groupBy(slice_col, FEATURE).agg(F.sum(term).alias("_t"), F.sum("p").alias("_seen"),
                                            F.first("target_count").alias("target_count"))
    return agg.select(slice_col, FEATURE, F.sqrt(F.greatest(
        F.lit(0.0), F.col("_t") + 0.5 * (1 - F.col("_seen")))).alias("metric_value"), "target_count")


def _range_gaps(rows: pd.DataFrame) -> pd.DataFrame:
    """Area and largest gap between the baseline's and each slice's distribution function inside one range of values.

    Every series has one row with its ``total``, whose ``n`` counts the rows below the range, and one row per distinct value.
    A slice's function is constant, ``c``, from a value ``left`` to the next, ``right``; the baseline's crosses it at ``s``.
    """
    base = rows[rows["_base"]].sort_values("x")
    first = base[base["total"].notna()]
    rows = rows[~rows["_base"]]
    if first.empty or rows.empty:
        return pd.DataFrame({"slice": [], FEATURE: [], "area": [], "gap": []})
    start, end, size, below = first.iloc[0][["x", "end", "total", "n"]].astype(float)
    points = base[base["total"].isna()]
    values, counts = points["x"].to_numpy(), points["n"].to_numpy()
    upto = below + np.append(0, np.cumsum(counts))
    moments = np.append(0, np.cumsum(counts * (values - start)))
    shares = upto / size

    def integral(x: np.ndarray) -> np.ndarray:
        passed = np.searchsorted(values, x, "right")
        return (upto[passed] * (x - start) - moments[passed]) / size

    rows = rows.assign(_slice=pd.factorize(rows["slice"])[0], _point=rows["total"].isna()).sort_values(["_slice", "_point", "x"])
    heads = np.flatnonzero(~rows["_point"])
    lengths = np.diff(np.append(heads, len(rows)))
    n, left = rows["n"].to_numpy(), rows["x"].to_numpy()
    running = np.cumsum(n)
    c = (running - np.repeat(running[heads] - n[heads], lengths)) / np.repeat(rows["total"].to_numpy()[heads], lengths)
    right = np.append(left[1:], end)
    right[heads[1:] - 1] = end
    s = np.clip(np.concatenate([[start], values, [end]])[np.searchsorted(shares, c)], left, right)
    area = c * (2 * s - left - right) + integral(left) + integral(right) - 2 * integral(s)
    gap = np.maximum(np.abs(shares[np.searchsorted(values, left, "right")] - c), np.abs(shares[np.searchsorted(values, right)] - c))
    return pd.DataFrame({"slice": rows["slice"].to_numpy()[heads], FEATURE: rows[FEATURE].to_numpy()[heads],
                         "area": np.add.reduceat(area, heads), "gap": np.maximum.reduceat(np.where(right > left, gap, 0.0), heads)})


def distribution_gaps(base: DataFrame, prod: DataFrame, slice_col: str) -> DataFrame:
    """Distribution functions of every ``(slice, feature_name)`` against the baseline's; inputs are long tables with ``x``.

    Returns the ``area`` between the two functions, their largest ``gap``, ``baseline_count``, ``target_count`` and the
    baseline's standard deviation ``sd``.
    """
    kind = dict(prod.dtypes)[slice_col]
    series = ["slice", "_base", FEATURE]
    n = F.count(F.lit(1)).alias("n")
    points = prod.filter(F.col(slice_col).isNotNull()).groupBy(F.col(slice_col).alias("slice"), FEATURE, "x").agg(n).withColumn(
        "_base", F.lit(False)).unionByName(base.groupBy(FEATURE, "x").agg(n).select(
            F.lit(None).cast(kind).alias("slice"), F.lit(True).alias("_base"), FEATURE, "x", "n"))
    points = cut_lineage(points)
    points = cut_lineage(_with_buckets(points, [FEATURE], "x", _default_buckets(points), few_groups=True))

    held = points.groupBy(*series, _BUCKET).agg(F.sum("n").alias("n"))
    following = Window.partitionBy(FEATURE).orderBy(_BUCKET)
    ranges = points.groupBy(FEATURE, _BUCKET).agg(F.min("x").alias("x"), F.max("x").alias("_last")).select(
        FEATURE, _BUCKET, "x", F.coalesce(F.lead("x").over(following), "_last").alias("end"))
    # Every series has a row in every range, also where it has no values.
    everywhere = held.select(*series).distinct().join(F.broadcast(ranges), FEATURE).select(*series, _BUCKET, F.lit(0).cast("long").alias("n"))
    whole = Window.partitionBy(*series)
    before = whole.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    openings = held.unionByName(everywhere).groupBy(*series, _BUCKET).agg(F.sum("n").alias("n")).select(
        *series, _BUCKET, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"), F.sum("n").over(whole).alias("total")).join(
        F.broadcast(ranges), [FEATURE, _BUCKET])
    gaps = openings.unionByName(points, allowMissingColumns=True).groupBy(FEATURE, _BUCKET).applyInPandas(
        _range_gaps, f"slice {kind}, {FEATURE} string, area double, gap double")

    stats = base.groupBy(FEATURE).agg(F.count(F.lit(1)).alias("baseline_count"), F.stddev_samp("x").alias("sd"))
    sizes = held.filter(~F.col("_base")).groupBy("slice", FEATURE).agg(F.sum("n").alias("target_count"))
    return gaps.groupBy("slice", FEATURE).agg(F.sum("area").alias("area"), F.max("gap").alias("gap")).join(
        sizes, ["slice", FEATURE]).join(F.broadcast(stats), FEATURE).withColumnRenamed("slice", slice_col)


def sliced_ks(gaps: DataFrame, slice_col: str) -> DataFrame:
    """Kolmogorov-Smirnov test per ``(slice, feature_name)`` from their ``distribution_gaps``."""
    return gaps.select(slice_col, FEATURE, F.col("gap").alias("statistic"), "baseline_count", "target_count", kolmogorov_pvalue(
        F.col("gap"), F.col("baseline_count").cast("double"), F.col("target_count").cast("double")).alias("p_value"))


def sliced_wasserstein(gaps: DataFrame, slice_col: str) -> DataFrame:
    """Normalised Wasserstein distance per ``(slice, feature_name)`` from their ``distribution_gaps``."""
    return gaps.select(slice_col, FEATURE, (F.greatest(F.lit(0.0), F.col("area")) / F.greatest(
        F.coalesce("sd", F.lit(0.0)), F.lit(MIN_STDDEV))).alias("metric_value"), "target_count")
