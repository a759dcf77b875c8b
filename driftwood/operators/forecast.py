"""Weekly demand forecasting per series: cleaning, backtests, naive models and top-down hierarchy allocation.

Series are short (a few years of weeks), so windows partitioned by series are bounded; everything across series
is a grouped aggregate or an equi-join, never a loop over series.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.session import cut_lineage

SERIES = ["store_id", "sku"]


def latest_weeks(history: DataFrame, keys: list[str] = SERIES, week: str = "week_start",
                 loaded: str = "loaded_at") -> DataFrame:
    """One row per series and week: the row loaded last wins (restated weeks), identical repeats collapse."""
    best = F.max(F.struct(F.col(loaded).alias("_l"), F.col("units").alias("units"), F.col("region").alias("region"),
                          F.col("family").alias("family"), F.col("price").alias("price"),
                          F.col("on_promo").alias("on_promo"))).alias("_b")
    return history.groupBy(*keys, week).agg(best).select(*keys, week, "_b.region", "_b.family", "_b.units",
                                                         "_b.price", "_b.on_promo")


def week_span(df: DataFrame, week: str = "week_start"):
    """First and last week of the table (one small aggregate)."""
    r = df.agg(F.min(week).alias("a"), F.max(week).alias("b")).first()
    return r["a"], r["b"]


def week_index(week: Column, first) -> Column:
    return (F.datediff(week, F.lit(first)) / 7).cast("int")


def rolling_backtest(clean: DataFrame, first, last, horizon: int = 4, step: int = 4, first_origin: int = 51,
                     keys: list[str] = SERIES) -> DataFrame:
    """Naive forecasts from origins ``first_origin, +step, ...`` while ``origin + horizon`` is in the table.

    The prediction of a series at an origin is its last present value at or before the origin; it is paired with
    the present values of the next ``horizon`` weeks. Each present week is expanded only into the origins it
    serves, so the work is linear in the rows.
    """
    last_idx = (last - first).days // 7
    origins = list(range(first_origin, last_idx - horizon + 1, step))
    if not origins:
        return clean.select(*keys, F.lit(None).cast("date").alias("origin"), "week_start",
                            F.lit(None).cast("int").alias("horizon"), F.lit(None).cast("double").alias("prediction"),
                            F.lit(None).cast("double").alias("actual")).limit(0)
    present = clean.filter(F.col("units").isNotNull()).select(*keys, week_index(F.col("week_start"), first)
                                                              .alias("i"), "units")
    olist = F.array(*[F.lit(o) for o in origins])
    nxt = F.lead("i").over(Window.partitionBy(*keys).orderBy("i"))
    # A present week is the latest known value for every origin from its week up to the next present week.
    preds = present.withColumn("_next", F.coalesce(nxt, F.lit(10 ** 6))).select(
        *keys, F.explode(F.filter(olist, lambda o: (o >= F.col("i")) & (o < F.col("_next")))).alias("o"),
        F.col("units").alias("prediction"))
    # A present week is an actual for the origins at most ``horizon`` weeks before it.
    acts = present.select(*keys, "i", F.col("units").alias("actual"), F.explode(
        F.filter(olist, lambda o: (o < F.col("i")) & (o >= F.col("i") - horizon))).alias("o"))
    j = acts.join(preds, [*keys, "o"])
    return j.select(*keys, F.date_add(F.lit(first), F.col("o") * 7).alias("origin"),
                    F.date_add(F.lit(first), F.col("i") * 7).alias("week_start"),
                    (F.col("i") - F.col("o")).cast("int").alias("horizon"), "prediction", "actual")


def series_errors(backtest: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """RMSE and MAE per series over its backtest pairs."""
    e = F.col("prediction") - F.col("actual")
    return backtest.groupBy(*keys).agg(F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"))


def naive_forecasts(clean: DataFrame, last, horizon: int = 4, keys: list[str] = SERIES) -> DataFrame:
    """Per series: last present value as the point, ``point + p10/p90`` of week-to-week changes as bounds.

    Percentiles interpolate linearly at rank ``(n-1)q``; bounds are NULL with fewer than two present weeks. One
    row per series and each of the ``horizon`` weeks after the table's last week.
    """
    present = clean.filter(F.col("units").isNotNull())
    w = Window.partitionBy(*keys).orderBy("week_start")
    d = present.withColumn("_d", F.col("units") - F.lag("units").over(w))
    per = d.groupBy(*keys).agg(
        F.max_by("units", "week_start").alias("point"), F.count(F.lit(1)).alias("_n"),
        F.percentile("_d", [0.1, 0.9]).alias("_q"))
    bounds = F.col("_n") >= 2
    weeks = F.array(*[F.date_add(F.lit(last), 7 * h) for h in range(1, horizon + 1)])
    return per.select(*keys, F.explode(weeks).alias("week_start"), "point",
                      F.when(bounds, F.col("point") + F.col("_q")[0]).alias("q10"),
                      F.when(bounds, F.col("point") + F.col("_q")[1]).alias("q90"))


def hierarchy_totals(clean: DataFrame, levels: list[list[str]], week: str = "week_start") -> DataFrame:
    """Sums of present units for every level of the hierarchy at once, tagged by ``grouping_id``."""
    cols = sorted({c for lv in levels for c in lv})
    return clean.groupingSets([[*lv, week] for lv in levels], *cols, week).agg(
        F.sum("units").alias("units"), F.grouping_id().alias("level_id"))


def top_down(clean: DataFrame, first, last, parent: str = "region", keys: list[str] = SERIES, horizon: int = 4,
             window: int = 8) -> tuple[DataFrame, DataFrame]:
    """``(parent_forecasts, series_forecasts)`` by average historical proportions.

    Parent forecast: the mean of its last ``window`` weekly totals (weeks without rows count 0). A series gets
    the parent forecast times the mean, over weeks with a positive parent total, of its units over that total;
    its missing weeks count 0, so the shares of a parent's series sum to 1.
    """
    last_idx = (last - first).days // 7
    present = clean.filter(F.col("units").isNotNull()).withColumn("i", week_index(F.col("week_start"), first))
    totals = present.groupBy(parent, "i").agg(F.sum("units").alias("total"))
    recent = totals.filter(F.col("i") > last_idx - window).groupBy(parent).agg(
        (F.sum("total") / window).alias("level"))
    parents = clean.select(parent).distinct().join(recent, parent, "left").fillna(0.0, ["level"])
    weeks = F.array(*[F.date_add(F.lit(last), 7 * h) for h in range(1, horizon + 1)])
    parent_fc = parents.select(parent, F.explode(weeks).alias("week_start"), F.col("level").alias("forecast"))
    positive = totals.filter(F.col("total") > 0)
    n_pos = positive.groupBy(parent).agg(F.count(F.lit(1)).alias("_w"))
    share = (present.join(positive, [parent, "i"]).groupBy(parent, *keys)
             .agg(F.sum(F.col("units") / F.col("total")).alias("_s"))
             .join(n_pos, parent).select(parent, *keys, (F.col("_s") / F.col("_w")).alias("share")))
    members = clean.groupBy(*keys).agg(F.first(parent).alias(parent))
    shares = members.join(share, [parent, *keys], "left").fillna(0.0, ["share"])
    series_fc = shares.join(parent_fc, parent).select(parent, *keys, "week_start",
                                                      (F.col("forecast") * F.col("share")).alias("forecast"))
    return parent_fc, series_fc


# Simple models of a series, simplest first: an equal error goes to the first.
MODELS = ["naive", "seasonal", "average", "trend"]
YEAR = 52
# Errors this close to the lowest one count as equal.
ERROR_TIE = 1e-9


def model_forecasts(present: DataFrame, cutoff: int, targets: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """``targets`` (keys and week number ``i``) with one column per model, learned from the weeks up to ``cutoff``.

    ``naive`` repeats the last units, ``seasonal`` those of a year earlier, ``average`` their mean, and ``trend``
    follows the least-squares line. Targets of series without weeks up to the cut-off go.
    """
    known = present.filter(F.col("i") <= cutoff)
    learned = known.groupBy(*keys).agg(
        F.max_by("units", "i").alias("naive"), F.avg("units").alias("average"),
        F.regr_slope("units", "i").alias("_slope"), F.regr_intercept("units", "i").alias("_start"))
    year_ago = known.select(*keys, (F.col("i") + YEAR).alias("i"), F.col("units").alias("_year_ago"))
    return targets.join(learned, keys).join(year_ago, [*keys, "i"], "left").select(
        *targets.columns, "naive", F.coalesce("_year_ago", "naive").alias("seasonal"), "average",
        F.coalesce(F.col("_start") + F.col("_slope") * F.col("i"), "naive").alias("trend"))


def validation_errors(present: DataFrame, cutoff: int, keys: list[str] = SERIES) -> DataFrame:
    """Root mean squared error of every model over each series' weeks after ``cutoff``."""
    tested = model_forecasts(present, cutoff, present.filter(F.col("i") > cutoff), keys)
    return tested.groupBy(*keys).agg(*[
        F.sqrt(F.avg((F.col("units") - F.col(m)) ** 2)).alias(m) for m in MODELS])


def best_model_forecasts(present: DataFrame, errors: DataFrame, first, last_index: int, horizon: int = 4,
                         keys: list[str] = SERIES) -> DataFrame:
    """Forecasts of each series' most accurate model; a series without validation takes the naive one."""
    lowest = F.least(*MODELS)
    chosen = errors.select(*keys, lowest.alias("rmse"), F.coalesce(*[
        F.when(F.col(m) <= lowest + ERROR_TIE, F.lit(m)) for m in MODELS]).alias("model"))
    weeks = F.sequence(F.lit(last_index + 1), F.lit(last_index + horizon))
    targets = present.select(*keys).distinct().select(*keys, F.explode(weeks).alias("i"))
    rows = model_forecasts(present, last_index, targets, keys).join(chosen, keys, "left").withColumn(
        "model", F.coalesce("model", F.lit(MODELS[0])))
    value = F.coalesce(*[F.when(F.col("model") == m, F.col(m)) for m in MODELS])
    return rows.select(*keys, F.date_add(F.lit(first), F.col("i") * 7).alias("week_start"), "model",
                       F.col("rmse"), value.cast("double").alias("forecast"))


def seasonal_top_down(clean: DataFrame, first, last, part: list[str], parent: str = "region", horizon: int = 4
                      ) -> tuple[DataFrame, DataFrame]:
    """``(parent_forecasts, part_forecasts)`` by proportions of historical averages.

    A parent's forecast is its total a year earlier, NULL before the history. A part gets the share that its mean
    weekly units have in the parent's; over the same weeks that is the share of their sums. Missing weeks count 0.
    """
    last_index = (last - first).days // 7
    weekly = clean.withColumn("i", week_index(F.col("week_start"), first)).groupBy(parent, "i").agg(
        F.coalesce(F.sum("units"), F.lit(0.0)).alias("total"))
    year_ago = F.map_from_entries(F.collect_list(F.when(F.col("i") > last_index - YEAR, F.struct("i", "total"))))
    parents = weekly.groupBy(parent).agg(F.sum("total").alias("_all"), year_ago.alias("_year"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h")
    before = F.col("_h") + last_index - YEAR
    parent_forecasts = parents.select(parent, "_all", "_year", ahead).select(
        parent, F.date_add(F.lit(last), F.col("_h") * 7).alias("week_start"),
        F.when(before >= 0, F.coalesce(F.try_element_at("_year", before), F.lit(0.0))).alias("forecast"), "_all")
    sums = clean.groupBy(parent, *part).agg(F.coalesce(F.sum("units"), F.lit(0.0)).alias("_part"))
    parts = sums.join(parent_forecasts.withColumnRenamed(parent, "_parent"), F.col(parent).eqNullSafe(F.col("_parent")))
    return parent_forecasts.drop("_all"), parts.select(
        parent, *part, "week_start", (F.col("forecast") * F.try_divide("_part", "_all")).alias("forecast"))


#: What the pooled model knows: the series up to the origin, and price and promotion of the target week.
POOLED_FEATURES = ["recent", "longer", "last", "year_ago", "price_change", "promo", "last_promo", "season_sin", "season_cos", "horizon"]


def _pooled_rows(clean: DataFrame, first, origins: list[int], horizon: int, keys: list[str]) -> DataFrame:
    """One row per series, origin and present target week: features relative to the series' ``level`` at the origin."""
    past = Window.partitionBy(*keys).orderBy("i")

    def mean(column: str, weeks: int) -> Column:
        return F.avg(column).over(past.rowsBetween(1 - weeks, 0))

    present = clean.filter(F.col("units").isNotNull()).select(
        *keys, week_index(F.col("week_start"), first).alias("i"), F.col("units").cast("double").alias("units"),
        F.col("price").cast("double").alias("price"), F.coalesce("on_promo", F.lit(False)).cast("double").alias("promo"))
    known = present.select(*keys, F.col("i").alias("since"), F.lead("i", 1, 10 ** 6).over(past).alias("until"),
                           F.greatest(mean("units", 13), F.lit(1.0)).alias("level"), mean("units", 4).alias("recent"),
                           mean("units", 26).alias("longer"), F.col("units").alias("last"), mean("price", 13).alias("usual_price"),
                           F.col("promo").alias("last_promo"))
    steps = F.array(*map(F.lit, origins))
    at_origin = known.select("*", F.explode(F.filter(steps, lambda o: (o >= F.col("since")) & (o < F.col("until")))).alias("o"))
    targets = present.select("*", F.explode(F.filter(steps, lambda o: (o < F.col("i")) & (o >= F.col("i") - horizon))).alias("o"))
    year_ago = present.select(*keys, (F.col("i") + 52).alias("i"), F.col("units").alias("year_ago"))
    rows = targets.join(at_origin, [*keys, "o"]).join(year_ago, [*keys, "i"], "left")
    angle, level = 2 * math.pi * F.col("i") / 52.18, F.col("level")
    return rows.select(
        *keys, "o", "i", "units", "level", *[(F.col(c) / level).alias(c) for c in ("recent", "longer", "last")],
        F.coalesce(F.col("year_ago") / level, F.lit(-1.0)).alias("year_ago"),
        F.coalesce(F.try_divide("price", "usual_price"), F.lit(1.0)).alias("price_change"), "promo", "last_promo",
        F.sin(angle).alias("season_sin"), F.cos(angle).alias("season_cos"), (F.col("i") - F.col("o")).cast("int").alias("horizon"))


def pooled_backtest(clean: DataFrame, first, last, horizon: int = 4, step: int = 4, first_origin: int = 77, rounds: int = 40,
                    keys: list[str] = SERIES) -> DataFrame:
    """Backtest of one boosted-tree model over all series, trained once on the weeks up to the first origin.

    The model predicts units relative to the series' recent level, weighted so that errors count in units. It sees nothing
    of a series after an origin but price and promotion of the target week. Rows are those of ``rolling_backtest``.
    """
    origins = list(range(first_origin, (last - first).days // 7 - horizon + 1, step))
    columns = [*keys, "origin", "week_start", "horizon", "prediction", "actual"]
    if not origins:
        return rolling_backtest(clean, first, last, horizon, step, first_origin, keys).select(columns)
    train = _pooled_rows(clean, first, list(range(8, first_origin)), horizon, keys).filter(F.col("i") <= first_origin)
    vectors = VectorAssembler(inputCols=POOLED_FEATURES, outputCol="features")
    ready = cut_lineage(vectors.transform(train).select("features", (F.col("units") / F.col("level")).alias("target"),
                                                        (F.col("level") ** 2).alias("weight")))
    asked = vectors.transform(_pooled_rows(clean, first, origins, horizon, keys))
    if ready.limit(1).count():
        model = GBTRegressor(labelCol="target", weightCol="weight", predictionCol="ratio", maxIter=rounds, maxDepth=4, seed=0)
        asked = model.fit(ready).transform(asked)
    else:
        asked = asked.withColumn("ratio", F.col("last"))
    return asked.select(
        *keys, F.date_add(F.lit(first), F.col("o") * 7).alias("origin"), F.date_add(F.lit(first), F.col("i") * 7).alias("week_start"),
        "horizon", F.greatest(F.col("ratio") * F.col("level"), F.lit(0.0)).alias("prediction"), F.col("units").alias("actual"))
