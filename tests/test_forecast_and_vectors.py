"""Backtests, allocation and nearest neighbours against pandas and NumPy brute force."""

import os
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from driftwood.operators import forecast as FC
from driftwood.plans import forecasting


def brute_backtest(clean: pd.DataFrame, horizon=4, step=4, first_origin=51):
    first = clean.week_start.min()
    last = clean.week_start.max()
    last_idx = (last - first).days // 7
    out = []
    clean = clean.assign(i=clean.week_start.map(lambda d: (d - first).days // 7))
    for (s, k), g in clean[clean.units.notna()].groupby(["store_id", "sku"]):
        g = g.sort_values("i")
        for o in range(first_origin, last_idx - horizon + 1, step):
            before = g[g.i <= o]
            if before.empty:
                continue
            pred = before.units.iloc[-1]
            for _, r in g[(g.i > o) & (g.i <= o + horizon)].iterrows():
                out.append((s, k, o, int(r.i), int(r.i - o), float(pred), float(r.units)))
    return sorted(out)


def test_backtest_matches_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    clean = forecasting.clean_history(spark, folder)
    pdf = clean.toPandas()
    first = pdf.week_start.min()
    got = forecasting.rolling_backtest(spark, folder).toPandas()
    got = sorted((r.store_id, r.sku, (r.origin - first).days // 7, (r.week_start - first).days // 7, r.horizon,
                  r.prediction, r.actual) for r in got.itertuples())
    assert got == brute_backtest(pdf)


def test_top_down_shares_sum_to_region_forecast(spark):
    start = date(2024, 1, 1)
    rows = []
    for w in range(12):
        d = start + timedelta(weeks=w)
        rows.append(("north", "S1", "f", "A", d, float(w + 1), 1.0, False, d))
        if w % 3:
            rows.append(("north", "S1", "f", "B", d, 2.0, 1.0, False, d))
        rows.append(("south", "S2", "f", "C", d, None if w == 5 else 4.0, 1.0, False, d))
    df = spark.createDataFrame(rows, "region string, store_id string, family string, sku string, week_start date, "
                                     "units double, price double, on_promo boolean, loaded_at date")
    clean = FC.latest_weeks(df)
    first, last = FC.week_span(clean)
    regions, series = FC.top_down(clean, first, last)
    reg = {(r["region"], r["week_start"]): r["forecast"] for r in regions.collect()}
    tot = series.groupBy("region", "week_start").sum("forecast").collect()
    for r in tot:
        assert r["sum(forecast)"] == pytest.approx(reg[(r["region"], r["week_start"])])
    last8 = [w + 1 + (2.0 if w % 3 else 0.0) for w in range(4, 12)]
    assert reg[("north", last + timedelta(weeks=1))] == pytest.approx(sum(last8) / 8)
