"""The leaderboard by hand, the pooled backtest's accuracy and blindness to the future, and accuracy under late labels."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from driftwood.operators import forecast as FC
from driftwood.plans import benchmark, forecasting
from driftwood.streaming import performance


def test_leaderboard_ranks_each_dataset_by_its_measure(spark, sf001):
    board = benchmark.model_leaderboard(spark, sf001).collect()
    answers = {(r.dataset, r.model): r for r in benchmark.benchmark_answer_eval(spark, sf001).collect()}
    for r in board:
        if (r.dataset, r.model) in answers:
            found = answers[r.dataset, r.model]
            assert (r.accuracy, r.n) == (found.f1 if r.dataset == "reading_qa" else found.exact_match, found.n)
        if r.dataset == "overall":
            own = [x for x in board if x.model == r.model and x.dataset != "overall"]
            assert r.accuracy == pytest.approx(sum(x.accuracy for x in own) / 5) and r.n == sum(x.n for x in own)
        assert r["rank"] == 1 + sum(x.dataset == r.dataset and x.accuracy > r.accuracy + 1e-9 for x in board)
    assert {r.metric_name for r in board} == {"exact_match", "f1", "pass@1", "rougeL", "mean"}


def test_pooled_backtest_beats_naive_and_sees_no_future(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    clean = forecasting.clean_history(spark, tables)
    first, last = FC.week_span(clean)
    got = FC.pooled_backtest(clean, first, last).collect()
    naive = {(r.store_id, r.sku, r.origin, r.week_start): r for r in FC.rolling_backtest(clean, first, last, first_origin=77).collect()}
    key = {(r.store_id, r.sku, r.origin, r.week_start): r for r in got}
    assert key.keys() == naive.keys() and all(r.actual == naive[k].actual and r.prediction >= 0 for k, r in key.items())

    def error(rows):
        return sum((r.prediction - r.actual) ** 2 for r in rows.values())

    assert len(key) < 1000 or error(key) ** 0.5 <= 0.9 * error(naive) ** 0.5

    week = FC.week_index(F.col("week_start"), first)
    changed = clean.withColumn("units", F.when((week > 81) & F.col("units").isNotNull(), F.lit(7.0)).otherwise(F.col("units")))
    later = {(r.store_id, r.sku, r.origin, r.week_start): r for r in FC.pooled_backtest(changed, first, last).collect()}
    early = [k for k in key if (k[2] - first).days // 7 <= 81]
    assert early and all(later[k].prediction == pytest.approx(key[k].prediction) for k in early)


def test_late_and_corrected_labels_update_reported_days(spark, scratch):
    def predictions(name, rows):
        spark.createDataFrame([(i, i, None, datetime(2026, 3, day), "s", f'[{{"predicted_label": "{label}"}}]', None) for i, day, label in rows],
                              "id string, correlationid string, xrequestid string, time timestamp_ntz, source string, data string, "
                              "dataref string").coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    def labels(rows):
        spark.createDataFrame([(f"{i}_0", label, datetime(2026, 4, at)) for i, label, at in rows],
                              "correlation_key string, actual_label string, labelled_at timestamp_ntz").coalesce(1).write.mode(
                                  "append").parquet(f"{scratch}/labels")

    def days():
        performance.run_judging(spark, f"{scratch}/logs", f"{scratch}/labels", files, f"{scratch}/out", f"{scratch}/ckpt")
        return sorted(map(tuple, performance.daily_accuracy(spark, f"{scratch}/out").collect()))

    files = spark.createDataFrame([], "path string, content string")
    first, second = date(2026, 3, 1), date(2026, 3, 2)
    predictions("logs", [("a", 1, "yes"), ("b", 1, "no"), ("c", 2, "yes")])
    labels([("a", "no", 5), ("d", "yes", 5)])
    assert days() == [(first, 2, 1, 0.0), (second, 1, 0, None)]
    # A correction, a repeated row, an older label, and the prediction that a label was waiting for.
    predictions("logs", [("d", 2, "yes"), ("a", 1, "yes")])
    labels([("a", "yes", 6), ("a", "no", 5), ("a", "no", 4), ("b", "no", 1)])
    assert days() == [(first, 2, 2, 1.0), (second, 2, 1, 1.0)]
    labels([("a", None, 7)])
    assert days() == [(first, 2, 1, 1.0), (second, 2, 1, 1.0)]
