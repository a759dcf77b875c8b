"""Jobs write what they promise and fail when their input does not allow a result."""

import json
import os

import pytest
from pyspark.errors import AnalysisException

from driftwood.plans import benchmark, features, forecasting, monitoring, tracing


def test_monitoring_run_writes_metrics_documents_histograms_and_samples(spark, sf0001, scratch):
    alerts = monitoring.monitoring_run_job(spark, sf0001, scratch)
    metrics = spark.read.parquet(f"{scratch}/metrics")
    breached = {r.signal for r in metrics.filter("breached").collect()}
    assert len(alerts) == len(breached)
    documents = {r.signal: json.loads(r.metrics) for r in spark.read.json(f"{scratch}/documents").collect()}
    assert set(documents) == {r.signal for r in metrics.select("signal").distinct().collect()}
    row = metrics.filter("signal = 'token_statistics_signal' AND metric_name = 'num_calls' AND group_dimension <> 'Aggregate'").first()
    calls = documents[row.signal]["num_calls"][row.group]
    assert calls["dimensions"][row.group_dimension]["value"] == row.metric_value
    assert calls["value"] == sum(d["value"] for d in calls["dimensions"].values())
    assert "Aggregate" not in calls["dimensions"]
    assert spark.read.parquet(f"{scratch}/histograms/baseline_histogram").count() > 0
    assert spark.read.parquet(f"{scratch}/samples").filter("rating >= 4").count() == 0


def test_breached_rows_become_alerts(spark, scratch):
    rows = [("data_drift_signal", "JensenShannonDistance", 0.9, 0.5), ("data_drift_signal", "JensenShannonDistance", 0.1, 0.5),
            ("model_performance_signal", "Accuracy", 0.4, 0.5), ("model_performance_signal", "Recall", 0.6, None)]
    metrics = spark.createDataFrame(rows, "signal string, metric_name string, metric_value double, threshold_value double")
    assert monitoring.A.breaches(metrics).count() == 2
    assert monitoring._alerts(monitoring.A.breaches(metrics)) == [
        "signal data_drift_signal breached 1 thresholds", "signal model_performance_signal breached 1 thresholds"]


def test_quality_and_drift_jobs_write_their_alerts(spark, sf0001, scratch):
    monitoring.quality_by_window_job(spark, sf0001, f"{scratch}/hourly")
    monitoring.data_drift_signal_job(spark, sf0001, f"{scratch}/drift")
    for name in ("hourly", "drift"):
        metrics = spark.read.parquet(f"{scratch}/{name}/metrics")
        assert metrics.count() > 0
        assert spark.read.parquet(f"{scratch}/{name}/alerts").count() == metrics.filter("breached").count()


def test_an_empty_window_fails(spark, sf0001, scratch):
    with pytest.raises(ValueError, match="holds no envelopes"):
        monitoring.collect_inference_logs_job(spark, sf0001, scratch, "2020-01-01T00:00:00", "2020-01-01T01:00:00")
    with pytest.raises(AnalysisException):
        spark.read.parquet(scratch)


def test_too_few_valid_conversations_fail(spark, sf0001, scratch):
    with pytest.raises(ValueError, match="conversations are valid"):
        benchmark.validate_distillation_data_job(spark, sf0001, scratch, min_valid=10 ** 9)


def test_forecast_jobs_write_errors_levels_and_partitions(spark, sf0001, scratch):
    forecasting.best_model_forecast_job(spark, sf0001, f"{scratch}/best")
    assert set(spark.read.parquet(f"{scratch}/best/validation").columns) >= {"naive", "seasonal", "average", "trend"}
    assert spark.read.parquet(f"{scratch}/best/forecasts").count() == forecasting.best_model_forecast(spark, sf0001).count()
    forecasting.hierarchy_level_forecast_job(spark, sf0001, f"{scratch}/level", level="series")
    regions = {(r.region, r.week_start): r.forecast for r in spark.read.parquet(f"{scratch}/level/region_forecasts").collect()}
    parts = spark.read.parquet(f"{scratch}/level/series_forecasts").groupBy("region", "week_start").sum("forecast").collect()
    assert {(r.region, r.week_start): r[2] for r in parts} == pytest.approx(regions)
    forecasting.many_models_forecast_job(spark, sf0001, f"{scratch}/many")
    assert {"store_id_key", "sku_key"} <= set(spark.read.parquet(f"{scratch}/many/training").columns)


def test_prompt_jobs_write_records_and_a_checksum(spark, sf001, scratch):
    benchmark.prompt_crafting_job(spark, sf001, f"{scratch}/text", n_shots=1)
    prompts, checksum = spark.read.json(f"{scratch}/text/prompts"), spark.read.json(f"{scratch}/text/checksum").first()
    assert checksum.n_rows == prompts.count()
    benchmark.chat_prompt_crafting_job(spark, sf001, f"{scratch}/chat", n_shots=1)
    assert spark.read.json(f"{scratch}/chat").count() == prompts.count()


def test_trace_and_feature_jobs(spark, sf0001, scratch):
    tracing.trace_preprocess_job(spark, sf0001, f"{scratch}/traces")
    assert spark.read.parquet(f"{scratch}/traces/traces").count() == tracing.trace_preprocess(spark, sf0001).count()
    features.feature_retrieval_job(spark, sf0001, f"{scratch}/features", delay="1 hour")
    assert spark.read.parquet(f"{scratch}/features").columns == ["event_id", "user_id", "ts", "view_value", "click_value"]
