"""Streams over several files whose times overlap: no file makes another late. All rows are made up for these tests."""

from datetime import datetime

from driftwood.sources import envelopes as E
from driftwood.streaming import monitor, performance, traces

ENVELOPE = "id string, correlationid string, xrequestid string, time timestamp_ntz, source string, data string, dataref string"
FILES = "path string, content string"


def in_files(spark, rows, schema, path, parts=3):
    """Every file holds rows of all times, and a later file never starts later."""
    for part in range(parts):
        spark.createDataFrame(rows[part::parts], schema).coalesce(1).write.mode("append").parquet(path)


def test_windows_count_the_rows_of_every_file(spark, scratch):
    record = '[{"txn_amount": 5.0, "customer_age": 40, "tenure_days": 9, "channel": "web", "country": "DE", "is_new_customer": true, "device_score": 0.5}]'
    base = [(float(i), 20 + i, i, "web", "DE", i % 2 == 0, i / 20) for i in range(20)]
    spark.createDataFrame(base, E.INPUT_RECORD_SCHEMA).write.parquet(f"{scratch}/baseline_rows.parquet")
    spark.createDataFrame([], FILES).write.parquet(f"{scratch}/payload_files.parquet")
    rows = [(f"e{i}", f"c{i}", None, datetime(2026, 3, 1 if i < 3 else 12, 8), "s", record, None) for i in range(6)]
    in_files(spark, rows, ENVELOPE, f"{scratch}/input_logs.parquet")
    got = monitor.monitor_stream(spark, scratch, out=f"{scratch}/out").filter("feature_name = 'txn_amount'").collect()
    assert {r.window_start.day: r.target_count for r in got} == {1: 3, 12: 3}


def test_waiting_files_are_judged_in_one_batch(spark, scratch):
    rows = [(f"e{i}", f"c{i}", None, datetime(2026, 3, 1), "s", '[{"predicted_label": "yes"}]', None) for i in range(6)]
    in_files(spark, rows, ENVELOPE, f"{scratch}/logs")
    in_files(spark, [(f"c{i}_0", "yes" if i else "no", datetime(2026, 3, 2 + i)) for i in range(4)],
             "correlation_key string, actual_label string, labelled_at timestamp_ntz", f"{scratch}/labels")
    performance.run_judging(spark, f"{scratch}/logs", f"{scratch}/labels", spark.createDataFrame([], FILES), f"{scratch}/out", f"{scratch}/ckpt")
    day, = performance.daily_accuracy(spark, f"{scratch}/out").collect()
    assert (day.n_predictions, day.n_labelled, day.accuracy) == (6, 4, 0.75)
    assert [r.batch for r in spark.read.parquet(f"{scratch}/out/records").select("batch").distinct().collect()] == [0]


def test_traces_of_every_file_are_assembled(spark, scratch):
    rows = [(f'{{"trace_id": "t{i}", "span_id": "s{i}"}}', None, "flow", f"2026-03-0{1 if i < 3 else 5}T08:00:00Z",
             f"2026-03-0{1 if i < 3 else 5}T08:00:09Z", '{"status_code": "OK"}', '{"inputs": "{}", "output": "{}"}', "[]") for i in range(6)]
    in_files(spark, rows, "context string, parent_id string, name string, start_time string, end_time string, status string, "
                          "attributes string, events string", f"{scratch}/trace_spans.parquet")
    got = traces.trace_stream(spark, scratch, out=f"{scratch}/out").collect()
    assert sorted((r.trace_id, r.span_count) for r in got) == [(f"t{i}", 1) for i in range(6)]


def test_payload_files_stay_off_the_driver(spark):
    rows = [("e0", "c0", None, datetime(2026, 3, 1), "s", None, "f0"), ("e1", "c1", None, datetime(2026, 3, 1), "s", None, "none")]
    files = spark.createDataFrame([("f0", '[{"predicted_label": "yes"}]')], FILES)
    resolved = E.resolve_payloads(spark.createDataFrame(rows, ENVELOPE), files, E.OUTPUT_RECORD_SCHEMA)
    assert {r.id: r.rejected for r in resolved.collect()} == {"e0": False, "e1": True}
    assert "Broadcast" not in resolved._jdf.queryExecution().executedPlan().toString()
