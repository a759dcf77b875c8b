"""Streams equal their batch counterparts, also when stopped and restarted between arriving files."""

import os

import pyarrow.parquet as pq

from driftwood.plans import monitoring, tracing
from driftwood.streaming import logs, monitor, traces


def split_into_files(table_path, folder, parts, order_by=None):
    """Copy a table as ``parts`` files: in ``order_by`` order, else reversed so the stream sees another order."""
    t = pq.read_table(table_path)
    t = t.sort_by(order_by) if order_by else t.take(list(range(t.num_rows - 1, -1, -1)))
    step = (t.num_rows + parts - 1) // parts
    os.makedirs(folder, exist_ok=True)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), name)
        names.append(name)
    return names


def rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_log_stream_survives_restart(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    files = split_into_files(os.path.join(folder, "input_logs.parquet"), os.path.join(scratch, "all"), 4)
    arrive = os.path.join(scratch, "arrive")
    os.makedirs(arrive)
    payloads = spark.read.parquet(os.path.join(folder, "payload_files.parquet"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for f in files[:2]:
        os.link(f, os.path.join(arrive, os.path.basename(f)))
    logs.run_collection(spark, arrive, payloads, out, ckpt)
    # Replaying the first files again is the redelivery a restart may cause.
    os.link(files[0], os.path.join(arrive, "again-" + os.path.basename(files[0])))
    for f in files[2:]:
        os.link(f, os.path.join(arrive, os.path.basename(f)))
    logs.run_collection(spark, arrive, payloads, out, ckpt)
    got = logs.read_records(spark, out)
    want = monitoring.collect_inference_logs(spark, folder)
    assert rows(got, want.columns) == rows(want, want.columns)


def test_trace_stream_equals_batch(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    files = split_into_files(os.path.join(folder, "trace_spans.parquet"), os.path.join(scratch, "all"), 3,
                             order_by="collected_at")
    arrive = os.path.join(scratch, "arrive")
    os.makedirs(arrive)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    os.link(files[0], os.path.join(arrive, os.path.basename(files[0])))
    traces.run_assembly(spark, arrive, out, ckpt)
    for f in files[1:]:
        os.link(f, os.path.join(arrive, os.path.basename(f)))
    traces.run_assembly(spark, arrive, out, ckpt)
    got = traces.drain(spark, out, ckpt)
    want = tracing.trace_preprocess(spark, folder)
    assert rows(got, want.columns) == rows(want, want.columns)
    # Complete traces were written by the stream, and their spans are no longer held.
    state = spark.read.format("statestore").option("stateVarName", "spans").load(ckpt)
    held = {r.trace_id for r in state.select("list_element.trace_id").collect()}
    written = {r.trace_id for r in spark.read.parquet(f"{out}/traces").collect()}
    assert written and held and not written & held


def test_window_drift_runs(spark, data_dir):
    df = monitor.monitor_stream(spark, os.path.join(data_dir, "sf0.001"))
    got = df.collect()
    assert got and all(0.0 <= r["metric_value"] <= 1.0 for r in got)


def test_each_window_is_told_once_when_it_closes(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    files = split_into_files(os.path.join(folder, "input_logs.parquet"), os.path.join(scratch, "all"), 4, order_by="time")
    arrive, out = os.path.join(scratch, "arrive"), os.path.join(scratch, "out")
    os.makedirs(arrive)
    for f in files:
        os.link(f, os.path.join(arrive, os.path.basename(f)))
        final = monitor.monitor_stream(spark, folder, out=out, arrivals=arrive)
    told = spark.read.parquet(f"{out}/closed").drop("batch").toPandas()
    assert not told.duplicated(["window_start", "feature_name"]).any()
    latest = spark.read.parquet(f"{out}/latest").selectExpr("max(latest) t").first().t
    due = final.filter(f"window_start + INTERVAL 2 DAYS <= TIMESTAMP_NTZ '{latest}'")
    rounded = ["window_start", "feature_name", "round(metric_value, 9)", "target_count"]
    assert due.selectExpr(*rounded).exceptAll(spark.createDataFrame(told, final.schema).selectExpr(*rounded)).count() == 0
    assert due.count() == len(told)
    assert told.window_start.nunique() >= 10
