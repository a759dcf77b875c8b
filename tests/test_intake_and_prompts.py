"""Rows lost in cleaning, and prompts rebuilt from the items they name."""

import logging
import re

import pytest
from driftwood.operators.intake import check_dropped
from driftwood.plans import benchmark, monitoring, tracing
from driftwood.sources import envelopes


def test_shares_that_warn_and_fail(caplog):
    assert check_dropped(10, 9, "rows") == pytest.approx(0.1) and check_dropped(0, 0, "rows") == 0 and not caplog.records
    with caplog.at_level(logging.WARNING):
        check_dropped(100, 67, "rows")
    assert "33 of 100 rows" in caplog.text
    with pytest.raises(ValueError, match="34 of 100"):
        check_dropped(100, 66, "rows")


def test_spans_are_counted_while_written(spark, sf0001, scratch):
    share = tracing.normalize_spans_job(spark, sf0001, f"{scratch}/spans")
    raw = tracing.raw_spans(spark, sf0001).dropDuplicates(["context"]).count()
    assert share == pytest.approx(1 - spark.read.parquet(f"{scratch}/spans").count() / raw)


def test_strict_intake_names_the_table(spark, scratch):
    # Broken payloads made up for the test.
    logs = spark.createDataFrame([("1", "2026/03/01/00", "[]", None), ("2", "2026/03/02/00", "[{", None), ("3", "2026/03/02/01", None, "x")],
                                 "id string, folder string, data string, dataref string")
    for name in ("input_logs", "output_logs"):
        logs.write.parquet(f"{scratch}/{name}.parquet")
    spark.createDataFrame([("x", '{"a": 1}')], "path string, content string").write.parquet(f"{scratch}/payload_files.parquet")
    spark.createDataFrame([], "context string, folder string, start_time string, end_time string").write.parquet(
        f"{scratch}/trace_spans.parquet")
    got = {(r.table_name, r.day): (r.rows_in, r.rows_kept, r.status) for r in monitoring.log_intake_check(spark, scratch).collect()}
    assert got == {(t, d): v for t in ("input_logs", "output_logs") for d, v in {
        "all": (3, 1, "fail"), "2026/03/01": (1, 1, "ok"), "2026/03/02": (2, 0, "fail")}.items()}
    with pytest.raises(ValueError, match="input_logs all 67%"):
        monitoring.log_intake_check(spark, scratch, strict=True)


def slots(pattern, item):
    return re.sub(r"\{\{(\w+)(?:\[(\d)\])?\}\}", lambda m: item[m[1]][int(m[2])] if m[2] else item[m[1]], pattern)


def test_prompts_of_all_datasets(spark, sf001):
    items = {r.item_id: r.asDict() for r in benchmark.items(spark, sf001).collect()}
    got = benchmark.benchmark_prompts(spark, sf001, prefix="Go. ", labels={"12": "twelve"}).collect()
    assert {r.dataset for r in got} == set(benchmark.PATTERNS) and len({r.item_id for r in got}) == len(got)
    for r in got:
        prompt, output, n_shots = benchmark.PATTERNS[r.dataset]
        shots = [items[i] for i in r.shot_ids]
        assert len({*r.shot_ids}) == n_shots and all(s["split"] == "dev" and s["dataset"] == r.dataset for s in shots)
        shown = [slots(output, s | {"answers": ["twelve" if a == "12" else a for a in s["answers"]]}) for s in shots]
        text = "Go. " + "".join(slots(prompt, s) + a + "\n\n" for s, a in zip(shots, shown)) + slots(prompt, items[r.item_id])
        assert (r.prompt, r.completion, r.prompt_length) == (text, slots(output, items[r.item_id]), len(text))


def test_only_envelopes_that_name_a_file_are_joined(spark):
    # Broken payloads made up for the test; the last two rows are copies.
    logs = spark.createDataFrame([("1", "d", "[]", None), ("2", "d", "[{", "f"), ("3", "e", None, "f"), ("4", "e", None, None), ("5", "f", None, "g"),
                                  ("6", "g", None, "f"), ("6", "g", None, "f")], "id string, folder string, data string, dataref string")
    files = spark.createDataFrame([("f", "[1]"), ("g", "{}")], "path string, content string")
    got = envelopes.readable_envelopes(logs, files)
    assert sorted(map(tuple, got.collect())) == [("d", False), ("d", True), ("e", False), ("e", True), ("f", False), ("g", True)]
