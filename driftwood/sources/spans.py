"""Raw spans of LLM application traces: de-duplication, time parsing and promoted identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from driftwood.functions.json import json_member

# Logged span times: a date and a time joined by 'T' or a blank, optionally ending in 'Z'.
SPAN_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?$"

SPAN_COLUMNS = ["trace_id", "span_id", "parent_id", "name", "start_time", "end_time", "span_type", "framework",
                "status", "attributes", "events"]


def parse_span_time(col: Column) -> Column:
    """Zone-less wall time of a logged span time, NULL when it does not parse."""
    text = F.regexp_replace(F.regexp_replace(col, "Z$", ""), "T", " ")
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    return F.when(col.rlike(SPAN_TIME_PATTERN), parsed)


def with_span_fields(raw: DataFrame) -> DataFrame:
    """Adds ``trace_id``, ``span_id``, ``span_type``, ``framework`` and ``status`` from their JSON columns."""
    return raw.select(
        "*",
        F.get_json_object("context", "$.trace_id").alias("trace_id"),
        F.get_json_object("context", "$.span_id").alias("span_id"),
        json_member("attributes", "span_type").alias("span_type"),
        json_member("attributes", "framework").alias("framework"),
        F.get_json_object("status", "$.status_code").alias("status_code"),
    )


def distinct_spans(raw: DataFrame) -> DataFrame:
    """A span delivered twice is an identical row with the same context; keep one."""
    return raw.dropDuplicates(["context"])


def has_times(raw: DataFrame) -> Column:
    """Whether both logged times of a raw span parse; spans without are dropped."""
    return parse_span_time(raw["start_time"]).isNotNull() & parse_span_time(raw["end_time"]).isNotNull()


def normalize_spans(raw: DataFrame, counts: Observation | None = None) -> DataFrame:
    """Typed spans: repeats once, both times parsed (rows where either fails are dropped), ids promoted.

    ``counts`` observes ``rows_in`` and ``rows_kept`` while the result is written, without another scan.
    """
    once = distinct_spans(raw)
    if counts is not None:
        once = once.observe(counts, F.count(F.lit(1)).alias("rows_in"), F.count_if(has_times(once)).alias("rows_kept"))
    return normalize_spans_stream(once)


def normalize_spans_stream(raw: DataFrame) -> DataFrame:
    """The row-wise part of ``normalize_spans``: times parsed and ids promoted, usable on a stream."""
    s = with_span_fields(raw)
    s = s.select(
        "trace_id", "span_id", "parent_id", "name",
        parse_span_time(F.col("start_time")).alias("start_time"),
        parse_span_time(F.col("end_time")).alias("end_time"),
        "span_type", "framework", F.col("status_code").alias("status"), "attributes", "events")
    return s.filter(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
