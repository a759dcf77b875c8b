"""Collected inference envelopes: hourly folders of JSON envelopes whose payload is inline or in a referenced file.

The flow is window -> de-duplicate -> resolve payload -> flatten:

* ``window_envelopes`` keeps envelopes whose landing folder hour lies in ``[start, end)``. The folder is a
  zero-padded ``YYYY/MM/DD/HH`` string, so the hour range is a string range that Parquet can prune by row-group
  statistics; for a file layout ``read_log_window`` reads the window's folders alone.
* ``resolve_payloads`` parses the inline ``data`` array, or the content of the payload file named by ``dataref``.
  Only envelopes that reference a file take part in the join, so inline envelopes are never shuffled for it. Both sides
  are shuffled by path: a broadcast would send the content of all files through the driver, once per micro-batch.
* ``flatten_records`` gives one row per payload record, keyed ``<correlationid>_<index>``.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Fields of the payload records of model inputs and model outputs.
INPUT_RECORD_SCHEMA = (
    "txn_amount double, customer_age bigint, tenure_days bigint, channel string, country string, "
    "is_new_customer boolean, device_score double"
)
OUTPUT_RECORD_SCHEMA = "predicted_label string, predicted_score double"
INPUT_FIELDS = ["txn_amount", "customer_age", "tenure_days", "channel", "country", "is_new_customer", "device_score"]
OUTPUT_FIELDS = ["predicted_label", "predicted_score"]

WARN_REJECT_SHARE = 0.10
FAIL_REJECT_SHARE = 0.33


def _hour_text(value: str | datetime) -> str:
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.minute or value.second or value.microsecond:
        raise ValueError(f"window bounds must be whole hours, got {value}")
    return value.strftime("%Y/%m/%d/%H")


def read_log_window(spark: SparkSession, root: str, start: str | datetime, end: str | datetime, format: str = "json",
                    schema: str | None = None) -> DataFrame:
    """Log files below ``root/YYYY/MM/DD/HH`` of every hour in ``[start, end)``, with their ``folder``.

    Only folders in the window are listed and read; hours without a folder are skipped, and a window without any is an
    error.
    """
    hours, hour, end = [], datetime.strptime(_hour_text(start), "%Y/%m/%d/%H"), datetime.strptime(_hour_text(end), "%Y/%m/%d/%H")
    while hour < end:
        hours.append(f"{hour:%Y/%m/%d/%H}")
        hour += timedelta(hours=1)
    if not hours:
        raise ValueError("the window holds no hour")
    reader = spark.read.format(format)
    rows = (reader.schema(schema) if schema else reader).load(f"{root.rstrip('/')}/{{{','.join(hours)}}}")
    return rows.withColumn("folder", F.regexp_extract(F.col("_metadata.file_path"), r"(\d{4}/\d{2}/\d{2}/\d{2})/[^/]*$", 1))


def window_envelopes(envelopes: DataFrame, start: str | datetime | None = None,
                     end: str | datetime | None = None) -> DataFrame:
    """Envelopes that landed in a folder hour of ``[start, end)``; ``None`` leaves that side open."""
    out = envelopes
    if start is not None:
        out = out.filter(F.col("folder") >= F.lit(_hour_text(start)))
    if end is not None:
        out = out.filter(F.col("folder") < F.lit(_hour_text(end)))
    return out


def distinct_envelopes(envelopes: DataFrame) -> DataFrame:
    """Envelopes delivered twice are identical rows sharing an id; keep one per id."""
    return envelopes.dropDuplicates(["id"])


def resolve_payloads(envelopes: DataFrame, payload_files: DataFrame, record_schema: str,
                     dedupe: bool = True) -> DataFrame:
    """Adds ``records`` (the parsed payload array) and ``rejected`` (no parsable payload at all).

    An envelope without inline data takes the payload file whose ``path`` equals its ``dataref``; a missing file or
    one holding unparsable JSON rejects the envelope. An envelope with neither data nor dataref has no records but
    is not rejected. With ``dedupe``, envelopes delivered twice count once: the three kinds are split first and
    each is de-duplicated by id on its own, which is equivalent because copies are identical rows, and shuffles
    every envelope once instead of once per kind.
    """
    def once(df: DataFrame) -> DataFrame:
        return distinct_envelopes(df) if dedupe else df

    array_schema = f"array<struct<{record_schema}>>"
    inline = once(envelopes.filter(F.col("data").isNotNull())).withColumn(
        "records", F.from_json("data", array_schema))
    files = payload_files.select(F.col("path").alias("_path"), F.col("content").alias("_content"))
    referenced = (
        once(envelopes.filter(F.col("data").isNull() & F.col("dataref").isNotNull()))
        .join(files.hint("merge"), F.col("dataref") == F.col("_path"), "left")
        .withColumn("records", F.from_json("_content", array_schema))
        .drop("_path", "_content")
    )
    empty = once(envelopes.filter(F.col("data").isNull() & F.col("dataref").isNull())).withColumn(
        "records", F.array().cast(array_schema))
    resolved = inline.unionByName(referenced).unionByName(empty)
    return resolved.withColumn("rejected", F.col("records").isNull())


def readable_envelopes(envelopes: DataFrame, payload_files: DataFrame) -> DataFrame:
    """``(folder, readable)`` per distinct envelope: whether its data, or the file it names, is a JSON array.

    Payloads are judged where they are read and only envelopes that name a file are joined, so neither texts nor the many
    envelopes without a path gather in one task.
    """
    def is_array(text: str) -> Column:
        return F.json_array_length(text).isNotNull()

    named = F.col("data").isNull() & F.col("dataref").isNotNull()
    own = distinct_envelopes(envelopes.filter(~named).select("id", "folder", is_array("data").alias("readable")))
    referring = distinct_envelopes(envelopes.filter(named).select("id", "folder", "dataref"))
    files = payload_files.select(F.col("path").alias("dataref"), is_array("content").alias("readable"))
    return own.select("folder", "readable").unionByName(referring.join(files, "dataref", "left").select(
        "folder", F.coalesce("readable", F.lit(False)).alias("readable")))


def flatten_records(resolved: DataFrame, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per payload record with its request key, position and the envelope's time and source, and any further
    envelope columns to ``keep``."""
    keep = keep or []
    cid = F.coalesce(F.col("correlationid"), F.col("xrequestid"))
    return (
        resolved.filter(~F.col("rejected"))
        .select(cid.alias("correlationid"), "time", "source", *keep, F.posexplode("records").alias("record_index", "r"))
        .select(
            "correlationid",
            F.col("record_index").cast("int").alias("record_index"),
            F.concat_ws("_", "correlationid", F.col("record_index").cast("string")).alias("correlation_key"),
            "time",
            "source",
            *keep,
            *[F.col(f"r.{f}").alias(f) for f in fields],
        )
    )


def reject_summary(resolved: DataFrame) -> tuple[int, int]:
    """Envelopes read and envelopes rejected, from one aggregate."""
    row = resolved.agg(F.count(F.lit(1)).alias("n"), F.count_if("rejected").alias("bad")).first()
    return int(row["n"]), int(row["bad"])


def check_rejects(n: int, bad: int, what: str = "envelopes") -> None:
    """Warn above 10% rejected envelopes and fail above a third; an empty window is an error."""
    if n == 0:
        raise ValueError(f"the window holds no {what}")
    share = bad / n
    if share > FAIL_REJECT_SHARE:
        raise ValueError(f"{bad} of {n} {what} ({share:.1%}) have no parsable payload")
    if share > WARN_REJECT_SHARE:
        log.warning("%d of %d %s (%.1f%%) have no parsable payload", bad, n, what, 100 * share)


def collect_records(envelopes: DataFrame, payload_files: DataFrame, record_schema: str, fields: list[str],
                    start=None, end=None, validate: bool = False) -> DataFrame:
    """Window, de-duplicate, resolve and flatten envelopes; ``validate`` runs the empty-window and reject checks."""
    resolved = resolve_payloads(window_envelopes(envelopes, start, end), payload_files, record_schema)
    if validate:
        check_rejects(*reject_summary(resolved))
    return flatten_records(resolved, fields)


def input_records(envelopes: DataFrame, payload_files: DataFrame, start=None, end=None,
                  validate: bool = False) -> DataFrame:
    """Production feature records from model-input envelopes."""
    return collect_records(envelopes, payload_files, INPUT_RECORD_SCHEMA, INPUT_FIELDS, start, end, validate)


def prediction_records(envelopes: DataFrame, payload_files: DataFrame, start=None, end=None,
                       validate: bool = False) -> DataFrame:
    """Prediction records from model-output envelopes, keyed like the input records."""
    return collect_records(envelopes, payload_files, OUTPUT_RECORD_SCHEMA, OUTPUT_FIELDS, start, end, validate)


def folder_records(envelopes: DataFrame, payload_files: DataFrame) -> DataFrame:
    """Production feature records with ``window_start``, the hour of the folder that their envelope landed in."""
    landed = envelopes.withColumn("window_start", F.to_timestamp_ntz("folder", F.lit("yyyy/MM/dd/HH")))
    return flatten_records(resolve_payloads(landed, payload_files, INPUT_RECORD_SCHEMA), INPUT_FIELDS, ["window_start"])
