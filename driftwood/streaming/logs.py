"""Continuous collection of inference envelopes into production records.

The envelope files are read as a file stream. Each micro-batch is de-duplicated by envelope id, resolved against
the payload files (a stream-static join) and flattened; records land in ``records/batch=<id>`` and rejected
envelopes in ``quarantine/batch=<id>``, both overwritten when a batch is replayed, so a restart from the
checkpoint never duplicates output. An envelope delivered twice in different batches yields identical records;
``read_records`` keeps one per key, which makes the final table independent of order and batch sizes without
unbounded streaming state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from driftwood.session import scratch_path
from driftwood.sources import envelopes as E


def file_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Parquet files as a stream, with the schema of the files already there.

    ``path`` is a folder of files, or one file; a single file is watched through its folder and a file-name
    filter, since the file source lists folders. A micro-batch takes all files that wait, so its fixed costs do not grow
    with their number and none of them is late because of another; ``max_files`` limits it.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.rstrip("/").endswith(".parquet") and "*" not in path:
        folder, name = os.path.split(path.rstrip("/"))
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.getFileStatus(jvm_path).isFile():
            return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def envelope_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Envelope files under ``path`` as a stream."""
    return file_stream(spark, path, max_files)


def _collector(payload_files: DataFrame, out: str, record_schema: str, fields: list[str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        resolved = E.resolve_payloads(batch, payload_files, record_schema)
        resolved = resolved.persist()
        E.flatten_records(resolved, fields).write.mode("overwrite").parquet(f"{out}/records/batch={batch_id}")
        resolved.filter("rejected").drop("records").write.mode("overwrite").parquet(
            f"{out}/quarantine/batch={batch_id}")
        resolved.unpersist()
    return handle


def run_collection(spark: SparkSession, envelopes_path: str, payload_files: DataFrame, out: str,
                   checkpoint: str, record_schema: str = E.INPUT_RECORD_SCHEMA,
                   fields: list[str] | None = None, max_files: int | None = None) -> None:
    """Process every envelope file available now, resuming from ``checkpoint`` if it exists."""
    q = (envelope_stream(spark, envelopes_path, max_files).writeStream
         .foreachBatch(_collector(payload_files, out, record_schema, fields or E.INPUT_FIELDS))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def read_records(spark: SparkSession, out: str) -> DataFrame:
    """The record table: one row per record key over all batches written so far."""
    return spark.read.parquet(f"{out}/records").drop("batch").dropDuplicates(["correlation_key"])


def collect_logs_stream(spark: SparkSession, tables: str, out: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Stream the input envelopes of a tables folder into production records and return the record table."""
    out = out or scratch_path(spark, "collected-records")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    payloads = spark.read.parquet(f"{tables.rstrip('/')}/payload_files.parquet")
    run_collection(spark, f"{tables.rstrip('/')}/input_logs.parquet", payloads, out, checkpoint)
    return read_records(spark, out).select(
        "correlation_key", "correlationid", "record_index", "time", "source", *E.INPUT_FIELDS)
