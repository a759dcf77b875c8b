"""Streaming trace assembly: spans wait in keyed state until their trace is complete, then it is assembled once.

Spans are read as a file stream and cleaned as in batch. Each trace keeps its spans in the stream's state and a timer at
its latest span end plus the lateness. When the watermark passes the timer, the spans leave the state and the traces of
the batch are assembled from them, so no batch reads spans of an earlier one. Each micro-batch overwrites its own folder on
replay. When the input is exhausted, ``drain`` reads the traces still pending from the checkpointed state.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from driftwood.operators import traces as TR
from driftwood.session import scratch_path
from driftwood.sources.spans import normalize_spans_stream
from driftwood.streaming.logs import file_stream

TIMES = ("start_time", "end_time")
# Times wait as text, which every state format keeps as it is.
SPAN = T.StructType([T.StructField(name, T.StringType()) for name in (
    "trace_id", "span_id", "parent_id", "name", *TIMES, "attributes", "events")])
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which states with several variables need."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


class SpanHolder(StatefulProcessor):
    """Holds the spans of a trace until ``lateness_ms`` after the latest of them, and then lets them go at once."""

    def __init__(self, lateness_ms: int):
        self.lateness_ms = lateness_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.spans = handle.getListState("spans", SPAN)
        self.latest = handle.getValueState("latest", T.StructType([T.StructField("ms", T.LongType())]))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        arrived = list(rows)
        self.spans.appendList([tuple(row[name] for name in SPAN.names) for row in arrived])
        known = self.latest.get()[0] if self.latest.exists() else None
        latest = max([row["end_ms"] for row in arrived] + ([] if known is None else [known]))
        if latest != known:
            if known is not None:
                self.handle.deleteTimer(known + self.lateness_ms)
            self.latest.update((latest,))
            self.handle.registerTimer(latest + self.lateness_ms)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        held = [Row(**dict(zip(SPAN.names, span))) for span in self.spans.get()]
        self.spans.clear()
        self.latest.clear()
        return iter(held)

    def close(self) -> None:
        pass


def _assembled(held: DataFrame) -> DataFrame:
    """The traces of spans that left the state."""
    return TR.assemble_traces(held.withColumns({t: F.col(t).cast("timestamp_ntz") for t in TIMES}))[0]


def _assembler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if batch.limit(1).count():
            _assembled(batch).write.mode("overwrite").parquet(f"{out}/traces/batch={batch_id}")
        batch.unpersist()
    return handle


def run_assembly(spark: SparkSession, spans_path: str, out: str, checkpoint: str, lateness_hours: int = 6,
                 max_files: int | None = None) -> None:
    """Process every span file available now, resuming from ``checkpoint`` if it exists."""
    spans = normalize_spans_stream(file_stream(spark, spans_path, max_files)).withColumn("_event", F.col("end_time").cast("timestamp"))
    watched = spans.withWatermark("_event", f"{int(lateness_hours)} hours").select(
        "_event", F.unix_millis("_event").alias("end_ms"), *[F.col(n).cast("string").alias(n) for n in SPAN.names])
    held = watched.groupBy("trace_id").transformWithState(SpanHolder(int(lateness_hours) * 3_600_000), SPAN, "append", "eventtime")
    # The output exists even before the first trace is complete.
    _assembled(spark.createDataFrame([], SPAN)).write.mode("overwrite").parquet(f"{out}/traces/batch=-1")
    with rocksdb_state(spark):
        query = (held.writeStream.foreachBatch(_assembler(out)).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination()


def drain(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """All traces: those emitted on completion, plus those still pending when the input ended."""
    state = spark.read.format("statestore").option("stateVarName", "spans").load(checkpoint)
    return spark.read.parquet(f"{out}/traces").drop("batch").unionByName(_assembled(state.select("list_element.*")))


def trace_stream(spark: SparkSession, tables: str, out: str | None = None, checkpoint: str | None = None,
                 lateness_hours: int = 6) -> DataFrame:
    """Stream the spans of a tables folder into traces and return every trace once the input is drained."""
    out = out or scratch_path(spark, "streamed-traces")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    run_assembly(spark, f"{tables.rstrip('/')}/trace_spans.parquet", out, checkpoint, lateness_hours)
    return drain(spark, out, checkpoint)
