"""Daily accuracy of a model, kept current while predictions and their late or corrected labels stream in.

Predictions and labels meet in the state of a streaming aggregate keyed by the record, whichever comes first and however
long apart. Every micro-batch writes the records that it changed to its own folder, overwritten on replay. The last version
of each record counts, so a corrected label also corrects days already reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.session import scratch_path
from driftwood.sources import envelopes as E
from driftwood.sources.files import read_named, table_path
from driftwood.streaming.logs import file_stream
from driftwood.streaming.traces import rocksdb_state

PREDICTION = "struct<day:date,predicted:string>"
LABEL = "struct<labelled_at:timestamp,label:string>"


def run_judging(spark: SparkSession, predictions_path: str, labels_path: str, payload_files: DataFrame, out: str, checkpoint: str,
                max_files: int | None = None) -> None:
    """Process all prediction and label files available now, resuming from ``checkpoint`` if it exists."""
    resolved = E.resolve_payloads(file_stream(spark, predictions_path, max_files), payload_files, E.OUTPUT_RECORD_SCHEMA, dedupe=False)
    predictions = E.flatten_records(resolved, E.OUTPUT_FIELDS).filter(F.col("time").isNotNull()).select(
        "correlation_key", F.struct(F.col("time").cast("date"), "predicted_label").cast(PREDICTION).alias("prediction"),
        F.lit(None).cast(LABEL).alias("latest"))
    labels = file_stream(spark, labels_path, max_files).select(
        "correlation_key", F.lit(None).cast(PREDICTION).alias("prediction"),
        F.struct(F.col("labelled_at").cast("timestamp"), "actual_label").cast(LABEL).alias("latest"))
    # The latest label counts; of equally late ones the greatest, NULL being the smallest.
    judged = predictions.union(labels).groupBy("correlation_key").agg(F.max("prediction").alias("prediction"), F.max("latest").alias("latest"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.filter(F.col("prediction").isNotNull()).select(
            "correlation_key", "prediction.day", F.col("latest.label").isNotNull().alias("labelled"),
            F.coalesce(F.col("latest.label") == F.col("prediction.predicted"), F.lit(False)).alias("correct"),
        ).write.mode("overwrite").parquet(f"{out}/records/batch={batch_id}")

    with rocksdb_state(spark):
        query = (judged.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination()


def daily_accuracy(spark: SparkSession, out: str) -> DataFrame:
    """The days as they stand: ``day``, ``n_predictions``, ``n_labelled`` and ``accuracy`` (NULL without labels)."""
    versions = spark.read.schema("correlation_key string, day date, labelled boolean, correct boolean, batch int").parquet(f"{out}/records")
    records = versions.groupBy("correlation_key").agg(F.max(F.struct("batch", "day", "labelled", "correct")).alias("r"))
    return records.groupBy("r.day").agg(
        F.count(F.lit(1)).alias("n_predictions"), F.count_if("r.labelled").alias("n_labelled"),
        F.try_divide(F.count_if("r.correct"), F.count_if("r.labelled")).alias("accuracy"))


def performance_stream(spark: SparkSession, tables: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream a tables folder's predictions and labels into daily accuracy and return all days."""
    out = out or scratch_path(spark, "daily-accuracy")
    run_judging(spark, table_path(tables, "output_logs"), table_path(tables, "ground_truth"), read_named(spark, tables, "payload_files"),
                out, checkpoint or f"{out}/_checkpoint")
    return daily_accuracy(spark, out)
