"""Daily drift of streaming production records against baseline bins fixed before the stream starts.

Envelopes are de-duplicated by a stateful ``dropDuplicatesWithinWatermark`` (the state lives in the checkpoint);
each micro-batch is flattened and reduced to partial counts per ``(window_start, feature, bin)``, written to
``partials/batch=<id>`` and overwritten on replay. A window closes once the largest event time of all batches so far
passes its end plus the lateness, whether or not the closing batch holds records of it; its drift is then written once,
to ``closed/batch=<id>``. The drift of a window is the Jensen-Shannon
distance between the baseline bin shares and the window's summed counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import drift as D
from driftwood.operators.features import CATEGORY, NUMERICAL, Feature
from driftwood.session import scratch_path
from driftwood.sources import envelopes as E
from driftwood.streaming.logs import envelope_stream


def baseline_bins(base: DataFrame, features: list[Feature]) -> dict[str, tuple[float, float, int]]:
    """``feature -> (lo, hi, k)``: ``k = ceil(log2(n) + 1)`` equal bins over the baseline range of each feature."""
    num = [f.name for f in features if f.data_type == NUMERICAL]
    if not num:
        return {}
    row = base.agg(*[F.min(n).alias(f"lo_{n}") for n in num], *[F.max(n).alias(f"hi_{n}") for n in num],
                   *[F.count(n).alias(f"n_{n}") for n in num]).first()
    return {n: (float(row[f"lo_{n}"]), float(row[f"hi_{n}"]), max(1, math.ceil(math.log2(max(row[f"n_{n}"], 1)) + 1)))
            for n in num if row[f"n_{n}"]}


def bucket_of(x: Column, lo: float, hi: float, k: int) -> Column:
    """``below``, ``0``..``k-1`` or ``above``: the baseline bin of a value, with overflow bins on both sides."""
    if hi == lo:
        inner = F.lit("0")
    else:
        inner = F.least(F.floor((x - lo) * k / (hi - lo)), F.lit(k - 1)).cast("int").cast("string")
    return F.when(x < lo, F.lit("below")).when(x > hi, F.lit("above")).otherwise(inner)


def binned_long(df: DataFrame, features: list[Feature], bins: dict, keys: list[str]) -> DataFrame:
    """``(keys..., feature_name, bucket)`` for every non-NULL feature value."""
    items = []
    for f in features:
        c = F.col(f.name)
        if f.data_type == NUMERICAL and f.name in bins:
            b = F.when(c.isNotNull(), bucket_of(c.cast("double"), *bins[f.name]))
        elif f.data_type == CATEGORY:
            b = c.cast("string")
        else:
            continue
        items.append(F.struct(F.lit(f.name).alias("feature_name"), b.alias("bucket")))
    return df.select(*keys, F.explode(F.array(*items)).alias("_b")).select(
        *keys, "_b.feature_name", "_b.bucket").filter(F.col("bucket").isNotNull())


def _monitor(payload_files: DataFrame, base: DataFrame, features: list[Feature], bins: dict, out: str, lateness_h: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Payloads are resolved in three branches, and each of them would go through the stream's state again.
        batch = batch.persist()
        resolved = E.resolve_payloads(batch, payload_files, E.INPUT_RECORD_SCHEMA, dedupe=False)
        records = E.flatten_records(resolved, E.INPUT_FIELDS).withColumn(
            "window_start", F.date_trunc("day", F.col("time")).cast("timestamp_ntz")).persist()
        counts = binned_long(records, features, bins, ["window_start"]).groupBy(
            "window_start", "feature_name", "bucket").agg(F.count(F.lit(1)).alias("n"))
        counts.write.mode("overwrite").parquet(f"{out}/partials/batch={batch_id}")
        records.agg(F.max("time").alias("latest")).write.mode("overwrite").parquet(f"{out}/latest/batch={batch_id}")
        records.unpersist()
        batch.unpersist()
        spark = batch.sparkSession
        latest = spark.read.parquet(f"{out}/latest").filter(F.col("batch") <= batch_id).agg(F.max("latest")).first()[0]
        due = F.col("window_start") + F.expr("INTERVAL 1 DAY") + F.expr(f"INTERVAL {lateness_h} HOURS") <= F.lit(latest)
        counted = spark.read.parquet(f"{out}/partials").filter((F.col("batch") <= batch_id) & due)
        if batch_id > 0:
            told = spark.read.parquet(f"{out}/closed").filter(F.col("batch") < batch_id).select("window_start")
            counted = counted.join(told.distinct(), "window_start", "left_anti")
        _drift_of(counted, base, features, bins).write.mode("overwrite").parquet(f"{out}/closed/batch={batch_id}")
    return handle


def window_drift(spark: SparkSession, base: DataFrame, features: list[Feature], bins: dict, out: str) -> DataFrame:
    """Jensen-Shannon distance per window and feature from the partial counts written so far."""
    return _drift_of(spark.read.parquet(f"{out}/partials"), base, features, bins)


def _drift_of(partials: DataFrame, base: DataFrame, features: list[Feature], bins: dict) -> DataFrame:
    counts = partials.groupBy("window_start", "feature_name", "bucket").agg(F.sum("n").alias("p"))
    bcounts = binned_long(base, features, bins, []).groupBy("feature_name", "bucket").agg(
        F.count(F.lit(1)).alias("b"))
    windows = counts.select("window_start", "feature_name").distinct()
    # Baseline counts are joined per window on the feature; the baseline bin table has at most k + 2 rows per
    # numerical feature and one per baseline category.
    grid = windows.join(bcounts, "feature_name").select("window_start", "feature_name", "bucket", "b")
    full = grid.join(counts, ["window_start", "feature_name", "bucket"], "full_outer").fillna(0, ["b", "p"])
    js = D.js_from_counts(full, ["window_start", "feature_name"])
    return js.select("window_start", "feature_name", "metric_value",
                     F.col("target_count").cast("bigint").alias("target_count"))


def monitor_stream(spark: SparkSession, tables: str, out: str | None = None, checkpoint: str | None = None,
                   lateness_hours: int = 24, arrivals: str | None = None) -> DataFrame:
    """Daily drift per feature of the streamed production records against fixed baseline bins.

    ``arrivals`` is the folder to watch, the folder's own ``input_logs`` table without it.
    """
    from driftwood.plans.monitoring import FEATURES, feature_types

    root = tables.rstrip("/")
    arrivals = arrivals or f"{root}/input_logs.parquet"
    out = out or scratch_path(spark, "window-drift")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    features = feature_types(spark, tables)
    base = spark.read.parquet(f"{root}/baseline_rows.parquet").select(*FEATURES)
    bins = baseline_bins(base, features)
    payloads = spark.read.parquet(f"{root}/payload_files.parquet")
    stream = (envelope_stream(spark, arrivals)
              .withColumn("_event", F.col("time").cast("timestamp"))
              .withWatermark("_event", f"{int(lateness_hours)} hours")
              .dropDuplicatesWithinWatermark(["id"]))
    q = (stream.writeStream.foreachBatch(_monitor(payloads, base, features, bins, out, lateness_hours))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return window_drift(spark, base, features, bins, out)
