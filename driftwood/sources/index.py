"""A vector index stored as Parquet in buckets of chunk ids, so that an update rewrites only the buckets it touches.

Every bucket also holds one row without an id. It keeps the bucket's place when all its chunks are gone: buckets are
replaced by what is written to them, and one without rows would stay as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.retrieval import sync_index
from driftwood.session import cut_lineage

KEY = "chunk_id"


def _write(rows: DataFrame, path: str, mode: str) -> None:
    """Write whole buckets, each as one file; ``overwrite`` replaces the buckets that ``rows`` has and no others."""
    rows.repartition("bucket").write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def _with_buckets(chunks: DataFrame, buckets: int) -> DataFrame:
    return chunks.withColumn("bucket", F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int"))


def _places(chunks: DataFrame, buckets: DataFrame) -> DataFrame:
    """The row without an id of each bucket, with the columns of ``chunks``."""
    return buckets.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in chunks.schema if f.name != "bucket"], "bucket")


def create_index(chunks: DataFrame, path: str, buckets: int = 256) -> None:
    """Store chunks (``chunk_id``, ``content_hash``, ``embedding`` and any more columns) as a new index.

    ``buckets`` stays for the life of the index; choose it so that one bucket fits a task well. An index at ``path``
    is an error.
    """
    rows = _with_buckets(chunks.filter(F.col(KEY).isNotNull()), buckets)
    numbers = chunks.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    _write(rows.unionByName(_places(rows, numbers)), path, "error")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The chunks of a stored index."""
    return spark.read.parquet(path).filter(F.col(KEY).isNotNull()).drop("bucket")


def update_index(spark: SparkSession, path: str, incoming: DataFrame) -> dict[str, int]:
    """Make the stored index hold exactly ``incoming``; returns how many chunks were inserted, updated, deleted and kept.

    Only ids and content hashes are compared. Buckets without a difference keep their files.
    """
    buckets = spark.read.parquet(path).filter(F.col(KEY).isNull()).count()
    changes = cut_lineage(sync_index(read_index(spark, path).select(KEY, "content_hash"), incoming.select(KEY, "content_hash")))
    touched = _with_buckets(changes.filter("action <> 'keep'"), buckets).select("bucket").distinct()
    rows = _with_buckets(incoming.filter(F.col(KEY).isNotNull()), buckets).join(touched, "bucket", "left_semi")
    # Written out first, since incoming rows may come from the files that are replaced.
    rows = cut_lineage(rows.unionByName(_places(rows, touched)))
    _write(rows, path, "overwrite")
    counts = {r.action: r["count"] for r in changes.groupBy("action").count().collect()}
    return {action: counts.get(action, 0) for action in ("insert", "update", "delete", "keep")}
