"""Helpers shared by the operators: written intermediates, positions inside groups and the bytes of a text column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs no more than a read, and a result that several later steps use is
    computed once. The files stay until the checkpoint folder is cleared, because the returned table reads them.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, by: str, order: list[str], name: str) -> DataFrame:
    """Adds ``name``: a gapless number from 0 inside each ``by`` group, in a fixed order that looks random.

    Rows are dealt to hashed parts of their group and numbered there, and each part starts where the one before it
    ends, so that a group that holds a large share of all rows is still numbered by many tasks.
    """
    parts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = dealt.groupBy(by, "_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(by).alias("_by"), F.col("_part").alias("_of"),
                          F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    local = dealt.withColumn("_local", F.row_number().over(Window.partitionBy(by, "_part").orderBy(*order)) - 1)
    placed = local.join(starts, F.col(by).eqNullSafe(F.col("_by")) & (F.col("_part") == F.col("_of")))
    return placed.select(*df.columns, (F.col("_start") + F.col("_local")).cast("long").alias(name))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of an Arrow column, one after another, and where each text starts (with the end last)."""
    data = column.cast(pa.large_binary()).fill_null(b"")
    starts = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
    if not len(data) or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(data) + 1, np.int64)
    return np.frombuffer(data.buffers()[2], np.uint8)[starts[0]:starts[-1]], starts - starts[0]
