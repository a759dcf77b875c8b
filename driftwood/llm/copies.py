"""Exact duplicates by progressive refinement: length, then a hash of the first characters, then a full digest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.tables import written

PREFIX = 64


def exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of identical texts, and which row of each group stays.

    One scan measures every text: its length in bytes, a hash of its first characters and its SHA-256. From there on
    only these fixed-size keys move. Lengths that occur once are settled first, then prefixes that occur once among
    equal lengths; full digests are compared in the groups that survive both. Each level is an aggregate with
    map-side combine, so a text that makes up a third of the table is one row per task.

    Returns one row per input row: ``id``, ``keep_id`` (the largest id of the group), ``group_size``, ``kept`` and
    ``text_sha256``. A NULL text counts as empty. A row without an id stays only if its whole group has none. Rows
    that repeat id and text count in ``group_size`` and share one decision.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    sized = written(docs.select(F.col(id).alias("id"), F.octet_length(whole).alias("length"),
                                F.xxhash64(F.substring(whole, 1, PREFIX)).alias("prefix"),
                                F.sha2(whole, 256).alias("digest")), "copies")
    repeated = F.col("rows") > 1
    rows = F.count(F.lit(1)).alias("rows")
    lengths = sized.groupBy("length").agg(rows).filter(repeated)
    prefixes = sized.groupBy("length", "prefix").agg(rows).filter(repeated).join(lengths, "length", "left_semi")
    groups = (sized.groupBy("length", "prefix", "digest").agg(rows, F.max("id").alias("keep_id")).filter(repeated)
              .join(prefixes, ["length", "prefix"], "left_semi"))
    alone = F.col("rows").isNull()
    keep = F.when(alone, F.col("id")).otherwise(F.col("keep_id"))
    return sized.join(groups, ["length", "prefix", "digest"], "left").select(
        F.col("id").alias(id), keep.alias("keep_id"), F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))
