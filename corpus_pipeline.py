"""From raw documents to packed training sequences.

Toxic documents go, then all but one of identical texts and all but one of near copies. What is left is mixed so that
large sources do not drown small ones, tokenized and packed. Each stage reads what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm import copies, mixing, nearcopies, packing, toxicity
from driftwood.llm.queries import TOXIC
from driftwood.llm.tables import written
from driftwood.sources.files import read_named

#: Blocks of the mixture that are packed together: about a thousand documents, enough to fill sequences well.
STRETCH = 64


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that score below the limit, judged by the folder's labelled documents."""
    score = toxicity.scorer(toxicity.fit(docs, read_named(spark, tables, "labels"), "toxic"))
    return docs.filter(score(F.col("text")).score < TOXIC)


def without_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of every text: the one with the largest id, and only one of rows that repeat id and text."""
    def key(digest: Column) -> Column:
        return F.concat_ws(":", F.col("doc_id"), digest).alias("_key")

    kept = copies.exact_copies(docs).filter("kept").select(key(F.col("text_sha256")))
    return (docs.select("*", key(F.sha2(F.coalesce("text", F.lit("")), 256))).join(kept, "_key", "left_semi")
            .dropDuplicates(["_key"]).select(docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every group that runs of five words link at a similarity of 0.8; rows without an id stay."""
    return docs.join(nearcopies.near_copies(docs).filter("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def _places(docs: DataFrame) -> DataFrame:
    """The documents with their ``_slot`` and ``_place`` in one mixture, weighted by the square root of each source's size."""
    places = mixing.interleave(docs).select(
        F.col("doc_id").alias("_id"), F.col("slot").alias("_slot"), F.col("place").alias("_place")).dropDuplicates(["_id"])
    return docs.join(places, F.col("doc_id").eqNullSafe(F.col("_id")))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents in the order of the mixture."""
    return _places(docs).orderBy("_slot", "_place").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document's token pieces with their places in training sequences of at most 2,048 tokens.

    Sequences follow the mixture: each stretch of it is packed by itself, so all of them have the sources' target shares.
    """
    return packing.pack(_places(docs).withColumn("_stretch", F.floor(F.col("_slot") / STRETCH)), packing.default_ranks(),
                        stretch="_stretch")


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_named(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
