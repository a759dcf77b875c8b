"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm import (contamination, copies, forest, language, licences, mixing, nearcopies, packing, personal, repeats,
                           toxicity)
from driftwood.sources.files import read_named

#: From this score on a document counts as toxic.
TOXIC = 0.3


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, which row of its group of identical texts stays, and the digest of its text."""
    return copies.exact_copies(read_named(spark, tables, "documents"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as pieces of at most 2,048 tokens, placed in as few training sequences as best fit finds."""
    return packing.pack(read_named(spark, tables, "documents"), packing.default_ranks())


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in one mixture of all sources, weighted by the square root of their sizes."""
    return mixing.interleave(read_named(spark, tables, "documents"))


def _fold(folds: int) -> Column:
    """The part of the documents that an id falls in, from 0; NULL without an id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the documents that have one given."""
    docs = read_named(spark, tables, "documents")
    model = language.fit(docs.filter(_fold(5) != 0), "doc_id", "text", "lang")
    return language.identify(docs, model).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), F.col("language").alias("lang_pred"), "score",
        "accepted")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is toxic, learnt from three quarters of the labelled ones."""
    docs, labels = read_named(spark, tables, "documents"), read_named(spark, tables, "labels")
    index = toxicity.fit(docs, labels.filter(_fold(4) != 2), "toxic")
    return toxicity.score(docs, index).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence")


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in every document."""
    docs = read_named(spark, tables, "documents")
    kinds = F.transform("patterned", lambda s: s.kind)
    counts = [(F.size("patterned") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal.KINDS]
    rank = F.create_map(*[F.lit(x) for pair in zip(personal.KINDS, range(4)) for x in pair])
    ordered = F.transform(F.array_sort(F.transform(
        F.concat("patterned", "labelled"), lambda s: F.struct(s.start, rank[s.kind].alias("rank"), s.end, s.kind))),
        lambda s: F.struct(s.start, s.end, s.kind))
    return personal.find(docs, personal.fit(docs)).select(
        "doc_id", *counts, F.sha2(_joined(F.col("patterned")), 256).alias("base_sha256"), _joined(ordered).alias("spans"))


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.scan(read_named(spark, tables, "documents")).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, the group of near copies it belongs to, by pairs of words."""
    return nearcopies.near_copies(read_named(spark, tables, "documents"), size=2, percent=80)


def vector_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read_named(spark, tables, "embeddings")
    return forest.neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def unrepeated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes or more that occur earlier."""
    return repeats.remove_repeats(read_named(spark, tables, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document stands in benchmark items, ten words or more in a row, and in how many of them."""
    found = contamination.contaminated(read_named(spark, tables, "documents"), read_named(spark, tables, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near"))
