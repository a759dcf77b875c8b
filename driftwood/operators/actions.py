"""Root-cause analysis of poor generation quality: problem traffic, topic groups and per-index findings."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.operators.ordering import row_positions
from driftwood.session import cut_lineage

BAD_BELOW = 4
GOOD_AT = 5
# Samples kept per finding and the overlap above which a weaker finding repeats a kept one.
MAX_OVERLAP = 0.5


def quality_labels(ratings: DataFrame, metrics: list[str]) -> DataFrame:
    """``(trace_id, worst, quality)``: ``bad`` when a metric rating is below 4, ``good`` when all are 5."""
    r = ratings.filter(F.col("metric").isin(metrics)).groupBy("trace_id").agg(F.min("rating").alias("worst"))
    q = F.when(F.col("worst") < BAD_BELOW, F.lit("bad")).when(F.col("worst") >= GOOD_AT, F.lit("good"))
    return r.withColumn("quality", q).filter(F.col("quality").isNotNull())


def balanced(labels: DataFrame, seed: int = 0) -> DataFrame:
    """All bad traces and at most as many good ones, the good ones chosen by seeded hash."""
    n_bad = labels.filter(F.col("quality") == "bad").count()
    good = labels.filter(F.col("quality") == "good").withColumn("_h", F.xxhash64(F.lit(seed), "trace_id"))
    picked = row_positions(good.withColumn("_k", F.xxhash64("trace_id")), ["_h", "_k"], name="_p").filter(
        F.col("_p") < n_bad).drop("_h", "_k", "_p")
    return labels.filter(F.col("quality") == "bad").unionByName(picked)


def topic_groups(rows: DataFrame, text: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Adds ``topic``: a k-means cluster of TF-IDF vectors of ``text`` (k at most the number of rows)."""
    rows = cut_lineage(rows)
    n = rows.count()
    if n == 0:
        return rows.withColumn("topic", F.lit(None).cast("int"))
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tok", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=1 << 12),
        IDF(inputCol="_tf", outputCol="_vec"),
        KMeans(featuresCol="_vec", predictionCol="topic", k=max(1, min(k, n)), seed=seed)])
    data = rows.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    return pipe.fit(data).transform(data).drop("_text", "_tok", "_tf", "_vec")


def findings(low: DataFrame, gap: DataFrame) -> DataFrame:
    """``(index_id, detector, confidence)`` from both index detectors, flagged rows only."""
    a = low.filter("flagged").select("index_id", F.lit("low_retrieval_score").alias("detector"), "confidence")
    b = gap.filter("flagged").select("index_id", F.lit("metrics_violation").alias("detector"), "confidence")
    return a.unionByName(b)


def finding_samples(found: DataFrame, pairs: DataFrame, trace_index: DataFrame) -> DataFrame:
    """Per finding: the bad and good traces that used its index (``g < 4`` and ``g = 5``)."""
    t = pairs.filter(F.col("g").isNotNull()).join(trace_index, "trace_id")
    side = F.when(F.col("g") < BAD_BELOW, F.lit("bad")).when(F.col("g") >= GOOD_AT, F.lit("good"))
    return found.join(t.withColumn("side", side).filter(F.col("side").isNotNull()), "index_id").select(
        "index_id", "detector", "confidence", "trace_id", "side", "r")


def dedupe(found: DataFrame, samples: DataFrame) -> DataFrame:
    """``(index_id, detector)`` of the findings kept: one goes when its bad traces overlap a stronger kept one's by Jaccard > 0.5.

    Stronger means more confident; ties go by index and detector. In each round the findings without an undecided
    stronger rival are kept, and those they overlap go, which gives what taking them one by one would.
    """
    key = F.struct((-F.col("confidence")).alias("order"), "index_id", "detector")
    bad = samples.filter(F.col("side") == "bad").select(key.alias("f"), "trace_id").distinct()
    sizes = bad.groupBy("f").agg(F.count(F.lit(1)).alias("n"))
    shared = (bad.alias("a").join(bad.alias("b"), "trace_id").filter("a.f < b.f")
              .groupBy(F.col("a.f").alias("strong"), F.col("b.f").alias("weak")).agg(F.count(F.lit(1)).alias("both")))
    sized = shared.join(sizes.toDF("strong", "n_strong"), "strong").join(sizes.toDF("weak", "n_weak"), "weak")
    rivals = cut_lineage(sized.filter(F.col("both") > MAX_OVERLAP * (F.col("n_strong") + F.col("n_weak") - F.col("both")))
                         .select("strong", "weak"))
    undecided = cut_lineage(found.select(key.alias("f")).distinct())
    kept = undecided.limit(0)
    while undecided.limit(1).count():
        free = cut_lineage(undecided.join(rivals, F.col("f") == F.col("weak"), "left_anti"))
        gone = rivals.join(free, F.col("strong") == F.col("f")).select(F.col("weak").alias("f"))
        kept = kept.union(free)
        undecided = cut_lineage(undecided.join(free.union(gone), "f", "left_anti"))
        rivals = cut_lineage(rivals.join(undecided.toDF("strong"), "strong", "left_semi")
                             .join(undecided.toDF("weak"), "weak", "left_semi").select("strong", "weak"))
    return kept.select("f.index_id", "f.detector")


def kept_samples(samples: DataFrame, kept: DataFrame) -> DataFrame:
    """Every sample of the kept findings, once per index and trace: ``(index_id, trace_id, side, r)``."""
    return samples.join(kept, ["index_id", "detector"], "left_semi").select("index_id", "trace_id", "side", "r").distinct()


def merged_actions(found: DataFrame, samples: DataFrame, kept: DataFrame, shown: int = 20) -> DataFrame:
    """One action per index over its kept findings: detectors, top confidence, the number of samples of each side and
    the ``shown`` clearest of them; ``kept_samples`` has them all."""
    f = found.join(kept, ["index_id", "detector"], "left_semi")
    s = kept_samples(samples, kept)
    w = Window.partitionBy("index_id", "side").orderBy(
        F.when(F.col("side") == "good", -F.col("r")).otherwise(F.col("r")).asc_nulls_last(), "trace_id")
    top = s.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= shown)
    lists = top.groupBy("index_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("side") == "bad", F.col("trace_id")))).alias("bad_samples"),
        F.array_sort(F.collect_list(F.when(F.col("side") == "good", F.col("trace_id")))).alias("good_samples"))
    counts = s.groupBy("index_id").agg(F.count_if(F.col("side") == "bad").cast("bigint").alias("n_bad"),
                                       F.count_if(F.col("side") == "good").cast("bigint").alias("n_good"))
    head = f.groupBy("index_id").agg(F.array_sort(F.collect_set("detector")).alias("detectors"),
                                     F.max("confidence").alias("confidence"))
    return head.join(counts, "index_id", "left").join(lists, "index_id", "left")


def query_groups(samples: DataFrame, topics: DataFrame) -> DataFrame:
    """Per index its question topics, the one that explains most poor answers first.

    A topic's ``excess`` is the number of bad samples above what it would have at the index's overall share of them;
    ``question`` is that of its worst sample. ``topics`` has ``trace_id``, ``topic`` and ``question``.
    """
    bad = F.col("side") == "bad"
    per_topic = samples.join(topics, "trace_id").groupBy("index_id", "topic").agg(
        F.count_if(bad).alias("n_bad"), F.count_if(~bad).alias("n_good"),
        F.min_by("question", F.struct(~bad, F.col("r"), "trace_id")).alias("question"))
    index = Window.partitionBy("index_id")
    share = F.sum("n_bad").over(index) / F.sum(F.col("n_bad") + F.col("n_good")).over(index)
    ranked = per_topic.withColumn("excess", F.col("n_bad") - share * (F.col("n_bad") + F.col("n_good")))
    return ranked.groupBy("index_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct((-F.col("excess")).alias("order"), "topic", "n_bad", "n_good", "excess", "question"))),
        lambda g: g.dropFields("order")).alias("query_groups"))
