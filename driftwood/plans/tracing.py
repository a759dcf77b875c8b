"""Trace and generation-quality jobs over a folder of tables: spans, traces, retrievals, judge ratings, tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import actions as ACT
from driftwood.operators import ratings as R
from driftwood.operators import traces as TR
from driftwood.operators import usage as U
from driftwood.operators.intake import check_dropped
from driftwood.session import cut_lineage
from driftwood.sources import spans as SP
from driftwood.sources.files import read_named, write_table

def raw_spans(spark: SparkSession, tables: str) -> DataFrame:
    return read_named(spark, tables, "trace_spans")


def normalize_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Typed span table: repeats once, unparsable times dropped, ids, type, status and framework promoted."""
    return SP.normalize_spans(raw_spans(spark, tables))


def normalize_spans_job(spark: SparkSession, tables: str, out: str) -> float:
    """Write the span table and return the share of dropped rows, counted while writing; more than a third is an error."""
    counts = Observation()
    write_table(SP.normalize_spans(raw_spans(spark, tables), counts), out)
    return check_dropped(**counts.get, what="spans")


def trace_preprocess(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """One row per trace tree of the window, with its input, output, times and span count."""
    traces, _ = TR.assemble_traces(normalize_spans(spark, tables), start, end)
    return traces


def trace_preprocess_job(spark: SparkSession, tables: str, out: str, start=None, end=None) -> None:
    """Write the cleaned span table, the trace table and the spans caught in parent cycles."""
    spans = normalize_spans(spark, tables)
    write_table(spans, f"{out}/spans")
    traces, unresolved = TR.assemble_traces(spark.read.parquet(f"{out}/spans"), start, end)
    write_table(traces, f"{out}/traces")
    write_table(unresolved, f"{out}/parent_cycles")


def expand_trace_io(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Trace inputs and outputs as columns, one per top-level JSON key."""
    return TR.expand_io(trace_preprocess(spark, tables, start, end))


def extract_retrievals(spark: SparkSession, tables: str) -> DataFrame:
    """One row per retrieval span with its query, best document score and the parent lookup settings."""
    return TR.retrieval_spans(normalize_spans(spark, tables)).drop("documents")


def merge_retrieval_hits(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """The best ``k`` retrieved documents of each trace."""
    return TR.merge_hits(normalize_spans(spark, tables), k)


def build_context(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """The merged hits of each trace rendered as prompt context text."""
    return TR.render_context(merge_retrieval_hits(spark, tables, k))


def span_token_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Token totals and means of LLM and embedding spans, overall and per model."""
    spans = SP.with_span_fields(SP.distinct_spans(raw_spans(spark, tables)))
    return U.span_token_summary(U.span_tokens(spans))


def span_token_statistics_job(spark: SparkSession, tables: str, out: str) -> None:
    """Write per-request rows with the parent span's input and output, and the metric table."""
    spans = SP.with_span_fields(SP.distinct_spans(raw_spans(spark, tables)))
    tokens = U.span_tokens(spans)
    parents = spans.select("trace_id", F.col("span_id").alias("parent_id"),
                           F.get_json_object("attributes", "$.inputs").alias("parent_input"),
                           F.get_json_object("attributes", "$.output").alias("parent_output"))
    write_table(tokens.join(parents, ["trace_id", "parent_id"], "left"), f"{out}/requests")
    write_table(U.span_token_summary(tokens), f"{out}/metrics")


def latency_by_model(spark: SparkSession, tables: str) -> DataFrame:
    """Latency of LLM spans in milliseconds, per model and over all of them (``Aggregate``)."""
    return U.model_latency(normalize_spans(spark, tables))


def judge_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Latest parsable rating 1 to 5 per trace and metric."""
    return R.latest_ratings(read_named(spark, tables, "judge_replies"))


def rating_histogram(spark: SparkSession, tables: str, sample_rate: float = 1.0, seed: int = 0) -> DataFrame:
    """Zero-filled counts of ratings 1 to 5 per metric."""
    return R.rating_histogram(R.sample_traces(judge_ratings(spark, tables), sample_rate, seed))


def rating_histogram_job(spark: SparkSession, tables: str, out: str, sample_rate: float = 1.0,
                         thresholds: dict[str, float] | None = None) -> None:
    """Write the histogram and the violation rows (rating below the metric's threshold) with their trace."""
    ratings = R.sample_traces(judge_ratings(spark, tables), sample_rate)
    write_table(R.rating_histogram(ratings), f"{out}/histogram")
    write_table(R.violations(ratings, thresholds), f"{out}/violations")


def generation_quality_signal(spark: SparkSession, tables: str, rating_thresholds: dict[str, float] | None = None,
                              metric_thresholds: dict[str, float] | None = None) -> DataFrame:
    """Pass rates and average ratings per quality metric, breached below a given metric threshold."""
    return R.quality_summary(judge_ratings(spark, tables), R.QUALITY_METRICS, rating_thresholds, metric_thresholds)


def generation_quality_signal_job(spark: SparkSession, tables: str, out: str) -> None:
    ratings = judge_ratings(spark, tables)
    write_table(R.rating_histogram(ratings), f"{out}/histogram")
    write_table(R.quality_summary(ratings), f"{out}/metrics")


def trace_indexes(spark: SparkSession, tables: str) -> DataFrame:
    """``(trace_id, index_id)``: the distinct indexes each trace looked up."""
    return extract_retrievals(spark, tables).select("trace_id", "index_id").filter(
        F.col("index_id").isNotNull()).distinct()


def low_retrieval_indexes(spark: SparkSession, tables: str, metric: str = "groundedness") -> DataFrame:
    """Indexes where at least half of the poorly rated answers also had poorly rated retrieval."""
    pairs = R.trace_pairs(judge_ratings(spark, tables), metric)
    return R.low_retrieval(pairs, trace_indexes(spark, tables))


def retrieval_score_gap_test(spark: SparkSession, tables: str) -> DataFrame:
    """Per index, whether retrieval ratings of badly grounded answers differ from well grounded ones."""
    pairs = R.trace_pairs(judge_ratings(spark, tables))
    return R.rank_sum_test(pairs, trace_indexes(spark, tables))


def retrieval_gap_tests(spark: SparkSession, tables: str, metrics: list[str] | None = None) -> DataFrame:
    """Per index and quality metric, four tests of whether poorly rated answers had worse retrieval."""
    return R.gap_tests(judge_ratings(spark, tables), trace_indexes(spark, tables), metrics or R.QUALITY_METRICS).select(
        "index_id", "metric", "n_good", "n_bad", "bad_mean", "student_p", "welch_p", "mann_whitney_p", "fisher_p", "flagged")


def retrieval_gap_tests_job(spark: SparkSession, tables: str, out: str) -> None:
    """Write all tests, and the flagged indexes as findings with their confidence."""
    write_table(retrieval_gap_tests(spark, tables), f"{out}/tests")
    flagged = spark.read.parquet(f"{out}/tests").filter("flagged")
    write_table(flagged.select("index_id", "metric", F.lit("metrics_violation").alias("detector"),
                               (1 - F.col("mann_whitney_p")).alias("confidence")), f"{out}/findings")


def token_statistics_signal(spark: SparkSession, tables: str) -> DataFrame:
    """Call counts, status shares, token sums and means, and truncation waste per node, by model and overall."""
    return U.token_statistics(read_named(spark, tables, "llm_calls"))


def token_statistics_signal_job(spark: SparkSession, tables: str, out: str) -> None:
    write_table(token_statistics_signal(spark, tables), out)


def problem_traffic_groups(spark: SparkSession, tables: str, metrics: list[str] | None = None, topics: int = 5,
                           seed: int = 0) -> DataFrame:
    """Traces labelled bad (a rating below 4) or good (all 5), good ones sampled down to the bad count, and the
    bad ones grouped into question topics."""
    m = metrics or R.QUALITY_METRICS
    labels = ACT.balanced(ACT.quality_labels(judge_ratings(spark, tables), m), seed)
    questions = expand_trace_io(spark, tables).select("trace_id", "question")
    rows = labels.join(questions, "trace_id", "left")
    bad = ACT.topic_groups(rows.filter(F.col("quality") == "bad"), "question", topics, seed)
    good = rows.filter(F.col("quality") == "good").withColumn("topic", F.lit(None).cast("int"))
    return bad.unionByName(good).select("trace_id", "quality", F.col("worst").alias("worst_rating"), "topic",
                                        "question")


def _findings(spark: SparkSession, tables: str, metric: str) -> tuple[DataFrame, DataFrame]:
    """Findings per retrieval index and the traces behind them, computed once."""
    ratings = judge_ratings(spark, tables)
    pairs = R.trace_pairs(ratings, metric)
    index = trace_indexes(spark, tables)
    found = cut_lineage(ACT.findings(R.low_retrieval(pairs, index), R.rank_sum_test(pairs, index)))
    return found, cut_lineage(ACT.finding_samples(found, pairs, index))


def action_analyzer(spark: SparkSession, tables: str, metric: str = "groundedness") -> DataFrame:
    """Retrieval indexes that explain poor generation quality, with detectors, confidence, sample traces and the groups
    of similar questions that fare worst."""
    found, samples = _findings(spark, tables, metric)
    kept = ACT.dedupe(found, samples)
    used = ACT.kept_samples(samples, kept)
    questions = expand_trace_io(spark, tables).select("trace_id", "question")
    topics = ACT.topic_groups(used.select("trace_id").distinct().join(questions, "trace_id", "left"), "question")
    return ACT.merged_actions(found, samples, kept).join(ACT.query_groups(used, topics), "index_id", "left")


def poor_traces(spark: SparkSession, tables: str, metric: str = "groundedness") -> DataFrame:
    """Every poorly rated trace behind the indexes that ``action_analyzer`` reports, to be looked at or replayed."""
    found, samples = _findings(spark, tables, metric)
    bad = ACT.kept_samples(samples, ACT.dedupe(found, samples)).filter(F.col("side") == "bad")
    return bad.select("index_id", "trace_id", F.col("r").alias("retrieval_score"))
