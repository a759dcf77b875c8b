"""Model-monitoring jobs over a folder of tables: log collection, drift, data quality and model performance.

Each job takes the Spark session and the folder holding the Parquet tables (``<name>.parquet``), and returns a lazy
DataFrame. ``*_job`` variants also write their outputs and alerts below an output folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import alerts as A
from driftwood.operators import drift as D
from driftwood.operators import evaluation as EV
from driftwood.operators import features as FS
from driftwood.operators import histograms as H
from driftwood.operators import joins as J
from driftwood.operators import quality as Q
from driftwood.operators import sliced as SL
from driftwood.operators.features import classify_features, drop_null_rows
from driftwood.operators.intake import intake
from driftwood.session import cut_lineage
from driftwood.sources import envelopes as E
from driftwood.sources.files import read_named, write_table
from driftwood.sources.spans import distinct_spans, has_times

log = logging.getLogger(__name__)

# The model's input features, in the order the records carry them.
FEATURES = E.INPUT_FIELDS
# Columns that identify or time a row and are never monitored.
NON_FEATURES = ["row_id", "correlationid", "record_index", "correlation_key", "time", "source", "captured_at",
                "label", "label_score"]


def collect_inference_logs(spark: SparkSession, tables: str, start=None, end=None,
                           validate: bool = True) -> DataFrame:
    """Production feature records of the input envelopes that landed in ``[start, end)``, one per payload record.

    With ``validate`` an empty window fails, and more than a third of envelopes without a parsable payload fails
    (over a tenth warns).
    """
    return E.input_records(read_named(spark, tables, "input_logs"), read_named(spark, tables, "payload_files"),
                           start, end, validate)


def collect_prediction_logs(spark: SparkSession, tables: str, start=None, end=None,
                            validate: bool = True) -> DataFrame:
    """Prediction records of the output envelopes of a window, keyed like the input records."""
    return E.prediction_records(read_named(spark, tables, "output_logs"), read_named(spark, tables, "payload_files"),
                                start, end, validate)


def collect_inference_logs_job(spark: SparkSession, tables: str, out: str, start=None, end=None) -> None:
    """Overwrite the production record table of a window as Parquet."""
    write_table(collect_inference_logs(spark, tables, start, end), out)


def collect_prediction_logs_job(spark: SparkSession, tables: str, out: str, start=None, end=None) -> None:
    """Overwrite the prediction record table of a window as Parquet."""
    write_table(collect_prediction_logs(spark, tables, start, end), out)


def log_intake_check(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """How many collected log rows and spans survive cleaning, per table and day.

    An envelope survives when its data, or the payload file it names, is a JSON array; a span when its times parse. With
    ``strict`` a table or day that loses more than a third of its rows is an error.
    """
    files = read_named(spark, tables, "payload_files")
    parts = [intake(E.readable_envelopes(read_named(spark, tables, name), files), name, F.col("readable"))
             for name in ("input_logs", "output_logs")]
    spans = distinct_spans(read_named(spark, tables, "trace_spans"))
    report = parts[0].union(parts[1]).union(intake(spans, "trace_spans", has_times(spans)))
    if strict:
        report = cut_lineage(report)
        failed = report.filter("status = 'fail' and day = 'all'").collect() or report.filter("status = 'fail'").limit(5).collect()
        if failed:
            raise ValueError("cleaning drops too many rows: " + ", ".join(f"{r.table_name} {r.day} {r.drop_rate:.0%}" for r in failed))
    return report


def log_intake_check_job(spark: SparkSession, tables: str, out: str, strict: bool = False) -> None:
    write_table(log_intake_check(spark, tables, strict), out)


def baseline(spark: SparkSession, tables: str) -> DataFrame:
    return read_named(spark, tables, "baseline_rows")


def production(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    return collect_inference_logs(spark, tables, start, end, validate=False)


def complete_sides(spark: SparkSession, tables: str, start=None, end=None):
    """Baseline and production rows with every feature present, and the feature types from the kept baseline."""
    base = drop_null_rows(baseline(spark, tables).select(*FEATURES), FEATURES)
    prod = drop_null_rows(production(spark, tables, start, end).select("source", *FEATURES), FEATURES)
    return base, prod, classify_features(base, FEATURES)


def data_drift_signal(spark: SparkSession, tables: str, start=None, end=None, threshold: float = 0.5) -> DataFrame:
    """Per feature the default drift measure between baseline and the window's production records.

    Numerical features use the normalised Wasserstein distance, categorical ones the Jensen-Shannon distance;
    rows with any NULL feature are dropped on each side first.
    """
    base, prod, feats = complete_sides(spark, tables, start, end)
    return D.drift_measures(base, prod.drop("source"), feats, threshold=threshold)


def data_drift_signal_job(spark: SparkSession, tables: str, out: str, start=None, end=None) -> None:
    """Write the metric table and the breached rows as alerts."""
    metrics = data_drift_signal(spark, tables, start, end)
    write_table(metrics, f"{out}/metrics")
    write_table(metrics.filter("breached"), f"{out}/alerts")


def _single_metric(spark, tables, kind, metric, start, end, with_statistic=False) -> DataFrame:
    base, prod, feats = complete_sides(spark, tables, start, end)
    names = [f for f in feats if f.data_type == kind]
    if not names:
        return spark.createDataFrame([], "feature_name string, metric_name string, metric_value double, "
                                         "baseline_count bigint, target_count bigint"
                                     + (", statistic double" if with_statistic else ""))
    long = D.tagged_long(base, prod.drop("source"), names, kind)
    out = D.measure(long, ["feature_name"], kind, metric).select(
        "feature_name", F.lit(metric).alias("metric_name"), "metric_value",
        F.col("baseline_count").cast("bigint").alias("baseline_count"),
        F.col("target_count").cast("bigint").alias("target_count"),
        *([F.col("statistic").cast("double").alias("statistic")] if with_statistic else []))
    return out


def numeric_js_distance(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Jensen-Shannon distance of each numerical feature over shared equal-width bins."""
    return _single_metric(spark, tables, D.NUMERICAL, D.JS, start, end)


def ks_drift_test(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Kolmogorov-Smirnov statistic and asymptotic p-value per numerical feature."""
    return _single_metric(spark, tables, D.NUMERICAL, D.KS, start, end, with_statistic=True)


def chi_squared_drift_test(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Chi-squared goodness-of-fit p-value per categorical feature, production against baseline shares."""
    return _single_metric(spark, tables, D.CATEGORY, D.CHI2, start, end, with_statistic=True)


def psi_drift(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Population stability index per feature, over shared bins or the union of categories."""
    base, prod, feats = complete_sides(spark, tables, start, end)
    parts = []
    for kind in (D.NUMERICAL, D.CATEGORY):
        if any(f.data_type == kind for f in feats):
            long = D.tagged_long(base, prod.drop("source"), feats, kind)
            parts.append(D.measure(long, ["feature_name"], kind, D.PSI))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feature_name", F.lit(D.PSI).alias("metric_name"), "metric_value",
                      F.col("baseline_count").cast("bigint").alias("baseline_count"),
                      F.col("target_count").cast("bigint").alias("target_count"))


def feature_types(spark: SparkSession, tables: str):
    """Feature types decided on the baseline rows that have every feature."""
    return classify_features(drop_null_rows(baseline(spark, tables).select(*FEATURES), FEATURES), FEATURES)


def feature_histograms(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Baseline and production histograms per feature on shared bins; NULL values are skipped per feature."""
    feats = feature_types(spark, tables)
    base = baseline(spark, tables).select(*FEATURES)
    prod = production(spark, tables, start, end).select(*FEATURES)
    return H.feature_histograms(base, prod, feats)


def feature_histograms_job(spark: SparkSession, tables: str, out: str, start=None, end=None) -> None:
    """Write the bin edges and one histogram table per side."""
    feats = feature_types(spark, tables)
    base = baseline(spark, tables).select(*FEATURES)
    prod = production(spark, tables, start, end).select(*FEATURES)
    edges = H.numeric_edges(base, prod, feats)
    write_table(edges, f"{out}/bin_edges")
    hist = H.feature_histograms(base, prod, feats)
    for side in (D.BASE, D.PROD):
        write_table(hist.filter(F.col("side") == side), f"{out}/{side}_histogram")


def select_features(spark: SparkSession, tables: str, mode: str = "all", names: list[str] | None = None
                    ) -> DataFrame:
    """Features shared by the baseline and the production records, all of them or a named subset."""
    chosen = FS.select_features(baseline(spark, tables), production(spark, tables), NON_FEATURES, mode, names)
    return spark.createDataFrame(chosen, "feature_name string, data_type string")


def select_features_types(spark: SparkSession, tables: str, numerical: list[str] | None = None,
                          categorical: list[str] | None = None) -> DataFrame:
    """The features to monitor with their storage type and kind; a name listed by the caller is of that kind."""
    base = baseline(spark, tables)
    chosen = FS.select_features(base, production(spark, tables), NON_FEATURES)
    names = [name for name, _ in chosen]
    kinds = dict.fromkeys(categorical or [], D.CATEGORY) | dict.fromkeys(numerical or [], D.NUMERICAL)
    typed = classify_features(drop_null_rows(base.select(*names), names), names, kinds)
    return spark.createDataFrame([(f.name, f.spark_type.simpleString(), f.data_type) for f in typed],
                                 "feature_name string, data_type string, feature_type string")


def impute_features(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Production records with NULL numbers set to the column median and NULL categories to the column mode."""
    feats = feature_types(spark, tables)
    prod = production(spark, tables, start, end).select("correlation_key", *FEATURES)
    return FS.impute(prod, feats)


def data_quality_signal(spark: SparkSession, tables: str, start=None, end=None, tolerance: float = 0.5
                        ) -> DataFrame:
    """NULL, type-error and out-of-bounds rates per feature on both sides, thresholds from baseline rates."""
    feats = feature_types(spark, tables)
    base = baseline(spark, tables).select(*FEATURES)
    prod = production(spark, tables, start, end).select(*FEATURES)
    return Q.quality_signal(base, prod, feats, tolerance)


def quality_by_window(spark: SparkSession, tables: str, tolerance: float = 0.5) -> DataFrame:
    """Quality rates per feature of every hourly folder of inputs, with the change since the folder before it."""
    records = E.folder_records(read_named(spark, tables, "input_logs"), read_named(spark, tables, "payload_files"))
    return Q.quality_by_window(baseline(spark, tables).select(*FEATURES), records.select("window_start", *FEATURES),
                               feature_types(spark, tables), "window_start", tolerance)


def quality_by_window_job(spark: SparkSession, tables: str, out: str) -> None:
    """Write the metric table and its breached rows as alerts."""
    write_table(quality_by_window(spark, tables), f"{out}/metrics")
    write_table(spark.read.parquet(f"{out}/metrics").filter("breached"), f"{out}/alerts")


def data_quality_signal_job(spark: SparkSession, tables: str, out: str, start=None, end=None) -> None:
    """Write the baseline profile, the metric table and the breached rows as alerts."""
    feats = feature_types(spark, tables)
    base = baseline(spark, tables).select(*FEATURES)
    write_table(Q.profile(base, feats), f"{out}/baseline_profile")
    write_table(Q.profile_domain(base, feats), f"{out}/baseline_domain")
    metrics = data_quality_signal(spark, tables, start, end)
    write_table(metrics, f"{out}/metrics")
    write_table(metrics.filter("breached"), f"{out}/alerts")


def prediction_drift_signal(spark: SparkSession, tables: str, start=None, end=None, threshold: float = 0.5
                            ) -> DataFrame:
    """Jensen-Shannon distance of the predicted label against the baseline label distribution."""
    base = baseline(spark, tables).select(F.col("label").alias("predicted_label"))
    prod = collect_prediction_logs(spark, tables, start, end, validate=False).select("predicted_label")
    long = D.categorical_long(base, ["predicted_label"], D.BASE).unionByName(
        D.categorical_long(prod, ["predicted_label"], D.PROD))
    js = D.js_from_counts(D.side_counts(long, ["feature_name"], "value"), ["feature_name"])
    return js.select("feature_name", F.lit(D.JS).alias("metric_name"), "metric_value",
                     F.lit(threshold).alias("threshold_value"), (F.col("metric_value") > threshold).alias("breached"),
                     F.col("baseline_count").cast("bigint").alias("baseline_count"),
                     F.col("target_count").cast("bigint").alias("target_count"))


def prediction_drift_signal_job(spark: SparkSession, tables: str, out: str, start=None, end=None) -> None:
    metrics = prediction_drift_signal(spark, tables, start, end)
    write_table(metrics, f"{out}/metrics")
    write_table(metrics.filter("breached"), f"{out}/alerts")


def join_inputs_outputs(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Production inputs joined with their predictions on the request record key."""
    inputs = production(spark, tables, start, end).select("correlation_key", "time", "source", *FEATURES)
    outputs = collect_prediction_logs(spark, tables, start, end, validate=False).select(
        "correlation_key", *E.OUTPUT_FIELDS)
    return J.join_logs(inputs, "correlation_key", outputs, "correlation_key")


def join_inputs_outputs_job(spark: SparkSession, tables: str, out: str, start=None, end=None) -> None:
    write_table(join_inputs_outputs(spark, tables, start, end), out)


def ground_truth(spark: SparkSession, tables: str) -> DataFrame:
    return read_named(spark, tables, "ground_truth")


def labels_as_of(spark: SparkSession, tables: str, start=None, end=None, delay_hours: int = 48) -> DataFrame:
    """Each prediction record with the latest label known ``delay_hours`` after its time."""
    preds = collect_prediction_logs(spark, tables, start, end, validate=False).select(
        "correlation_key", (F.col("time") + F.expr(f"INTERVAL {int(delay_hours)} HOURS")).alias("observed_at"),
        "predicted_label")
    return J.labels_as_of(preds, ground_truth(spark, tables), "observed_at").select(
        "correlation_key", "observed_at", "predicted_label", "actual_label", "labelled_at")


def labelled_predictions(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Prediction records paired with their latest non-NULL label."""
    preds = collect_prediction_logs(spark, tables, start, end, validate=False)
    labels = J.latest_labels(ground_truth(spark, tables)).filter(F.col("actual_label").isNotNull())
    return J.join_logs(preds, "correlation_key", labels, "correlation_key")


def model_performance_signal(spark: SparkSession, tables: str, start=None, end=None,
                             thresholds: dict[str, float] | None = None) -> DataFrame:
    """Accuracy and macro precision and recall against delayed labels; breached below a given threshold."""
    return performance_of(labelled_predictions(spark, tables, start, end), thresholds)


def performance_of(pairs: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """The metrics of ``model_performance_signal`` for given labelled predictions."""
    m = EV.performance_metrics(pairs, "actual_label", "predicted_label")
    return _with_thresholds(m, thresholds or {}, lower_is_worse=True).select(
        "metric_name", "metric_value", "threshold_value", "breached", "n_pairs")


def model_performance_signal_job(spark: SparkSession, tables: str, out: str, start=None, end=None) -> None:
    write_table(labelled_predictions(spark, tables, start, end), f"{out}/joined")
    write_table(model_performance_signal(spark, tables, start, end), f"{out}/metrics")


def _with_thresholds(metrics: DataFrame, thresholds: dict[str, float], lower_is_worse: bool) -> DataFrame:
    t = F.coalesce(*[F.when(F.col("metric_name") == k, F.lit(float(v))) for k, v in thresholds.items()],
                   F.lit(None).cast("double")) if thresholds else F.lit(None).cast("double")
    out = metrics.withColumn("threshold_value", t)
    cmp = (F.col("metric_value") < F.col("threshold_value")) if lower_is_worse else (
        F.col("metric_value") > F.col("threshold_value"))
    return out.withColumn("breached", F.when(F.col("threshold_value").isNull(), F.lit(None).cast("boolean"))
                          .otherwise(cmp))


def classification_report(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Per-class and averaged precision, recall and F1 with accuracy, against the latest labels."""
    pairs = labelled_predictions(spark, tables, start, end)
    return EV.classification_report(pairs, "actual_label", "predicted_label")


def confusion_matrix(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Counts per actual and predicted class, empty cells included."""
    pairs = labelled_predictions(spark, tables, start, end)
    return EV.confusion_matrix(pairs, "actual_label", "predicted_label")


def labelled_requests(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Joined inputs and predictions with their latest non-NULL label."""
    rows = join_inputs_outputs(spark, tables, start, end)
    labels = J.latest_labels(ground_truth(spark, tables)).filter(F.col("actual_label").isNotNull())
    return rows.join(labels, "correlation_key")


def fairness_metrics(spark: SparkSession, tables: str, start=None, end=None, sensitive: str = "country",
                     positive: str = "approve") -> DataFrame:
    """Accuracy, error and selection rate per sensitive group with their spread; NULL forms ``<null>``."""
    return fairness_of(labelled_requests(spark, tables, start, end), sensitive, positive)


def fairness_of(rows: DataFrame, sensitive: str = "country", positive: str = "approve") -> DataFrame:
    """The metrics of ``fairness_metrics`` for given labelled requests."""
    group = F.coalesce(F.col(sensitive).cast("string"), F.lit("<null>"))
    correct = F.col("predicted_label") == F.col("actual_label")
    selected = F.coalesce(F.col("predicted_label") == F.lit(positive), F.lit(False))
    return EV.fairness(rows, group, F.coalesce(correct, F.lit(False)), selected)


def cohort_metrics(spark: SparkSession, tables: str, start=None, end=None, categorical: str = "channel",
                   numerical: str = "txn_amount") -> DataFrame:
    """Population and accuracy per cohort of a categorical and a numerical feature."""
    return cohorts_of(labelled_requests(spark, tables, start, end), categorical, numerical)


def cohorts_of(rows: DataFrame, categorical: str = "channel", numerical: str = "txn_amount") -> DataFrame:
    """The metrics of ``cohort_metrics`` for given labelled requests."""
    correct = F.coalesce(F.col("predicted_label") == F.col("actual_label"), F.lit(False))
    return EV.cohort_accuracy(rows, correct, categorical, numerical)


# Cohorts of a model scorecard: filters (column, method, argument) that must all hold.
SCORECARD_COHORTS = {
    "young_online": [("customer_age", "less", 30), ("channel", "includes", ["web", "app"])],
    "large_abroad": [("txn_amount", "greater", 100), ("country", "excludes", ["US"])],
    "mid_tenure": [("tenure_days", "in the range of", [365, 1095])],
}


def scorecard_cohorts(spark: SparkSession, tables: str, cohorts: dict[str, list[tuple]] | None = None) -> DataFrame:
    """Population and accuracy of named cohorts of labelled production records."""
    return named_cohorts_of(labelled_requests(spark, tables), cohorts)


def named_cohorts_of(rows: DataFrame, cohorts: dict[str, list[tuple]] | None = None) -> DataFrame:
    """The metrics of ``scorecard_cohorts`` for given labelled requests."""
    correct = F.coalesce(F.col("predicted_label") == F.col("actual_label"), F.lit(False))
    return EV.filtered_cohorts(rows, correct, cohorts or SCORECARD_COHORTS)


def signal_metrics(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Metric rows of every signal that can have thresholds, tagged by signal and ``group``: the feature, or ''."""
    from driftwood.plans import tracing

    def rows(signal: str, metrics: DataFrame, group: str | None = "feature_name", value: str = "metric_value") -> DataFrame:
        return metrics.select(F.lit(signal).alias("signal"), "metric_name",
                              (F.col(group) if group else F.lit("")).alias("group"),
                              F.col(value).alias("metric_value"), "threshold_value")

    return (rows("data_drift_signal", data_drift_signal(spark, tables, start, end))
            .unionByName(rows("prediction_drift_signal", prediction_drift_signal(spark, tables, start, end)))
            .unionByName(rows("data_quality_signal", data_quality_signal(spark, tables, start, end), value="target_value"))
            .unionByName(rows("model_performance_signal", model_performance_signal(spark, tables, start, end), None))
            .unionByName(rows("generation_quality_signal", tracing.generation_quality_signal(spark, tables), None)))


def monitoring_run(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Metrics of all signals of a deployed model by group and dimension, with thresholds and breach flags.

    Token statistics are grouped by node, with the model (or ``Aggregate``) as the dimension, and have no thresholds.
    """
    from driftwood.plans import tracing

    tokens = tracing.token_statistics_signal(spark, tables).select(
        F.lit("token_statistics_signal").alias("signal"), "metric_name", "group",
        F.col("group_pivot").alias("group_dimension"), "metric_value",
        F.lit(None).cast("double").alias("threshold_value"))
    metrics = signal_metrics(spark, tables, start, end).withColumn("group_dimension", F.lit("")).unionByName(tokens)
    return metrics.select("signal", "metric_name", "group", "group_dimension", "metric_value", "threshold_value",
                          A.crossed().alias("breached"))


def signal_documents(metrics: DataFrame) -> DataFrame:
    """One JSON document per signal: metrics, their groups and the groups' dimensions, ``Aggregate`` being the group
    itself."""
    def nested(name: str, value: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(name, value)))

    whole = F.col("group_dimension").isin("", "Aggregate")
    value = F.struct(F.col("metric_value").alias("value"), F.col("threshold_value").alias("threshold"), "breached")
    groups = metrics.groupBy("signal", "metric_name", "group").agg(
        F.first(F.when(whole, value), ignorenulls=True).alias("total"),
        F.map_from_entries(F.collect_list(F.when(~whole, F.struct("group_dimension", value)))).alias("dimensions"))
    named = groups.withColumn("_g", F.struct("total.*", "dimensions")).groupBy("signal", "metric_name").agg(
        nested("group", "_g").alias("groups"))
    return named.groupBy("signal").agg(F.to_json(nested("metric_name", "groups")).alias("metrics"))


def monitoring_run_job(spark: SparkSession, tables: str, out: str, start=None, end=None) -> list[str]:
    """Write all metrics, a document per signal, the histograms of the drift features and the ratings that violate
    their threshold; return one alert text per breaching signal."""
    from driftwood.operators import ratings
    from driftwood.plans import tracing

    write_table(monitoring_run(spark, tables, start, end), f"{out}/metrics")
    metrics = spark.read.parquet(f"{out}/metrics")
    write_table(signal_documents(metrics), f"{out}/documents", "jsonl")
    feature_histograms_job(spark, tables, f"{out}/histograms", start, end)
    write_table(ratings.violations(tracing.judge_ratings(spark, tables)), f"{out}/samples")
    return _alerts(metrics.filter("breached"))


def _alerts(breached: DataFrame) -> list[str]:
    """One logged text per signal with breached rows."""
    found = breached.groupBy("signal").agg(F.count(F.lit(1)).alias("n")).orderBy("signal").collect()
    alerts = [f"signal {r['signal']} breached {r['n']} thresholds" for r in found]
    for a in alerts:
        log.warning(a)
    return alerts


def threshold_breaches(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Metric rows of all monitoring signals that breach their threshold in the worse direction."""
    return A.breaches(signal_metrics(spark, tables, start, end)).select(
        "signal", F.col("group").alias("feature_name"), "metric_name", "metric_value", "threshold_value")


def threshold_breaches_job(spark: SparkSession, tables: str, out: str, start=None, end=None) -> list[str]:
    """Write the breaching rows and return one alert text per breaching signal."""
    rows = threshold_breaches(spark, tables, start, end)
    write_table(rows, out)
    return _alerts(spark.read.parquet(out))


def _frequent_sources(spark: SparkSession, tables: str, start, end, min_rows: int):
    """``complete_sides`` with the production rows of sources that have at least ``min_rows`` of them."""
    base, prod, feats = complete_sides(spark, tables, start, end)
    # Several passes read the records: collect them from the logs once.
    prod = cut_lineage(prod)
    big = prod.groupBy("source").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_rows)
    return base, prod.join(big.select("source"), "source", "left_semi"), feats


def drift_by_source_ks(spark: SparkSession, tables: str, start=None, end=None, min_rows: int = 100) -> DataFrame:
    """Kolmogorov-Smirnov test per numerical feature and deployment source, next to the default drift measure."""
    base, prod, feats = _frequent_sources(spark, tables, start, end, min_rows)
    names = [f.name for f in feats if f.data_type == D.NUMERICAL]
    gaps = cut_lineage(SL.distribution_gaps(D.numeric_long(base, names, D.BASE), D.numeric_long(prod, names, D.PROD, ["source"]), "source"))
    distance = SL.sliced_wasserstein(gaps, "source").select(
        "source", "feature_name", F.col("metric_value").alias("default_metric_value"))
    return SL.sliced_ks(gaps, "source").join(distance, ["source", "feature_name"]).select(
        "source", "feature_name", "statistic", "p_value", "default_metric_value",
        F.col("baseline_count").cast("bigint").alias("baseline_count"),
        F.col("target_count").cast("bigint").alias("target_count"))


def drift_by_source(spark: SparkSession, tables: str, start=None, end=None, min_rows: int = 100,
                    threshold: float = 0.5) -> DataFrame:
    """The default drift measure per feature for each deployment source against the whole baseline.

    Sources with fewer than ``min_rows`` complete production rows are left out. The baseline is never copied per
    source: see ``operators.sliced``.
    """
    base, prod, feats = _frequent_sources(spark, tables, start, end, min_rows)
    num = [f.name for f in feats if f.data_type == D.NUMERICAL]
    cat = [f.name for f in feats if f.data_type == D.CATEGORY]
    parts = []
    if num:
        w = SL.sliced_wasserstein(SL.distribution_gaps(D.numeric_long(base, num, D.BASE), D.numeric_long(prod, num, D.PROD, ["source"]),
                                                       "source"), "source")
        parts.append(w.withColumn("metric_name", F.lit(D.WASSERSTEIN)))
    if cat:
        js = SL.sliced_js(D.categorical_long(base, cat, D.BASE), D.categorical_long(prod, cat, D.PROD, ["source"]),
                          "source")
        parts.append(js.withColumn("metric_name", F.lit(D.JS)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", "feature_name", "metric_name", "metric_value",
                      (F.col("metric_value") > threshold).alias("breached"),
                      F.col("target_count").cast("bigint").alias("target_count"))


def out_of_bounds_samples(spark: SparkSession, tables: str, per_feature: int = 5, start=None, end=None
                          ) -> DataFrame:
    """``(feature_name, samples)``: keys of a few production records outside the baseline profile per feature."""
    feats = feature_types(spark, tables)
    base = baseline(spark, tables).select(*FEATURES)
    prod = production(spark, tables, start, end).select("correlation_key", *FEATURES)
    bounds = Q.profile_bounds(base, feats)
    domain = Q.profile_domain(base, feats)
    num = [f.name for f in feats if f.data_type == D.NUMERICAL]
    cat = [f.name for f in feats if f.data_type == D.CATEGORY]
    n = (D.numeric_long(prod, num, D.PROD, ["correlation_key"]).join(F.broadcast(bounds), "feature_name")
         .filter((F.col("x") < F.col("min_value")) | (F.col("x") > F.col("max_value")))
         .select("feature_name", "correlation_key"))
    c = (D.categorical_long(prod, cat, D.PROD, ["correlation_key"]).join(domain, ["feature_name", "value"],
                                                                         "left_anti")
         .select("feature_name", "correlation_key"))
    from pyspark.sql import Window

    w = Window.partitionBy("feature_name").orderBy("correlation_key")
    top = n.unionByName(c).withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= per_feature)
    return top.groupBy("feature_name").agg(F.array_sort(F.collect_list("correlation_key")).alias("samples"))


def signal_report(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """One JSON report per signal: per feature its metrics, baseline and target histograms and sample records."""
    drift = data_drift_signal(spark, tables, start, end).select(
        F.lit("data_drift").alias("signal"), "feature_name", "data_type", "metric_name", "metric_value",
        "threshold_value", "breached")
    quality = data_quality_signal(spark, tables, start, end).select(
        F.lit("data_quality").alias("signal"), "feature_name", "data_type", "metric_name",
        F.col("target_value").alias("metric_value"), "threshold_value", "breached")
    metrics = drift.unionByName(quality).groupBy("signal", "feature_name", "data_type").agg(
        F.map_from_entries(F.collect_list(F.struct("metric_name", F.struct(
            F.col("metric_value").alias("value"), F.col("threshold_value").alias("threshold"),
            "breached")))).alias("metrics"))
    hist = feature_histograms(spark, tables, start, end)
    bucket = F.struct("lower_bound", "feature_bucket", "upper_bound", "bucket_count")
    hists = hist.groupBy("feature_name").agg(
        F.array_sort(F.collect_list(F.when(F.col("side") == D.BASE, bucket))).alias("baseline_histogram"),
        F.array_sort(F.collect_list(F.when(F.col("side") == D.PROD, bucket))).alias("target_histogram"))
    samples = out_of_bounds_samples(spark, tables, start=start, end=end)
    per_feature = (metrics.join(hists, "feature_name", "left").join(samples, "feature_name", "left")
                   .withColumn("samples", F.coalesce("samples", F.array().cast("array<string>"))))
    by_name = (lambda a, b: F.when(a["feature_name"] < b["feature_name"], -1)
               .when(a["feature_name"] > b["feature_name"], 1).otherwise(0))
    doc = per_feature.groupBy("signal").agg(F.array_sort(F.collect_list(F.struct(
        "feature_name", "data_type", "metrics", "baseline_histogram", "target_histogram", "samples")), by_name)
        .alias("features"))
    return doc.select("signal", F.size("features").alias("n_features"),
                      F.to_json(F.struct("signal", "features")).alias("report"))
