"""Training sets from feature histories over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.joins import features_as_of
from driftwood.sources.files import read_named, write_table

# Event types that give features, with the feature each one gives.
EVENT_FEATURES = {"view_value": "view", "click_value": "click"}


def feature_retrieval(spark: SparkSession, tables: str, delay: str = "0 seconds", lookback: str | None = None) -> DataFrame:
    """Purchases with the user's view and click values as they were known ``delay`` before each purchase."""
    events = read_named(spark, tables, "events")
    observed = events.filter(F.col("event_type") == "purchase").distinct().select(
        "event_id", F.col("user_id").alias("entity"), F.col("ts").alias("at"))
    known = {name: events.filter(F.col("event_type") == kind).select(
        F.col("user_id").alias("entity"), F.col("ts").alias("at"), F.col("event_id").alias("id"), "value")
        for name, kind in EVENT_FEATURES.items()}
    return features_as_of(observed, known, delay, lookback).select(
        "event_id", F.col("entity").alias("user_id"), F.col("at").alias("ts"), *EVENT_FEATURES)


def feature_retrieval_job(spark: SparkSession, tables: str, out: str, **kw) -> None:
    """Write the training set as Parquet."""
    write_table(feature_retrieval(spark, tables, **kw), out)
