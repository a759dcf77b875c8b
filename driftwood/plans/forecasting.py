"""Demand-forecasting jobs over a folder of tables: backtests, accuracy, many-models and hierarchical forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import evaluation as EV
from driftwood.operators import forecast as FC
from driftwood.sources.files import read_named, write_partitioned, write_table


def clean_history(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly history with restatements resolved: the last loaded row per series and week."""
    return FC.latest_weeks(read_named(spark, tables, "demand_history"))


def rolling_backtest(spark: SparkSession, tables: str, horizon: int = 4, step: int = 4, first_origin: int = 51
                     ) -> DataFrame:
    """Naive forecasts from advancing origins next to the actual units."""
    clean = clean_history(spark, tables)
    first, last = FC.week_span(clean)
    return FC.rolling_backtest(clean, first, last, horizon, step, first_origin)


def rolling_backtest_job(spark: SparkSession, tables: str, out: str) -> None:
    write_table(rolling_backtest(spark, tables), out)


def forecast_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """RMSE and MAE per series from the backtest, averaged over series."""
    per = FC.series_errors(rolling_backtest(spark, tables))
    agg = per.agg(F.avg("rmse").alias("rmse"), F.avg("mae").alias("mae"), F.count(F.lit(1)).alias("n"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("rmse").alias("metric_name"), F.col("rmse").alias("metric_value")),
        F.struct(F.lit("mae").alias("metric_name"), F.col("mae").alias("metric_value")))).alias("m"),
        F.col("n").cast("bigint").alias("n_series")).select("m.*", "n_series")


def regression_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Error measures of the backtest predictions against actuals."""
    return EV.regression_metrics(rolling_backtest(spark, tables), "prediction", "actual")


def many_models_forecast(spark: SparkSession, tables: str, horizon: int = 4) -> DataFrame:
    """One naive model per series with point and 10%/90% quantile forecasts."""
    clean = clean_history(spark, tables)
    _, last = FC.week_span(clean)
    return FC.naive_forecasts(clean, last, horizon)


def many_models_forecast_job(spark: SparkSession, tables: str, out: str, horizon: int = 4) -> None:
    """Write the training data partitioned by series key (keys also kept in the files) and the forecasts."""
    clean = clean_history(spark, tables)
    write_partitioned(clean, FC.SERIES, f"{out}/training")
    _, last = FC.week_span(clean)
    write_table(FC.naive_forecasts(clean, last, horizon), f"{out}/forecasts")


def hierarchical_forecast(spark: SparkSession, tables: str, horizon: int = 4, window: int = 8) -> DataFrame:
    """Region forecasts allocated to store and product series by average historical proportions."""
    clean = clean_history(spark, tables)
    first, last = FC.week_span(clean)
    _, series = FC.top_down(clean, first, last, "region", FC.SERIES, horizon, window)
    return series.select("region", "store_id", "sku", "week_start", "forecast")


def hierarchical_forecast_job(spark: SparkSession, tables: str, out: str, horizon: int = 4) -> None:
    """Write the aggregated hierarchy, the region forecasts and the allocated series forecasts."""
    clean = clean_history(spark, tables)
    write_table(FC.hierarchy_totals(clean, [["region"], ["region", "store_id", "sku"]]), f"{out}/hierarchy")
    first, last = FC.week_span(clean)
    regions, series = FC.top_down(clean, first, last, "region", FC.SERIES, horizon)
    write_table(regions, f"{out}/region_forecasts")
    write_table(series, f"{out}/series_forecasts")


def _present_weeks(spark: SparkSession, tables: str):
    """Weeks with units, numbered from the table's first week, with that week and the last week's number."""
    clean = clean_history(spark, tables)
    first, last = FC.week_span(clean)
    present = clean.filter(F.col("units").isNotNull()).select(
        *FC.SERIES, FC.week_index(F.col("week_start"), first).alias("i"), F.col("units").cast("double").alias("units"))
    return present, first, (last - first).days // 7


def best_model_forecast(spark: SparkSession, tables: str, horizon: int = 4, validation_weeks: int = 12) -> DataFrame:
    """Forecasts per series by whichever simple model did best over the last ``validation_weeks``."""
    present, first, last = _present_weeks(spark, tables)
    return FC.best_model_forecasts(present, FC.validation_errors(present, last - validation_weeks), first, last, horizon)


def best_model_forecast_job(spark: SparkSession, tables: str, out: str, horizon: int = 4, validation_weeks: int = 12
                            ) -> None:
    """Write every model's validation error per series, and the forecasts."""
    present, first, last = _present_weeks(spark, tables)
    write_table(FC.validation_errors(present, last - validation_weeks), f"{out}/validation")
    errors = spark.read.parquet(f"{out}/validation")
    write_table(FC.best_model_forecasts(present, errors, first, last, horizon), f"{out}/forecasts")


def single_model_forecast(spark: SparkSession, tables: str, horizon: int = 4, step: int = 4, first_origin: int = 77) -> DataFrame:
    """Backtest of one model for all series that knows price and promotion, from advancing origins."""
    clean = clean_history(spark, tables)
    return FC.pooled_backtest(clean, *FC.week_span(clean), horizon, step, first_origin)


def single_model_forecast_job(spark: SparkSession, tables: str, out: str) -> None:
    """Write the backtest and its error measures."""
    write_table(single_model_forecast(spark, tables), f"{out}/backtest")
    write_table(EV.regression_metrics(spark.read.parquet(f"{out}/backtest"), "prediction", "actual"), f"{out}/metrics")


# Columns that name a part of a region at each level of the hierarchy.
LEVELS = {"family": ["family"], "store": ["store_id"], "series": FC.SERIES}


def hierarchy_level_forecast(spark: SparkSession, tables: str, level: str = "family", horizon: int = 4) -> DataFrame:
    """Region forecasts with their season, allocated to a level by proportions of historical averages."""
    clean = clean_history(spark, tables)
    return FC.seasonal_top_down(clean, *FC.week_span(clean), LEVELS[level], "region", horizon)[1]


def hierarchy_level_forecast_job(spark: SparkSession, tables: str, out: str, level: str = "family") -> None:
    """Write the region forecasts and the allocated ones."""
    clean = clean_history(spark, tables)
    regions, parts = FC.seasonal_top_down(clean, *FC.week_span(clean), LEVELS[level])
    write_table(regions, f"{out}/region_forecasts")
    write_table(parts, f"{out}/{level}_forecasts")
