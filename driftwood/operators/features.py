"""Feature typing, selection, cleaning and imputation for baseline and production tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.functions.text import is_blank

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)
CATEGORICAL = (T.StringType, T.BooleanType, T.TimestampType, T.TimestampNTZType, T.DateType, T.BinaryType)

NUMERICAL = "numerical"
CATEGORY = "categorical"

# Share of distinct values below which an integral column is treated as categorical.
CATEGORICAL_INTEGER_SHARE = 0.05


@dataclass(frozen=True)
class Feature:
    name: str
    data_type: str  # numerical or categorical
    spark_type: T.DataType


def numeric_group(dt: T.DataType) -> str | None:
    if isinstance(dt, INTEGRAL):
        return "integral"
    if isinstance(dt, FRACTIONAL):
        return "fractional"
    if isinstance(dt, CATEGORICAL):
        return "categorical"
    return None


def drop_null_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a value in every listed column."""
    return df.dropna(how="any", subset=cols)


def classify_features(baseline: DataFrame, names: list[str], overrides: dict[str, str] | None = None,
                      share: float = CATEGORICAL_INTEGER_SHARE) -> list[Feature]:
    """Numerical or categorical per column of the baseline.

    Fractional columns are numerical and strings, booleans, dates and times categorical. An integral column is
    categorical when its distinct values over rows is below ``share``; one aggregate computes every such ratio.
    ``overrides`` maps names to a type and wins over the rule.
    """
    overrides = overrides or {}
    types = {f.name: f.dataType for f in baseline.schema.fields}
    integral = [n for n in names if isinstance(types[n], INTEGRAL) and n not in overrides]
    ratios: dict[str, float] = {}
    if integral:
        row = baseline.agg(F.count(F.lit(1)).alias("_rows"),
                           *[F.count_distinct(n).alias(n) for n in integral]).first()
        rows = row["_rows"]
        ratios = {n: (row[n] / rows if rows else 0.0) for n in integral}
    out = []
    for n in names:
        dt = types[n]
        if n in overrides:
            kind = overrides[n]
        elif isinstance(dt, FRACTIONAL):
            kind = NUMERICAL
        elif isinstance(dt, INTEGRAL):
            kind = CATEGORY if ratios[n] < share else NUMERICAL
        elif isinstance(dt, CATEGORICAL):
            kind = CATEGORY
        else:
            raise TypeError(f"column {n} of type {dt.simpleString()} cannot be monitored")
        out.append(Feature(n, kind, dt))
    return out


def shared_features(baseline: DataFrame, production: DataFrame, exclude: list[str]) -> list[tuple[str, str]]:
    """Columns shared by name, with the baseline type; types must match or share a numeric group."""
    base = {f.name: f.dataType for f in baseline.schema.fields}
    prod = {f.name: f.dataType for f in production.schema.fields}
    out = []
    for name, dt in base.items():
        if name in exclude or name not in prod:
            continue
        if "." in name:
            raise ValueError(f"column name {name!r} contains a dot")
        other = prod[name]
        if dt != other and not (numeric_group(dt) in ("integral", "fractional")
                                and numeric_group(dt) == numeric_group(other)):
            raise TypeError(f"column {name} is {dt.simpleString()} in the baseline but "
                            f"{other.simpleString()} in production")
        out.append((name, dt.simpleString()))
    return out


def select_features(baseline: DataFrame, production: DataFrame, exclude: list[str], mode: str = "all",
                    names: list[str] | None = None, importance: DataFrame | None = None,
                    top_n: int | None = None) -> list[tuple[str, str]]:
    """The features to monitor: all shared ones, a named subset, or the top ``top_n`` by an importance table."""
    shared = shared_features(baseline, production, exclude)
    if mode == "all":
        return shared
    known = dict(shared)
    if mode == "subset":
        missing = [n for n in names or [] if n not in known]
        if missing:
            raise ValueError(f"features not shared by both tables: {missing}")
        return [(n, known[n]) for n in names]
    if mode == "top_n":
        rows = (importance.filter(F.col("feature_name").isin(list(known)))
                .orderBy(F.desc("importance"), "feature_name").limit(top_n).collect())
        return [(r["feature_name"], known[r["feature_name"]]) for r in rows]
    raise ValueError(f"unknown mode {mode!r}")


def drop_empty_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with a NULL, blank string or empty list in any required column."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        keep = F.col(c).isNotNull()
        if types[c] == "string":
            keep = keep & (~is_blank(F.col(c)))
        elif types[c].startswith("array"):
            keep = keep & (F.size(F.col(c)) > 0)
        cond = cond & keep
    return df.filter(cond)


def imputation_values(df: DataFrame, features: list[Feature], accuracy: int = 10_000) -> dict[str, object]:
    """Median of each numerical column (approximate, within 1/accuracy of rank) and mode of each categorical one.

    One aggregate computes every value; the mode takes the smallest value among equally frequent ones. A column
    with only NULLs gets None.
    """
    num = [f.name for f in features if f.data_type == NUMERICAL]
    cat = [f.name for f in features if f.data_type == CATEGORY]
    aggs = [F.percentile_approx(n, 0.5, accuracy).alias(n) for n in num]
    row = df.agg(*aggs).first() if aggs else None
    values: dict[str, object] = {n: row[n] for n in num} if row else {}
    if cat:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cat])).alias("kv"))
        counts = long.filter(F.col("kv.value").isNotNull()).groupBy("kv.feature", "kv.value").count()
        best = counts.groupBy("feature").agg(
            F.min_by("value", F.struct(-F.col("count"), F.col("value"))).alias("mode")).collect()
        found = {r["feature"]: r["mode"] for r in best}
        for f in features:
            if f.data_type == CATEGORY:
                v = found.get(f.name)
                values[f.name] = None if v is None else _restore(v, f.spark_type)
    return values


def _restore(text: str, dt: T.DataType):
    if isinstance(dt, T.BooleanType):
        return text == "true"
    if isinstance(dt, INTEGRAL):
        return int(text)
    return text


def impute(df: DataFrame, features: list[Feature], values: dict[str, object] | None = None) -> DataFrame:
    """Fill NULLs with the median (numerical) or the most frequent value (categorical) of the column."""
    values = values if values is not None else imputation_values(df, features)
    out = df
    for f in features:
        v = values.get(f.name)
        if v is not None:
            out = out.withColumn(f.name, F.coalesce(F.col(f.name), F.lit(v).cast(f.spark_type)))
    return out
