"""Global order without a single-task window.

A window ordered over a whole table, or over a whole feature column, sends every row to one task. These helpers
split the order range into buckets at approximate quantiles, compute running values inside each bucket in parallel,
and add offsets taken from the small table of bucket totals:

1. cut points per group: ``percentile_approx`` at ``buckets - 1`` evenly spaced ranks (a small table);
2. bucket of a row: the number of cut points below its order value, so equal values share a bucket;
3. running sums and row numbers inside ``(group, bucket)`` windows;
4. offsets: running totals over the bucket table, joined back by ``(group, bucket)``.

The result is exact; the quantiles only balance the work.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CUTS = "_cuts"
_STEPS = "_steps"
_BUCKET = "_bucket"


def _default_buckets(df: DataFrame) -> int:
    return max(16, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _with_buckets(df: DataFrame, by: list[str], order: str, buckets: int, few_groups: bool = False) -> DataFrame:
    ranks = [i / buckets for i in range(1, buckets)]
    if buckets <= 1:
        return df.withColumn(_BUCKET, F.lit(0))
    cuts = F.percentile_approx(F.col(order), ranks, 10_000).alias(_CUTS)
    # The cut points ascend: every step-th of them leads to the few that a value is compared with.
    step = math.isqrt(buckets)
    if by:
        table = df.groupBy(*by).agg(cuts).withColumn(_STEPS, F.filter(_CUTS, lambda _, i: i % step == step - 1))
        joined = df.join(F.broadcast(table) if few_groups else table, by, "left")
    else:
        row = df.agg(cuts).first()
        values = [v for v in (row[_CUTS] or []) if v is not None]
        joined = df.withColumns({name: F.array(*[F.lit(v) for v in some]) if some else F.array().cast(
            f"array<{dict(df.dtypes)[order]}>") for name, some in ((_CUTS, values), (_STEPS, values[step - 1::step]))})

    def below(points: Column) -> Column:
        return F.size(F.filter(points, lambda c: c < F.col(order)))

    passed = below(F.col(_STEPS)) * step
    bucket = F.when(F.col(_CUTS).isNotNull(), passed + below(F.slice(_CUTS, passed + 1, F.lit(step))))
    return joined.withColumn(_BUCKET, F.coalesce(bucket, F.lit(0))).drop(_CUTS, _STEPS)


def running_totals(df: DataFrame, by: list[str], order: str | list[str], cols: list[str],
                   buckets: int | None = None, next_order: str | None = None, few_groups: bool = False) -> DataFrame:
    """Adds ``cum_<c>``: the sum of ``c`` over rows of the same ``by`` group up to and including the row.

    ``order`` is one column or a list whose first column is numeric and decides the buckets; later columns break
    ties, and together they should be unique within a group. With ``next_order`` the result also holds the next
    larger value of the first order column, NULL for the largest (meaningful when that column is unique). With
    ``few_groups`` the cut points are broadcast, so rows of a large group are not shuffled to one task for them.
    """
    order = [order] if isinstance(order, str) else list(order)
    key = order[0]
    nb = buckets or _default_buckets(df)
    b = _with_buckets(df, by, key, nb, few_groups)
    part = [*by, _BUCKET]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = b.select("*", *[F.sum(c).over(w).alias(f"_local_{c}") for c in cols])
    if next_order:
        local = local.withColumn("_next_local", F.lead(key).over(Window.partitionBy(*part).orderBy(*order)))
    totals = b.groupBy(*part).agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols], F.min(key).alias("_bmin"))
    wb = Window.partitionBy(*by).orderBy(_BUCKET)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part,
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in cols],
        F.lead("_bmin").over(wb).alias("_next_bucket_min"),
    )
    out = local.join(offsets, part, "left")
    return out.select(
        *[c for c in df.columns],
        *[(F.col(f"_local_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in cols],
        *([F.coalesce("_next_local", "_next_bucket_min").alias(next_order)] if next_order else []),
    )


def row_positions(df: DataFrame, order: list[str], by: list[str] | None = None, name: str = "position",
                  buckets: int | None = None) -> DataFrame:
    """Adds a 0-based ``name``: the row's position in ``order`` within its ``by`` group (global without ``by``).

    The first order column must be numeric; later ones break its ties, and together they should be unique.
    """
    by = by or []
    nb = buckets or _default_buckets(df)
    b = _with_buckets(df, by, order[0], nb)
    part = [*by, _BUCKET]
    local = b.withColumn("_rn", F.row_number().over(Window.partitionBy(*part).orderBy(*order)) - 1)
    counts = b.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = local.join(offsets, part, "left")
    return out.select(*df.columns, (F.col("_rn") + F.col("_off")).cast("bigint").alias(name))


def group_sizes(df: DataFrame, by: list[str], name: str = "group_rows") -> DataFrame:
    """Adds the row count of each ``by`` group through an aggregate and a join, not a whole-group window."""
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
    return df.join(sizes, by, "left")


def exact_quantiles(df: DataFrame, value: str, qs: dict[str, float], by: list[str] | None = None) -> DataFrame:
    """Quantiles by linear interpolation between order statistics at rank ``(n - 1) q``, per ``by`` group.

    Equal values are counted before they are ordered, so a value that fills a group is one row, and only the values
    that hold a wanted rank contribute. Returns ``(by..., n, <name>...)`` for the named quantiles.
    """
    by = by or []
    counts = (df.select(*by, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
              .groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c")))
    sizes = counts.groupBy(*by).agg(F.sum("_c").alias("_n"))
    upto = running_totals(counts, by, "_v", ["_c"])
    sized = upto.join(sizes, by) if by else upto.withColumn("_n", F.lit(sizes.first()["_n"]).cast("bigint"))

    def holds(rank: Column) -> Column:
        return (rank < F.col("cum__c")) & (rank >= F.col("cum__c") - F.col("_c"))

    picks = []
    for name, q in qs.items():
        rank = (F.col("_n") - 1) * F.lit(q)
        low, high = holds(F.floor(rank)), holds(F.ceil(rank))
        above = rank - F.floor(rank)
        picks.append(F.sum(F.when(low & high, F.col("_v")).when(low, F.col("_v") * (1 - above))
                           .when(high, F.col("_v") * above)).alias(name))
    return sized.groupBy(*by).agg(F.first("_n").cast("bigint").alias("n"), *picks)
