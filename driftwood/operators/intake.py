"""How many collected rows survive cleaning, per table and day."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

WARN_ABOVE, FAIL_ABOVE = 0.10, 0.33


def drop_status(rate: Column) -> Column:
    """``fail``, ``warn`` or ``ok`` by the share of rows lost."""
    return F.when(rate > FAIL_ABOVE, "fail").when(rate > WARN_ABOVE, "warn").otherwise("ok")


def intake(rows: DataFrame, name: str, kept: Column) -> DataFrame:
    """Rows read and rows for which ``kept`` holds, per day of their ``folder`` and for the whole table (day ``all``)."""
    days = rows.select(F.substring("folder", 1, 10).alias("day"), F.coalesce(kept, F.lit(False)).alias("kept"))
    counted = days.rollup("day").agg(F.grouping("day").alias("whole"), F.count(F.lit(1)).alias("rows_in"),
                                     F.count_if("kept").alias("rows_kept")).filter("rows_in > 0")
    rate = (F.col("rows_in") - F.col("rows_kept")) / F.col("rows_in")
    return counted.select(F.lit(name).alias("table_name"), F.when(F.col("whole") == 1, "all").otherwise(F.col("day")).alias("day"),
                          "rows_in", "rows_kept", rate.alias("drop_rate"), drop_status(rate).alias("status"))


def check_dropped(rows_in: int, rows_kept: int, what: str) -> float:
    """The share of rows lost; more than a tenth is logged as a warning, more than a third is an error."""
    share = (rows_in - rows_kept) / rows_in if rows_in else 0.0
    if share > FAIL_ABOVE:
        raise ValueError(f"cleaning dropped {rows_in - rows_kept} of {rows_in} {what} ({share:.1%})")
    if share > WARN_ABOVE:
        log.warning("cleaning dropped %d of %d %s (%.1f%%)", rows_in - rows_kept, rows_in, what, 100 * share)
    return share
