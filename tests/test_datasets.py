"""Dataset preparation operators on rows built here."""

import pytest
from driftwood.operators.textmetrics import _lcs_length


def items(spark):
    rows = [(i, "a" if i < 10 else "b") for i in range(14)]
    return spark.createDataFrame(rows, "item_id long, dataset string")


def collected(df):
    return sorted((r["dataset"], r["sample_pos"], r["item_id"]) for r in df.collect())


def test_lcs_helper():
    assert _lcs_length(list("abcbdab"), list("bdcaba")) == 4
    assert _lcs_length([], ["a"]) == 0
