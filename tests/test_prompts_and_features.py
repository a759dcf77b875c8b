"""Values of answer extraction, few-shot chats, cohort filters, filled quality rates and features as of a time."""

from datetime import datetime, timedelta

import pytest
from driftwood.operators.joins import features_as_of
from driftwood.operators.ordering import exact_quantiles


def test_features_as_of_a_time(spark):
    day = datetime(2024, 1, 1)

    def at(hours):
        return None if hours is None else day + timedelta(hours=hours)

    seen = spark.createDataFrame([(1, "u", at(50)), (2, "u", at(2)), (3, "u", at(0)), (4, None, at(50)), (5, "v", None), (2, "u", at(2))],
                                 "obs int, entity string, at timestamp_ntz")
    known = spark.createDataFrame([("u", at(1), 1, 1.0), ("u", at(2), 2, 2.0), ("u", at(2), 3, None), ("u", at(60), 4, 4.0),
                                   (None, at(1), 5, 5.0), ("v", None, 6, 6.0)], "entity string, at timestamp_ntz, id int, value double")

    def values(**kw):
        return sorted((r.obs, r.f) for r in features_as_of(seen, {"f": known}, **kw).collect())

    assert values() == [(1, None), (2, None), (2, None), (3, None), (4, None), (5, None)]
    assert values(delay="1 hour") == [(1, None), (2, 1.0), (2, 1.0), (3, None), (4, None), (5, None)]
    known = known.filter("id <> 3")
    assert values() == [(1, 2.0), (2, 2.0), (2, 2.0), (3, None), (4, None), (5, None)]
    assert values(lookback="47 hours")[0] == (1, None)
    assert values(lookback="48 hours")[0] == (1, 2.0)


def test_quantiles_of_a_frequent_value(spark):
    rows = spark.createDataFrame([("g", 3.0)] * 90 + [("g", float(v)) for v in range(10)] + [("h", 1.0), ("h", 2.0), ("h", None)],
                                 "g string, x double")
    got = {r.g: (r.n, r.a, r.b) for r in exact_quantiles(rows, "x", {"a": 0.5, "b": 0.99}, ["g"]).collect()}
    assert got["g"] == pytest.approx((100, 3.0, 8.01)) and got["h"] == pytest.approx((2, 1.5, 1.99))
