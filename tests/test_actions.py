"""Actions over findings: every poorly rated trace is returned, and only the shown samples are cut."""

import random

from driftwood.operators.actions import dedupe, kept_samples, merged_actions, query_groups
from driftwood.plans import tracing


def test_kept_findings_match_taking_them_one_by_one(spark):
    rng = random.Random(4)
    traces = {(f"i{i}", rng.choice(["low", "gap"])): {*rng.sample(range(12), rng.randint(1, 8))} for i in range(40)}
    found = [(index, detector, rng.choice([0.7, 0.8, 0.9])) for index, detector in traces]
    samples = [(i, d, c, f"t{t}", side, 1) for i, d, c in found for t in traces[i, d] for side in ("bad", "good")]
    wanted = []
    for index, detector, _ in sorted(found, key=lambda f: (-f[2], f[0], f[1])):
        mine = traces[index, detector]
        if all(len(mine & traces[k]) <= 0.5 * len(mine | traces[k]) for k in wanted):
            wanted.append((index, detector))
    schema = "index_id string, detector string, confidence double"
    got = dedupe(spark.createDataFrame(found, schema),
                 spark.createDataFrame(samples, schema + ", trace_id string, side string, r int"))
    assert sorted(map(tuple, got.collect())) == sorted(wanted) and 1 < len(wanted) < 40


def test_all_samples_of_kept_findings(spark):
    found = spark.createDataFrame([("i1", "low", 0.9), ("i1", "gap", 0.7), ("i2", "low", 0.5)],
                                  "index_id string, detector string, confidence double")
    rows = [("i1", d, c, f"t{k:02d}", side, float(k % 5)) for d, c in (("low", 0.9), ("gap", 0.7))
            for k, side in enumerate(["bad"] * 30 + ["good"] * 25)] + [("i2", "low", 0.5, "t90", "bad", 1.0)]
    samples = spark.createDataFrame(rows, "index_id string, detector string, confidence double, trace_id string, "
                                          "side string, r double")
    kept = spark.createDataFrame([("i1", "low"), ("i1", "gap")], "index_id string, detector string")
    assert kept_samples(samples, kept).filter("side = 'bad'").count() == 30
    action, = merged_actions(found, samples, kept, shown=7).collect()
    assert (action.index_id, action.detectors, action.n_bad, action.n_good) == ("i1", ["gap", "low"], 30, 25)
    assert len(action.bad_samples) == len(action.good_samples) == 7
    assert merged_actions(found, samples, kept.limit(0)).collect() == []


def test_the_topic_with_more_poor_answers_than_its_share_comes_first(spark):
    sides = {"t1": "bad", "t2": "bad", "t3": "good", "t4": "bad", "t5": "good", "t6": "good"}
    samples = spark.createDataFrame([("i", t, side, float(k)) for k, (t, side) in enumerate(sides.items())],
                                    "index_id string, trace_id string, side string, r double")
    topics = spark.createDataFrame([(t, int(t > "t3"), f"about {t}?") for t in sides], "trace_id string, topic int, question string")
    groups = query_groups(samples, topics).first().query_groups
    assert [tuple(g) for g in groups] == [(0, 2, 1, 0.5, "about t1?"), (1, 1, 2, -0.5, "about t4?")]


def test_poor_traces_match_the_counts_of_the_actions(spark, sf001):
    counts = {r.index_id: r.n_bad for r in tracing.action_analyzer(spark, sf001).collect()}
    traces = {r.index_id: r["count"] for r in tracing.poor_traces(spark, sf001).groupBy("index_id").count().collect()}
    assert traces == {i: n for i, n in counts.items() if n}
