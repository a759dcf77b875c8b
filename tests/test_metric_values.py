"""Imputed features, summary overlap, retrieval metrics and table descriptions against plain Python over whole tables."""

import re
from collections import Counter
from math import log2

import pytest

from driftwood.plans import benchmark, monitoring


def test_imputed_features(spark, sf001):
    before = {r.correlation_key: r for r in monitoring.collect_inference_logs(spark, sf001).collect()}
    after = {r.correlation_key: r for r in monitoring.impute_features(spark, sf001).collect()}
    assert before.keys() == after.keys()
    for name in monitoring.FEATURES:
        known = sorted(r[name] for r in before.values() if r[name] is not None)
        filled = {after[k][name] for k, r in before.items() if r[name] is None}
        assert all(after[k][name] == r[name] for k, r in before.items() if r[name] is not None)
        if isinstance(known[0], (str, bool)):
            counts = Counter(known)
            assert filled <= {min(v for v in counts if counts[v] == max(counts.values()))}
        else:
            middle, slack = len(known) / 2, 0.01 * len(known)
            assert len(filled) <= 1
            assert all(known[int(middle - slack)] <= v <= known[int(middle + slack)] for v in filled)


def common_length(a, b):
    """Length of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        above, row = row, [0]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
    return row[-1]


def test_summary_overlap(spark, sf001):
    def f(shared, made, wanted):
        return 2 * shared / (made + wanted) if shared else 0.0

    def tokens(text):
        return [t for t in re.split(r"[\W_]+", (text or "").lower()) if t]

    items = {r.item_id: r.answers for r in benchmark.items(spark, sf001).filter("dataset = 'news_summary'").collect()}
    scores = {}
    for r in benchmark.outputs(spark, sf001).collect():
        if items.get(r.item_id):
            made, best = tokens(r.raw_output), [0.0] * 3
            for answer in items[r.item_id]:
                wanted = tokens(answer)
                values = [f((Counter(zip(*(made[i:] for i in range(n)))) & Counter(zip(*(wanted[i:] for i in range(n))))).total(),
                            max(len(made) - n + 1, 0), max(len(wanted) - n + 1, 0)) for n in (1, 2)]
                best = [max(x) for x in zip(best, [*values, f(common_length(made, wanted), len(made), len(wanted))])]
            scores.setdefault(r.model, []).append(best)
    got = benchmark.rouge_scores(spark, sf001).collect()
    assert {r.model for r in got} == scores.keys() and len(got) > 1
    for r in got:
        means = [sum(x) / len(x) for x in zip(*scores[r.model])]
        assert r.n == len(scores[r.model]) and [r.rouge1, r.rouge2, r.rougeL] == pytest.approx(means)
