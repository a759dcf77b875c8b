"""Toxicity: the index against brute force, held-out documents and odd rows. All texts are made up for the test."""

import math
import random

import numpy as np

from driftwood.llm.toxicity import BlockMaxIndex, fit, score, telling_weights


def unit(counts, weights):
    raw = {t: (1 + math.log(n)) * weights[t] for t, n in counts.items()}
    return {t: w / math.hypot(*raw.values()) for t, w in raw.items()}


def test_search_equals_brute_force():
    rng = random.Random(1)
    weights = {f"t{i}": 1 + i / 7 for i in range(80)}
    examples = [(i, rng.randrange(2), {t: rng.randrange(1, 5) for t in rng.sample(list(weights), rng.randrange(1, 5)) + rng.sample(list(weights)[:9], 2)})
                for i in range(400)]
    index = BlockMaxIndex.of(examples, weights, size=16)
    for _ in range(60):
        query = {t: rng.randrange(1, 4) for t in rng.sample(list(weights), 3)}
        own = unit(query, weights)
        near = [sum(own.get(t, 0) * w for t, w in unit(counts, weights).items()) for _, _, counts in examples]
        best = sorted((c for c in near if c > 0), reverse=True)[:7]
        got = index.search([{"unknown": 1}, query | {"unknown": 3}], 7)[1]
        assert np.allclose([c for c, _ in got], best, atol=1e-6) and all(np.isclose(near[index.ids[at]], c, atol=1e-6) for c, at in got)


def test_every_shared_term_gives_evidence():
    examples = [(1, 1, {"rude": 1, "table": 1}), (2, 0, {"table": 2}), (3, 0, {"lamp": 1})]
    index = BlockMaxIndex.of(examples, telling_weights(examples, 3, {"rude": 1, "table": 2, "lamp": 1}))
    lamp, rude, *none = index.score(["a lamp", "rude lamp", "chair", None], 9)
    assert lamp[1] == [3] and rude[1][0] == 1
    assert all(np.isclose(share, 1 / 3) and not evidence for share, evidence in none)


def text(seed, insult):
    words = random.Random(seed).choices("calm green river table window music paper garden letter summer".split(), k=30)
    return " ".join(words[:15] + ["blorkish" if insult else "kindly"] + words[15:])


def test_held_out_documents_and_odd_rows(spark):
    rows = [(i, text(i, i % 4 == 0)) for i in range(240)]
    odd = [(900, None), (901, ""), (902, "word " * 50_000 + "blorked"), (None, "blorkish")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string").selectExpr("*", "'x' label", "1 term")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)] + [(None, 1), (5, None), (7, 0)],
                                   "doc_id long, toxic int")
    got = {r.doc_id: r for r in score(docs, fit(docs, labels, "toxic")).collect()}
    assert all((got[i].score >= 0.3) == (i % 4 == 0) for i in range(160, 240))
    assert got[900].score == got[901].score < 0.3 and got[900].evidence == []
    assert got[902].score > 0.3 and got[None].score > 0.3
    assert all(i % 4 == 0 for i in got[160].evidence)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score(docs, fit(docs, labels, "toxic")).first().score == 0
    assert score(docs.limit(0), fit(docs.limit(0), labels, "toxic")).collect() == []
