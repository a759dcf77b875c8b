"""Personal data: patterns against their plain expressions, belief propagation against enumeration, repeated mentions.

All addresses and numbers are made up for the test.
"""

import itertools
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from driftwood.llm import personal as P

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


@settings(max_examples=400, deadline=None)
@given(st.text("a1.2@-+ é5%", max_size=40))
def test_addresses_equal_their_plain_expressions(text):
    plain = [(*m.span(), "email") for m in EMAIL.finditer(text)]
    plain += [(*m.span(), "ip") for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    assert [s for s in P.patterned(text) if s[2] in ("email", "ip")] == sorted(plain, key=lambda s: (s[0], P.KINDS.index(s[2])))


def test_numbers():
    text = "4111 1111-1111 1111, 4111111111111112, +49 (30) 1234-567, +1 23, 300.1.1.1, 10.0.0.255"
    assert [(text[a:b], k) for a, b, k in P.patterned(text)] == [
        ("4111 1111-1111 1111", "card"), ("+49 (30) 1234-567", "phone"), ("10.0.0.255", "ip")]


def test_belief_propagation_is_exact_on_a_tree():
    rng, k = np.random.default_rng(3), len(P.KINDS) + 1
    pairs = rng.normal(size=(2, k, k))
    model = P.SkipChain(rng.normal(size=(15, k)), (pairs + pairs.transpose(0, 2, 1)) / 2)
    graph = P.Graph([], rng.normal(size=(4, 15)), np.array([[0, 1, 0], [1, 2, 1], [1, 3, 0]]), np.zeros(4, int))
    exact, own = np.zeros((4, k)), graph.shapes @ model.shape
    for labels in itertools.product(range(k), repeat=4):
        weight = np.exp(sum(own[i, y] for i, y in enumerate(labels))
                        + sum(model.pairs[t, labels[a], labels[b]] for a, b, t in graph.links))
        for i, y in enumerate(labels):
            exact[i, y] += weight
    assert np.allclose(model.marginals(graph, rounds=80), exact / exact.sum(axis=1, keepdims=True), atol=1e-6)


def test_repeated_mentions_get_the_label_of_the_first(spark):
    rng = random.Random(5)
    number = lambda: f"{rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
    rows = []
    for i in range(300):
        a, b = number(), number()
        rows.append((i, f"call +1 (212) {a} or +1 (212) {a} today, part {b} and part {b} are out"))
    model = P.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    again = "call +1 (212) 555-0143 today or later 555-0143, not part 310-4477."
    odd = [(1, again), (2, None), (3, ""), (4, "no digits"), (5, "x" * 100_000 + " 1 " + "7" * 50_000), (None, "a@b.cd")]
    docs = spark.createDataFrame(odd, "doc_id long, text string").selectExpr("*", "1 start", "'k' kind")
    got = {r.doc_id: r for r in P.find(docs, model, sure=0.5).collect()}
    assert [again[s.start:s.end] for s in got[1].patterned] == ["+1 (212) 555-0143"]
    assert [(again[s.start:s.end], s.kind) for s in got[1].labelled] == [("555-0143", "phone")]
    assert all(got[i].patterned == [] and got[i].labelled == [] for i in (2, 3, 4))
    assert got[None].patterned[0].kind == "email"


def test_grouped_number_is_found_throughout_a_document(spark):
    rng = random.Random(6)
    part = lambda: rng.randrange(1000, 9999)
    rows = [(i, f"call +44 20 {part()} {part()} about order {part()}{part()} of 2026-03-{rng.randrange(10, 28)}, room {i}")
            for i in range(300)]
    model = P.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    text = "Order 55512345 came. Ring +44 20 7946 0958 today. " + "Or 20 7946 0958, not order 55512345 of 2026-03-14. " * 50
    found = P.find(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert [(text[s.start:s.end], s.kind) for s in found.patterned] == [("+44 20 7946 0958", "phone")]
    assert [(text[s.start:s.end], s.kind) for s in found.labelled] == [("20 7946 0958", "phone")] * 50


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert P.find(empty, P.fit(empty)).collect() == []
