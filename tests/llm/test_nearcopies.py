"""Near copies against brute force over all pairs, and components against a plain search. All texts are made up."""

import random

import pytest

from driftwood.llm import nearcopies as N
from driftwood.llm.components import components


def reachable(nodes, links):
    least = {n: n for n in nodes}
    while True:
        lower = dict(least)
        for a, b in links:
            lower[a] = lower[b] = min(lower[a], lower[b])
        if lower == least:
            return least
        least = lower


def test_components(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1100)]
    links += [(2000, i) for i in range(2001, 2500)] + [(5, 5), (7, 8), (8, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = reachable({n for link in links for n in link}, links)
    alone = {n for n in expected if not any(a != b and n in (a, b) for a, b in links)}
    assert got == {n: c for n, c in expected.items() if n not in alone}


def varied(rng, base, changes):
    tokens = base.split()
    for _ in range(changes):
        tokens[rng.randrange(len(tokens))] = f"w{rng.randrange(10_000)}"
    return " ".join(tokens)


@pytest.mark.parametrize("size, block", [(2, 2000), (5, 2000), (2, 20)])
def test_groups_equal_brute_force(spark, monkeypatch, size, block):
    monkeypatch.setattr(N, "BLOCK", block)
    rng = random.Random(size)
    bases = [" ".join(f"w{rng.randrange(10_000)}" for _ in range(n)) for n in (60, 60, 200, 12)]
    texts = {i: varied(rng, bases[i % 4], rng.randrange(8)) for i in range(10, 160)}
    texts |= {200: None, 201: "", 202: " \t\n", 203: "one", 204: "ONE", 205: "éa ÉA", 206: "éa éa", 207: texts[10] + "\n",
              208: "long " * 100_000, 209: "Long " * 99_999, 210: texts[11].upper()}
    docs = spark.createDataFrame(list(texts.items()) + [(None, texts[12]), (None, "no other")], "doc_id long, text string")
    got = {r.doc_id: r for r in N.near_copies(docs.selectExpr("*", "1 id", "'x' component"), size).filter("doc_id > 0").collect()}
    sets = {i: N.shingles(N.words(t), size) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(links) > 20
    assert {i: r.component_id for i, r in got.items()} == reachable(sets, links)
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_unrelated_texts_with_smaller_ids_hide_no_link(spark, monkeypatch):
    rng = random.Random(8)
    stock = [" ".join(f"w{rng.randrange(10_000)}" for _ in range(8)) for _ in range(30)]
    texts = {i: " ".join(rng.sample(stock, 15)) for i in range(1500)}
    for i in range(1500, 1600, 2):
        texts[i] = " ".join(rng.sample(stock, 15))
        texts[i + 1] = texts[i] + " and more"
    # Few distinct bands put many unrelated texts into each bucket, as happens in a very large table.
    keep = N.sketches
    monkeypatch.setattr(N, "sketches", lambda docs, size: keep(docs, size).selectExpr(
        "id", "n_shingles", "digest", "transform(slice(bands, 1, 3), b -> pmod(b, 5)) bands", "minima"))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in N.near_copies(docs).collect()}
    assert all(got[i] == got[i + 1] for i in range(1500, 1600, 2))


def test_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (None, "d e f"), (3, "a b c")], "doc_id long, text string")
    got = [(r.doc_id, r.component_id, r.kept) for r in N.near_copies(docs, 2).collect()]
    assert sorted(got, key=str) == sorted([(None, 3, False), (3, 3, True), (None, None, True), (3, 3, True)], key=str)


def test_empty_table(spark):
    assert N.near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
