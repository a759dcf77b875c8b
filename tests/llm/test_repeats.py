"""Repeated passages against brute force over every position of every text. All texts are made up for the test."""

import random

import pytest

from driftwood.llm import repeats
from driftwood.llm.repeats import remove_repeats


def brute_force(texts, length):
    seen, out = set(), {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        covered = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                covered[i:i + length] = [True] * length
            seen.add(data[i:i + length])
        runs = [i for i in range(len(data)) if covered[i] and not (i and covered[i - 1])]
        out[doc] = len(data), sum(covered), len(runs), bytes(b for b, c in zip(data, covered) if not c)
    return out


def collected(docs, length):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, length).collect()}


@pytest.mark.parametrize("length, piece", [(100, 1 << 18), (64, 1 << 18), (100, 512)])
def test_equals_brute_force(spark, monkeypatch, length, piece):
    monkeypatch.setattr(repeats, "PIECE", piece)
    rng = random.Random(length)
    new = lambda n: "".join(rng.choices("abcdé ", k=n))
    passages = [new(n) for n in (length - 1, length, length + 1, 180, 400)]
    texts = {i: "".join(rng.choice([new(rng.randrange(90)), rng.choice(passages)]) for _ in range(rng.randrange(7))) for i in range(120)}
    texts |= {200: None, 201: "", 202: "a" * 3000, 203: "xyz" * 700, 204: passages[4] * 3, 205: texts[3], 206: "漢字" * 100}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 id", "'x' first", "2 state")
    assert collected(docs.repartition(5), length) == brute_force(texts, length)


def test_rows_without_an_id_and_repeated_rows(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=300))
    docs = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeats(docs).collect()] == [0, 0, 0, 0]


def test_empty_table_and_short_lengths(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(empty).collect() == []
    with pytest.raises(ValueError):
        remove_repeats(empty, length=20)
