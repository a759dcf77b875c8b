"""Benchmark passages against brute force on random and odd texts."""

import random
import re

from driftwood.llm.contamination import contaminated

LOWERED = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWERED))


def expected(text, items, window):
    """Number of hit words and ids of the occurring items, by comparing every window with every place."""
    there, hit, ids = words(text), set(), set()
    for item, wanted in items:
        wanted = words(wanted)
        n = min(window, len(wanted))
        for s in range(len(wanted) - n + 1 if wanted else 0):
            for at in range(len(there) - n + 1):
                if there[at:at + n] == wanted[s:s + n]:
                    hit |= set(range(at, at + n))
                    ids |= {str(item)} if item is not None else set()
    return len(there), len(hit), sorted(ids)


def compare(spark, docs, items, window):
    # The extra columns have the names of columns that the operator makes.
    got = contaminated(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 words", "'x' phrase", "2 row"),
        spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 words", "'x' item"), window=window).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got) == sorted(
        (str(i), *expected(text, items, window)) for i, text in docs)
    return {r.doc_id: r for r in got}


def test_random_texts_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["a", "b", "c", "dé", "e1", "É", "İx"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n"]) for _ in range(n))

    items = [(i, text(rng.randint(0, 14))) for i in range(12)]
    docs = [(i, text(rng.randint(0, 60)) + rng.choice(items)[1].upper() + text(5)) for i in range(60)]
    compare(spark, docs, items, window=4)


def test_odd_rows(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    items = [(1, passage), (1, passage), (2, passage), (None, "alone here"), (3, None), (4, ""), (5, "..."), (6, "Word")]
    docs = [(1, None), (2, ""), (3, passage.title()), (3, passage.title()), (None, "x " + passage[8:]), (4, "ALONE-here"),
            (5, "filler " * 50_000 + passage + " end"), (6, passage.replace("six", "6th")), (7, "a word, a word")]
    got = compare(spark, docs, items, window=10)
    assert got[3].n_hit == 12 and got[3]["items"] == ["1", "2"] and got[4].n_hit == 2 and got[7].n_hit == 2
    # One changed word breaks every window, yet the passage is still near.
    assert got[6].n_hit == 0 and got[6].near_items == ["1", "2"] and got[1].near_items == []


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id long")
    assert contaminated(none, none).collect() == []
    one = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [tuple(r) for r in contaminated(one, none).collect()] == [(1, 2, 0, [], [])]
