"""Exact copies, on small tables with NULLs, repeated rows and clashing columns."""

import hashlib

from driftwood.llm.copies import exact_copies


def by_id(rows):
    return {r.doc_id: r for r in rows}


def test_largest_id_of_equal_texts_stays(spark):
    long = "x" * 70_000
    docs = spark.createDataFrame(
        [(1, "same"), (5, "same"), (3, "same "), (4, None), (2, ""), (6, long + "a"), (7, long + "b"), (8, long + "a")],
        "doc_id long, text string").selectExpr("*", "'clash' digest", "1 length", "2 id")
    got = by_id(exact_copies(docs).collect())
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in got.items()} == {
        1: (5, 2, False), 5: (5, 2, True), 3: (3, 1, True), 4: (4, 2, True), 2: (4, 2, False), 6: (8, 2, False),
        7: (7, 1, True), 8: (8, 2, True)}
    assert got[4].text_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[7].text_sha256 == hashlib.sha256((long + "b").encode()).hexdigest()


def test_rows_without_id_stay_only_among_themselves(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (None, "b"), (2, "c"), (2, "c")], "doc_id long, text string")
    got = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies(docs).collect()]
    assert sorted(got, key=str) == sorted(
        [(None, 1, 2, False), (1, 1, 2, True), (None, None, 1, True), (2, 2, 2, True), (2, 2, 2, True)], key=str)


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
