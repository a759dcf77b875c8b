"""Licence notices: phrases against brute force, notices with changed words, and odd rows."""

import re

from driftwood.llm.licences import PHRASES, scan

TEXTS = {
    1: "Released under the MIT License.", 2: "© ACME. All Rights\tReserved! all rights reserved", 3: None, 4: "", 5: "...",
    6: "licensed (c) under the GNU General Public License, version 3.", 7: "general public licenses", 8: "CC BY-NC 4.0 cc. by",
    9: "the license of this library", 10: "word " * 60_000 + "All rights reserved. Éa ünder", 11: "İ general public license",
    12: "Permission is hereby granted, free of charge, to any person obtaining a copy of this program", 13: "all rights all rights reserved",
}


def test_phrases_and_notices(spark):
    docs = spark.createDataFrame(list(TEXTS.items()) + [(None, "cc by")], "doc_id long, text string").selectExpr(
        "*", "1 words", "'x' label", "2 start")
    got = {r.doc_id: r for r in scan(docs).collect()}
    assert len(got) == len(TEXTS) + 1 and got[None].n_phrases == 1
    lowered = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for doc, text in TEXTS.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lowered))
        starts = {(i, label) for label, p in PHRASES for i in range(len(words)) if words[i:i + len(p.split())] == p.split()}
        r = got[doc]
        assert (r.n_words, r.n_phrases) == (len(words), len(starts))
        assert r.first_word == min((i for i, _ in starts), default=None)
        assert r.last_word == max((i for i, _ in starts), default=None)
        assert r.phrase_labels == sorted({label for _, label in starts})
        assert set(r.phrase_labels) <= set(r.labels) and 0 <= r.score <= 1
    assert got[1].labels == ["mit"] and got[12].labels == ["mit"] and got[6].labels == ["gpl", "gpl-3.0"]
    assert got[8].labels == ["cc-by", "cc-by-nc-4.0"] and got[9].labels == [] and got[9].score == 0


def test_empty_table(spark):
    assert scan(spark.createDataFrame([], "doc_id long, text string")).collect() == []
