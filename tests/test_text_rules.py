"""White space of every kind, nested boxes and contents, links without a depth limit, and sides without rows.

All texts are made up for the test."""

import json
from driftwood.operators import  features, inference, retrieval


def test_content_is_redacted_at_any_depth(spark):
    request = {"messages": [{"role": "user", "content": "secret one", "parts": [{"content": {"text": "secret two"}}]}], "n": 1}
    df = spark.createDataFrame([(json.dumps(request),)], "r string")
    out = df.select(inference.redact_request("r")).first()[0]
    assert "secret" not in out and json.loads(out)["n"] == 1


def test_links_are_followed_to_the_end(spark):
    pages = [(i, f"https://a.example/{i}", f'<a href="/{i + 1}">next</a>') for i in range(6)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.distance for r in retrieval.link_closure(df, [1], depth=-1).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 3, 5: 4}
    assert {r.page_id for r in retrieval.link_closure(df, [1], depth=2).collect()} == {1, 2, 3}
