"""Batch scoring with a flaky local model, request templates, redaction and segment merging."""

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from driftwood.operators import inference as INF

# The model below runs on Python workers, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def flaky_model():
    """Made-up model for the test: throttles every request on its first attempt."""
    seen = set()

    def call(batch):
        out = []
        for req in batch:
            key = req["id"]
            if key not in seen:
                seen.add(key)
                out.append((429, {"error": "throttled"}))
            elif req["id"] == 3:
                out.append((400, {"error": "bad request"}))
            else:
                out.append((200, {"choices": [{"message": {"content": f"ok {key}"}, "finish_reason": "stop"}]}))
        return out
    return call


def test_retries_keep_one_row_per_request(spark):
    reqs = spark.createDataFrame([(str(i), json.dumps({"id": i})) for i in range(10)], "request_id string, request string")
    out = {r["request_id"]: r for r in INF.score(reqs, flaky_model, batch_size=4, retries=2).collect()}
    assert len(out) == 10
    assert out["0"]["status"] == "SUCCESS" and out["0"]["attempts"] == 2
    assert out["3"]["status"] == "FAILURE" and out["3"]["http_status"] == 400


def test_template_slots_and_rejects(spark):
    df = spark.createDataFrame([(1, "q1", ["a", "b"]), (2, None, None)], "item_id long, question string, ch array<string>")
    tpl = {"messages": [{"role": "user", "content": "###question"}], "choices": "###ch", "_item_id": "###item_id"}
    ok, bad = INF.build_requests(df, tpl, {"temperature": 0}, required=["messages"])
    body = json.loads(ok.first()["request"])
    assert body == {"messages": [{"role": "user", "content": "q1"}], "choices": ["a", "b"], "_item_id": 1,
                    "temperature": 0}
    assert [r["item_id"] for r in bad.collect()] == [2]


def test_redaction_leaves_no_prompt_text():
    # Made-up logged requests, one deliberately truncated.
    texts = [json.dumps({"messages": [{"role": "user", "content": "secret"}], "prompt": "p", "keep": 1}),
             '{"messages": [{"role": "user", "content": "sec',
             json.dumps({"input": ["x"], "max_tokens": 3})]
    out = [INF._redact(t) for t in texts]
    assert json.loads(out[0]) == {"messages": [{"role": "user", "content": "REDACTED"}], "prompt": "REDACTED",
                                  "keep": 1}
    assert out[1] == "REDACTED"
    assert json.loads(out[2]) == {"input": "REDACTED", "max_tokens": 3}


def test_segments_merge_in_order(spark):
    def resp(text, p, t):
        return json.dumps({"choices": [{"message": {"content": text}, "finish_reason": "stop"}],
                           "usage": {"prompt_tokens": p, "total_tokens": t}})
    rows = [("r", 1, "{}", 200, resp("b", 5, 9)), ("r", 0, "{}", 200, resp("a", 5, 7)),
            ("s", None, "{}", 200, resp("c", 2, 4))]
    df = spark.createDataFrame(rows, "request_id string, segment int, request string, http_status int, response string")
    got = {r["request_id"]: r for r in INF.merge_segments(df).collect()}
    assert got["r"]["content"] == "ab" and got["r"]["prompt_tokens"] == 5 and got["r"]["completion_tokens"] == 4
    assert got["s"]["content"] == "c"
    assert INF.labelled_status(F.lit(200), F.lit("content_filter")) is not None
