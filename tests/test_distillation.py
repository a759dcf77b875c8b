"""Conversations answered anew by a teacher model. All turns and replies are made up for the test."""

import json
import os

import pytest

from driftwood.plans import benchmark


def teacher(log):
    """A factory of teachers that note every call in a file and fail on questions that say so."""
    def factory():
        def call(history):
            with open(log, "a") as f:
                f.write("call\n")
            question = history[-1]["content"]
            return (500, "") if "fail" in question else (200, json.dumps({"chain_of_thought": "short", "answer": question.upper()}))
        return call
    return factory


def test_answers_failures_and_number_of_calls(spark, scratch):
    chats = {1: "red", 2: "fail", 3: "blue"}
    rows = [(c, t, role, text) for c, asked in chats.items()
            for t, (role, text) in enumerate([("system", "Be brief."), ("user", asked), ("assistant", "old")])]
    rows += [(4, 0, "user", "no system message")]
    spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").write.parquet(f"{scratch}/conversations.parquet")
    log = os.path.join(scratch, "calls")
    got = benchmark.distill_conversations(spark, scratch, teacher(log), min_ratio=0.5).collect()
    assert {r.conv_id: r.answer_key for r in got if r.role == "assistant"} == {1: "RED", 3: "BLUE"}
    assert {r.conv_id for r in got} == {1, 3} and {r.text for r in got if r.role == "user"} == {"red", "blue"}
    with open(log) as f:
        calls = len(f.readlines())
    with pytest.raises(ValueError, match="66.7%"):
        benchmark.distill_conversations(spark, scratch, teacher(log), min_ratio=0.9)
    with open(log) as f:
        assert len(f.readlines()) == 2 * calls
