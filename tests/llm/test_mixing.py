"""Mixing: every document has one place, and no source is ever a block or more from its share."""

import pytest

from driftwood.llm.mixing import interleave, period, shares, tempered, timetable


@pytest.mark.parametrize("slots", [{"a": 1}, {"a": 3, "b": 2, "c": 1}, {"a": 97, "b": 2, "c": 1}, dict.fromkeys("abcdefg", 7)])
def test_less_than_one_block_from_the_share(slots):
    served, n = period(slots), sum(slots.values())
    for now in range(1, n + 1):
        for source, share in slots.items():
            assert abs(served[:now].count(source) - now * share / n) < 1


def test_each_block_has_one_slot():
    blocks = {"a": 1000, "b": 10, "c": 37, "d": 0}
    taken = []
    for source, start, end, first, length, at in timetable(blocks, {"a": 5, "b": 3, "c": 4, "d": 1}):
        taken += [first + k // len(at) * length + at[k % len(at)] for k in range(end - start)]
    assert sorted(taken) == list(range(1047))


@pytest.mark.parametrize("sizes", [[333_333] + [35_087] * 19, [3_000_000] + [300_000] * 19, [10_000_000, 9_000_000, 3]])
def test_exact_weights_hold_over_many_thousand_blocks(sizes):
    weights = tempered(dict(enumerate(sizes)))
    total, blocks = sum(weights.values()), {source: -(-n // 16) for source, n in enumerate(sizes)}
    order = {}
    for source, start, end, first, length, at in timetable(blocks, shares(weights)):
        order |= {first + k // len(at) * length + at[k % len(at)]: source for k in range(end - start)}
    assert sorted(order) == list(range(sum(blocks.values())))
    done = dict.fromkeys(weights, 0)
    for now in range(1, len(order) + 1):
        done[order[now - 1]] += 1
        assert all(abs(n - now * weights[source] / total) < 1 + 1e-6 for source, n in done.items())
        if done[order[now - 1]] == blocks[order[now - 1]]:
            break


def test_documents_follow_the_weights_until_a_source_ends(spark):
    docs = spark.createDataFrame(
        [(i, "large" if i % 5 else None if i % 10 else "small") for i in range(600)] + [(None, "large"), (7, "large")],
        "doc_id long, source string").selectExpr("*", "1 slot", "'x' number", "2 block")
    rows = interleave(docs, {"large": 2.0, "small": 1.0, None: 1.0}, block=4).toPandas()
    assert len(rows) == 602 and rows[["slot", "place"]].drop_duplicates().shape[0] == 602
    order = rows[rows.place == 0].sort_values("slot").source.tolist()
    assert len(order) == rows.slot.max() + 1
    for now in range(1, 57):
        assert abs(order[:now].count("large") - now / 2) < 1


def test_weights_must_cover_every_source(spark):
    with pytest.raises(ValueError):
        interleave(spark.createDataFrame([(1, "a")], "doc_id long, source string"), {"b": 1.0})


def test_empty_table(spark):
    assert interleave(spark.createDataFrame([], "doc_id long, source string")).collect() == []
