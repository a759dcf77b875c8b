"""Packing: exact round trips of token ids, capacities, and the plan for interchangeable pieces."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from driftwood.llm.packing import default_ranks, fit, pack


def test_pieces_hold_the_ids_of_every_text(spark):
    texts = {1: None, 2: "", 3: "one two  three\n\n é 漢字 <|endoftext|> 12", 4: "word " * 90, 5: "a" * 300, 6: "tie", 7: "tie",
             8: "one <|endoftext|> two", 9: "<|endoftext|><|endoftext|>\n", 10: "lone \u2028 <|endoftext|"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "9 length", "'x' id")
    rows = pack(docs, default_ranks(), tokens=32).toPandas()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc, text in texts.items():
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = rows[rows.doc_id == doc].sort_values("piece")
        assert mine.length.sum() == len(ids) and (mine.length[1:] == 32).all()
        assert list(mine.start) == [0, *np.cumsum(mine.length)[:-1]]
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(mine.start, mine.length)] == list(mine.ids_crc32)
    placed = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (placed.length.sum() <= 32).all()
    for _, sequence in placed:
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]]


def test_documents_and_attention_count_in_the_choice_of_a_sequence(spark):
    lengths = {1: 23, 2: 12, 3: 12, 4: 8}
    docs = spark.createDataFrame([(i, "the" + " the" * (n - 2)) for i, n in lengths.items()], "doc_id long, text string")
    rows = {r.doc_id: r for r in pack(docs, default_ranks(), tokens=32).collect()}
    assert {i: r.length for i, r in rows.items()} == lengths
    assert rows[4].sequence_id == rows[1].sequence_id != rows[2].sequence_id == rows[3].sequence_id


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), default_ranks()).collect() == []


@pytest.mark.parametrize("documents, attention", [(100, 10_000), (3, 10_000), (100, 2_000)])
def test_every_capacity_holds_and_every_piece_is_placed(documents, attention):
    counts = {40: 7, 33: 10, 21: 15, 8: 30, 1: 55}
    bins: dict[int, list[tuple[int, int]]] = {}
    placed = dict.fromkeys(counts, 0)
    for length, start, end, first, offset in fit(counts, 100, documents, attention, (1.0, 0.1, 0.1)):
        assert start == placed[length]
        placed[length] = end
        for k in range(end - start):
            bins.setdefault(first + k, []).append((offset, length))
    assert placed == counts
    for pieces in bins.values():
        lengths = [n for _, n in sorted(pieces)]
        assert [o for o, _ in sorted(pieces)] == [0, *np.cumsum(lengths)[:-1]]
        assert sum(lengths) <= 100 and len(lengths) <= documents and sum(n * n for n in lengths) <= attention


def test_best_fit_fills_sequences():
    assert len({row[3] + k for row in fit({6: 100, 4: 100}, 10, 10, 100, (1.0, 0.0, 0.0))
                for k in range(row[2] - row[1])}) == 100


def test_piece_beyond_a_capacity_is_refused():
    with pytest.raises(ValueError):
        fit({50: 1}, 100, 10, 1_000, (1.0, 0.0, 0.0))
