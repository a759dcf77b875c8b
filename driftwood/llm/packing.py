"""Best-fit packing of tokenized documents into training sequences under several capacities at once."""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.tables import numbered, written

#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEPARATOR = 0
PIECES = "id long, stretch long, piece int, start long, length long, ids_crc32 long"


def encoding(ranks_file: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a file that has a base64 token and its rank on each line.

    The added tokens, such as the end of a text, are those of the JSON file of the same name beside it.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as described:
        added = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int, id: str = "doc_id", text: str = "text",
                 stretch: str | None = None) -> DataFrame:
    """Each text's token ids and a separator, cut into pieces of ``capacity`` where they are longer.

    Only the first piece of a cut document may be shorter. A NULL text counts as empty: one separator. An added token
    that is written out in a text is that one token.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encoding(ranks_file).encode, allowed_special="all")
        for batch in batches:
            rows = []
            for doc, part, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                ids = np.array(encode(words.as_py() or "") + [SEPARATOR], "<u4")
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc, part, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in
                         enumerate(zip(edges, edges[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6,
                                                [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()])],
                ["id", "stretch", "piece", "start", "length", "ids_crc32"])

    part = F.col(stretch) if stretch else F.lit(0)
    return docs.select(F.col(id).cast("long").alias("id"), part.cast("long").alias("stretch"),
                       F.col(text).alias("text")).mapInArrow(cut, PIECES)


def fit(counts: dict[int, int], tokens: int, documents: int, attention: int,
        weights: tuple[float, float, float]) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, from number, to number, first sequence, offset).

    A piece uses its length of the tokens, one document and its squared length of the attention cost, so pieces of
    one length are interchangeable and whole runs of equal sequences are filled at once: the work depends on the
    number of distinct lengths, not on the number of pieces. Longest first, each run goes to the sequences that
    hold it under every capacity and are left with the smallest weighted norm of what remains.
    """
    full = np.array([tokens, documents, attention], float)
    scale = np.array(weights) / full
    left, first, size = np.zeros((0, 3)), np.zeros(0, int), np.zeros(0, int)
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        need, done = np.array([length, 1, length * length], float), 0
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacities of an empty sequence")
        while done < counts[length]:
            after = left - need
            norm = np.where((after >= 0).all(axis=1), (np.square(after * scale)).sum(axis=1), np.inf)
            best = int(norm.argmin()) if len(norm) else -1
            if best < 0 or np.isinf(norm[best]):
                new = -(-(counts[length] - done) // int((full // need).min()))
                left, first, size = np.vstack([left, full]), np.append(first, opened), np.append(size, new)
                opened += new
                continue
            used = min(int(size[best]), counts[length] - done)
            plan.append((length, done, done + used, int(first[best]), int(tokens - left[best][0])))
            if used < size[best]:
                left = np.vstack([left, left[best]])
                first, size = np.append(first, first[best] + used), np.append(size, size[best] - used)
                size[best] = used
            left[best] = after[best]
            done += used
        room = left[:, 0] > 0
        left, first, size = left[room], first[room], size[room]
    return plan


def pack(docs: DataFrame, ranks_file: str, tokens: int = 2048, documents: int | None = None,
         attention: int | None = None, weights: tuple[float, float, float] = (1.0, 1.0, 1.0), id: str = "doc_id",
         text: str = "text", stretch: str | None = None) -> DataFrame:
    """Pack documents into as few sequences as best fit finds, none over any capacity.

    ``documents`` bounds the pieces of a sequence and ``attention`` the sum of their squared lengths; without them
    only the tokens bind. ``weights`` says how much what is left of the tokens, the documents and the attention cost
    counts in the choice of a sequence. ``stretch`` names a column of whole numbers that sets the order of the
    sequences: documents of one stretch are packed together, after those of all smaller ones. Only one number per
    stretch reaches the driver.

    Returns per piece: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.
    """
    pieces = written(token_pieces(docs, ranks_file, tokens, id, text, stretch).withColumn(
        "run", F.col("stretch") * (tokens + 1) + F.col("length")), "pieces")

    def planned(counts: pa.Table) -> pa.Table:
        part = counts.column("stretch")[0].as_py()
        plan = fit(dict(zip(counts.column("length").to_pylist(), counts.column("n").to_pylist())), tokens,
                   documents or tokens, attention or tokens * tokens, weights)
        rows = [(part, part * (tokens + 1) + length, *places) for length, *places in plan]
        return pa.table(list(map(pa.array, zip(*rows))), ["of", "of_run", "from_number", "to_number", "first_sequence", "offset"])

    runs = written(pieces.groupBy("stretch", "length").agg(F.count(F.lit(1)).alias("n")).groupBy("stretch").applyInArrow(
        planned, "of long, of_run long, from_number long, to_number long, first_sequence long, offset long"), "runs")
    sizes = sorted((r.of, r.n) for r in runs.groupBy("of").agg(
        F.max(F.col("first_sequence") + F.col("to_number") - F.col("from_number")).alias("n")).collect())
    starts = docs.sparkSession.createDataFrame(
        [(part, start) for (part, _), start in zip(sizes, accumulate((n for _, n in sizes), initial=0))],
        "stretch long, before long")
    placed = numbered(pieces, "run", ["id", "piece", "ids_crc32"], "number").join(
        runs, (F.col("run") == F.col("of_run")) & (F.col("number") >= F.col("from_number"))
        & (F.col("number") < F.col("to_number"))).join(F.broadcast(starts), "stretch")
    return placed.select(F.col("id").alias(id), "piece", "start", "length", "ids_crc32",
                         (F.col("before") + F.col("first_sequence") + F.col("number") - F.col("from_number")).alias("sequence_id"),
                         "offset")


def default_ranks() -> str:
    """The rank file of the 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
