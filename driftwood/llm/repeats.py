"""Repeated passages: bucket-pointer refinement over sampled suffixes of all texts.

Byte strings are named by identifiers that are refined as in suffix sorting by bucket pointers: the bucket of a string
of 8 bytes is the string itself, and the bucket of a longer one comes from the bucket of its first part and that of a
later offset, each level reusing the one before, up to the length that counts as a repeat.

Not every suffix has to be sorted. Of the 32-byte strings in each window of that length, the one with the smallest
identifier is its anchor. Equal windows have their anchor at the same place, so only anchors, about one in 35 suffixes,
are dealt to buckets. Windows that follow each other with the same anchor form one stretch.

1. Stretches are sorted inside the bucket of their anchor by the identifier of the whole stretch. Of equal ones only the
   first is new text.
2. The bytes of different stretches in one bucket are brought together and refined to the identifiers of their single
   windows. Buckets with very many different stretches are split for this, and what is new in each part is sorted again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.llm.tables import utf8, written

SEED, PIECE = 32, 1 << 18
#: Stretches whose windows are compared in one task.
PART = 20_000
#: What a row says: text to sort, text to sort in a bucket known to differ, a repeat, a stretch to refine.
SORT, DIFFERS, REPEAT, REFINE = range(4)
FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def refine(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The identifier of strings with these identifiers for their first part and for a later offset."""
    mixed = first * FIRST
    mixed ^= later + (first >> np.uint64(29))
    mixed *= SECOND
    return mixed ^ mixed >> np.uint64(32)


def buckets(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the strings of ``SEED`` and of ``length`` bytes from every position that has one.

    Equal strings have equal identifiers; different ones differ but for one chance in 2^64.
    """
    known, size = data.astype(np.uint64), 1
    while size < 8:
        known = known[:-size] | known[size:] << np.uint64(8 * size)
        size *= 2
    seed = known
    while 2 * size <= length:
        known = refine(known[:-size], known[size:])
        size *= 2
        seed = known if size == SEED else seed
    return seed, refine(known[:len(data) - length + 1], known[length - size:])


def windows(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For pieces of all texts: positions of windows inside one text, their text's number and start, and identifiers."""
    data, starts = utf8(texts)
    inside = np.ones(len(data) + 1, bool)
    for start, end in zip(starts, starts[1:]):
        inside[max(start, end - length + 1):end] = False
    for at in range(0, len(data) - length + 1, PIECE):
        part = data[at:at + PIECE + length - 1]
        here = np.flatnonzero(inside[at:at + len(part) - length + 1])
        if len(here):
            owner = np.searchsorted(starts, here + at, side="right") - 1
            yield here, owner, here + at - starts[owner], *buckets(part, length)


def anchored(texts: pa.Array, length: int) -> np.ndarray:
    """Stretches of windows with the same anchor: text number, first and last start, anchor bucket, stretch identifier."""
    found = [np.zeros((5, 0), np.uint64)]
    for here, owner, start, seed, whole in windows(texts, length):
        least = seed & ~np.uint64(2 * PIECE - 1) | np.arange(len(seed), dtype=np.uint64)
        span, reach = length - SEED + 1, 1
        while 2 * reach <= span:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        least = np.minimum(least[:len(least) - span + reach], least[span - reach:])
        anchor = (least[here] & np.uint64(2 * PIECE - 1)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(here) != 1)]))
        last = np.append(new[1:], len(here)) - 1
        stretch = refine(refine(whole[here[new]], whole[here[last]]), (here[last] - here[new]).astype(np.uint64))
        found.append(np.array([owner[new], start[new], start[last], seed[anchor[new]], stretch], np.uint64))
    return np.concatenate(found, axis=1)


def sifted(ids: np.ndarray, first: np.ndarray, last: np.ndarray, bucket: np.ndarray, string: np.ndarray, length: int,
           crowd: int = 4) -> pa.RecordBatch:
    """Rows to shuffle, after everything that can be told within one batch.

    A string that is in the batch before is a repeat already, so a passage that fills a third of the table is one row
    a batch. A bucket with more than ``crowd`` different strings is known to differ, so one of them is enough to tell
    the others of the bucket elsewhere, and the rest is refined in any case. Settled rows get a bucket of their own.
    """
    order = np.lexsort((first, ids, string, bucket))
    ids, first, last, bucket, string = (c[order] for c in (ids, first, last, bucket, string))
    same = np.concatenate([[False], (bucket[1:] == bucket[:-1]) & (string[1:] == string[:-1])])[:len(ids)]
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(ids))))
    repeat = same & ((ids != ids[head]) | (first != first[head]))
    kept = ~same | repeat
    state = np.where(repeat, REPEAT, SORT)
    fresh = np.flatnonzero(~same)
    if len(fresh):
        opens = np.concatenate([[True], bucket[fresh][1:] != bucket[fresh][:-1]])
        group = np.cumsum(opens) - 1
        crowded = np.bincount(group)[group] > crowd
        state[fresh[crowded]] = np.where(opens[crowded], DIFFERS, REFINE)
    settled = state >= REPEAT
    spread = refine(ids.astype(np.uint64), first.astype(np.uint64)).view(np.int64)
    bucket, string = np.where(settled, spread, bucket.view(np.int64)), np.where(settled, last, string.view(np.int64))
    if repeat.any():  # neighbouring repeats are one
        by_text = np.flatnonzero(repeat)[np.lexsort((first[repeat], ids[repeat]))]
        i, a, b = ids[by_text], first[by_text], last[by_text]
        at = np.flatnonzero(np.concatenate([[True], (i[1:] != i[:-1]) | (a[1:] > b[:-1] + length)]))
        string[by_text[at]] = np.maximum.reduceat(b, at)
        kept &= ~repeat
        kept[by_text[at]] = True
    place = first << 18 | np.where(settled & repeat, 0, last - first) << 2 | state
    return pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (bucket, string, ids, place)],
                                      ["bucket", "string", "id", "place"])


#: ``place`` holds the first start, how many windows follow it, and what the row says; repeats have their last start in
#: ``string``.
ROWS = "bucket long, string long, id long, place long"


def told(rows: DataFrame) -> DataFrame:
    """Sort every bucket by string, id and start: all but the first of equal strings are repeats, and the first ones of
    a bucket with different strings have to be refined. New strings that are alone in their bucket are left out.

    ``crowded`` marks buckets of which some strings were settled before, away from the rest."""
    bucket = Window.partitionBy("bucket")
    first, state = F.shiftright("place", 18), F.col("place").bitwiseAND(3)
    place = F.struct("id", first.alias("first"))
    order = bucket.orderBy("string", "id", "place")
    repeat = (F.lag("string").over(order) == F.col("string")) & (F.lag(place).over(order) != place)
    crowded = F.max(F.when(state == DIFFERS, 1).otherwise(0)).over(bucket) == 1
    differs = (F.min("string").over(bucket) != F.max("string").over(bucket)) | crowded
    span = F.shiftright("place", 2).bitwiseAND(0xFFFF)
    return rows.select(
        "bucket", "id", first.alias("first"), F.when(state == REPEAT, F.col("string")).otherwise(first + span).alias("last"),
        F.when(state >= REPEAT, state).when(repeat, REPEAT).when(differs, REFINE).alias("state"),
        (crowded | (state == REFINE)).alias("crowded")).filter("state is not null")


def compared(stretches: pa.Table, length: int) -> pa.Table:
    """The repeats among the windows of some stretches' bytes, and the new windows of crowded buckets to sort again."""
    out = []
    for crowded in (False, True):
        part = stretches.filter(pc.equal(stretches.column("crowded"), crowded)).combine_chunks()
        ids, first = part.column("id").to_numpy(), part.column("first").to_numpy()
        found = [(ids[owner], start + first[owner], whole[here], seed[here]) for here, owner, start, seed, whole in windows(
            part.column("bytes").combine_chunks(), length)] if len(ids) else []
        if found:
            doc, start, whole, seed = map(np.concatenate, zip(*found))
            rows = sifted(doc, start, start, whole, seed, length)
            out.append(rows if crowded else rows.filter(pc.equal(pc.bit_wise_and(rows.column("place"), 3), REPEAT)))
    schema = pa.schema([(name, pa.int64()) for name in ("bucket", "string", "id", "place")])
    return pa.Table.from_batches(out, schema)


def remove_repeats(docs: DataFrame, length: int = 100, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Take out every byte that a string of ``length`` bytes covers which also starts earlier.

    Earlier means in a row with a smaller id, or before it in the same text. Strings never cross texts and are judged
    on the input, so overlapping repeats count too. Returns one row per input row: ``id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes), ``kept`` (what is left, as binary: a cut may fall inside a character) and
    ``spans``, the runs as (start, end). Ids are taken to name one text each, and a repeated row is not a repeat of
    itself. Rows without an id keep their text and count for no other. A NULL text is empty.
    """
    if length < 2 * SEED:
        raise ValueError(f"repeats need at least {2 * SEED} bytes")

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            owner, first, last, bucket, string = anchored(batch.column(1), length)
            yield sifted(ids[owner.astype(np.int64)], first.astype(np.int64), last.astype(np.int64), bucket, string, length)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([squeeze((t.as_py() or "").encode()) for t in batch.column(1)], pa.binary())],
                ["id", "text"])

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, words, stretches in zip(*(column.to_pylist() for column in batch.columns)):
                data = zstandard.decompress(words)
                rows += [(s["bucket"], s["crowded"], doc, s["first"], data[s["first"]:s["last"] + length]) for s in stretches]
            kinds = pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [()] * 5, kinds)],
                                             ["bucket", "crowded", "id", "first", "bytes"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                data, runs = zstandard.decompress(words.as_py()), []
                for span in sorted((s["first"], s["last"] + length) for s in spans or []):
                    if runs and span[0] <= runs[-1][1]:
                        runs[-1] = runs[-1][0], max(runs[-1][1], span[1])
                    else:
                        runs.append(span)
                edges = [0, *(e for run in runs for e in run), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(data), len(data) - len(kept), len(runs), kept, [dict(zip(("start", "end"), r)) for r in runs]))
            run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(run)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [()] * 5, kinds))],
                ["id", "n_bytes", "n_removed", "n_spans", "kept", "spans"])

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    named = rows.filter("id is not null")
    texts = rows.mapInArrow(packed, "id long, text binary")
    first = written(told(named.mapInArrow(sampled, ROWS)), "stretches")

    def spans(found: DataFrame, state: int, *columns: str) -> DataFrame:
        return found.filter(F.col("state") == state).groupBy("id").agg(
            F.collect_list(F.struct("first", "last", *columns)).alias("found"))

    parts = first.filter(F.col("state") == REFINE).count() // PART + 1
    stretches = texts.join(spans(first, REFINE, "bucket", "crowded"), "id").mapInArrow(
        sliced, "bucket long, crowded boolean, id long, first long, bytes binary")
    second = written(told(stretches.groupBy(F.pmod("bucket", F.lit(parts))).applyInArrow(
        lambda table: compared(table, length), ROWS)), "windows")
    repeats = spans(first.union(second), REPEAT)
    kind = ("id long, n_bytes long, n_removed long, n_spans long, kept binary, spans array<struct<start: long, end: long>>")
    return texts.join(repeats, "id", "left").mapInArrow(cut, kind).withColumnRenamed("id", id)
