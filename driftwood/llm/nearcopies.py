"""Near copies: MinHash bands find candidates, full shingle sets confirm them, and components join the links."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.components import components
from driftwood.llm.tables import numbered, written

#: Two texts at a similarity of 0.8 share none of 42 bands of 6 minima with a chance of three in a million.
BANDS, ROWS = 42, 6
#: Candidates whose minima agree less often than this are not related.
RELATED = 0.5
#: From this agreement with a text on, whatever is a near copy of the one is related to the other: minima that differ add
#: up like distances, and near copies agree on more than 0.65 of them.
SETTLED = 0.85
#: Texts compared with each other in one task.
BLOCK = 2000

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 1 << 63, BANDS * ROWS, np.uint64)
MIX = _random.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def words(text: str | None) -> list[bytes]:
    """What stands between white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def shingles(tokens: list[bytes], size: int) -> set[bytes]:
    """The distinct runs of ``size`` words; a shorter text is one run, one without words has none."""
    if len(tokens) <= size:
        return {b" ".join(tokens)} if tokens else set()
    return set(map(b" ".join, zip(*(tokens[i:] for i in range(size)))))


def sketch(tokens: list[bytes], size: int) -> tuple[int, np.ndarray]:
    """The number of distinct shingles, and their minimum under each universal hash function."""
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    n = max(len(tokens) - size + 1, 1)
    runs = np.zeros(n, np.uint64)
    for i in range(min(size, len(tokens))):
        part = hashed[i:i + n] * MIX[i]
        runs += part ^ part >> np.uint64(29)
    runs = np.unique(runs)
    least = np.full(len(FACTORS), ~np.uint64(0))
    for at in range(0, len(runs), 2048):
        least = np.minimum(least, (runs[at:at + 2048, None] * FACTORS + SHIFTS).min(axis=0))
    return len(runs), least


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per row (``id``, ``text``): the shingle count, a digest of the words, band keys and one byte of each minimum."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = np.arange(1, BANDS + 1, dtype=np.uint64) * MIX[0]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                if not (tokens := words(text.as_py())):
                    rows.append((0, None, None, None))
                    continue
                count, least = sketch(tokens, size)
                bands = ((least >> np.uint64(7)).reshape(BANDS, ROWS) * MIX[:ROWS]).sum(axis=1) + spread
                rows.append((count, hashlib.blake2b(b" ".join(tokens), digest_size=16).digest(), bands.view(np.int64).tolist(),
                             (least >> np.uint64(40)).astype(np.uint8).tobytes()))
            kinds = pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [()] * 4, kinds))],
                ["id", "n_shingles", "digest", "bands", "minima"])

    return docs.mapInArrow(measured, "id long, n_shingles long, digest binary, bands array<long>, minima binary")


def agreement(links: DataFrame, texts: DataFrame) -> DataFrame:
    """The links (``a``, ``b``) with the share of minima (``agree``) that their texts have in common."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (minima_of(batch.column(c)) for c in (2, 3))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array((one == other).mean(axis=1))],
                                             ["a", "b", "agree"])

    minima = texts.select(F.col("id"), "minima")
    pairs = (links.join(minima.select(F.col("id").alias("a"), F.col("minima").alias("minima_a")), "a")
             .join(minima.select(F.col("id").alias("b"), F.col("minima").alias("minima_b")), "b"))
    return pairs.select("a", "b", "minima_a", "minima_b").mapInArrow(compared, "a long, b long, agree double")


def minima_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of minima for each text."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)


def related(ids: np.ndarray, minima: np.ndarray) -> np.ndarray:
    """For each text the smallest id that it reaches over related texts.

    Every text is compared with all later ones that it does not reach yet, so no pair is left out.
    """
    least = ids.copy()
    for i in range(len(ids) - 1):
        others = i + 1 + np.flatnonzero(least[i + 1:] != least[i])
        near = others[(minima[others] == minima[i]).mean(axis=1) >= RELATED]
        if len(near):
            joined = np.append(least[near], least[i])
            least[np.isin(least, joined)] = joined.min()
    return least


def relations(texts: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all texts which share a band and are related, directly or over others.

    Each bucket's members are compared with its smallest id first. That settles nearly all of them; where several
    others remain, these are compared with each other, by blocks that one task holds.
    """
    members = texts.select("id", F.explode("bands").alias("bucket"))
    first = members.groupBy("bucket").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    candidates = members.join(first, "bucket").filter("id > b").select("bucket", F.col("id").alias("a"), "b", "n")
    compared = written(agreement(candidates.select("a", "b").distinct(), texts), "agreements")

    unsettled = written(candidates.filter("n > 2").join(compared.filter(F.col("agree") < SETTLED), ["a", "b"])
                    .select("bucket", F.col("a").alias("id")), "unsettled")
    sizes = unsettled.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(
        "bucket", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("id"), "blocks")
    placed = unsettled.join(sizes, "bucket").select("bucket", "id", block.alias("block"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("bucket", "id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def joined(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        return pa.table({"a": ids, "b": related(ids, minima_of(group.column("minima")))})

    others = placed.join(texts.select("id", "minima"), "id").groupBy("bucket", "low", "high").applyInArrow(
        joined, "a long, b long")
    return compared.filter(F.col("agree") >= RELATED).select("a", "b").union(others.filter("a != b"))


def linked(ids: np.ndarray, texts: list[str], size: int, percent: int) -> np.ndarray:
    """For each text the smallest id that it reaches over links between these texts, decided on their full sets."""
    numbers: dict[bytes, int] = {}
    sets = [np.fromiter((numbers.setdefault(s, len(numbers)) for s in shingles(words(t), size)), np.int64) for t in texts]
    owner, item = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    shared = np.bincount(item, minlength=len(numbers)) > 1
    owner, item = owner[shared[item]], (np.cumsum(shared) - 1)[item[shared[item]]]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(item[-1]) + 1 if len(item) else 0, 2048):
        a, b = np.searchsorted(item, [first, first + 2048])
        holds = np.zeros((len(sets), 2048), np.float32)
        holds[owner[a:b], item[a:b] - first] = 1
        common += holds @ holds.T
    total = np.array([len(s) for s in sets], float)
    near = (100 * common >= percent * (total[:, None] + total - common)) | np.eye(len(sets), dtype=bool)
    least = ids.copy()
    while True:
        lower = np.array([least[row].min() for row in near])
        if (lower == least).all():
            return least
        least = lower


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts that are linked by a Jaccard similarity of ``percent`` or more between their shingle sets.

    Equal word sequences are one text from the start. Texts that share a band of minima form families, once their
    minima agree well enough; inside a family all full sets are compared, by blocks that one task holds, and only the
    components of each block are kept. So no link between texts with a common band is lost, however many others share
    it and however large a family is, and no list of all pairs is ever written.

    Returns one row per input row: ``id``, ``n_shingles``, ``component_id`` (the smallest id reachable) and ``kept``
    (whether that is the row's own). Texts without words are linked with nothing. Rows without an id take no part in
    links but of equal words, and stay only if nothing with an id equals them.
    """
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    measured = written(sketches(rows, size), "sketches")
    texts = written(measured.filter("id is not null and digest is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.min_by(F.struct("bands", "minima"), "id").alias("sketch"))
        .select("digest", "id", "sketch.*").dropDuplicates(["id"]), "texts")

    families = components(relations(texts))

    sizes = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    numbers = numbered(families, "component", ["node"], "number").join(sizes, "component")
    block = F.floor(F.col("number") / BLOCK)
    placed = numbers.select("component", F.col("node").alias("id"), block.alias("block"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("id", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def confirmed(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        return pa.table({"a": ids, "b": linked(ids, group.column("text").to_pylist(), size, percent)})

    links = (placed.join(rows, "id").groupBy("component", "low", "high").applyInArrow(confirmed, "a long, b long"))
    least = components(links)
    alone = F.coalesce("component", "first_id", "id")
    return (measured.select("id", "n_shingles", "digest")
            .join(texts.select("digest", F.col("id").alias("first_id")), "digest", "left")
            .join(least, F.col("first_id") == F.col("node"), "left")
            .select(F.col("id").alias(id), "n_shingles", alone.alias("component_id"),
                    F.col("id").eqNullSafe(alone).alias("kept")))
