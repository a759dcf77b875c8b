"""Language identification by the nearest of several TF-IDF n-gram centroids per language."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.tables import utf8

BUCKETS = 4096
#: Letters, and some numbers such as fractions and Roman numerals.
LETTER_LIKE = re.compile(r"[^\W\d_]")
#: Letters in lower case and bytes of other scripts stay; every other byte becomes a blank.
FOLDED = np.array([b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in LETTER_LIKE.finditer(text))


def trigram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Hashed counts of the byte trigrams of each whole text; trigrams never cross texts."""
    data, starts = utf8(texts)
    for start, end in zip(starts, starts[1:]):
        letters = FOLDED[data[start:end]]
        grams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:] if len(letters) > 2 else letters[:0]
        yield np.bincount((grams * np.uint32(2654435761)) >> 20, minlength=BUCKETS)


@dataclass
class Centroids:
    """Unit centroids with the language and the radius of each, and the weight of each trigram bucket."""

    languages: np.ndarray
    vectors: np.ndarray
    radius: np.ndarray
    idf: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[str, float, bool]:
        """The language of the closest centroid, the cosine to it, and whether the text lies in its radius."""
        near = self.vectors @ unit(np.log1p(counts) * self.idf)
        best = int(near.argmax())
        return self.languages[best], float(np.clip(near[best], 0, 1)), bool(1 - near[best] <= self.radius[best])


def unit(vectors: np.ndarray) -> np.ndarray:
    """Each vector at length 1; zero vectors stay zero."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def clustered(vectors: np.ndarray, clusters: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from spread-out starts: the centroids, and for each vector its own."""
    centres = vectors[:1]
    while len(centres) < min(clusters, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        centres = unit(np.array([vectors[own == k].sum(axis=0) if (own == k).any() else c for k, c in enumerate(centres)]))
    return centres, (vectors @ centres.T).argmax(axis=1)


def fit(labelled: DataFrame, id: str, text: str, language: str, sample: int = 3000, clusters: int = 4) -> Centroids | None:
    """Learn centroids from about equally many texts of each language, ``sample`` in all.

    The sample is taken by a hash of the id, so a repeated run learns the same. A cluster's radius is the distance
    of its farthest example and a tenth more. Returns None when no row has an id, a text and a language.
    """
    usable = (labelled.filter(F.col(text).rlike(r"\p{L}")).select(F.col(id).alias("id"), F.col(language).alias("language"))
              .dropna().dropDuplicates(["id"]))
    sizes = usable.groupBy("language").agg(F.count(F.lit(1)).alias("size"))
    spread = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) * F.col("size")
    chosen = usable.join(sizes, "language").orderBy(spread, "id").limit(sample).select("id", "language")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [c.astype("<f4").tobytes() for c in trigram_counts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.binary())], ["language", "counts"])

    rows = (labelled.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
            .select("language", "text").mapInArrow(counted, "language string, counts binary").collect())
    if not rows:
        return None
    rows.sort()
    counts = np.array([np.frombuffer(r.counts, "<f4") for r in rows])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    vectors, names = unit(np.log1p(counts) * idf), np.array([r.language for r in rows])
    parts = []
    for name in np.unique(names):
        own = vectors[names == name]
        centres, member = clustered(own, clusters)
        distance = 1 - (own * centres[member]).sum(axis=1)
        parts += [(name, c, 1.1 * distance[member == k].max(initial=0)) for k, c in enumerate(centres)]
    languages, centres, radius = zip(*parts)
    return Centroids(np.array(languages), np.array(centres, np.float32), np.array(radius), idf.astype(np.float32))


def identify(docs: DataFrame, model: Centroids | None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Returns per row ``id``, ``language`` (the nearest; ``und`` for a NULL text or one without a letter), ``score``
    (cosine, 0 for ``und``) and ``accepted``: false where the text is farther from its centroid than any example was,
    as with an unknown language."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.nearest(c) if model and words and has_letter(words) else ("und", 0.0, False)
                     for c, words in zip(trigram_counts(batch.column(1)), (t.as_py() for t in batch.column(1)))]
            frame = pd.DataFrame(found, columns=["language", "score", "accepted"])
            frame.insert(0, "id", batch.column(0).to_pandas(integer_object_nulls=True))
            yield pa.RecordBatch.from_pandas(frame, preserve_index=False, schema=pa.schema(
                [("id", batch.schema.field(0).type), ("language", pa.string()), ("score", pa.float64()),
                 ("accepted", pa.bool_())]))

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        predict, f"id {kind}, language string, score double, accepted boolean").withColumnRenamed("id", id)
