"""Licence notices found through a positional index of their rarest words."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.tables import written

#: Between words: every ASCII character but digits and small letters. Capitals are lowered first.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that count wherever their words stand one after another: label and words.
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))
#: Notices: label, words, and the key phrase in them that has to be there word for word.
NOTICES = (
    ("agpl-3.0", "licensed under the gnu affero general public license version 3", "affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)
#: Words of a notice that are indexed, and the share of their weight that has to stand in place.
RAREST, IN_PLACE = 4, 0.6


def index(weights: dict[str, float]) -> list[tuple[int, str, bool, str, int, float, list[str], int]]:
    """Postings (notice, label, is a phrase, word, position, share of the notice's weight, key phrase, its position)
    of the words with the highest weights in each notice."""
    postings = []
    templates = [(label, words, words, True) for label, words in PHRASES] + [(*n, False) for n in NOTICES]
    for notice, (label, words, key, phrase) in enumerate(templates):
        words, key = words.split(), key.split()
        start = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        rare = sorted(set(words), key=lambda w: (-weights[w], -len(w), w))[:RAREST]
        places = [(i, w) for i, w in enumerate(words) if w in rare]
        total = sum(weights[w] for _, w in places)
        postings += [(notice, label, phrase, w, i, weights[w] / total, key, start) for i, w in places]
    return postings


def scan(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find licence notices in whole texts.

    The weight of a licence word is its inverse document frequency over all ``docs``. Every place of an indexed word
    votes for the place where a notice would start; votes that agree add up, and the key phrase is compared word for
    word. Returns one row per input row: ``id``, ``n_words``, ``n_phrases`` (all places of ``PHRASES``),
    ``first_word`` and ``last_word`` (where the first and last of them start), ``phrase_labels``, ``labels`` (sorted
    arrays) and ``score`` (the largest share of a notice's weight in place). A NULL text has no words.
    """
    def words(rows: DataFrame) -> DataFrame:
        return rows.withColumn("words", F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), BREAKS), ""))

    table = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    known = sorted({w for _, notice, *_ in (*PHRASES, *NOTICES) for w in notice.split()})
    found = words(table).select(F.explode(F.array_intersect("words", F.array(*map(F.lit, known)))).alias("word"))
    frequency = {r.word: r.n for r in found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = table.count()
    postings = index({w: log((2 + rows) / (1 + frequency.get(w, 0))) for w in known})
    longest = max(len(words.split()) for _, words, *_ in (*PHRASES, *NOTICES))
    rare = sorted({p[3] for p in postings})

    places = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda p: p.word.isin(rare))
    near = F.transform(places, lambda p: F.struct(
        p.word.alias("word"), p["at"].alias("at"), F.greatest(p["at"] - longest, F.lit(0)).alias("since"),
        F.slice("words", F.greatest(p["at"] - longest, F.lit(0)) + 1, F.lit(2 * longest + 1)).alias("near")))
    scanned = written(words(table).select(
        F.monotonically_increasing_id().alias("row"), "id", F.size("words").cast("long").alias("n_words"),
        F.when(F.arrays_overlap("words", F.array(*map(F.lit, rare))), near).alias("places")), "licences")

    listed = docs.sparkSession.createDataFrame(
        postings, "notice int, label string, phrase boolean, word string, position int, share double, key array<string>, "
                  "key_position int")
    key_at = F.col("start") + F.col("key_position") - F.col("since")
    notices = (
        scanned.select("row", F.inline("places")).join(F.broadcast(listed), "word")
        .withColumn("start", F.col("at") - F.col("position"))
        .filter((key_at >= 0) & (F.slice("near", F.greatest(key_at, F.lit(0)) + 1, F.size("key")) == F.col("key")))
        .groupBy("row", "notice", "label", "phrase", "start").agg(F.sum("share").alias("share"))
        .filter(F.col("share") >= IN_PLACE)
        .groupBy("row").agg(
            F.count_if("phrase").alias("n_phrases"), F.min(F.when(F.col("phrase"), F.col("start"))).alias("first_word"),
            F.max(F.when(F.col("phrase"), F.col("start"))).alias("last_word"),
            F.sort_array(F.collect_set(F.when(F.col("phrase"), F.col("label")))).alias("phrase_labels"),
            F.sort_array(F.collect_set("label")).alias("labels"), F.least(F.max("share"), F.lit(1.0)).alias("score")))
    none = F.array().cast("array<string>")
    return scanned.join(notices, "row", "left").select(
        F.col("id").alias(id), "n_words", F.coalesce("n_phrases", F.lit(0)).cast("long").alias("n_phrases"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("phrase_labels", none).alias("phrase_labels"),
        F.coalesce("labels", none).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
