"""Benchmark passages in training texts, found through the positions of their rarest words."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.tables import written

#: Between words: every ASCII character but digits and small letters. Capitals are lowered first.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """The words of a text; only A-Z are lowered. NULL has none."""
    whole = F.coalesce(F.col(text), F.lit(""))
    ascii_only = F.octet_length(whole) == F.char_length(whole)
    lowered = F.when(ascii_only, F.lower(whole)).otherwise(F.translate(whole, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(lowered, BREAKS), "")


def _rarest_pairs(phrases: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """The two rarest words of every window of the phrases, with the first one's position and the gap to the second.

    Windows with a word that no text has cannot occur and are left out. A window of one word is its own second word.
    """
    placed = phrases.select("phrase", F.posexplode("words").alias("position", "word"))
    counts = (texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
              .join(placed.select("word").distinct(), "word"))
    last = F.greatest(F.size("words") - window, F.lit(0))
    windows = phrases.select("phrase", "words", F.explode(F.sequence(F.lit(0), last)).alias("start")).select(
        "phrase", "start", F.posexplode(F.slice("words", F.col("start") + 1, F.lit(window))).alias("offset", "word"))
    ranked = windows.join(counts, "word", "left").groupBy("phrase", "start").agg(
        F.bool_and(F.col("n").isNotNull()).alias("possible"),
        F.array_sort(F.collect_list(F.struct("n", (F.col("start") + F.col("offset")).alias("at"), "word"))).alias("by_rarity"))
    first, second = F.get("by_rarity", F.lit(0)), F.coalesce(F.get("by_rarity", F.lit(1)), F.get("by_rarity", F.lit(0)))
    return ranked.filter("possible").select(
        "phrase", first["at"].alias("at"), first.word.alias("word"), second.word.alias("other"),
        (second["at"] - first["at"]).alias("gap")).distinct()


def _places(postings: DataFrame, pairs: DataFrame, slack: int) -> DataFrame:
    """Where phrases may stand: (``row``, ``phrase``, ``shift``), the place of the phrase's first word in the text.

    The list of each rarest word is moved by the gap and intersected with the list of the second word; entries up to
    ``slack`` words apart meet too. Phrases that share a pair of words share the intersection.
    """
    cell = slack + 1
    asked = pairs.select("word", "other", "gap").distinct()
    moved = postings.join(asked, "word").withColumn("due", F.col("position") + F.col("gap"))
    near = moved.withColumn("cell", F.explode(F.transform(
        F.array(*map(F.lit, (-1, 0, 1) if slack else (0,))), lambda i: F.floor(F.col("due") / cell) + i)))
    second = postings.select(F.col("word").alias("other"), "row", F.col("position").alias("found"),
                             F.floor(F.col("position") / cell).alias("cell"))
    met = near.join(second, ["other", "row", "cell"]).filter(F.abs(F.col("found") - F.col("due")) <= slack)
    return met.select("row", "position", "word", "other", "gap").distinct().join(pairs, ["word", "other", "gap"]).select(
        "row", "phrase", (F.col("position") - F.col("at")).alias("shift")).distinct()


def contaminated(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id",
                 item_text: str = "text", window: int = 10, slack: int = 5, near: float = 0.8) -> DataFrame:
    """Which words of every document also stand in a benchmark item, ``window`` or more in a row.

    The texts' words are stored once. Their positional index holds the lists of the words that lookups use: the two
    rarest of each window, rarity counted over all texts. Lists are intersected from the rarest on, shifted by the
    words' distance, and the texts are then compared word for word. An item shorter than ``window`` is looked up as a
    whole. An item is *near* where the two rarest words of a window stand at most ``slack`` words off their distance
    and at least the share ``near`` of the item's different words stands in its place, ``slack`` words around it
    included.

    Returns one row per input row: ``id``, ``n_words``, ``n_hit`` (words inside an occurrence), ``items`` (ids of the
    items that occur, as sorted strings) and ``near_items`` (of those that are near, likewise). NULL and empty texts
    have no words. Items without an id mark words but are not listed; repeated items count once.
    """
    texts = written(docs.select(F.col(id).alias("id"), _words(text).alias("words")).select(
        F.monotonically_increasing_id().alias("row"), "id", "words"), "texts")
    asked = items.select(F.col(item).cast("string").alias("item"), _words(item_text).alias("words")).filter(F.size("words") > 0)
    phrases = written(asked.select("words").distinct().select(F.monotonically_increasing_id().alias("phrase"), "words"), "phrases")
    names = asked.join(phrases, "words").select("phrase", "item").dropna().distinct()

    pairs = written(_rarest_pairs(phrases, texts, window), "pairs")
    used = pairs.select(F.explode(F.array("word", "other")).alias("word")).distinct()
    postings = written(texts.select("row", F.posexplode("words").alias("position", "word")).join(used, "word")
                       .sortWithinPartitions("word", "row", "position"), "postings")

    places = _places(postings, pairs, slack).join(phrases.select("phrase", F.size("words").alias("length")), "phrase")
    since = F.greatest(F.col("shift") - slack, F.lit(0))
    listed = places.groupBy("row").agg(F.collect_list(F.struct(
        "phrase", (F.col("shift") - since).alias("lead"), since.alias("since"),
        (F.col("shift") + F.col("length") + slack - since).alias("span"))).alias("places"))
    # Texts move as strings, which take less room than arrays of words.
    moved = texts.select("row", F.array_join("words", " ").alias("text")).join(listed, "row")
    there = moved.select("row", F.split("text", " ").alias("words"), "places").select("row", "words", F.inline("places")).select(
        "row", "phrase", "lead", "since", F.slice("words", F.col("since") + 1, F.col("span")).alias("there"))
    equal = F.transform("words", lambda w, i: F.get("there", F.col("lead") + i).eqNullSafe(w))
    wide = F.least(F.size("words"), F.lit(window))
    starts = F.filter(F.sequence(F.lit(0), F.size("words") - wide),
                      lambda s: ~F.array_contains(F.slice("equal", s + 1, wide), False))
    different = F.array_distinct("words")
    shift = F.col("since") + F.col("lead")
    found = written(there.join(phrases, "phrase").withColumn("equal", equal).select(
        "row", "phrase",
        F.array_distinct(F.flatten(F.transform(starts, lambda s: F.sequence(shift + s, shift + s + wide - 1)))).alias("inside"),
        (F.size(F.array_intersect(different, "there")) >= near * F.size(different)).alias("near"))
        .filter(F.col("near") | (F.size("inside") > 0)), "found")

    hits = (found.select("row", F.explode("inside").alias("position")).distinct()
            .groupBy("row").agg(F.count(F.lit(1)).alias("n_hit")))
    exact = F.size("inside") > 0
    named = found.groupBy("row", "phrase").agg(F.bool_or(exact).alias("exact"), F.bool_or("near").alias("near")).join(
        names, "phrase").groupBy("row").agg(
            F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
            F.sort_array(F.collect_set(F.when(F.col("near"), F.col("item")))).alias("near_items"))
    none = F.array().cast("array<string>")
    return (texts.select("row", "id", F.size("words").cast("long").alias("n_words")).join(hits, "row", "left")
            .join(named, "row", "left").select(
                F.col("id").alias(id), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")))
