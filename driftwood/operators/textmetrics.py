"""Metrics of generated text against references: BLEU, ROUGE, perplexity and pass@k.

N-gram statistics are relational: outputs and references are exploded into ``(row, n, gram, count)`` tables and
joined on the gram, so corpus sums are ordinary aggregates. Only the longest common subsequence of ROUGE-L, a
dynamic programme, runs as a vectorised pandas function over token arrays.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def word_tokens(text: Column) -> Column:
    """Lower-cased pieces between characters that are neither Unicode letters nor digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def ngrams(tokens: Column, n: int) -> Column:
    """The ``n``-grams of a token array as blank-joined text."""
    count = F.greatest(F.size(tokens) - n + 1, F.lit(0))
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), count),
                                         lambda i: F.array_join(F.slice(tokens, i, n), " "))).otherwise(
        F.array().cast("array<string>"))


def gram_counts(df: DataFrame, keys: list[str], tokens: str, orders: list[int]) -> DataFrame:
    """``(keys..., n, gram, c)``: n-gram counts of each row for every order in ``orders``."""
    exploded = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(n).alias("n"), ngrams(F.col(tokens), n).alias("g")) for n in orders])).alias("_o"))
    return exploded.select(*keys, "_o.n", F.explode("_o.g").alias("gram")).groupBy(*keys, "n", "gram").agg(
        F.count(F.lit(1)).alias("c"))


def corpus_bleu(outputs: DataFrame, refs: DataFrame, group: str = "model", max_n: int = 4) -> DataFrame:
    """Corpus BLEU-1..``max_n`` with brevity penalty per ``group``, no smoothing.

    ``outputs``: ``(output_id, item_id, group, tokens)``; ``refs``: ``(item_id, ref_id, tokens)``. Output n-gram
    counts are clipped by their largest count in any one reference of the item. The reference length of an output
    is the one closest to its length, the shorter on ties.
    """
    orders = list(range(1, max_n + 1))
    out_counts = gram_counts(outputs, ["output_id", "item_id", group], "tokens", orders)
    ref_max = gram_counts(refs, ["item_id", "ref_id"], "tokens", orders).groupBy("item_id", "n", "gram").agg(
        F.max("c").alias("rc"))
    clipped = out_counts.join(ref_max, ["item_id", "n", "gram"], "left").groupBy(group, "n").agg(
        F.sum(F.least(F.col("c"), F.coalesce("rc", F.lit(0)))).alias("match"), F.sum("c").alias("total"))
    lens = outputs.select("output_id", "item_id", group, F.size("tokens").alias("c_len"))
    ref_lens = refs.select("item_id", F.size("tokens").alias("r_len"))
    closest = lens.join(ref_lens, "item_id").groupBy("output_id", group, "c_len").agg(
        F.min_by("r_len", F.struct(F.abs(F.col("r_len") - F.col("c_len")), F.col("r_len"))).alias("r_len"))
    bp_parts = closest.groupBy(group).agg(F.sum("c_len").alias("c"), F.sum("r_len").alias("r"))
    precision = clipped.groupBy(group).pivot("n", orders).agg(
        F.first(F.when(F.col("total") > 0, F.col("match") / F.col("total")))).join(bp_parts, group, "right")
    bp = F.when(F.col("c") > F.col("r"), F.lit(1.0)).otherwise(F.exp(1 - F.col("r") / F.col("c")))
    cols = []
    for n in range(1, max_n + 1):
        ps = [F.coalesce(F.col(str(i)), F.lit(0.0)) for i in range(1, n + 1)]
        any_zero = F.greatest(*[p == 0 for p in ps]) if n > 1 else (ps[0] == 0)
        geo = F.exp(sum((F.log(F.when(p > 0, p)) for p in ps), F.lit(0.0)) / n)
        cols.append(F.when(any_zero, F.lit(0.0)).otherwise(bp * geo).alias(f"bleu{n}"))
    return precision.select(group, *cols)


def _lcs_length(a: list, b: list) -> int:
    """Length of the longest common subsequence, bit-parallel over the positions of ``a``."""
    if not a or not b:
        return 0
    masks: dict = {}
    for i, tok in enumerate(a):
        masks[tok] = masks.get(tok, 0) | (1 << i)
    row = 0
    for tok in b:
        m = masks.get(tok, 0)
        x = m | row
        y = (row << 1) | 1
        row = x & ~(x - y)
    return bin(row).count("1")


@pandas_udf(T.IntegerType())
def lcs_length(a: pd.Series, b: pd.Series) -> pd.Series:
    """Longest common subsequence length of two token arrays."""
    return pd.Series([_lcs_length(list(x) if x is not None else [], list(y) if y is not None else [])
                      for x, y in zip(a, b)])


def _f(overlap: Column, out_n: Column, ref_n: Column) -> Column:
    p = overlap / out_n
    r = overlap / ref_n
    return F.when(overlap > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def rouge(outputs: DataFrame, refs: DataFrame, group: str = "model") -> DataFrame:
    """Mean ROUGE-1, ROUGE-2 and ROUGE-L F-measures per ``group``; per output the best over its references."""
    pairs = outputs.join(refs.withColumnRenamed("tokens", "ref_tokens"), "item_id")
    out_counts = gram_counts(outputs, ["output_id", "item_id"], "tokens", [1, 2])
    ref_counts = gram_counts(refs, ["item_id", "ref_id"], "tokens", [1, 2]).withColumnRenamed("c", "rc")
    overlap = out_counts.join(ref_counts, ["item_id", "n", "gram"]).groupBy("output_id", "ref_id").agg(
        *[F.sum(F.when(F.col("n") == n, F.least("c", "rc"))).alias(f"o{n}") for n in (1, 2)])
    scored = pairs.join(overlap, ["output_id", "ref_id"], "left").select(
        "output_id", group,
        _f(F.coalesce("o1", F.lit(0)), F.size("tokens"), F.size("ref_tokens")).alias("r1"),
        _f(F.coalesce("o2", F.lit(0)), F.greatest(F.size("tokens") - 1, F.lit(0)),
           F.greatest(F.size("ref_tokens") - 1, F.lit(0))).alias("r2"),
        _f(lcs_length("tokens", "ref_tokens"), F.size("tokens"), F.size("ref_tokens")).alias("rl"))
    best = scored.groupBy("output_id", group).agg(F.max("r1").alias("r1"), F.max("r2").alias("r2"),
                                                  F.max("rl").alias("rl"))
    return best.groupBy(group).agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("r1").alias("rouge1"),
                                   F.avg("r2").alias("rouge2"), F.avg("rl").alias("rougeL"))


def row_perplexity(logprobs: Column) -> tuple[Column, Column, Column]:
    """``(perplexity, sum, count)`` of the non-NULL log-probabilities of a row."""
    vals = F.filter(logprobs, lambda x: x.isNotNull())
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x)
    count = F.size(vals)
    return F.exp(-total / count), total, count


def pass_at_k(n: Column, c: Column, k: int) -> Column:
    """Unbiased pass@k, ``1 - C(n-c, k) / C(n, k)``, as a running product; 1 when ``n - c < k``."""
    ratio = F.aggregate(F.sequence(F.lit(0), F.lit(k - 1)), F.lit(1.0),
                        lambda acc, i: acc * (n - c - i) / (n - i))
    return F.when(n - c < k, F.lit(1.0)).otherwise(1 - ratio)
