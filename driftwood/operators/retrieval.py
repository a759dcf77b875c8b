"""Retrieval corpora: text extraction, chunking, link closure, incremental embedding and index upserts."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from functools import reduce
from operator import or_
from urllib.parse import urldefrag, urljoin

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from driftwood.functions.text import stripped
from driftwood.session import cut_lineage

# Character references decoded in extracted page text; the ampersand goes last so nothing is decoded twice.
HTML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")]


def html_title(html: Column) -> Column:
    """Text of the first ``<title>`` element, trimmed; '' without one."""
    return stripped(F.regexp_extract(html, r"(?is)<title\b[^>]*>(.*?)</title\s*>", 1))


def html_text(html: Column) -> Column:
    """Plain text: scripts, styles and comments dropped, other tags blanked, entities decoded, blanks collapsed."""
    t = F.regexp_replace(html, r"(?is)<script\b[^>]*>.*?</script\s*>", " ")
    t = F.regexp_replace(t, r"(?is)<style\b[^>]*>.*?</style\s*>", " ")
    t = F.regexp_replace(t, r"(?s)<!--.*?-->", " ")
    t = F.regexp_replace(t, r"<[^>]*>", " ")
    for ent, ch in HTML_ENTITIES:
        t = F.replace(t, F.lit(ent), F.lit(ch))
    return F.trim(F.regexp_replace(t, r"(?U)\s+", " "))


def chunk_tokens(text: Column, size: int = 768, overlap: int = 0) -> Column:
    """``array<struct<chunk_index, tokens>>``: windows of ``size`` blank-separated tokens stepping ``size - overlap``."""
    if overlap >= size:
        raise ValueError("overlap must be smaller than the chunk size")
    step = size - overlap
    toks = F.filter(F.split(F.coalesce(text, F.lit("")), " "), lambda t: t != "")
    n = F.size(toks)
    count = F.when(n == 0, F.lit(0)).when(n <= size, F.lit(1)).otherwise(
        1 + F.ceil((n - size) / F.lit(step)).cast("int"))
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.struct(
        i.cast("int").alias("chunk_index"), F.slice(toks, i * step + 1, size).alias("tokens")))).otherwise(
        F.array().cast("array<struct<chunk_index:int,tokens:array<string>>>"))


#: Kinds of places where a chunk may end, best first.
BOUNDARIES = ("paragraph", "line", "sentence", "word")


def _cut(text: str, size: int) -> list[tuple[int, str, int, str]]:
    """One text as (chunk_index, content, n_tokens, boundary)."""
    tokens = [(m.start(), m.end()) for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    # What follows each token, as one digit: the place of its kind in BOUNDARIES.
    newlines = [text.count("\n", end, start) for (_, end), (start, _) in zip(tokens, tokens[1:])]
    after = "".join("0" if n > 1 else "1" if n else "2" if text[end - 1] in ".!?" else "3" for n, (_, end) in zip(newlines, tokens))
    chunks, at = [], 0
    while at < len(tokens):
        last, boundary = len(tokens) - 1, "end"
        if len(tokens) - at > size:
            last, boundary = next((i, kind) for digit, kind in enumerate(BOUNDARIES)
                                  if (i := after.rfind(str(digit), at, at + size)) >= 0)
        chunks.append((len(chunks), text[tokens[at][0]:tokens[last][1]], last + 1 - at, boundary))
        at = last + 1
    return chunks


def boundary_chunks(texts: DataFrame, id_col: str, text: str = "text", size: int = 768) -> DataFrame:
    """Chunks of at most ``size`` tokens that end at the last paragraph, else line, else sentence, else word in reach.

    Tokens are runs between ASCII white space. Returns one row per chunk: ``id_col``, ``chunk_index``, ``content`` (the
    text from the first to the last token, unchanged), ``n_tokens`` and ``boundary`` (``end`` for the last chunk). NULL
    texts and texts without tokens have none.
    """
    if size < 1:
        raise ValueError("a chunk holds at least one token")

    @pandas_udf("array<struct<chunk_index: int, content: string, n_tokens: int, boundary: string>>")
    def cut(values: pd.Series) -> pd.Series:
        return values.map(lambda value: _cut(value or "", size))

    return texts.select(id_col, F.inline(cut(F.col(text))))


def _titled_chunks(texts: DataFrame, id_col: str, size: int, overlap: int) -> DataFrame:
    """Chunks of ``(id_col, url, title, _text)`` rows with ``Title: <title>`` prepended, ids ``<id>_<i>`` and hashes."""
    c = texts.select(id_col, "url", "title", F.explode(chunk_tokens(F.col("_text"), size, overlap)).alias("_c"))
    content = F.concat(F.lit("Title: "), F.col("title"), F.lit("\n\n"), F.array_join("_c.tokens", " "))
    return c.select(
        F.concat_ws("_", F.col(id_col).cast("string"), F.col("_c.chunk_index").cast("string")).alias("chunk_id"),
        id_col, "url", "title", content.alias("content"), F.size("_c.tokens").cast("int").alias("n_tokens"),
    ).withColumn("content_hash", F.sha2(F.col("content"), 256))


def crack_and_chunk(pages: DataFrame, id_col: str = "page_id", size: int = 768, overlap: int = 0) -> DataFrame:
    """Titled chunks of each page's text."""
    return _titled_chunks(pages.filter(F.col("html").isNotNull()).select(
        id_col, "url", html_title(F.col("html")).alias("title"), html_text(F.col("html")).alias("_text")),
        id_col, size, overlap)


DOCUMENT_EXTENSIONS = (".md", ".txt", ".html")


def chunk_files(files: DataFrame, base_url: str, extensions: tuple[str, ...] = DOCUMENT_EXTENSIONS, size: int = 768,
                overlap: int = 0, rewrite: tuple[str, str] | None = None) -> DataFrame:
    """Titled chunks of ``(path, content)`` files: web pages, Markdown and plain text, told apart by extension.

    A web page has its own title, a Markdown file its first top-level heading, any other file its name. The link is
    ``base_url`` and the path, changed by ``rewrite`` (pattern, replacement) where given.
    """
    path, content = F.col("path"), F.col("content")
    wanted = files.filter(reduce(or_, [path.endswith(e) for e in extensions]) & content.isNotNull())
    is_page, is_markdown = path.endswith(".html"), path.endswith(".md")
    title = (F.when(is_page, html_title(content))
             .when(is_markdown, stripped(F.regexp_extract(content, r"(?md)^# (.*)$", 1)))
             .otherwise(F.substring_index(path, "/", -1)))
    text = F.when(is_page, html_text(content)).otherwise(F.trim(F.regexp_replace(content, r"\s+", " ")))
    url = F.concat(F.lit(base_url), path)
    if rewrite:
        url = F.regexp_replace(url, *rewrite)
    return _titled_chunks(wanted.select("path", url.alias("url"), title.alias("title"), text.alias("_text")), "path", size,
                          overlap)


def _resolve(base: str | None, ref: str | None) -> str | None:
    if base is None or ref is None:
        return None
    try:
        return urldefrag(urljoin(base, ref))[0]
    except ValueError:
        return None


@pandas_udf(T.StringType())
def resolve_link(base: pd.Series, ref: pd.Series) -> pd.Series:
    """A link resolved against its page URL by the standard relative-reference rules, fragment removed."""
    return pd.Series([_resolve(b, r) for b, r in zip(base, ref)])


@pandas_udf(T.StringType())
def strip_fragment(url: pd.Series) -> pd.Series:
    return url.map(lambda u: None if u is None else urldefrag(u)[0])


def page_links(pages: DataFrame) -> DataFrame:
    """``(page_id, target)``: every ``href`` value of a page (either quote style, any case) resolved."""
    dq = F.regexp_extract_all(F.col("html"), F.lit(r"(?i)(?<![\w-])href\s*=\s*\"([^\"]*)\""), 1)
    sq = F.regexp_extract_all(F.col("html"), F.lit(r"(?i)(?<![\w-])href\s*=\s*'([^']*)'"), 1)
    refs = pages.filter(F.col("html").isNotNull()).select("page_id", "url", F.explode(F.concat(dq, sq)).alias("ref"))
    return refs.select("page_id", resolve_link(F.col("url"), F.col("ref")).alias("target")).filter(
        F.col("target").isNotNull()).distinct()


def link_closure(pages: DataFrame, seeds: list[int], depth: int = 1) -> DataFrame:
    """``(page_id, url, distance)`` of pages reachable from the seeds within ``depth`` links (-1: no limit).

    Breadth-first by joins: each level joins the frontier's links to the page table on URL and anti-joins what
    was already reached. Links are materialised once, and the reached set is checkpointed every level.
    """
    keyed = pages.select("page_id", "url", strip_fragment(F.col("url")).alias("_key"))
    links = cut_lineage(page_links(pages))
    reached = cut_lineage(keyed.filter(F.col("page_id").isin(list(seeds))).select(
        "page_id", F.lit(0).alias("distance")))
    frontier = reached
    level = 0
    while depth < 0 or level < depth:
        level += 1
        nxt = (frontier.select("page_id").join(links, "page_id").select(F.col("target").alias("_key"))
               .distinct().join(keyed, "_key").select("page_id").distinct()
               .join(reached.select("page_id"), "page_id", "left_anti")
               .withColumn("distance", F.lit(level)))
        nxt = cut_lineage(nxt)
        if nxt.limit(1).count() == 0:
            break
        reached = cut_lineage(reached.unionByName(nxt))
        frontier = nxt
    return reached.join(keyed.select("page_id", "url"), "page_id").select(
        "page_id", "url", F.col("distance").cast("int").alias("distance"))


def hashing_embedder(dim: int = 64) -> Callable[[pd.Series], pd.Series]:
    """A deterministic local embedding model: signed feature hashing of lower-cased words, L2-normalised."""
    def embed(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            words = (t or "").lower().split()
            h = np.fromiter((zlib.crc32(w.encode("utf-8")) for w in words), np.int64, len(words))
            v = np.bincount(h % dim, np.where((h >> 16) & 1, 1.0, -1.0), dim)
            n = np.linalg.norm(v)
            out.append((v / n if n else v).tolist())
        return pd.Series(out)
    return embed


def embed_column(text: Column, model: Callable[[pd.Series], pd.Series]) -> Column:
    """Apply a batch embedding model to a text column as an Arrow-batched pandas function."""
    return pandas_udf(model, T.ArrayType(T.DoubleType()))(text)


def embed_incremental(chunks: DataFrame, previous: DataFrame, model: Callable[[pd.Series], pd.Series]
                      ) -> DataFrame:
    """Vectors for the current chunks: reused where the content hash is unchanged, computed for the rest.

    Only chunks whose hash the previous index lacks go through the model (a left anti join), so unchanged
    content is never embedded twice.
    """
    prev = previous.select("content_hash", F.col("embedding").alias("_prev")).dropDuplicates(["content_hash"])
    known = chunks.join(prev, "content_hash", "inner").withColumnRenamed("_prev", "embedding")
    fresh = chunks.join(prev, "content_hash", "left_anti").withColumn("embedding",
                                                                      embed_column(F.col("content"), model))
    return known.withColumn("reused", F.lit(True)).unionByName(fresh.withColumn("reused", F.lit(False)))


def sync_index(current: DataFrame, incoming: DataFrame, key: str = "chunk_id") -> DataFrame:
    """The change set that turns ``current`` into ``incoming``: ``insert``, ``update``, ``delete`` or ``keep``.

    A full outer join on the id compares content hashes; the upserted index is the non-deleted rows.
    """
    c = current.select(key, F.col("content_hash").alias("_old"))
    j = incoming.join(c, key, "full_outer")
    action = (F.when(F.col("_old").isNull(), F.lit("insert"))
              .when(F.col("content_hash").isNull(), F.lit("delete"))
              .when(F.col("_old") != F.col("content_hash"), F.lit("update")).otherwise(F.lit("keep")))
    return j.withColumn("action", action).drop("_old")
