"""Batch inference over tables: request building, batched model calls with retries, response parsing.

The model is a caller-supplied factory returning a callable that maps a list of request dicts to a list of
``(http_status, response_dict)``. It is created once per task inside ``mapInPandas``, so a loaded model or client
is reused for every batch of the partition. Results are rows, failures included; persist them before reuse, or
every downstream action calls the model again.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

SLOT = "###"
# HTTP statuses worth another attempt: throttling, timeouts, forbidden bursts and server errors.
RETRY_STATUSES = {403, 408, 424, 429}
REDACTED = "REDACTED"
# Members of a logged request that hold prompt text.
PROMPT_MEMBERS = ["input", "prompt", "transcript"]

RESULT_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("response", T.StringType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("latency_ms", T.LongType()),
])


def _slot_columns(template) -> list[str]:
    if isinstance(template, str):
        return [template[len(SLOT):]] if template.startswith(SLOT) else []
    if isinstance(template, dict):
        return [c for v in template.values() for c in _slot_columns(v)]
    if isinstance(template, list):
        return [c for v in template for c in _slot_columns(v)]
    return []


def _template_column(template) -> Column:
    if isinstance(template, str) and template.startswith(SLOT):
        return F.col(template[len(SLOT):])
    if isinstance(template, dict):
        return F.struct(*[_template_column(v).alias(k) for k, v in template.items()])
    if isinstance(template, list):
        return F.array(*[_template_column(v) for v in template])
    return F.lit(template)


def build_requests(df: DataFrame, template: dict, constants: dict | None = None, required: list[str] | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """``(requests, rejected)``: one JSON request per row from a template with ``###<column>`` slots.

    A slot takes the column's value (strings escaped, lists as arrays); a NULL slot removes the member holding it,
    as ``to_json`` drops NULL fields. ``constants`` become extra top-level members. Rows where a slot inside a
    ``required`` member is NULL are returned in ``rejected`` instead.
    """
    full = dict(template)
    full.update(constants or {})
    body = F.to_json(_template_column(full))
    need = [c for r in (required or []) for c in _slot_columns(template.get(r))]
    broken = F.lit(False)
    for c in need:
        broken = broken | F.col(c).isNull()
    tagged = df.withColumn("request", body).withColumn("_broken", broken)
    return tagged.filter(~F.col("_broken")).drop("_broken"), tagged.filter("_broken").drop("_broken", "request")


def scorer(model_factory: Callable[[], Callable], batch_size: int = 8, retries: int = 3, backoff_s: float = 0.0
           ) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A ``mapInPandas`` function that sends ``(request_id, request)`` rows to the model in batches.

    Each batch is retried while some of its requests get a retriable status (403, 408, 424, 429 or 5xx); only
    those requests are sent again. Every input row yields exactly one result row.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for frame in frames:
            out = []
            for lo in range(0, len(frame), batch_size):
                chunk = frame.iloc[lo:lo + batch_size]
                ids = list(chunk["request_id"])
                reqs = [json.loads(r) for r in chunk["request"]]
                start = int(time.time() * 1000)
                results: dict[int, tuple[int, dict, int]] = {}
                todo = list(range(len(reqs)))
                attempt = 0
                while todo:
                    attempt += 1
                    answers = model([reqs[i] for i in todo])
                    again = []
                    for i, (code, resp) in zip(todo, answers):
                        results[i] = (int(code), resp, attempt)
                        if (code in RETRY_STATUSES or code >= 500) and attempt <= retries:
                            again.append(i)
                    todo = again
                    if todo and backoff_s:
                        time.sleep(backoff_s * attempt)
                end = int(time.time() * 1000)
                for i, rid in enumerate(ids):
                    code, resp, n = results[i]
                    out.append((rid, "SUCCESS" if code == 200 else "FAILURE", code, n, json.dumps(resp),
                                start, end, end - start))
            yield pd.DataFrame(out, columns=[f.name for f in RESULT_SCHEMA.fields])
    return run


def score(requests: DataFrame, model_factory: Callable[[], Callable], batch_size: int = 8, retries: int = 3,
          backoff_s: float = 0.0) -> DataFrame:
    """One result row per ``(request_id, request)`` row: status, HTTP status, attempts, response and timing."""
    return requests.select("request_id", "request").mapInPandas(
        scorer(model_factory, batch_size, retries, backoff_s), RESULT_SCHEMA)


def first_line_model() -> Callable[[list[dict]], list[tuple[int, dict]]]:
    """A deterministic local stand-in model: answers with the first line of the last user message."""
    def call(batch: list[dict]) -> list[tuple[int, dict]]:
        out = []
        for req in batch:
            msgs = req.get("messages") or []
            user = [m.get("content") or "" for m in msgs if isinstance(m, dict) and m.get("role") == "user"]
            text = (user[-1] if user else "").strip().split("\n")[0]
            prompt_tokens = sum(len(str(m.get("content") or "").split()) for m in msgs if isinstance(m, dict))
            out.append((200, {"choices": [{"message": {"role": "assistant", "content": text},
                                           "finish_reason": "stop"}],
                              "usage": {"prompt_tokens": prompt_tokens, "completion_tokens": len(text.split()),
                                        "total_tokens": prompt_tokens + len(text.split())}}))
        return out
    return call


def response_fields(response: Column) -> dict[str, Column]:
    """Content, finish reason and token usage of a chat-completion response."""
    return {
        "content": F.get_json_object(response, "$.choices[0].message.content"),
        "finish_reason": F.get_json_object(response, "$.choices[0].finish_reason"),
        "prompt_tokens": F.get_json_object(response, "$.usage.prompt_tokens").try_cast("bigint"),
        "completion_tokens": F.get_json_object(response, "$.usage.completion_tokens").try_cast("bigint"),
        "total_tokens": F.get_json_object(response, "$.usage.total_tokens").try_cast("bigint"),
    }


def merge_segments(results: DataFrame) -> DataFrame:
    """One row per request: pieces of a segmented completion concatenated in segment order.

    Prompt tokens come from the first piece and the total from the last; completion tokens are their difference.
    Unsegmented requests keep their own usage. Pieces of one request are few, so they are gathered per request.
    """
    f = response_fields(F.col("response"))
    pieces = results.select("request_id", "segment", "request", "http_status", "response", *[
        v.alias(k) for k, v in f.items()])
    seg = pieces.filter(F.col("segment").isNotNull()).groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("segment", "content", "prompt_tokens", "total_tokens",
                                             "finish_reason", "http_status", "request"))).alias("_p"))
    first, last = F.element_at("_p", 1), F.element_at("_p", -1)
    merged = seg.select(
        "request_id", first["request"].alias("request"), last["http_status"].alias("http_status"),
        F.array_join(F.transform("_p", lambda p: F.coalesce(p["content"], F.lit(""))), "").alias("content"),
        last["finish_reason"].alias("finish_reason"),
        first["prompt_tokens"].alias("prompt_tokens"),
        (last["total_tokens"] - first["prompt_tokens"]).alias("completion_tokens"))
    single = pieces.filter(F.col("segment").isNull()).select(
        "request_id", "request", "http_status", "content", "finish_reason", "prompt_tokens", "completion_tokens")
    return single.unionByName(merged)


def labelled_status(http_status: Column, finish_reason: Column) -> Column:
    """``safety_blocked`` for content-filtered answers, ``success`` for other 200s, else ``failure``."""
    return (F.when(finish_reason == "content_filter", F.lit("safety_blocked"))
            .when(http_status == 200, F.lit("success")).otherwise(F.lit("failure")))


def success_ratio(rows: DataFrame) -> float:
    """(success + safety_blocked) / requests."""
    r = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") != "failure").alias("ok")).first()
    return 0.0 if not r["n"] else r["ok"] / r["n"]


def _without_content(value):
    """A JSON value with every ``content`` member at any depth replaced."""
    if isinstance(value, dict):
        return {k: REDACTED if k == "content" else _without_content(v) for k, v in value.items()}
    return [_without_content(v) for v in value] if isinstance(value, list) else value


def _redact(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        body = json.loads(text)
    except (ValueError, TypeError):
        return REDACTED
    if not isinstance(body, dict):
        return REDACTED
    if "messages" in body:
        body["messages"] = _without_content(body["messages"])
    for k in PROMPT_MEMBERS:
        if k in body:
            body[k] = REDACTED
    return json.dumps(body, ensure_ascii=False)


@pandas_udf(T.StringType())
def redact_request(requests: pd.Series) -> pd.Series:
    """The request JSON with message contents and prompt members replaced; unparsable requests fully replaced."""
    return requests.map(_redact)


def pack_batches(df: DataFrame, position: str, n: int, id_col: str) -> DataFrame:
    """Batches of ``n`` consecutive positions: ``(batch_id, <id_col>s in order, n_inputs)``."""
    b = df.withColumn("batch_id", F.floor(F.col(position) / n).cast("bigint"))
    return b.groupBy("batch_id").agg(F.array_sort(F.collect_list(F.struct(position, id_col))).alias("_m")).select(
        "batch_id", F.transform("_m", lambda m: m[id_col]).alias(f"{id_col}s"),
        F.size("_m").cast("int").alias("n_inputs"))


def unbatch(batches: DataFrame, ids: str, results: str) -> DataFrame:
    """One row per input from ``(batch_id, ids, results)``: result ``j`` belongs to ``ids[j]``, not to arrival order."""
    return batches.select("batch_id", F.posexplode(F.arrays_zip(F.col(ids).alias("id"), F.col(results).alias("r")))
                          .alias("index", "z")).select("batch_id", "index", "z.id", "z.r")


# Marker of the summary sections that a summarising teacher writes; the last one holds the answer.
SUMMARY_MARK = "Denser_Summary"

CHAT_SCHEMA = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("turn", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("answer_key", T.StringType()),
    T.StructField("status", T.StringType()),
])


def answer_key(reply: str | None) -> str | None:
    """The answer a teacher reply commits to: a JSON ``answer`` member, else the last summary section, else the
    whole reply."""
    if reply is None:
        return None
    try:
        body = json.loads(reply)
        if isinstance(body, dict) and "answer" in body:
            return str(body["answer"])
    except ValueError:
        pass
    if SUMMARY_MARK in reply:
        return reply.rsplit(SUMMARY_MARK, 1)[1].lstrip(" :\n").strip()
    return reply.strip()


def distiller(teacher_factory: Callable[[], Callable]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A ``mapInPandas`` function over ``(conv_id, messages)`` rows that regenerates every assistant turn.

    The teacher sees the conversation up to each assistant turn (with earlier turns already regenerated) and
    returns ``(status, reply)``; a conversation with any failed turn is marked ``failed``.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        teacher = teacher_factory()
        for frame in frames:
            out = []
            for conv_id, messages in zip(frame["conv_id"], frame["messages"]):
                history, rows, ok = [], [], True
                for m in messages:
                    role, text, turn = m["role"], m["text"], m["turn"]
                    if role == "assistant":
                        code, reply = teacher(history)
                        ok = ok and code == 200
                        text = reply if code == 200 else None
                        rows.append([conv_id, turn, role, text, answer_key(text)])
                    else:
                        rows.append([conv_id, turn, role, text, None])
                    history.append({"role": role, "content": text})
                status = "success" if ok else "failed"
                out.extend(r + [status] for r in rows)
            yield pd.DataFrame(out, columns=CHAT_SCHEMA.fieldNames())
    return run


def echo_teacher() -> Callable[[list[dict]], tuple[int, str]]:
    """A deterministic local stand-in teacher: answers with a JSON reasoning and the last word of the question."""
    def call(history: list[dict]) -> tuple[int, str]:
        user = [h["content"] or "" for h in history if h["role"] == "user"]
        words = (user[-1] if user else "").split()
        return 200, json.dumps({"chain_of_thought": f"The question has {len(words)} words.",
                                "answer": words[-1] if words else ""})
    return call


QA_SCHEMA = T.StructType([
    T.StructField("chunk_id", T.StringType()),
    T.StructField("qa_type", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("answer", T.StringType()),
])
QA_TYPES = ["short", "long", "summary", "boolean"]


def question_writer(generator_factory: Callable[[], Callable]):
    """A ``mapInPandas`` function over ``(chunk_id, content)`` rows: one question and answer per type and chunk."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gen = generator_factory()
        for frame in frames:
            out = []
            for cid, content in zip(frame["chunk_id"], frame["content"]):
                for kind in QA_TYPES:
                    q, a = gen(content or "", kind)
                    out.append((cid, kind, q, a))
            yield pd.DataFrame(out, columns=QA_SCHEMA.fieldNames())
    return run


def extractive_generator() -> Callable[[str, str], tuple[str, str]]:
    """A deterministic local stand-in question writer that quotes the chunk itself."""
    def call(text: str, kind: str) -> tuple[str, str]:
        body = text.split("\n\n", 1)[-1]
        words = body.split()
        first = " ".join(words[:8])
        if kind == "short":
            return f"Which word follows '{' '.join(words[:2])}'?", words[2] if len(words) > 2 else ""
        if kind == "long":
            return "What does the passage say first?", " ".join(words[:40])
        if kind == "summary":
            return "Summarise the passage.", first
        return f"Does the passage mention '{words[-1] if words else ''}'?", "yes"
    return call
