"""Benchmark jobs over a folder of tables: dataset sampling and preparation, prompts and answer evaluation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.text import is_blank, stripped
from driftwood.operators import datasets as DS
from driftwood.operators import textmetrics as TM
from driftwood.operators.joins import align_by_position
from driftwood.session import cut_lineage
from driftwood.sources.files import read_named, write_table

log = logging.getLogger(__name__)

DEFAULT_SYSTEM = "Answer with the letter of the correct choice."
# Prompt pattern, output pattern and number of examples of each dataset.
ASKED, ANSWER = "Question: {{question}}", "\nAnswer:"
PATTERNS = {
    "arith_word": (ASKED + ANSWER, " {{answers[0]}}", 1),
    "mcq_science": (ASKED + "\nA. {{choices[0]}}\nB. {{choices[1]}}\nC. {{choices[2]}}\nD. {{choices[3]}}" + ANSWER, " {{answers[0]}}", 1),
    "reading_qa": ("{{context}}\n" + ASKED + ANSWER, " {{answers[0]}}", 1),
    "news_summary": ("{{context}}\nSummary:", " {{answers[0]}}", 1),
    "code_fn": ("{{question}}", " {{answers[0]}}", 0),
}
# Class index of each answer letter.
ANSWER_INDEX = {"A": 0, "B": 1, "C": 2, "D": 3}
# Datasets whose answers are short texts scored by exact match and token F1.
QA_DATASETS = ["arith_word", "mcq_science", "reading_qa"]


def items(spark: SparkSession, tables: str) -> DataFrame:
    return read_named(spark, tables, "bench_items")


def outputs(spark: SparkSession, tables: str) -> DataFrame:
    """Model outputs, a repeated identical row counted once."""
    return read_named(spark, tables, "model_outputs").dropDuplicates(["output_id"])


def sample_dataset(spark: SparkSession, tables: str, style: str = "head", n: int | None = 100,
                   ratio: float | None = None, seed: int = 0) -> DataFrame:
    """Items sampled per dataset by head, tail, seeded random or cyclic duplication."""
    df = items(spark, tables).select("dataset", "item_id")
    return DS.sample(df, "dataset", "item_id", style, n, ratio, seed).select("dataset", "sample_pos", "item_id")


def split_train_validation(spark: SparkSession, tables: str, ratio: float = 0.8) -> DataFrame:
    """The first ``floor(ratio x n)`` items in id order train, the rest validate."""
    return DS.split_by_position(items(spark, tables).select("item_id"), "item_id", ratio)


def chat_prompts(spark: SparkSession, tables: str, system: str = DEFAULT_SYSTEM, prefix: str | None = None
                 ) -> DataFrame:
    """Chat messages for multiple-choice items: system text, then the question with lettered choices."""
    mcq = items(spark, tables).filter((F.col("dataset") == "mcq_science") & F.col("question").isNotNull())
    return mcq.select("item_id", DS.chat_messages(F.col("question"), F.col("choices"), system, prefix)
                      .alias("messages"), F.col("answer_key").alias("ground_truth"))


def prompt_crafting(spark: SparkSession, tables: str, dataset: str = "mcq_science", n_shots: int = 3,
                    seed: int = 0) -> DataFrame:
    """Few-shot completion prompts for a dataset's test items, shots drawn by seed from its dev split."""
    inputs, pool = _inputs_and_pool(spark, tables, dataset)
    shots = DS.assign_shots(inputs.select("item_id"), pool.select("item_id", "question", "answer_key"), "item_id", n_shots, seed)
    return DS.completion_prompts(inputs.select("item_id", "question", "answer_key"), shots, "item_id",
                                 "question", "answer_key")


def _inputs_and_pool(spark: SparkSession, tables: str, dataset: str) -> tuple[DataFrame, DataFrame]:
    """A dataset's test items with a question, and its dev items with a question and an answer key."""
    asked = items(spark, tables).filter((F.col("dataset") == dataset) & F.col("question").isNotNull())
    return asked.filter(F.col("split") == "test"), asked.filter((F.col("split") == "dev") & F.col("answer_key").isNotNull())


def chat_prompt_crafting(spark: SparkSession, tables: str, dataset: str = "mcq_science", n_shots: int = 3, seed: int = 0,
                         system: str = DEFAULT_SYSTEM, prefix: str = "", labels: dict[str, str] | None = None) -> DataFrame:
    """Few-shot chats for a dataset's test items, shots drawn by seed from its dev split."""
    question = F.concat(stripped(F.col("question")), DS.lettered_choices(F.col("choices"))).alias("text")
    inputs, pool = (side.select("item_id", question, "answer_key") for side in _inputs_and_pool(spark, tables, dataset))
    shots = DS.assign_shots(inputs.select("item_id"), pool, "item_id", n_shots, seed)
    return DS.chat_shot_prompts(inputs, shots, "item_id", "text", "answer_key", system, prefix, labels)


def benchmark_prompts(spark: SparkSession, tables: str, patterns: dict[str, tuple[str, str, int]] | None = None, seed: int = 0,
                      prefix: str = "", labels: dict[str, str] | None = None) -> DataFrame:
    """Completion prompts for the test items of every dataset, each from its own patterns, with examples from its dev items.

    ``patterns`` gives prompt pattern, output pattern and number of shots per dataset. A dataset whose dev items are fewer
    than its shots is refused: it has no rows, and a warning names it.
    """
    table = items(spark, tables)
    found = None
    for dataset, (prompt, output, n_shots) in (patterns or PATTERNS).items():
        rows = table.filter(F.col("dataset") == dataset)
        try:
            prompts = DS.patterned_prompts(rows.filter(F.col("split") == "test"), rows.filter(F.col("split") == "dev"), "item_id",
                                           prompt, output, n_shots, seed, prefix, labels)
        except DS.SmallPool as refused:
            log.warning("no prompts for %s: %s", dataset, refused)
            continue
        prompts = prompts.withColumn("dataset", F.lit(dataset))
        found = prompts if found is None else found.union(prompts)
    columns = "item_id bigint, dataset string, prompt string, completion string, prompt_length int, shot_ids array<bigint>"
    return spark.createDataFrame([], columns) if found is None else found.select(
        "item_id", "dataset", "prompt", "completion", "prompt_length", "shot_ids")


def benchmark_prompts_job(spark: SparkSession, tables: str, out: str, **kw) -> None:
    """Write the prompts in one folder per dataset, and the datasets that were refused."""
    prompts = benchmark_prompts(spark, tables, **kw)
    prompts.write.mode("overwrite").partitionBy("dataset").json(f"{out}/prompts")
    refused = items(spark, tables).select("dataset").distinct().join(prompts.select("dataset").distinct(), "dataset", "left_anti")
    write_table(refused, f"{out}/refused", "jsonl")


def dialogue_questions(spark: SparkSession, tables: str) -> DataFrame:
    """The last answerable question of every conversation, with its answer, context and the questions before it."""
    return DS.last_questions(read_named(spark, tables, "conversations"))


def dialogue_questions_job(spark: SparkSession, tables: str, out: str) -> None:
    write_table(dialogue_questions(spark, tables), out, "jsonl")


def chat_prompt_crafting_job(spark: SparkSession, tables: str, out: str, **kw) -> None:
    """Write the chats as JSON records."""
    write_table(chat_prompt_crafting(spark, tables, **kw), out, "jsonl")


def prompt_crafting_job(spark: SparkSession, tables: str, out: str, **kw) -> None:
    """Write the prompts as JSON records and their checksum with row count and prompt length statistics."""
    prompts = prompt_crafting(spark, tables, **kw)
    write_table(prompts, f"{out}/prompts", "jsonl")
    write_table(DS.fingerprint(spark.read.json(f"{out}/prompts"), "prompt_length"), f"{out}/checksum", "jsonl")


def normalize_benchmark(spark: SparkSession, tables: str, seed: int = 0) -> DataFrame:
    """Dataset recipes: bracket tags stripped, choices shuffled and lettered, boxed maths answers normalised.

    Multiple-choice items get their choices in a seeded order with the answer letter moved along; reading items
    keep the last line of their question (``dialogue_questions`` keeps whole histories); arithmetic answers lose their ``\\boxed{}`` wrapper and
    thousands separators.
    """
    bi = items(spark, tables)
    q = F.trim(F.regexp_replace(F.regexp_replace(F.coalesce("question", F.lit("")), r"\[[^\]]*\]", " "),
                                r"\s+", " "))
    idx = F.col("answer_key").isNotNull() & F.col("answer_key").isin(*ANSWER_INDEX)
    letter_at = F.expr("cast(array_position(array('A','B','C','D'), answer_key) as int)")
    correct = F.when(idx, F.try_element_at("choices", letter_at))
    keyed = F.transform("choices", lambda c, i: F.struct(DS.seeded_hash(seed, F.col("item_id"), i).alias("h"),
                                                         c.alias("c")))
    shuffled = F.transform(F.array_sort(keyed), lambda s: s["c"])
    new_key = F.char(F.lit(64) + F.array_position(shuffled, correct).cast("int"))
    first = F.try_element_at("answers", F.lit(1))
    boxed = F.coalesce(DS.last_boxed(first), first)
    arith = F.regexp_replace(stripped(boxed), r"(?<=\d),(?=\d{3})", "")
    lines = F.filter(F.split(F.coalesce("question", F.lit("")), "\n"), lambda ln: ~is_blank(ln))
    return bi.select(
        "item_id", "dataset",
        F.when(F.col("dataset") == "reading_qa", stripped(F.try_element_at(lines, F.lit(-1)))).otherwise(q).alias("question"),
        F.when(F.col("dataset") == "mcq_science", shuffled).alias("choices"),
        F.when((F.col("dataset") == "mcq_science") & correct.isNotNull(), new_key).otherwise(F.col("answer_key"))
        .alias("answer_key"),
        F.when(F.col("dataset") == "arith_word", arith).otherwise(first).alias("answer"))


def extract_code(spark: SparkSession, tables: str) -> DataFrame:
    """Runnable programs and test programs from raw code generations; nothing is executed."""
    code = items(spark, tables).filter(F.col("dataset") == "code_fn").select("item_id", "question", "answers")
    j = outputs(spark, tables).join(code, "item_id")
    program, test_program = DS.code_program(F.col("raw_output"), F.col("question"), F.col("answers"))
    return j.select("output_id", program.alias("program"), test_program.alias("test_program"))


def token_windows(spark: SparkSession, tables: str, max_len: int = 256, stride: int = 128) -> DataFrame:
    """Overlapping fixed-length token windows of every document."""
    docs = read_named(spark, tables, "documents").select("doc_id", "text")
    w = docs.select("doc_id", F.explode(DS.token_windows(F.col("text"), max_len, stride)).alias("w"))
    return w.select("doc_id", "w.window_index", "w.tokens", F.size("w.tokens").cast("int").alias("n_tokens"))


def drop_empty_items(spark: SparkSession, tables: str) -> DataFrame:
    """Items with a non-blank question and at least one reference answer."""
    from driftwood.operators.features import drop_empty_rows

    return drop_empty_rows(items(spark, tables), ["question", "answers"]).select("item_id", "dataset", "question")


def reshape_bench_records(spark: SparkSession, tables: str) -> DataFrame:
    """Multiple-choice items as training records, the answer letter mapped to a class index."""
    mapping = F.create_map(*[x for k, v in ANSWER_INDEX.items() for x in (F.lit(k), F.lit(v))])
    mcq = items(spark, tables).filter(F.col("dataset") == "mcq_science")
    return mcq.select("item_id", "question", "choices",
                      F.try_element_at(mapping, F.col("answer_key")).cast("int").alias("label"))


def extracted_answers(spark: SparkSession, tables: str) -> DataFrame:
    """Per output of a short-answer dataset: the extracted answer and its exact match and token F1."""
    bi = items(spark, tables).filter(F.col("dataset").isin(QA_DATASETS) & (F.size("answers") > 0)) \
        .select("item_id", "dataset", "answers")
    j = outputs(spark, tables).join(bi, "item_id")
    j = j.withColumn("prediction", DS.extracted_answer(F.col("dataset"), F.col("raw_output")))
    return DS.answer_scores(j, "prediction", "answers").select(
        "output_id", "item_id", "dataset", "model", "prediction", "exact_match", "f1")


def benchmark_answer_eval(spark: SparkSession, tables: str) -> DataFrame:
    """Exact match and token F1 of extracted answers, per dataset and model."""
    return extracted_answers(spark, tables).groupBy("dataset", "model").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("exact_match").alias("exact_match"),
        F.avg("f1").alias("f1"))


def benchmark_answer_eval_job(spark: SparkSession, tables: str, out: str) -> None:
    write_table(extracted_answers(spark, tables), f"{out}/answers")
    write_table(benchmark_answer_eval(spark, tables), f"{out}/metrics")


# How answers are found in the generations of each dataset; the others are taken as they are.
EXTRACTIONS = {
    "arith_word": DS.Extraction(number="last"),
    "mcq_science": DS.Extraction(prefixes=("Answer: ",), candidates=("A", "B", "C", "D")),
}


def postprocess_inferences(spark: SparkSession, tables: str, extractions: dict[str, DS.Extraction] | None = None
                           ) -> DataFrame:
    """The answer in every raw generation, next to the item's first reference answer."""
    settings = EXTRACTIONS if extractions is None else extractions
    bi = items(spark, tables).select("item_id", "dataset", "question", F.try_element_at("answers", F.lit(1)).alias("_truth"))
    raw = F.col("raw_output")
    answers = [F.when(F.col("dataset") == name, F.struct(e.answer(raw, F.col("question")).alias("text")))
               for name, e in settings.items()]
    return outputs(spark, tables).join(bi, "item_id", "left").select(
        "output_id", "item_id", "model", F.coalesce(*answers, F.struct(raw.alias("text"))).text.alias("prediction"),
        F.coalesce("_truth", F.lit("")).alias("ground_truth"))


def postprocess_inferences_job(spark: SparkSession, tables: str, out: str, extractions=None) -> None:
    """Write the predictions with their ground truth."""
    write_table(postprocess_inferences(spark, tables, extractions), out)


def _summaries(spark: SparkSession, tables: str):
    bi = items(spark, tables).filter((F.col("dataset") == "news_summary") & (F.size("answers") > 0))
    refs = bi.select("item_id", F.posexplode("answers").alias("ref_id", "ref")).select(
        "item_id", "ref_id", TM.word_tokens(F.col("ref")).alias("tokens"))
    outs = outputs(spark, tables).join(bi.select("item_id"), "item_id").select(
        "output_id", "item_id", "model", TM.word_tokens(F.col("raw_output")).alias("tokens"))
    return outs, refs


def bleu_score(spark: SparkSession, tables: str) -> DataFrame:
    """Corpus BLEU-1 to BLEU-4 of generated summaries per model."""
    outs, refs = _summaries(spark, tables)
    return TM.corpus_bleu(outs, refs, "model")


def rouge_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Mean ROUGE-1, ROUGE-2 and ROUGE-L F-measures of generated summaries per model."""
    outs, refs = _summaries(spark, tables)
    return TM.rouge(outs, refs, "model")


def output_perplexities(spark: SparkSession, tables: str) -> DataFrame:
    """Per output with log-probabilities: perplexity, their sum and count."""
    o = outputs(spark, tables)
    ppl, total, count = TM.row_perplexity(F.col("token_logprobs"))
    return o.select("output_id", "model", ppl.alias("perplexity"), total.alias("_sum"), count.alias("_n")) \
        .filter(F.col("_n") > 0)


def perplexity(spark: SparkSession, tables: str) -> DataFrame:
    """Mean per-output perplexity and pooled perplexity per model."""
    return output_perplexities(spark, tables).groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_outputs"), F.avg("perplexity").alias("mean_row_perplexity"),
        F.exp(-F.sum("_sum") / F.sum("_n")).alias("pooled_perplexity"))


def perplexity_job(spark: SparkSession, tables: str, out: str) -> None:
    write_table(output_perplexities(spark, tables).drop("_sum", "_n"), f"{out}/outputs")
    write_table(perplexity(spark, tables), f"{out}/metrics")


def pass_at_k(spark: SparkSession, tables: str, ks: tuple[int, ...] = (1, 5)) -> DataFrame:
    """Unbiased pass@k of code generations from recorded test outcomes, per model and k."""
    code = items(spark, tables).filter(F.col("dataset") == "code_fn").select("item_id")
    per_item = (outputs(spark, tables).filter(F.col("passed").isNotNull()).join(code, "item_id")
                .groupBy("item_id", "model").agg(F.count(F.lit(1)).alias("n"),
                                                 F.count_if("passed").alias("c")))
    per_k = per_item.select("model", "n", "c", F.explode(F.array(*[F.lit(k) for k in ks])).alias("k"))
    scored = per_k.filter(F.col("n") >= F.col("k"))
    parts = [scored.filter(F.col("k") == k).withColumn("p", TM.pass_at_k(F.col("n"), F.col("c"), k)) for k in ks]
    allk = parts[0]
    for p in parts[1:]:
        allk = allk.unionByName(p)
    return allk.groupBy("model", F.col("k").cast("int").alias("k")).agg(
        F.avg("p").alias("pass_at_k"), F.count(F.lit(1)).cast("bigint").alias("n_items"))


def model_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Models ranked per dataset by its own accuracy measure, and overall by the mean over all datasets.

    Only models with a result in every dataset rank overall. Accuracies within 1e-9 share a rank.
    """
    answers = benchmark_answer_eval(spark, tables)
    exact = F.col("dataset") != "reading_qa"
    parts = [answers.select("dataset", "model", F.when(exact, "exact_match").otherwise("f1").alias("metric_name"),
                            F.when(exact, F.col("exact_match")).otherwise(F.col("f1")).alias("accuracy"), "n"),
             pass_at_k(spark, tables, (1,)).select(F.lit("code_fn"), "model", F.lit("pass@1"), "pass_at_k", "n_items"),
             rouge_scores(spark, tables).select(F.lit("news_summary"), "model", F.lit("rougeL"), "rougeL", "n")]
    scored = cut_lineage(parts[0].union(parts[1]).union(parts[2]))
    datasets = scored.select("dataset").distinct().count()
    overall = scored.groupBy("model").agg(F.count(F.lit(1)).alias("found"), F.avg("accuracy").alias("accuracy"), F.sum("n").alias("n"))
    board = scored.union(overall.filter(F.col("found") == datasets).select(F.lit("overall"), "model", F.lit("mean"), "accuracy", "n"))
    better = F.expr("count(1) OVER (PARTITION BY dataset ORDER BY accuracy DESC "
                    "RANGE BETWEEN UNBOUNDED PRECEDING AND 1e-9 PRECEDING)")
    return board.withColumn("rank", (1 + better).cast("int"))


def model_leaderboard_job(spark: SparkSession, tables: str, out: str) -> None:
    write_table(model_leaderboard(spark, tables), out, "jsonl")


def align_predictions(spark: SparkSession, tables: str, model: str = "gen-large-2") -> DataFrame:
    """One model's first samples paired with benchmark items by position, the shorter side padded."""
    preds = outputs(spark, tables).filter((F.col("model") == model) & (F.col("sample_no") == 0)).select(
        "output_id", F.col("raw_output").alias("prediction"))
    truth = items(spark, tables).select("item_id", F.try_element_at("answers", F.lit(1)).alias("ground_truth"))
    return align_by_position(preds, ["output_id"], truth, ["item_id"]).select(
        "position", "output_id", "prediction", "item_id", "ground_truth")


def validate_distillation_data(spark: SparkSession, tables: str) -> DataFrame:
    """One shape error per bad conversation; good conversations give no row."""
    return DS.conversation_errors(read_named(spark, tables, "conversations"))


def validate_distillation_data_job(spark: SparkSession, tables: str, out: str, min_valid: int = 65) -> None:
    """Write the errors and fail when fewer than ``min_valid`` conversations are good."""
    errors = validate_distillation_data(spark, tables)
    write_table(errors, out)
    total = read_named(spark, tables, "conversations").select("conv_id").distinct().count()
    good = total - spark.read.parquet(out).count()
    if good < min_valid:
        raise ValueError(f"only {good} conversations are valid, {min_valid} are needed")


def distill_conversations(spark: SparkSession, tables: str, teacher_factory=None, min_ratio: float = 0.0
                          ) -> DataFrame:
    """Assistant turns regenerated by a teacher model, with the answer key of each reply; failed chats dropped.

    Only conversations that pass the shape rules are distilled. Fails when the share of successful
    conversations is below ``min_ratio``.
    """
    from driftwood.operators import inference as INF

    conv = read_named(spark, tables, "conversations")
    good = conv.join(DS.conversation_errors(conv), "conv_id", "left_anti")
    chats = good.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
                                        .alias("messages"))
    out = chats.mapInPandas(INF.distiller(teacher_factory or INF.echo_teacher), INF.CHAT_SCHEMA)
    if min_ratio > 0:
        # Written once, so that the teacher is not asked again for the result.
        out = cut_lineage(out)
        r = out.groupBy("conv_id").agg(F.first("status").alias("s")).agg(
            F.avg((F.col("s") == "success").cast("double")).alias("ok")).first()["ok"] or 0.0
        if r < min_ratio:
            raise ValueError(f"only {r:.1%} of conversations were distilled, {min_ratio:.1%} are needed")
    return out.filter(F.col("status") == "success").drop("status")
