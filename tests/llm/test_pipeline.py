"""The pipeline on a small folder of tables. All texts are made up for the test."""

import random

import corpus_pipeline


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices([f"{a}{b}" for a in "bdfgklmnprst" for b in ("al", "en", "or", "im")], k=n))


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    clean = {i: prose(i) for i in range(200)}
    toxic = {i: prose(i, 20) + " blorkish " + prose(-i, 20) for i in range(200, 260)}
    copied = {300: clean[3], 301: clean[3], 302: clean[4] + " more", 303: None, 304: ""}
    rows = [(i, t, f"s{i % 3}" if i % 7 else None) for i, t in (clean | toxic | copied).items()]
    rows += [(5, clean[5], "s2"), (None, prose(900), "s1"), (None, prose(901), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "*", "1 slot", "'x' score", "2 n_shingles", "true kept")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 200)) for i in range(0, 240, 2)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        left[name] = sorted((r.doc_id for r in docs.collect()), key=str)
    expect = [*clean, *copied, 5, None, None]
    assert left["toxicity"] == sorted(expect, key=str)
    expect = [*(set(clean) - {3}), 301, 302, 304, None, None]
    assert left["exact copies"] == sorted(expect, key=str)
    expect.remove(302)
    assert left["near copies"] == left["source mixture"] == sorted(expect, key=str)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id for r in pieces), key=str) == sorted(expect, key=str)


def test_sequences_follow_the_mixture(spark):
    rows = [(i, prose(i, 30), "large") for i in range(5000)] + [(i, prose(i, 10), "small") for i in range(5000, 6000)]
    pieces = corpus_pipeline.packed(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").toPandas()
    order = list(pieces.sort_values(["sequence_id", "offset"]).doc_id)
    assert sorted(order) == list(range(6000)) and set(pieces.sequence_id) == set(range(pieces.sequence_id.max() + 1))
    assert (pieces.groupby("sequence_id").length.sum() <= 2048).all()
    share = 1000 ** 0.5 / (1000 ** 0.5 + 5000 ** 0.5)
    for end in (1024, 2048, 3072):
        assert abs(sum(i >= 5000 for i in order[:end]) - share * end) < 16
