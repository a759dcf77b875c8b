"""Language identification: held-out accuracy, rejection and texts without letters."""

import random

from driftwood.llm.language import fit, identify

WORDS = {"en": "the of and water house walking nothing should there which", "de": "der und nicht schön haus straße gehen zwischen wäre auch",
         "el": "το και νερό σπίτι δρόμος είναι από αυτό χωρίς όλα"}


def sentence(language, seed, n=12):
    return " ".join(random.Random(f"{language}{seed}").choices(WORDS[language].split(), k=n))


def test_held_out_texts_and_odd_rows(spark):
    train = [(i, sentence(lang, i), lang) for i in range(90) for lang in [list(WORDS)[i % 3]]]
    labelled = spark.createDataFrame(train + [(None, "x", "en"), (91, None, "en"), (92, "words", None)],
                                     "doc_id long, text string, lang string").selectExpr("*", "1 language", "2 counts")
    model = fit(labelled, "doc_id", "text", "lang", sample=60, clusters=2)
    assert len(model.languages) == 6
    held = {(i, lang): sentence(lang, i) for i in range(1000, 1040) for lang in WORDS}
    rows = [(i, text) for i, text in enumerate(held.values())]
    odd = [(900, None), (901, ""), (902, "12 !?"), (905, "½ ① Ⅷ"), (903, "ა ბგდ ევზ თიკ ლმნ"), (904, "The\n" + "house and water " * 20_000), (None, "der und")]
    got = {r.doc_id: r for r in identify(spark.createDataFrame(rows + odd, "doc_id long, text string"), model).collect()}
    assert sum(got[i].language == lang for i, (_, lang) in enumerate(held)) == len(held)
    assert {got[i].language for i in (900, 901, 902, 905)} == {"und"} and got[900].score == 0
    assert got[903].accepted is False
    assert got[904].language == "en" and got[None].language == "de"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_without_examples_everything_is_undetermined(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = fit(empty, "doc_id", "text", "lang")
    assert model is None and identify(empty, model).collect() == []
    assert identify(spark.createDataFrame([(1, "text")], "doc_id long, text string"), model).first().language == "und"
