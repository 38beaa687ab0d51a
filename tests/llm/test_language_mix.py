"""Language inference on held-out documents and on mixtures."""

import numpy as np
from pyspark.sql import functions as F

from wordtally.llm.language_mix import LanguageModel, document_languages, fit, infer, shares, with_languages

SENTENCES = {
    "en": "the quick brown fox jumps over the lazy dog and then it goes back to the house with the others",
    "de": "der schnelle braune fuchs springt über den faulen hund und geht dann mit den anderen zurück ins haus",
}


def samples(spark):
    return spark.createDataFrame([(i, SENTENCES[lang], lang) for i, lang in enumerate(["en", "de"] * 3)] + [
        (None, "x", "en"), (50, None, "de"), (51, "niemand", None)], "doc_id long, text string, lang string")


def test_mixtures_and_single_languages(spark):
    model = fit(samples(spark))
    assert model.languages == ["de", "en"]
    assert infer(model, SENTENCES["en"])[0] == ["en"]
    languages, portions = infer(model, " ".join([SENTENCES["en"]] * 6 + [SENTENCES["de"]] * 3))
    assert languages == ["en", "de"] and 0.55 < portions[0] < 0.78 and abs(sum(portions) - 1) < 1e-9


def test_texts_without_letters_and_empty_models(spark):
    model = fit(samples(spark))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !?"), (3, "½ ² Ⅳ ٣")], "doc_id long, text string")
    assert [r.languages for r in with_languages(docs, model).collect()] == [[]] * 4
    assert with_languages(docs.limit(0), model).count() == 0
    nothing = fit(samples(spark).limit(0))
    assert nothing.languages == [] and infer(nothing, "some words") == ([], [])


def test_shares_recover_known_proportions():
    clear = np.array([[1.0, 1e-9]] * 30 + [[1e-9, 1.0]] * 10)
    assert np.allclose(shares(clear)[0], [0.75, 0.25], atol=1e-6)


def test_score_depends_on_the_text_alone():
    model = LanguageModel(["a", "b"], np.zeros((1 << 16, 2), np.float32))
    assert infer(model, "word word") == (["a"], [1.0])


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
