"""Language identification on texts made up from the syllables of two invented languages."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kestrel.llm import language

SYLLABLES = {"aa": ["th", "ing", "er", "on", "ed"], "bb": ["sch", "üb", "er", "ung", "on"], "cc": ["é", "que", "on", "eau", "er"]}


def labelled(spark, n: int):
    rng = random.Random(2)
    rows = []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        text = " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(3, 60)))
        rows.append((i, text.upper() if i % 9 == 0 else text, lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy(spark):
    docs = labelled(spark, 900)
    model = language.train_language_model(docs.filter("doc_id % 3 > 0"), texts_per_language=100, landmarks=30)
    assert model.languages == ("aa", "bb", "cc")
    found = docs.filter("doc_id % 3 = 0").select("lang", language.predicted_language(F.col("text"), model).alias("p"))
    right = found.agg(F.avg((F.col("p.lang_pred") == F.col("lang")).cast("int")), F.min("p.score"), F.max("p.score"))
    accuracy, low, high = right.first()
    assert accuracy > 0.97 and 0 <= low <= high <= 1


def test_texts_without_letters_are_unknown(spark, odd_documents, odd_texts):
    model = language.train_language_model(labelled(spark, 60))
    docs = odd_documents.withColumn("lang_pred", F.lit("clash"))
    got = {r["doc_id"]: r["p"] for r in docs.select("doc_id", language.predicted_language(F.col("text"), model).alias("p")).collect()}
    for i, text in enumerate(odd_texts):
        assert (got[i]["lang_pred"] == language.UNKNOWN) == (not any(c.isalpha() for c in text or ""))


def test_nothing_to_learn(odd_documents):
    model = language.train_language_model(odd_documents.filter("lang is null"))
    got = odd_documents.select(language.predicted_language(F.col("text"), model).alias("p")).select("p.*").distinct()
    assert [tuple(r) for r in got.collect()] == [(language.UNKNOWN, 0.0)]
