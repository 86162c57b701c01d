"""Text models on made-up words, judged on documents that they weren't fitted on."""

import random

import pytest
from pyspark.sql import functions as F

from staywise.llm.languages import document_language, language_spans, train_language_model
from staywise.llm.quality import quality_score, train_quality_model
from staywise.llm.toxicity import toxicity, train_toxicity_model

SYLLABLES = {"aa": ["ka", "ta", "ra"], "bb": ["sch", "ung", "er"], "cc": ["é", "eau", "oi"]}


def words(rng, lang, count):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(count))


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, lang, 40), lang) for i, lang in enumerate(list(SYLLABLES) * 30)] + [(900, None, "aa"), (901, "x", None)]
    return train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_language_of_unseen_and_odd_texts(spark, language_model):
    rng = random.Random(2)
    texts = [(lang, words(rng, lang, n)) for lang in SYLLABLES for n in (5, 50, 20_000)] + [("und", None), ("und", ""), ("und", "12 !? 3")]
    found = spark.createDataFrame(texts, "truth string, text string").select("truth", document_language(F.col("text"), language_model).alias("f"))
    for row in found.collect():
        assert row.f.lang == row.truth and 0 <= row.f.score <= 1


def test_spans_follow_changes_of_language(spark, language_model):
    rng = random.Random(3)
    first, second = words(rng, "cc", 12), words(rng, "bb", 12)
    table = spark.createDataFrame([(f"{first}, {second}",), (None,)], "text string").select(language_spans(F.col("text"), language_model).alias("s"))
    spans, nothing = [r.s for r in table.collect()]
    assert [tuple(s) for s in spans] == [(0, len(first), "cc"), (len(first) + 2, len(first) + 2 + len(second), "bb")]
    assert nothing == []


def test_model_without_labels_knows_no_language(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert docs.select(document_language(docs["text"], train_language_model(docs))["lang"]).first()[0] == "und"


def test_quality_of_unseen_texts(spark):
    rng = random.Random(4)
    text = lambda good: words(rng, "aa", 60) if good else " ".join(w.upper() + "!!" for w in words(rng, "aa", 60).split())
    rows = [(i, text(i % 3 > 0), i % 3 > 0) for i in range(400)] + [(900, None, True), (901, "", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    model = train_quality_model(docs, docs.filter("doc_id < 300").select("doc_id", F.col("good").cast("int").alias("label")))
    for row in docs.filter("doc_id >= 300").withColumn("score", quality_score(F.col("text"), model)).collect():
        assert 0 <= row.score <= 1
        assert row.doc_id >= 900 or (row.score >= 0.7) == row.good


def test_toxic_words_are_learned_and_later_categories_use_earlier_ones(spark):
    rng = random.Random(5)
    rows = []
    for i in range(1200):
        toxic, severe = i % 5 == 0, i % 10 == 0
        # Made-up stand-ins for insults.
        rows.append((i, words(rng, "aa", 50) + " zork" * toxic + " blarg" * severe, int(toxic), int(severe)))
    rows += [(5000, None, 0, 0), (5001, "", 0, 0), (5002, "x", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, insult int, threat int")
    model = train_toxicity_model(docs, docs.filter("doc_id < 900 or doc_id = 5002").drop("text"), ["insult", "threat"])
    for row in docs.filter("doc_id >= 900").withColumn("found", toxicity(F.col("text"), model)).collect():
        assert (row.found.insult >= 0.5) == (row.insult == 1)
        assert row.doc_id == 5002 or (row.found.threat >= 0.5) == (row.threat == 1)


def test_models_without_labels_judge_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    quality = train_quality_model(docs, labels)
    toxic = train_toxicity_model(docs, labels, ["label"])
    found = docs.select(quality_score(docs["text"], quality).alias("q"), toxicity(docs["text"], toxic)["label"].alias("t")).collect()
    assert [(r.q, r.t) for r in found] == [(0.5, 0.0)] * 3
