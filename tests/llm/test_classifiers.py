"""Held-out accuracy of the language and toxicity models, and their odd cases."""

import random

from clickspark.llm import jobs
from clickspark.llm.language import identify_languages, learn_languages
from clickspark.llm.toxicity import learn_toxicity, score_toxicity

ODD = [(1, None), (2, ""), (3, "1234 !?"), (4, "x"), (5, "the " * 50_000)]


def test_languages_of_held_out_documents(spark, sf01):
    found = jobs.document_languages(spark, sf01).join(
        spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(found) > 200
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_odd_texts(spark, sf001):
    prototypes = learn_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    docs = spark.createDataFrame([(i, text, "a", 1.5) for i, text in ODD], "doc_id long, text string, lang string, score double")
    found = {r.doc_id: r for r in identify_languages(docs, prototypes).collect()}
    assert {i: r.lang_pred == "und" for i, r in found.items()} == {1: True, 2: True, 3: True, 4: False, 5: False}
    assert found[1].score == 0 and found[5].lang_pred == "en" and found[5].lang == "a"
    nothing = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def made_up(n, seed):
    """Texts invented for the test: every fourth holds one of two insults."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(5, 80))
        if i % 4 == 0:
            text.insert(rng.randrange(len(text)), rng.choice(["numbskull", "dimwit"]))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return rows


def test_toxicity_of_held_out_texts(spark):
    train, test = made_up(1500, 1), made_up(400, 2)
    labels = spark.createDataFrame([(i, y) for i, _, y in train] + [(9999, None), (None, 1)], "doc_id long, toxic int")
    docs = spark.createDataFrame(train, "doc_id long, text string, toxicity int")
    model = learn_toxicity(docs, labels)
    assert len(model.buckets) < 200
    found = {r.doc_id: r.toxicity for r in score_toxicity(
        spark.createDataFrame(test, "doc_id long, text string, y int"), model).collect()}
    assert sum((found[i] >= 0.7) == (y == 1) for i, _, y in test) >= 0.98 * len(test)
    odd = {r.doc_id: r.toxicity for r in score_toxicity(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()}
    assert odd[1] == odd[2] < 0.5 and all(0 <= x <= 1 for x in odd.values())


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    model = learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.toxicity for r in score_toxicity(docs, model).collect()} == {0.5}
