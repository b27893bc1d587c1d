"""Classifiers on held-out rows, odd texts and tables without labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from panel_analytics.llm import language, quality, toxicity

from .conftest import prose


def accuracy(rows, label):
    return np.mean([r[label] == (r["score"] >= 0.5) for r in rows])


def test_languages(docs, empty):
    model = language.learn_languages(docs.where("doc_id % 5 <> 0"))
    rows = language.identify_languages(docs, model).collect()
    assert len(rows) == docs.count()
    assert {r["doc_id"] for r in rows if r["lang_pred"] == "und"} == {200, 201, 202, 203}
    held = [r for r in rows if r["doc_id"] % 5 == 0 and r["doc_id"] < 120]
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in held)
    assert language.learn_languages(empty).languages == []
    assert {r["lang_pred"] for r in language.identify_languages(docs, language.learn_languages(empty)).collect()} == {"und"}


def test_unseen_words_fall_back_to_their_letters(docs):
    scores = language._Scores(language.learn_languages(docs))
    assert "menschenfreunde" not in scores.model.words
    assert scores.model.languages[int(scores.mean(["menschenfreunde"]).argmax())] == "de"


def test_words_keep_their_marks_and_their_whole_length(spark):
    assert language.words_of("हिन्दी été 3x") == ["हिन्दी", "été", "x"]
    # Made-up texts without spaces that differ only behind a long common beginning.
    start = "ab" * 30
    rows = [(i, start + ("xyz" if i % 2 else "uvw") * (20 + i), "x" if i % 2 else "u") for i in range(40)]
    texts = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language.learn_languages(texts.where("doc_id < 30"))
    assert all(r["lang_pred"] == r["lang"] for r in language.identify_languages(texts.where("doc_id >= 30").select(
        "doc_id", "text", "lang"), model).collect())


def labelled(spark):
    # Made-up rude words and table remains.
    rude, rows = ["dolt", "oaf", "twerp"], []
    for i in range(400):
        words = prose(i, 60).split()
        toxic, good = int(i % 4 == 0), int(i % 5 != 0)
        if toxic:
            words[5], words[9] = rude[i % 3], rude[(i // 3) % 3]
        rows.append((i, (" " if good else " | ").join(words), toxic, good, 1.0))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, quality int, score double")
    return frame.drop("toxic", "quality"), frame.select("doc_id", "toxic", "quality")


def test_toxicity(spark, docs, empty):
    texts, labels = labelled(spark)
    index = toxicity.learn_toxicity(texts.where("doc_id % 3 <> 1"), labels)
    rows = toxicity.score_toxicity(texts, index).join(labels, "doc_id").where("doc_id % 3 = 1").collect()
    assert accuracy(rows, "toxic") > 0.97
    assert all(r["evidence"] for r in rows if r["toxic"])
    odd = toxicity.score_toxicity(docs, index).collect()
    assert len(odd) == docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    none = toxicity.learn_toxicity(texts, labels.where("toxic > 1"))
    assert {r["score"] for r in toxicity.score_toxicity(texts, none).collect()} == {0.0}
    assert toxicity.score_toxicity(empty, index).count() == 0


def test_block_bounds_lose_no_neighbour(spark):
    texts, labels = labelled(spark)
    index = toxicity.learn_toxicity(texts, labels)
    dense = np.zeros((len(index.postings), len(index.ids)))
    for term, (examples, weights) in enumerate(index.postings):
        dense[term, examples] = weights
    random = np.random.default_rng(1)
    for _ in range(50):
        terms = random.choice(len(index.idf), 4, replace=False)
        weights = random.random(4)
        cosines = weights @ dense[terms]
        expected = [i for i in np.lexsort((np.arange(len(cosines)), -cosines))[:5] if cosines[i] > 0]
        _, found = index.nearest(terms, weights, 5)
        assert np.allclose(found, cosines[expected])


def test_quality(spark, docs, empty):
    texts, labels = labelled(spark)
    machine = quality.learn_quality(texts.where("doc_id % 5 <> 1"), labels)
    rows = quality.score_quality(texts, machine).join(labels, "doc_id").where("doc_id % 5 in (0, 1)").collect()
    assert accuracy(rows, "quality") > 0.97
    odd = quality.score_quality(docs, machine).collect()
    assert len(odd) == docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    clashing = quality.learn_quality(texts.withColumn("sample_weight", F.lit("x")).where("doc_id % 5 <> 1"), labels)
    assert np.array_equal(clashing.weights, machine.weights)
    blank = quality.learn_quality(texts, labels.where("quality > 1"))
    assert {r["score"] for r in quality.score_quality(texts, blank).collect()} == {0.5}
    sized = docs.withColumn("n", F.when(F.col("doc_id") > 10, F.length("text")))
    assert quality.score_quality(sized, quality.learn_quality(
        texts.withColumn("n", F.length("text")), labels, metadata=("n",)), metadata=("n",)).count() == docs.count()
    assert quality.score_quality(empty, machine).count() == 0


def test_pairs_in_linear_time_equal_the_double_sum():
    random = np.random.default_rng(0)
    machine = quality.FactorisationMachine(0.3, random.normal(size=9), random.normal(size=(9, 3)))
    features, values = np.array([1, 4, 8]), np.array([0.5, 1.0, 2.0])
    pairs = sum(machine.factors[a] @ machine.factors[b] * x * y for i, (a, x) in enumerate(zip(features, values))
                for b, y in list(zip(features, values))[i + 1:])
    assert np.isclose(machine.margin(features, values), 0.3 + machine.weights[features] @ values + pairs)
