"""The trained models' formulas and samples, and the table of shards, against plain Python.
All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tablelens.llm import language_id, quality_classifier, quality_rules, sharding, training
from tablelens.llm.textbytes import slices

TEXTS = ["", "One two, two THREE!", "a\nb\n\nc # 12", "é ü 日本 é", " \t\n", "same same same same"]


def test_interactions_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(3)
    size = quality_classifier.WORD_BUCKETS + len(quality_classifier.STRUCTURE) + 2
    model = quality_classifier.FactorisationMachine(0.3, rng.normal(0, 0.5, size), rng.normal(0, 0.5, (size, 4)))
    (texts,) = slices(pa.array(TEXTS))
    bucket, value, parts, structure = quality_classifier.text_features(texts)
    dense = np.hstack([structure, rng.normal(0, 1, (len(TEXTS), 2))])
    for i, score in enumerate(model.score(bucket, value, parts, dense)):
        features = list(zip(bucket[parts[i] : parts[i + 1]], value[parts[i] : parts[i + 1]]))
        features += [(quality_classifier.WORD_BUCKETS + k, x) for k, x in enumerate(dense[i])]
        total = model.bias + sum(model.weights[f] * x for f, x in features)
        total += sum(model.vectors[f] @ model.vectors[g] * x * y for (f, x), (g, y) in combinations(features, 2))
        assert score == pytest.approx(1 / (1 + np.exp(-total)))


def test_subwords_are_those_of_each_word():
    """Texts read together have the subwords they have alone, as many as plain counting finds."""
    (together,) = slices(pa.array(TEXTS))
    bucket, bounds = language_id.subwords(together)
    for i, text in enumerate(TEXTS):
        (alone,) = slices(pa.array([text]))
        own = bucket[bounds[i] : bounds[i + 1]]
        assert Counter(own.tolist()) == Counter(language_id.subwords(alone)[0].tolist())
        words = "".join(c if c.isalpha() else " " for c in text).split()
        # around each byte of a word there are three, and four unless it is the last
        assert len(own) == sum(2 * len(w.encode()) - 1 for w in words)


def test_calibration_texts_are_unseen():
    texts = [f"text {i % 80}" for i in range(200)]
    unseen = language_id._unseen(texts, np.random.default_rng(1))
    held, used = ({t for t, u in zip(texts, unseen) if u == side} for side in (True, False))
    assert len(held) == 10 and len(used) == 70 and not held & used


@pytest.mark.parametrize("most", [10_000, 2])
def test_sample_is_even_and_repeatable(spark, monkeypatch, most):
    monkeypatch.setattr(training, "MOST_GROUPS", most)
    rows = [(i, "common" if i % 10 else f"rare{i % 3}", "x") for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, count string").repartition(5)
    sample = training.bounded_sample(df, "doc_id", "lang", 800)
    assert sample.columns == df.columns
    got = Counter(r.lang for r in sample.collect())
    assert got["rare0"] == got["rare1"] == got["rare2"] == 200 and 140 < got["common"] < 260
    again = training.bounded_sample(df.repartition(3), "doc_id", "lang", 800)
    assert sorted(again.collect()) == sorted(sample.collect())


def test_shares_of_a_sample_are_broadcast(spark):
    df = spark.range(100).selectExpr("id as doc_id", "cast(id % 3 as string) as lang", "'a' as text")
    plan = training.bounded_sample(df, "doc_id", "lang", 10)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("shards, size", [(1, 2), (3, 7), (7, 101), (101, 101)])
def test_table_equals_claiming_by_preference_lists(shards, size):
    names = [f"shard {i}" for i in range(shards)]
    random.Random(2).shuffle(names)
    order = {}
    for name in names:
        start, stride = sharding._number(f"start {name}") % size, sharding._number(f"stride {name}") % (size - 1) + 1
        order[name] = [(start + k * stride) % size for k in range(size)]
        assert sorted(order[name]) == list(range(size))
    owner: dict[int, str] = {}
    while len(owner) < size:
        for name in sorted(names):
            free = [slot for slot in order[name] if slot not in owner]
            if free:
                owner[free[0]] = name
    assert [names[i] for i in sharding.fill_table(names, size)] == [owner[i] for i in range(size)]


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, n_chars long")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert language_id.identify(docs, language_id.fit(docs)).count() == 0
    assert quality_classifier.classify(docs, quality_classifier.fit(docs, labels)).count() == 0
    assert quality_rules.keep_documents(docs).count() == 0
    assert sharding.place(docs, ["doc_id"], ["a", "b"]).count() == 0


def test_models_without_labels_answer_every_row(spark):
    rows = [(1, "some words", None, 3), (1, "some words", None, 3), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality_score int")
    labels = spark.createDataFrame([(1, None), (None, 1), (1, 7)], "doc_id long, quality int")
    assert {r.lang_best for r in language_id.identify(docs, language_id.fit(docs)).collect()} == {"und"}
    scored = quality_classifier.classify(docs, quality_classifier.fit(docs, labels, metadata=("quality_score",)), metadata=("quality_score",))
    assert scored.columns == docs.columns and all(0 <= r.quality_score <= 1 for r in scored.collect())
