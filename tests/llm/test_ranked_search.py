"""Ranked search against scores computed for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from tablelens.llm import ranked_search
from tablelens.llm.ranked_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k=10):
    counted = [(key, Counter(terms(text))) for key, text in docs]
    counted = [(key, c) for key, c in counted if c]
    n_docs, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for key, c in counted:
            m = 100 - 75 + 75 * sum(c.values()) * n_docs // total
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if s > 0:
                scores.append((-s, key is None, key, s))
        out += [(item, i + 1, key, s) for i, (_, _, key, s) in enumerate(sorted(scores, key=lambda x: x[:3])[:k])]
    return sorted(out, key=repr)


def test_equals_scoring_all(spark, monkeypatch):
    """Made-up rows: repeated texts (ties), missing and empty texts, a long one, a missing id."""
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 1500)
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeéÑ9", k=rng.randint(1, 5))) for _ in range(400)]
    words += ["the", "The", "of"] * 60
    docs = [(i * 3, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 200])))) for i in range(400)]
    docs += [(2000 + i, docs[5][1]) for i in range(30)] + [(5000, None), (5001, ""), (5002, "?!"), (5003, "the end " * 40000), (None, docs[7][1]), (15, docs[5][1])]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 10, 40])))) for i in range(30)] + [(100, None), (101, "zzzzunknown"), (102, docs[5][1]), (102, docs[5][1]), (None, docs[7][1])]
    corpus = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(5)
    found = search(build_index(corpus), spark.createDataFrame(items, "item_id int, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(docs, dict.fromkeys(items))


def test_bounds_rule_out_most(spark, sf0001):
    """Bounds are never below the scores, and few documents need exact scores."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    index = build_index(docs.coalesce(1)).toArrow().to_batches()
    blocks = [ranked_search._arrays(b, i, ranked_search._PARTS) for b in index for i in range(b.num_rows)]
    kinds = np.unique(np.concatenate([b["terms"] for b in blocks]))
    rng = np.random.default_rng(2)
    queries = [(np.sort(rng.choice(len(kinds), 20, replace=False)), np.ones(20, np.int64)) for _ in range(10)]
    n, total = sum(len(b["ids"]) for b in blocks), sum(int(b["lengths"].sum()) for b in blocks)
    state = ranked_search._Search(kinds, rng.integers(1, 9000, len(kinds)), queries, n, total, 10)
    for b in blocks:
        damping = 25 + 75 * b["lengths"] * n // total
        bounds = state.bounds(b, damping)
        for q in range(len(queries)):
            assert (bounds[q] >= state.scores(b, damping, q, np.arange(len(b["ids"])))).all()
        state.add(b)
    assert state.scored < 0.6 * n * len(queries)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert search(build_index(docs), items).count() == 0
    assert search(build_index(spark.createDataFrame([(1, "a")], docs.schema)), items.limit(0)).count() == 0
