"""Operators for training text against brute force, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablelens.llm import decontamination, hash_arrays, language_id, ngram_join, ngram_model, piece_tokenizer
from tablelens.llm import quality_classifier, quality_rules, repeated_spans, sharding
from tablelens.llm.textbytes import slices

SOLID = r"[^\x20\x09-\x0D]+"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: missing, empty and wordless texts, repeated rows and ids, an
    extra column that clashes with an added one."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(80)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60))), "x") for i in range(30)]
    rows += [rows[3], rows[3], (7, rows[9][1], "x"), (50, None, None), (51, "", "x"), (52, " \n\t ", "x"), (53, "...", "x"), (None, rows[4][1], "x")]
    rows += [(60, "long " * 60000, "x")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(4)


def test_quality_features(odd_docs):
    rows, df = odd_docs
    got = quality_rules.with_features(df).select("text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert len(got) == len(rows)
    for text, n, chars, symbols, dup, repeated in got:
        words = re.findall(SOLID, text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        count, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if count[w] > 1:
                covered.update(range(i, i + 8))
        lines = [x for x in (text or "").split("\n") if re.search(SOLID, x)]
        assert (n, chars, symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (dup, repeated) == (len(lines) - len(set(lines)), len(covered))


def test_rules_keep_the_columns(odd_docs):
    _, df = odd_docs
    kept = quality_rules.keep_documents(df, rules=(quality_rules.Rule("n_words", at_least=20),))
    assert kept.columns == df.columns
    assert all(len(r.text.split()) >= 20 for r in kept.collect())


def test_sharding_is_even_and_stable(spark, odd_docs):
    names = [f"s{i}" for i in range(10)]
    owners = sharding.fill_table(names)
    sizes = Counter(owners)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    fewer = sharding.fill_table(names[:-1])
    moved = sum(a != b for a, b in zip(owners, fewer) if a != 9)
    assert moved < 0.1 * len(owners)
    rows, df = odd_docs
    placed = sharding.place(df.withColumnRenamed("n_words", "shard"), ["doc_id"], names).collect()
    assert len(placed) == len(rows) and len({r.shard for r in placed if r.doc_id == 3}) == 1


def test_shards_hold_whole_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    placed = sharding.document_shards(spark, sf0001)
    assert placed.columns == [*docs.columns, "slot", "shard"]
    assert placed.count() == docs.count() and placed.select(docs.columns).exceptAll(docs).isEmpty()


def test_benchmark_passages(spark):
    rng = random.Random(1)
    words = [f"W{i}" for i in range(40)]
    items = [(f"i{k}", " ".join(rng.choices(words, k=n))) for k, n in enumerate((3, 9, 10, 11, 30))] + [("i2", "again w1 w2")]
    part = lambda: " ".join(rng.choices(words, k=rng.randint(0, 9))) + " " + (rng.choice(items)[1].lower() if rng.random() < 0.7 else "é")
    docs = [(d, ", ".join(part() for _ in range(3))) for d in range(40)]
    docs += [(98, None), (99, "")]
    item_df = spark.createDataFrame(items + [("i9", None)], "item_id string, text string")
    doc_df = spark.createDataFrame(docs, "doc_id long, text string")
    windows = [(i, tuple(w[k : k + 10])) for i, t in items if (w := re.findall(WORD, lower(t))) for k in range(max(1, len(w) - 9))]
    for limit in (decontamination.BLOCK_WINDOWS, 10):
        found = decontamination.find_passages(doc_df, item_df, block_windows=limit).collect()
        for r in found:
            own = re.findall(WORD, lower(r.text))
            hits = {(k, k + len(w)) for _, w in windows for k in range(len(own)) if tuple(own[k : k + len(w)]) == w}
            names = {i for i, w in windows if any(tuple(own[k : k + len(w)]) == w for k in range(len(own)))}
            assert {(h.start, h.end) for h in r._hits} == hits and set(r._items) == names and r.n_words == len(own)
    cut = decontamination.remove_passages(doc_df, item_df, whole_documents=False)
    assert cut.count() == len(docs) and decontamination.remove_passages(cut, item_df).where("text is null").count() == 1


def test_repeated_strings(spark):
    rng = random.Random(1)
    parts = ["".join(rng.choice("abcé ") for _ in range(rng.choice((49, 50, 51, 70, 120)))) for _ in range(6)]
    rows = []
    for i in range(60):
        text = "".join(rng.choice([rng.choice(parts), "".join(rng.choice("xyz \n") for _ in range(rng.randint(0, 60)))]) for _ in range(rng.randint(0, 5)))
        rows.append((rng.choice([i, i, i, 3]), text if i % 9 else None))
    rows.append((None, parts[3]))
    order = lambda i: 1 << 62 if i is None else i
    corpus = [(order(i), (t or "").encode()) for i, t in rows]
    for doc, text, kept in repeated_spans.mark_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).select("doc_id", "text", "kept").collect():
        own = (text or "").encode()
        gone = set()
        for p in range(len(own) - 49):
            if any(i < order(doc) and own[p : p + 50] in t for i, t in corpus):
                gone.update(range(p, p + 50))
        assert bytes(kept) == bytes(b for i, b in enumerate(own) if i not in gone)


def test_repeated_strings_are_dealt_evenly(spark, tmp_path, monkeypatch):
    """Made-up texts, each in two documents: no shard has many more of their keys than another."""
    monkeypatch.setattr(repeated_spans, "scratch_path", lambda _, name: str(tmp_path / name))
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdefgh ", k=3000)) for _ in range(40)]
    docs = spark.createDataFrame([(i, texts[i % 40]) for i in range(80)], "doc_id long, text string")
    assert repeated_spans.mark_repeats(docs).where("length(kept) = 0").count() == 40
    for folder in ("repeated-grams", "repeated-runs"):
        sizes = [f.stat().st_size for f in (tmp_path / folder).glob("*.key")]
        assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / len(sizes)


def test_word_pair_model(spark, odd_docs):
    rows, df = odd_docs
    model = ngram_model.fit(df)
    count = Counter(w for _, t, _ in rows for w in [*re.findall(SOLID, lower(t)), None])
    total = sum(count.values())
    for r in ngram_model.score(df, model).collect():
        own = [*re.findall(SOLID, lower(r.text)), None]
        assert (r.n_tokens, r.n_known, model.tokens) == (len(own), len(own), total)
        assert r.unigram_log10_p == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own))
    # after any context the probabilities of all words, and of an unknown one, sum to 1
    vocabulary = [w for w in count if w]
    for context in ("", *vocabulary[:5]):
        texts = spark.createDataFrame([(f"{context} {w}".strip(),) for w in [*vocabulary, "unknown"]] + [(context,)], "text string")
        base = 10 ** ngram_model.score(spark.createDataFrame([(context,)], "text string"), model).first().log10_p
        words = ngram_model.HashArrays(model.words, model.shards, ngram_model._STORED)
        pairs = ngram_model.HashArrays(model.pairs, model.shards, {"count": np.uint32})
        rare = ngram_model.HashArrays(model.rare, model.shards, {})
        mass = 0.0
        for t in slices(pa.array([r.text for r in texts.collect()])):
            token, before, bounds = ngram_model.tokens(t)
            p, _ = model.log_probabilities(token, before, words, pairs, rare)
            at = bounds[1:] - 2
            at[-1] = bounds[-1] - 1
            mass += (10 ** p[at]).sum()
        assert base > 0 and mass == pytest.approx(1, abs=1e-6)


def test_pairs_seen_once_have_their_own_probability(spark):
    texts = ["a b c a b", "a b d", "c d a", "b b a c", "d e"]
    model = ngram_model.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    pairs = Counter(p for t in texts for p in zip([0, *t.split()], [*t.split(), 1]))
    kinds, d, e = Counter(w for _, w in pairs), (0, *model.pair_discounts), (0, *model.kind_discounts)
    uniform = sum(e[min(k, 3)] for k in kinds.values()) / len(pairs) / (len(kinds) + 1)

    def p(before, word):
        after = [n for (b, _), n in pairs.items() if b == before]
        single = (kinds[word] - e[min(kinds[word], 3)]) / len(pairs) + uniform
        n = pairs[before, word]
        return (n - d[min(n, 3)] + sum(d[min(k, 3)] for k in after) * single) / sum(after)

    scored = ngram_model.score(spark.createDataFrame([("d e",), ("c a b d",), ("e a",)], "text string"), model).collect()
    for r in scored:
        words = r.text.split()
        assert r.log10_p == pytest.approx(sum(math.log10(p(b, w)) for b, w in zip([0, *words], [*words, 1])))


@pytest.mark.parametrize("block", [1 << 17, 300])
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice((3, 5, 30, 200)))
        for _ in range(rng.choice((1, 2, 12))):
            text = list(base)
            for _ in range(rng.choice((0, 1, 1, 3))):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows) * 7 % 1000, rng.choice((" ", "\n")).join(text)))
    rows += [(5000, None), (5001, ""), (5002, "..."), (5003, "")]
    sets = []
    for _, t in rows:
        w = re.findall(WORD, lower(t))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    parent, links = list(range(len(rows))), Counter()

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links.update((i, j))
                parent[root(i)] = root(j)
    expected = {rows[i][0]: (min(rows[j][0] for j in range(len(rows)) if root(j) == root(i)), links[i]) for i in range(len(rows))}
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.near_duplicates(df).collect()} == expected
    assert sorted(r.doc_id for r in ngram_join.one_of_each(df).collect()) == sorted({c for c, _ in expected.values()})


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return row[-1]


def test_tokens_decode_back(spark):
    rng = random.Random(1)
    texts = ["", None, "a", "  hello   world\n\tfoo ", "日本語 𝄞 ▁x", " ", "\n\n"] + ["".join(rng.choice("the an\nüñ日𝄞▁ x") for _ in range(60)) for _ in range(40)]
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], piece_tokenizer.VOCABULARY_FILE)
    rows = piece_tokenizer.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary)
    assert rows.where("not decodes_back").count() == 0
    back = piece_tokenizer.decode(rows.drop("text"), vocabulary)
    assert {r.doc_id: r.text for r in back.collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    languages = language_id.document_languages(spark, sf001).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in languages) >= 0.95 * len(languages)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    quality = quality_classifier.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.quality == r.predicted for r in quality) >= 0.9 * len(quality)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in quality)


def test_undetermined_language(spark):
    model = language_id.train(["der die das und ist"] * 30 + ["the of and is it was"] * 30, ["de"] * 30 + ["en"] * 30)
    rows = language_id.identify(spark.createDataFrame([(None,), ("",), ("12 ...",), ("日本",), ("the and of the",)], "text string"), model).collect()
    assert [r.lang_best == "und" for r in rows] == [True, True, True, False, False] and rows[4].lang_best == "en"

def test_arrays_travel_small():
    keys, docs = np.sort(np.random.default_rng(3).integers(0, 1 << 63, 60000).astype(np.uint64)), np.arange(60000)
    for name, array in (("key", keys), ("doc", docs)):
        planes = hash_arrays.to_planes(name, array)
        assert (hash_arrays.from_planes(name, planes, array.dtype) == array).all()
        assert len(pa.compress(planes, "lz4", asbytes=True)) < 0.8 * len(pa.compress(array.tobytes(), "lz4", asbytes=True))
