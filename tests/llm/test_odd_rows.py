"""Odd rows that operators must take as they come: missing ids, repeated rows, columns named like
added ones, maps, long texts without spaces. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

import corpus_pipeline
from tablelens.llm import ngram_join, piece_tokenizer, sharding
from tablelens.llm.textbytes import slices

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], piece_tokenizer.VOCABULARY_FILE)


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]


def test_near_copies_without_an_id(spark):
    text = prose(1, 200)
    near = [*text[:100], "other", *text[101:]]
    rows = [(None, " ".join(text)), (None, " ".join(near)), (None, "alone and unlike the others here"), (4, " ".join(prose(2, 50)))]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.n_links for r in found.collect()) == [0, 0, 1, 1]
    left = ngram_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert left.count() == 3


def test_one_row_of_each_class(spark):
    a, b = " ".join(prose(3, 100)), " ".join(prose(4, 100))
    rows = [(1, a, 5), (1, a, 5), (1, a + " more", 6), (2, a, 5), (1, b, 7), (None, b, 8), (9, None, 0), (9, None, 0), (None, "", 0)]
    left = ngram_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string, n_links int"))
    assert left.columns == ["doc_id", "text", "n_links"]
    got = sorted(map(tuple, left.collect()), key=repr)
    assert len(got) == 5 and (1, b, 7) in got and got.count((9, None, 0)) == 2
    assert sum(r[0] == 1 and r[1].startswith(a) for r in got if r[1]) == 1


def test_map_columns_are_placed(spark):
    docs = spark.sql("select id, map('a', id) as m, struct(map(id, 'b') as n) as s from range(50) union all select null, null, null")
    placed = sharding.place(docs, ["id"], ["one", "two"])
    assert placed.count() == 51 and placed.where("shard is null").isEmpty()


@pytest.fixture(scope="module")
def model():
    return piece_tokenizer.PieceModel.load(VOCABULARY)


def test_pieces_equal_the_best_of_all_paths(model):
    """The score of the tokens is the greatest of all ways to cut a text into pieces."""
    pieces = {model.spelled[a:b].tobytes(): model.scores[i] for i, (a, b) in enumerate(zip(model.bounds[:-1], model.bounds[1:])) if b > a and i not in set(model.byte_tokens.tolist())}
    texts = ["the quick brown fox", "naïve  café 日本語 🙂", "aaaaaaaaaaaaaaa", "x" * 100 + " y", "\n\t tab", *[" ".join(prose(s, 6)) for s in range(40)]]
    for batch in slices(pa.array(texts)):
        tokens, bounds = model.encode(batch)
        for i, text in enumerate(texts):
            data = (" " + text).encode()
            best = [0.0] + [float("-inf")] * len(data)
            for at in range(len(data)):
                if best[at] == float("-inf"):
                    continue
                size = len(data[at:].decode()[0].encode())
                for end in range(at + 1, min(len(data), at + model.longest) + 1):
                    if data[at:end] in pieces:
                        best[end] = max(best[end], best[at] + pieces[data[at:end]])
                if data[at : at + size] not in pieces:
                    best[at + size] = max(best[at + size], best[at] + model.fallback)
            own, fallen, in_bytes = 0.0, 0, set(model.byte_tokens.tolist())
            for t in tokens[bounds[i] : bounds[i + 1]].tolist():
                if t in in_bytes:
                    lead = int(model.spelled[model.bounds[t]])
                    own += model.fallback * (lead < 0x80 or lead >= 0xC0)
                else:
                    own += model.scores[t]
            assert own == pytest.approx(best[-1])


def test_long_text_without_spaces(model, monkeypatch):
    text = "".join(prose(6, 40000)) + "語🙂" * 50
    tokens, _ = model.encode(next(slices(pa.array([text]))))
    assert model.decode(tokens, [0, len(tokens)])[0].tobytes().decode() == text
    short = text[:3000]
    alone = model.encode(next(slices(pa.array([short]))))[0]
    monkeypatch.setattr(piece_tokenizer, "FEW_PARTS", 0)
    assert alone.tolist() == model.encode(next(slices(pa.array([short]))))[0].tolist()


def test_pipeline(spark, tmp_path):
    """Each stage takes what is its own to take, and clean documents come through whole."""
    good = {i: "The " + " and the ".join(" ".join(prose(100 * i + k, 9)) for k in range(12)) + " of it." for i in range(12)}
    passage = " ".join(prose(7, 30))
    line = "the same footer line is found at the end of this and many other pages"
    rows = [(i, t, "en", "s", len(t)) for i, t in good.items()]
    rows[3] = (3, good[3] + "\n" + line, "en", "s", len(good[3]) + 1 + len(line))
    rows[5] = (5, good[5] + "\n" + line, "en", "s", len(good[5]) + 1 + len(line))
    near = good[0].split(" ")
    near = " ".join([*near[:60], "changed", *near[61:]])
    rows += [(20, near, "en", "s", len(near)), (21, good[9] + " " + passage, "en", "s", 1), (22, "# $ %", "en", "s", 5), (23, None, None, None, None)]
    rows[9] = (9, "The " + " of the ".join(" ".join(prose(5000 + k, 9)) for k in range(12)), "en", "s", 1)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(out) == list(range(12))
    assert out[3].text == rows[3][1] and out[5].text == good[5] and out[5].n_chars == len(good[5])
    assert all(r.decodes_back and r.n_tokens == len(r.token_ids) for r in out.values())
