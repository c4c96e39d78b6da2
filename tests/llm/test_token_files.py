"""Binary token files: every document comes back by its id, as encoded."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tablelens.llm import token_files
from tablelens.llm.textbytes import slices
from tablelens.session import scratch_path

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(VOCABULARY)


def made_up_rows():
    """Made-up rows: odd white space and characters, missing and empty texts, a long one,
    repeated and missing ids."""
    rng = random.Random(3)
    words = ["It's", "we'LL", "naïve", "étude", "ΣΑΣ", "İx", "12345", "##", "a b", "日本語", "<|endoftext|>", "x<|endoftext|>y", "́a", "don't", "🙂🙂", " "]
    rows = [(i * 7 - 40, "".join(rng.choice(words) + rng.choice([" ", "\n", "\t", "  ", "\r\n"]) for _ in range(rng.randint(0, 40))), "x") for i in range(60)]
    rows += [(1000, None, "x"), (1001, "", "x"), (-(2**40), " \n ", "x"), (5000, "long text " * 150000, None), (2, "twice", "x"), (2, "twice", "x"), (2, "again", "x"), (None, "no id", "x")]
    return rows


def test_documents_come_back_by_id(spark, tokenizer):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    files = token_files.write_tokens(docs, scratch_path(spark, "tokens"), VOCABULARY, part_keys=16)
    assert files.documents == len(rows) and files.width == 2
    assert token_files.open_tokens(files.folder) == files

    at, expected = 0, []
    for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        expected.append((key, at, len(ids), np.array(ids, "<u4").tobytes()))
        at += len(ids)
    asked = docs.union(spark.createDataFrame([(999, "not there", "x")], docs.schema))
    got = [(r[0], r[1], r[2], bytes(r[3])) for r in token_files.look_up(asked, files).collect()]
    assert sorted(got, key=lambda r: r[1]) == expected

    few = spark.createDataFrame([(5000,), (1000,), (77777,)], "doc_id long")
    assert {r.doc_id: r.n_tokens for r in token_files.look_up(few, files).collect()} == {5000: 300001, 1000: 1}


def test_few_remembered_words(tokenizer):
    """The ids stay right when the memory of words is full and starts anew."""
    words = token_files.WordIds(VOCABULARY, most=20)
    texts = [r[1] for r in made_up_rows()[:60]]
    found = []
    for part in slices(pa.array(texts), 300):
        ids, bounds = token_files.encode(words, part, 7)
        found += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    assert found == [[*tokenizer.encode(t, add_special_tokens=False).ids, 7] for t in texts]


def test_every_key_has_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 50000, dtype=np.uint64))
    found = token_files.perfect_hash(keys)
    assert np.array_equal(np.sort(token_files.slots(keys, **found)), np.arange(len(keys)))
    assert len(found["bits"]) * 8 < 5 * len(keys)
    assert len(token_files.slots(keys, **token_files.perfect_hash(keys[:0]))) == len(keys)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = token_files.write_tokens(docs, scratch_path(spark, "tokens"), VOCABULARY)
    assert files.documents == 0
    assert token_files.look_up(spark.createDataFrame([(1,)], "doc_id long"), files).count() == 0


def test_checksums_of_a_folder(spark, sf0001, tokenizer):
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.document_token_files(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()
    at = 0
    for d in docs:
        ids = np.array([*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert got.pop(d.doc_id) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert not got
