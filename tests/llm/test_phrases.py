"""Collocations against plain counting; counting filters give back what went in."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablelens.llm import counting_filter, phrases


def expected(docs, least=10, first=2000):
    f, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                f[lang or "und"].update(words[i : i + size] for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        found, longer = [], Counter()
        for phrase, a in counts.items():
            if len(phrase) == 3 and a >= least:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], a)
        for phrase, a in counts.items():
            if len(phrase) > 1 and a >= least and not (longer[phrase] and 100 * longer[phrase] >= 50 * a):
                cuts = [(1000000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:first])]
    return sorted(out)


@pytest.mark.parametrize("first", [2000, 7])
def test_equals_plain_counting(spark, first):
    """Made-up rows: pieces, missing texts and languages, repeated rows, a long text."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 3))) for _ in range(14)] + ["Ab", "x-y", " "]
    docs = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n"]) for _ in range(rng.randint(0, 80))), rng.choice(["en", "en", "de", None])) for _ in range(300)]
    docs += [docs[0]] * 15 + [(None, "en"), ("", None), ("?!", "fr"), ("one two three " * 60000, "en"), ("alone", "xx")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, n int").repartition(5)
    got = sorted(map(tuple, phrases.collocations(df, phrases=first).collect()))
    assert got == expected(docs, first=first) and got


def test_documents_of_a_folder(spark, sf0001):
    docs = [(r.text, r.lang) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert sorted(map(tuple, phrases.language_phrases(spark, sf0001).collect())) == expected(docs)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 7, 20, 33, 63, 64])
def test_filters_lose_nothing(bits):
    rng = np.random.default_rng(bits)
    numbers = np.unique(rng.integers(0, 1 << bits, 5000, dtype=np.uint64) if bits < 64 else rng.integers(0, 1 << 63, 5000, dtype=np.uint64) * np.uint64(2))
    keys = counting_filter.permute(numbers, bits)
    assert len(np.unique(keys)) == len(numbers) and np.array_equal(counting_filter.restore(keys, bits), numbers)
    keys = np.sort(keys)
    counts = rng.integers(1, 600, len(keys))
    packed = counting_filter.pack(keys, counts, bits)
    again = counting_filter.unpack(packed, bits)
    assert np.array_equal(again[0], keys) and np.array_equal(again[1], counts)
    empty = counting_filter.unpack(counting_filter.pack(keys[:0], counts[:0], bits), bits)
    assert len(empty[0]) == len(empty[1]) == 0
