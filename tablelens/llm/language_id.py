"""Language identification by averaged subword embeddings.

A text's subwords (three and four bytes of a word, its edges marked) are hashed
to embeddings; their average goes through a linear softmax. The model is
trained here by stochastic gradient descent on a bounded labelled sample, and
scores are calibrated on a part of it that training does not see: a temperature
makes them match the share of right answers, and texts that score below the
rejection bound come out as undetermined.

A missing text or one without letters is undetermined with score 0. Equal texts
get equal answers; no other column is read. With no labelled rows at all, every
text is undetermined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.textbytes import Texts, slices, sum_by, with_text_columns
from tablelens.llm.training import bounded_sample, fold
from tablelens.sources.tables import read_table

UNDETERMINED = "und"
#: Labelled texts that the model is fitted on, over all languages together.
SAMPLE_ROWS = 4000
BUCKETS = 1 << 15
DIMENSIONS = 16

#: ASCII letters in lower case and non-ASCII bytes stand for themselves, all else for a word's edge.
_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords, and where those of each text begin and end."""
    # a space before every text keeps subwords from spanning two of them
    gap = np.arange(len(texts) + 1)
    b = np.full(len(texts.data) + len(texts) + 1, 32, np.uint32)
    inside = np.ones(len(b), bool)
    inside[texts.offsets + gap] = False
    b[inside] = _LETTER[texts.data]
    edges = texts.offsets + gap
    b = np.concatenate([b, np.full(3, 32, np.uint32)])
    n = len(b) - 3
    three = b[:n] | (b[1 : n + 1] << 8) | (b[2 : n + 2] << 16)
    four = three | (b[3:] << 24)
    word = b[1 : n + 1] != 32
    long = word & (b[2 : n + 2] != 32)
    at = np.concatenate([np.flatnonzero(word), np.flatnonzero(long)])
    key = np.concatenate([three[word] * np.uint32(2654435761), four[long] * np.uint32(2246822519) + np.uint32(97)])
    bucket = ((key ^ (key >> np.uint32(15))) * np.uint32(3266489917)) >> np.uint32(17)
    order = np.argsort(at, kind="stable") if len(texts) > 1 else slice(None)
    return bucket[order], np.searchsorted(at[order], edges)


@dataclass
class LanguageModel:
    languages: list[str]
    #: For each bucket and language, what one subword adds to the average's logit.
    weights: np.ndarray
    bias: np.ndarray
    #: Answers that score less are rejected.
    reject_below: float

    def logits(self, texts: Texts) -> np.ndarray:
        bucket, bounds = subwords(texts)
        n = np.maximum(1, np.diff(bounds))
        return np.stack([sum_by(w[bucket].astype(np.float64), bounds) / n for w in self.weights], 1) + self.bias


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _pieces(texts: list[str], labels: np.ndarray, rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """The whole texts and as many short stretches of them, since short texts need answers too."""
    short = []
    for t in texts:
        n = int(rng.integers(8, 120))
        at = int(rng.integers(0, max(1, len(t) - n)))
        short.append(t[at : at + n])
    return texts + short, np.concatenate([labels, labels])


def _unseen(texts: list[str], rng: np.random.Generator) -> np.ndarray:
    """An eighth of the distinct texts, to calibrate on: all rows with one of them."""
    numbers: dict[str, int] = {}
    number = np.array([numbers.setdefault(t, len(numbers)) for t in texts])
    return (rng.permutation(len(numbers)) < len(numbers) // 8)[number]


def train(texts: list[str], labels: list[str], epochs: int = 6, precision: float = 0.99, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax, then the temperature and the rejection bound."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros(0), 1.0)
    rng = np.random.default_rng(seed)
    y = np.searchsorted(languages, labels)
    unseen = np.tile(_unseen(texts, rng), 2)  # a text and the stretch of it stay together
    texts, y = _pieces(texts, y, rng)
    found = [subwords(t) for t in slices(pa.array(texts, pa.string()))]
    features = [b[p[i] : p[i + 1]] for b, p in found for i in range(len(p) - 1)]
    held, used = np.flatnonzero(unseen), np.flatnonzero(~unseen)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    out = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)

    def average(rows: np.ndarray) -> np.ndarray:
        x = np.zeros((len(rows), BUCKETS), np.float32)
        for i, r in enumerate(rows):
            x[i] = np.bincount(features[r], minlength=BUCKETS) / max(1, len(features[r]))
        return x

    steps, step = epochs * -(-len(used) // 64), 0
    for _ in range(epochs):
        rng.shuffle(used)
        for at in range(0, len(used), 64):
            rows = used[at : at + 64]
            x = average(rows)
            hidden = x @ embed
            error = _softmax(hidden @ out + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            rate = 2.0 * (1 - step / steps)
            step += 1
            back = error @ out.T
            out -= rate * hidden.T @ error / len(rows) * 4
            bias -= rate * 0.1 * error.mean(0)
            touched = np.flatnonzero(x.any(0))
            embed[touched] -= rate * 8 * (x[:, touched].T @ back) / len(rows) * 16
    weights, sure, right = (embed @ out).T, np.zeros(0), np.zeros(0, bool)
    temperature = 1.0
    if len(held):
        logits = np.concatenate([average(held[i : i + 256]) @ weights.T + bias for i in range(0, len(held), 256)])
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), y[held]] + 1e-12).mean()
        temperature = min(np.geomspace(0.05, 20, 60), key=loss)
        p = _softmax(logits / temperature)
        best = np.argsort(-p.max(1))
        sure, right = p.max(1)[best], (p.argmax(1) == y[held])[best]
    enough = np.flatnonzero(np.cumsum(right) >= precision * np.arange(1, len(right) + 1))
    reject = float(sure[enough[-1]]) if len(enough) else 0.0
    return LanguageModel(languages, (weights / temperature).astype(np.float32), bias / temperature, reject)


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Train on at most about ``rows`` labelled texts, spread over the languages."""
    known = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    sample = bounded_sample(known, key, label, rows).select(text, label).orderBy(F.xxhash64(text)).collect()
    return train([r[0] for r in sample], [r[1] for r in sample])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_best`` (the likeliest language), ``lang_score`` (its calibrated
    probability) and ``language`` (undetermined where the score is rejected)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute():
        model = shared.value

        def each(texts: Texts) -> list:
            ascii_letter = (texts.data | 32) - 97 < 26
            other = texts.data >= 128
            lettered = sum_by(ascii_letter, texts.offsets) > 0
            for i in np.flatnonzero(~lettered & (sum_by(other, texts.offsets) > 0)):
                raw = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode("utf-8", "replace")
                lettered[i] = any(map(str.isalpha, raw))
            if not model.languages:
                lettered[:] = False
                best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            else:
                p = _softmax(model.logits(texts))
                best, score = p.argmax(1), p.max(1)
            names = [*model.languages, UNDETERMINED]
            best = np.where(lettered, best, len(names) - 1)
            score = np.where(lettered, score, 0.0)
            sure = np.where(score >= model.reject_below, best, len(names) - 1)
            return [pa.array([names[i] for i in best]), score, pa.array([names[i] for i in sure])]

        return each

    return with_text_columns(docs, text, [("lang_best", "string"), ("lang_score", "double"), ("language", "string")], compute, keep)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document. A quarter of the documents is held out
    of training, to measure the accuracy on."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(fold("doc_id", 4) != 2))
    return identify(docs.select("doc_id", "text"), model, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("lang_best").alias("lang_pred"),
        F.col("lang_score").alias("score"), F.col("language").alias("lang_accepted"),
    )
