"""Quality classifier: a factorisation machine over words, structure and metadata.

Hashed words, statistics of the text's structure and numeric metadata columns
are the features. Each has a weight and a short vector; the product of two
features' vectors weighs their interaction. The sum over all pairs is computed
in linear time as half the square of the sum less the sum of the squares.

A missing text counts as empty and still gets a score; so does a missing
metadata value, which counts as 0. Equal rows get equal scores.
With no labelled rows every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.textbytes import SOLID_BYTES, Texts, byte_class, slices, span_hash, sum_by, with_text_columns
from tablelens.llm.training import bounded_sample, fold
from tablelens.sources.tables import read_table

#: Labelled texts that the model is fitted on.
SAMPLE_ROWS = 8000
WORD_BUCKETS = 1 << 14
RANK = 8

_UPPER, _DIGIT, _BREAK = byte_class((65, 90)), byte_class((48, 57)), byte_class((10, 10))
_STOP = byte_class((33, 33), (44, 44), (46, 46), (63, 63))
_SYMBOL = byte_class((33, 47), (58, 64), (91, 96), (123, 126)) & ~_STOP
#: Statistics of the text's structure, in the order of their weights.
STRUCTURE = ("words", "word_length", "line_length", "distinct_words", "upper", "digits", "symbols", "stops")


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word features as (bucket, value) with the bounds of each text's part, and
    a dense row of structure statistics for each text, all about 0 to 1."""
    starts, ends, bounds = texts.runs(SOLID_BYTES)
    hashes = span_hash(texts.lower().prefix_hash(), starts, ends)
    n = np.diff(bounds)
    doc = np.repeat(np.arange(len(texts)), n)
    key, counts = np.unique(doc * WORD_BUCKETS + (hashes >> np.uint64(50)).astype(np.int64), return_counts=True)
    owner = key // WORD_BUCKETS
    some = np.maximum(1, n)
    parts = np.searchsorted(owner, np.arange(len(texts) + 1))
    size = np.diff(texts.offsets)
    share = lambda member: sum_by(member[texts.data], texts.offsets) / np.maximum(1, size)
    lines = sum_by(_BREAK[texts.data], texts.offsets) + 1
    structure = np.stack(
        [
            np.log1p(n) / 10, sum_by(ends - starts, bounds) / some / 10, np.log1p(size / lines) / 10, np.diff(parts) / some,
            share(_UPPER), share(_DIGIT), share(_SYMBOL) * 4, share(_STOP) * 4,
        ],
        1,
    )
    return key % WORD_BUCKETS, np.sqrt(counts / some[owner]), parts, structure


def metadata_features(rows: pa.RecordBatch, first: int, count: int) -> np.ndarray:
    """The numeric columns after ``first``, on a logarithmic scale; missing is 0."""
    columns = [np.nan_to_num(np.array(rows.column(first + i).to_pylist(), dtype=float)) for i in range(count)]
    return np.stack([np.sign(c) * np.log1p(np.abs(c)) / 10 for c in columns], 1) if count else np.zeros((rows.num_rows, 0))


@dataclass
class FactorisationMachine:
    bias: float
    #: One weight for each word bucket, then each structure statistic, then each metadata column.
    weights: np.ndarray
    #: One vector for each feature, by column.
    vectors: np.ndarray

    def score(self, bucket: np.ndarray, value: np.ndarray, parts: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """Probabilities of label 1, in time linear in the number of features."""
        total = self.bias + sum_by(self.weights[bucket] * value, parts) + dense @ self.weights[WORD_BUCKETS:]
        for v in self.vectors.T:
            term, rest = v[bucket] * value, dense * v[WORD_BUCKETS:]
            total += ((sum_by(term, parts) + rest.sum(1)) ** 2 - sum_by(term * term, parts) - (rest * rest).sum(1)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(texts: list[str], metadata: np.ndarray, labels: np.ndarray, epochs: int = 8, seed: int = 11) -> FactorisationMachine:
    """Fit by stochastic gradient descent with per-feature step sizes."""
    rng = np.random.default_rng(seed)
    size = WORD_BUCKETS + len(STRUCTURE) + metadata.shape[1]
    model = FactorisationMachine(0.0, np.zeros(size), rng.normal(0, 0.05, (size, RANK)))
    if not len(labels):
        model.vectors[:] = 0
        return model
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    dense = []
    for part in slices(pa.array(texts, pa.string())):
        bucket, value, parts, structure = text_features(part)
        rows += [(bucket[a:b], value[a:b]) for a, b in zip(parts[:-1], parts[1:])]
        dense.append(structure)
    dense = np.hstack([np.concatenate(dense), metadata])
    model.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    step_w, step_v, step_b = np.full(size, 1e-2), np.full((size, RANK), 1e-2), 1e-2
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 64):
            batch = order[at : at + 64]
            x = np.zeros((len(batch), size))
            for i, r in enumerate(batch):
                x[i, rows[r][0]] = rows[r][1]
            x[:, WORD_BUCKETS:] = dense[batch]
            used = np.flatnonzero(x.any(0))
            x = x[:, used]
            w, v = model.weights[used], model.vectors[used]
            sums = x @ v
            y = model.bias + x @ w + ((sums**2).sum(1) - (x**2 @ v**2).sum(1)) / 2
            error = (1 / (1 + np.exp(-np.clip(y, -30, 30))) - labels[batch]) / len(batch)
            grad_w = x.T @ error + 1e-5 * w
            grad_v = x.T @ (error[:, None] * sums) - v * (x**2).T.dot(error)[:, None] + 1e-5 * v
            step_w[used] += grad_w**2
            step_v[used] += grad_v**2
            step_b += error.sum() ** 2
            model.weights[used] -= 0.2 * grad_w / np.sqrt(step_w[used])
            model.vectors[used] -= 0.05 * grad_v / np.sqrt(step_v[used])
            model.bias -= 0.1 * error.sum() / np.sqrt(step_b)
    return model


def fit(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
    metadata: tuple[str, ...] = (), rows: int = SAMPLE_ROWS,
) -> FactorisationMachine:
    """Train on at most about ``rows`` labelled documents. Labels other than 0
    and 1 are left out; a document labelled twice counts twice."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).alias("_label"))
    share = F.lit(float(rows)) / F.greatest(F.lit(1), F.lit(known.count()))
    chosen = known.where(F.pmod(F.xxhash64("_key"), F.lit(1 << 30)) / float(1 << 30) < share).limit(2 * rows)
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in metadata]
    sample = (
        docs.join(chosen, docs[key] == chosen["_key"])
        .select(F.coalesce(F.col(text), F.lit("")), F.col("_label"), F.array(*numbers).cast("array<double>"))
        .orderBy(F.xxhash64("_key", text))
        .collect()
    )
    values = np.nan_to_num(np.array([r[2] for r in sample], dtype=float).reshape(len(sample), len(metadata)))
    return train([r[0] for r in sample], np.sign(values) * np.log1p(np.abs(values)) / 10, np.array([r[1] for r in sample], dtype=float))


def classify(
    docs: DataFrame, model: FactorisationMachine, text: str = "text", metadata: tuple[str, ...] = (), keep: list[str] | None = None
) -> DataFrame:
    """Add ``quality_score``, the probability that a document's label is 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in (docs.columns if keep is None else keep) if not c.startswith("_meta_") and c.lower() != "quality_score"]
    named = docs.withColumns({f"_meta_{i}": F.col(c).cast("double") for i, c in enumerate(metadata)})

    def compute():
        model = shared.value

        def each(texts: Texts) -> list:
            bucket, value, parts, structure = text_features(texts)
            dense = np.hstack([structure, metadata_features(texts.rows, len(kept), len(metadata))])
            return [model.score(bucket, value, parts, dense)]

        return each

    carried = [*kept, *[f"_meta_{i}" for i in range(len(metadata))]]
    return with_text_columns(named, text, [("quality_score", "double")], compute, carried).select(*[f"`{c}`" for c in kept], "quality_score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document. A third of the documents is held
    out of training, to measure the accuracy on."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    model = fit(docs.where(fold("doc_id", 3) != 1), read_table(spark, folder, "labels"), metadata=("n_chars",))
    scored = classify(docs, model, metadata=("n_chars",), keep=["doc_id"])
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
