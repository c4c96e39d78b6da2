"""Feature preparation: labels from quantile cut-offs, feature lists, category
codes, vector assembly and reproducible train/test splits."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import md5_split_key
from tablelens.operators.ranking import ranked
from tablelens.session import materialize

# 70% of the 32-bit hash range: keys whose hash prefix sorts below this train.
TRAIN_HASH_BOUND = "b3333333"


def label_above(df: DataFrame, col: str, cutoff: float | None, label: str) -> DataFrame:
    """Add ``label`` = 1.0 where ``col`` is strictly above ``cutoff``, else 0.0
    (NULL gives 0.0)."""
    hit = F.col(col) > F.lit(cutoff) if cutoff is not None else F.lit(False)
    return df.withColumn(label, F.when(hit, 1.0).otherwise(0.0))


def label_all_at_or_above(df: DataFrame, cutoffs: dict[str, float | None], label: str) -> DataFrame:
    """Add ``label`` = 1 where every column is at or above its cut-off, else 0.

    NULL gives 0; NaN sorts above every number, so it meets its cut-off.
    """
    conds = [F.col(c) >= F.lit(v) if v is not None else F.lit(False) for c, v in cutoffs.items()]
    hit = reduce(lambda a, b: a & b, conds)
    return df.withColumn(label, F.when(hit, 1).otherwise(0).cast("int"))


def select_features(columns: list[str], categorical: list[str], exclude: list[str], suffix: str = "_indexed") -> list[str]:
    """All columns but the excluded and categorical ones, in table order, then
    the category codes ``<name><suffix>``."""
    numeric = [c for c in columns if c not in set(exclude) | set(categorical)]
    return numeric + [c + suffix for c in categorical]


def category_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Codes 0.0, 1.0, ... of each column's distinct non-NULL values by
    descending frequency, ties by value in code point order (the order
    StringIndexer uses). Columns: column_name, value, value_count, code."""
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]))
    ).where(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("value_count"))
    codes = ranked(counts, "column_name", [F.desc("value_count"), F.asc("value")], "_rank")
    return codes.select("column_name", "value", "value_count", (F.col("_rank") - 1).cast("double").alias("code"))


# StringIndexer gathers every distinct label on the driver; above this many
# labels codes are joined from the distributed code table instead.
MAX_DRIVER_LABELS = 100_000


def encode_categories(df: DataFrame, cols: list[str], handle_invalid: str = "error", suffix: str = "_indexed") -> DataFrame:
    """Add ``<col><suffix>`` codes (descending frequency, ties by value) for each
    column, fitted on ``df`` itself.

    Columns with at most MAX_DRIVER_LABELS distinct values (proven by a bounded
    fetch) use StringIndexer, whose nominal metadata lets trees split on sets of
    categories. Larger ones are coded by joining ``category_codes`` on the value
    (a shuffle join, no driver collect); their codes are plain numbers.
    ``handle_invalid``: 'error' fails on NULL, 'skip' drops such rows, 'keep'
    gives NULL the next code.
    """
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])))
    labels = {r["column_name"]: r["count"] for r in stacked.distinct().groupBy("column_name").count().collect()}
    small = [c for c in cols if labels.get(c, 0) <= MAX_DRIVER_LABELS]
    out = index_categories(df, small, handle_invalid, suffix).transform(df) if small else df
    for c in cols:
        if c in small:
            continue
        codes = category_codes(df, [c]).select(F.col("value").alias(c), F.col("code").alias(c + suffix))
        if handle_invalid == "error" and df.where(F.col(c).isNull()).limit(1).count():
            raise ValueError(f"column {c} has NULL values; use handle_invalid='skip' or 'keep'")
        if handle_invalid == "skip":
            out = out.join(codes, c, "inner")
        else:
            n = codes.count()
            out = out.join(codes, c, "left").withColumn(c + suffix, F.coalesce(F.col(c + suffix), F.lit(float(n))))
    return out


def index_categories(df: DataFrame, cols: list[str], handle_invalid: str = "error", suffix: str = "_indexed") -> PipelineModel:
    """Fit one StringIndexer (frequency order) for all ``cols``, so that each is
    counted on all rows, whatever another column holds there. ``handle_invalid``:
    'error' fails on NULL, 'skip' drops such rows, 'keep' gives them an extra code."""
    indexer = StringIndexer(
        inputCols=cols, outputCols=[c + suffix for c in cols], handleInvalid=handle_invalid, stringOrderType="frequencyDesc"
    )
    return Pipeline(stages=[indexer]).fit(df)


def assemble(df: DataFrame, features: list[str], handle_invalid: str = "error", output: str = "features") -> DataFrame:
    """Pack ``features`` into a vector column. 'skip' drops rows with a NULL or
    NaN feature; 'error' fails on them."""
    return VectorAssembler(inputCols=features, outputCol=output, handleInvalid=handle_invalid).transform(df)


def feature_array(col: str = "features"):
    """A vector column as ARRAY<DOUBLE>."""
    return vector_to_array(F.col(col), "float64")


def keyed_split(df: DataFrame, key: str, seed: int = 42, bound: str = TRAIN_HASH_BOUND, col: str = "split") -> DataFrame:
    """Add ``col`` = 'train' or 'test' from a hash of the key: about 70% train,
    independent of partitioning, and all rows of a key on one side."""
    return df.withColumn(col, F.when(md5_split_key(key, seed) < F.lit(bound), "train").otherwise("test"))


def random_split_counts(df: DataFrame, weights=(0.7, 0.3), seed: int = 42) -> DataFrame:
    """Sizes of a random split with ``weights`` (as ``randomSplit`` assigns rows;
    the assignment may change with the partitioning)."""
    train, test = df.randomSplit(list(weights), seed=seed)
    t = train.select(F.lit("train").alias("split")).union(test.select(F.lit("test").alias("split")))
    return t.groupBy("split").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


@dataclass
class FeaturePipeline:
    """Everything that turns raw rows into feature vectors, fitted once on a training table:
    medians for missing values, category codes and the order of the features. It can be
    saved and loaded, and gives the same vector for equal values in any table.

    The codes are a table, joined to the rows and broadcast only if they are few, so
    a column may have any number of categories.
    """

    codes: DataFrame
    #: Distinct values of each category column; a value not seen in training gets this as its code.
    sizes: dict[str, int]
    medians: dict[str, float | None]
    features: list[str]

    @classmethod
    def fit(cls, df: DataFrame, categorical: list[str], features: list[str], medians: dict[str, float | None]) -> "FeaturePipeline":
        """Category codes are counted on all rows of ``df``, whatever other columns hold there."""
        codes = materialize(category_codes(df, categorical).select("column_name", "value", "code"))
        sizes = {r["column_name"]: r["count"] for r in codes.groupBy("column_name").count().collect()}
        return cls(codes, {c: sizes.get(c, 0) for c in categorical}, medians, features)

    def transform(self, df: DataFrame, suffix: str = "_indexed", output: str = "features") -> DataFrame:
        """Add the codes and the vector. Missing values without a median become NaN in it."""
        out = df
        for c, median in self.medians.items():
            if median is not None:
                out = out.withColumn(c, F.when(F.col(c).isNull() | (F.col(c) == 0), F.lit(median)).otherwise(F.col(c)).cast("double"))
        for c, size in self.sizes.items():
            own = self.codes.where(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("code").alias(c + suffix))
            out = out.join(F.broadcast(own) if size <= MAX_DRIVER_LABELS else own, F.col(c) == F.col("_value"), "left").drop("_value")
            out = out.withColumn(c + suffix, F.when(F.col(c).isNotNull(), F.coalesce(c + suffix, F.lit(float(size)))))
        return assemble(out, self.features, handle_invalid="keep", output=output)

    def save(self, path: str) -> None:
        self.codes.write.parquet(f"{path}/codes")
        settings = json.dumps({"sizes": self.sizes, "medians": self.medians, "features": self.features})
        self.codes.sparkSession.createDataFrame([(settings,)], "settings string").coalesce(1).write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeaturePipeline":
        settings = json.loads(spark.read.parquet(f"{path}/settings").first()["settings"])
        return cls(spark.read.parquet(f"{path}/codes"), **settings)


def train_test_split(
    df: DataFrame, weights=(0.7, 0.3), seed: int = 42, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Disjoint (train, test) parts. With ``key`` the split is a hash of the key
    (reproducible under any partitioning, all rows of a key together); without it, ``randomSplit`` with ``seed``."""
    if key is None:
        train, test = df.randomSplit(list(weights), seed=seed)
        return train, test
    share = weights[0] / sum(weights)
    bound = TRAIN_HASH_BOUND if abs(share - 0.7) < 1e-12 else format(int(share * 0xFFFFFFFF), "08x")
    split = keyed_split(df, key, seed, bound, "_split")
    return (split.where(F.col("_split") == "train").drop("_split"),
            split.where(F.col("_split") == "test").drop("_split"))
