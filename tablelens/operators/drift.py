"""How far groups of rows have moved from a reference table, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.quantiles import exact_quantiles

BINS = 10
#: The least share that a bin counts as.
LEAST_SHARE = 0.0001


def _cells(df: DataFrame, columns: list[str], edges: dict[str, list[float | None]], *keys: str) -> DataFrame:
    """A row for each row and column: the column's name and the value's bin (NULL without a value)."""

    def bin_of(c: str) -> Column:
        value = F.col(c).cast("double")
        known = [F.when(value > F.lit(float(e)), 1).otherwise(0) for e in edges[c] if e is not None]
        return F.when(value.isNotNull() & ~F.isnan(value), sum(known, F.lit(0)))

    return df.select(*keys, F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), bin_of(c).alias("bin")) for c in columns])))


def _bin_counts(cells: DataFrame, *keys: str) -> DataFrame:
    counts = [F.count_if(F.col("bin") == i) for i in range(BINS)]
    return cells.groupBy(*keys, "column_name").agg(F.count("*").alias("rows"), F.count("bin").alias("value_count"), F.array(*counts).alias("bins"))


def drift(groups: DataFrame, rows: DataFrame, reference: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Population stability of each group's columns: the sum over the reference's decile bins of
    (s - p) ln(s / p), with the shares s of the group's and p of the reference's values.

    ``groups`` lists the keys to report, with or without ``rows``. Columns: the key, ``column_name``,
    ``value_count``, ``missing_share`` and ``drift`` (NULL without values on either side).
    """
    edges = exact_quantiles(reference, columns, [i / BINS for i in range(1, BINS)])
    base = _bin_counts(_cells(reference, columns, edges)).select("column_name", F.col("bins").alias("base_bins"), F.col("value_count").alias("base_count"))
    own = _bin_counts(_cells(rows, columns, edges, key), key)
    names = F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name")
    listed = groups.select(key, names).join(own, [key, "column_name"], "left").join(F.broadcast(base), "column_name", "left")

    def share(bins: str, count: str, i: int) -> Column:
        return F.greatest(F.lit(LEAST_SHARE), F.get(bins, F.lit(i)) / F.col(count))

    terms = [(share("bins", "value_count", i) - share("base_bins", "base_count", i)) * F.ln(share("bins", "value_count", i) / share("base_bins", "base_count", i)) for i in range(BINS)]
    return listed.select(
        key, "column_name", F.coalesce("value_count", F.lit(0)).alias("value_count"), (1 - F.col("value_count") / F.col("rows")).alias("missing_share"),
        F.when((F.col("value_count") > 0) & (F.col("base_count") > 0), sum(terms, F.lit(0.0))).alias("drift"),
    )
