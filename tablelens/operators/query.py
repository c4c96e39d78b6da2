"""Projections, SQL over a named view, segments and top-k reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep the named columns (pruned down to the scan)."""
    return df.select(*cols)


def sql_query(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Register ``df`` under ``view`` for this session and run ``sql`` on it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def segment_filter(df: DataFrame, predicate: str | Column, cols: list[str]) -> DataFrame:
    """Rows meeting ``predicate`` (NULL counts as false), projected to ``cols``;
    repeated rows are kept."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(cond).select(*cols)


def top_k(df: DataFrame, order: list[Column], k: int = 5, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a top-k sort, not a full sort), with an
    optional 1-based rank."""
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    # The window holds at most k rows.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def head(df: DataFrame, n: int, order_by: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows: a prefix in scan order (stops early), or with
    ``order_by`` a top-n sort that is the same on every run."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def segment_or_top_k(
    df: DataFrame,
    predicate: str | Column,
    cols: list[str],
    order: list[Column],
    k: int = 5,
    branch_col: str = "branch",
) -> DataFrame:
    """The segment if it has at least one row, else the top ``k`` rows of ``df``.

    The emptiness test reads until the first matching row, over the whole table,
    never a sample. The chosen branch is named in ``branch_col``.
    """
    segment = segment_filter(df, predicate, cols)
    if not segment.isEmpty():
        return segment.select(F.lit("segment").alias(branch_col), *cols)
    top = top_k(df, order, k, rank_col=None)
    return top.select(F.lit("top_k").alias(branch_col), *cols)
