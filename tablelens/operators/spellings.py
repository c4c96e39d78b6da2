"""One spelling for values that differ only in case, white space or HTML escapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.session import materialize

#: Replaced spellings up to this number are broadcast to the rows.
MAX_BROADCAST_SPELLINGS = 100_000


def plain_form(value: Column) -> Column:
    """What spellings of one value have in common: lower case, ``&`` for ``&amp;``, and single
    spaces for runs of Unicode white space, none at the ends."""
    text = F.replace(F.lower(value), F.lit("&amp;"), F.lit("&"))
    return F.regexp_replace(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def replaced_spellings(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every value that another spelling of its group replaces: ``column_name``, ``value``, ``spelling``
    and ``row_count``. A group's spelling is the one that most rows have, at a tie the
    least in code point order."""
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    counts = cells.where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("row_count"))
    counts = materialize(counts.withColumn("form", plain_form(F.col("value"))))
    chosen = counts.groupBy("column_name", "form").agg(F.min(F.struct(-F.col("row_count"), F.col("value").alias("value")))["value"].alias("spelling"))
    return counts.join(chosen, ["column_name", "form"]).where("value != spelling").select("column_name", "value", "spelling", "row_count")


def unify_spellings(df: DataFrame, columns: list[str], replaced: DataFrame) -> DataFrame:
    """The same rows with the values of ``replaced_spellings`` replaced. NULL stays NULL."""
    few = replaced.count() <= MAX_BROADCAST_SPELLINGS
    out = df
    for c in columns:
        own = replaced.where(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("spelling").alias("_spelling"))
        out = out.join(F.broadcast(own) if few else own, F.col(c) == F.col("_value"), "left")
        out = out.withColumn(c, F.coalesce("_spelling", c)).drop("_value", "_spelling")
    return out.select(*df.columns)
