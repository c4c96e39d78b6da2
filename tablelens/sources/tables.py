"""Reading the purchase tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``).

    Parquet keeps filters and column pruning at the scan.
    """
    return spark.read.parquet(table_path(folder, name))


#: Quotes are doubled inside quoted fields; white space and line breaks belong to the values.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_scan(
    spark: SparkSession, path: str, schema: T.StructType | None = None, null_value: str = "", text_columns: Iterable[str] = ()
) -> DataFrame:
    """Read CSV files with a header line.

    With ``schema`` the declared types are applied and nothing is inferred (the
    form to use in production); without it, types are inferred from the data,
    as an exploratory load does, which costs a full extra pass. ``text_columns`` stay text
    whatever they hold. Fields equal to ``null_value`` are NULL. A file is read by one task, as
    values may hold line breaks.
    """
    reader = spark.read.options(**CSV_FORMAT, multiLine=True, nullValue=null_value)
    if schema is None:
        inferred = reader.option("inferSchema", True).csv(path).schema
        texts = set(text_columns)
        schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in texts else f.dataType) for f in inferred])
    return reader.schema(schema).option("enforceSchema", False).csv(path)


#: Rows of one CSV file (some 60 MB of purchases), as one task reads a whole file.
CSV_FILE_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str) -> str:
    """Write a table as CSV with a header line, to a new folder, without losing a value. Returns the
    text that stands for NULL there: one that no text column holds, so that empty text
    and NULL stay apart."""
    texts = [f"`{f.name}`" for f in df.schema if isinstance(f.dataType, T.StringType)]
    marker = r"\N"
    while texts and not df.where(F.lit(marker).isin(*[F.col(c) for c in texts])).isEmpty():
        marker += "N"
    df.write.options(**CSV_FORMAT, quoteAll=True, nullValue=marker, emptyValue="", maxRecordsPerFile=CSV_FILE_ROWS).csv(path)
    return marker
