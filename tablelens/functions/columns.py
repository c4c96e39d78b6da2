"""Small column expressions: missing-value tests, NaN handling, hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """NULL or zero: the table's two spellings of "missing" in numeric columns.

    NaN and negative values are values; negative zero equals zero.
    """
    c = col_of(c)
    return c.isNull() | (c == 0)


def is_valid_value(c: str | Column) -> Column:
    """Present and not zero (the complement of ``is_missing``, never NULL)."""
    c = col_of(c)
    return c.isNotNull() & (c != 0)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so aggregates that skip NULL also skip NaN."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def md5_split_key(key: str | Column, seed: int) -> Column:
    """First 8 lower-case hex digits of md5('<seed>:<key>'), a partition-independent
    pseudo-random value per key."""
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string"))), 1, 8)


_SQL_NAMES = {
    T.LongType: "BIGINT",
    T.IntegerType: "INT",
    T.ShortType: "SMALLINT",
    T.ByteType: "TINYINT",
    T.DoubleType: "DOUBLE",
    T.FloatType: "FLOAT",
    T.StringType: "STRING",
    T.BooleanType: "BOOLEAN",
    T.TimestampType: "TIMESTAMP",
    T.TimestampNTZType: "TIMESTAMP_NTZ",
    T.DateType: "DATE",
    T.BinaryType: "BINARY",
}


def sql_type_name(dtype: T.DataType) -> str:
    """Spark SQL name of a type: BIGINT, INT, STRING, DOUBLE, ..."""
    for cls, name in _SQL_NAMES.items():
        if isinstance(dtype, cls):
            return name
    return dtype.simpleString().upper()


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)
