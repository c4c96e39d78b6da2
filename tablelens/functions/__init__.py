"""Column expressions shared by the operators."""

from tablelens.functions.columns import (
    is_missing,
    is_valid_value,
    md5_split_key,
    nan_to_null,
    sql_type_name,
)

__all__ = ["is_missing", "is_valid_value", "md5_split_key", "nan_to_null", "sql_type_name"]
