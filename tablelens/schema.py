"""The customer purchase schema and the roles its columns play in the analysis.

Only the plans and the feed parser know these names; every operator takes
column names as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Profile columns in table order, with their Spark types.
PURCHASE_FIELDS: list[tuple[str, T.DataType]] = [
    ("CustomerID", T.LongType()),
    ("Age", T.IntegerType()),
    ("Gender", T.StringType()),
    ("AnnualIncome", T.IntegerType()),
    ("SpendingScore", T.IntegerType()),
    ("PurchaseCategory", T.StringType()),
    ("TotalPurchases", T.IntegerType()),
    ("PurchaseAmount", T.DoubleType()),
    ("BloodPressure", T.IntegerType()),
]
PURCHASE_COLUMNS = [name for name, _ in PURCHASE_FIELDS]
PROFILE_COLUMNS = PURCHASE_COLUMNS[1:]
PURCHASE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PURCHASE_FIELDS])

KEY = "CustomerID"
# The guest checkout account: many people, so it has no profile of its own.
GUEST = 99999999
OPTIONAL_COLUMNS = ["BloodPressure"]

# Columns where zero stands for "missing" in the zero census.
ZERO_CENSUS_COLUMNS = ["SpendingScore", "TotalPurchases", "PurchaseAmount", "AnnualIncome"]
# Columns whose NULL or zero is replaced by the raw median.
IMPUTED_COLUMNS = ["SpendingScore", "TotalPurchases"]
# Columns whose NULL or zero removes the row.
CRITICAL_COLUMNS = ["Age", "AnnualIncome", "PurchaseAmount"]
CATEGORICAL_COLUMNS = ["Gender", "PurchaseCategory"]
NUMERIC_ATTRIBUTES = ["Age", "AnnualIncome", "SpendingScore", "TotalPurchases", "PurchaseAmount"]

# Derived labels.
OUTCOME = "Outcome"
HIGH_SPENDER = "HighSpender"

# Seed of the 70/30 train-test split.
SPLIT_SEED = 42


def clean_schema(has_blood_pressure: bool = True) -> T.StructType:
    """Schema of the clean table: imputed columns become DOUBLE."""
    fields = []
    for name, dtype in PURCHASE_FIELDS:
        if name == "BloodPressure" and not has_blood_pressure:
            continue
        fields.append(T.StructField(name, T.DoubleType() if name in IMPUTED_COLUMNS else dtype, True))
    return T.StructType(fields)
