"""Jobs with the customer as their unit: one profile each, the spending ranking, and how the
customer base develops from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens import schema as S
from tablelens.operators import changes, cleaning, profiles
from tablelens.operators.quantiles import running_totals
from tablelens.plans.common import raw_purchases
from tablelens.session import deliver, materialize
from tablelens.sources.tables import read_table


def one_row_per_customer(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The purchase table with one row for each customer, that with the fewest missing values; the
    guest account keeps all its rows. Written to ``customers`` in ``output`` (a new folder by
    default), beside ``conflicting_rows``: all rows of customers whose rows differ."""
    table = raw_purchases(spark, folder).select(*S.PURCHASE_COLUMNS)
    known = table.where(F.col(S.KEY) != S.GUEST)
    missing = profiles.missing_values(known, S.PROFILE_COLUMNS, S.NUMERIC_ATTRIBUTES)
    reduced = profiles.fullest_rows(known, S.KEY, missing).unionByName(table.where(F.col(S.KEY) == S.GUEST))
    outputs = {"customers": reduced, "conflicting_rows": profiles.conflicting_rows(known, S.KEY)}
    return spark.read.parquet(deliver(spark, "customer-profiles", outputs, output) + "/customers")


def customer_spend_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's rank by spending and the share of all spending that customers with at least
    this amount have. Rows that cleaning removes, NaN amounts and the guest account are
    left out; of a customer's rows the greatest amount counts.

    Ranks and sums run over the distinct amounts, so equal customers share them and no task
    orders the whole table.
    """
    # imputation doesn't touch the columns used here, so the medians aren't needed
    clean = cleaning.drop_invalid(raw_purchases(spark, folder), S.CRITICAL_COLUMNS)
    clean = clean.where(~F.isnan("PurchaseAmount") & (F.col(S.KEY) != S.GUEST))
    customers = materialize(clean.groupBy(S.KEY).agg(F.max("PurchaseAmount").alias("amount")))
    amounts = customers.groupBy("amount").agg(F.count("*").alias("n")).select(
        F.lit("amount").alias("of"), (-F.col("amount")).alias("descending"), "n", (F.col("n") * F.col("amount")).alias("spent")
    )
    amounts = materialize(amounts)
    totals = materialize(running_totals(amounts, "of", "descending", ["n", "spent"], {"amount": amounts.count()}))
    # the last running sum, not a sum in another order, so that the least amount's share is exactly 1
    whole = totals.agg(F.max_by("cum_spent", "descending")).first()[0]
    share = F.col("cum_spent") / F.lit(whole) if whole is not None and whole > 0 else F.lit(None).cast("double")
    ranks = totals.select((-F.col("descending")).alias("amount"), (F.col("cum_n") - F.col("n") + 1).cast("bigint").alias("spend_rank"), share.alias("cumulative_share"))
    return customers.join(ranks, "amount").select(S.KEY, "amount", "spend_rank", "cumulative_share")


def monthly_profile_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, arrivals, departures, spending and mean score at the end of each month of the
    change feed, in the session's time zone. Months without changes have a row too.

    A profile version counts in every month whose end it lives through; these rows are summed
    where they arise. Arrivals and departures are the ends of such runs of months that no other
    version of the customer continues.
    """
    updates = read_table(spark, folder, "purchase_updates")
    span = updates.agg(F.trunc(F.min("changed_at"), "month").alias("first"), F.trunc(F.max("changed_at"), "month").alias("last"))
    first, last = span.first()
    if first is None:
        return spark.createDataFrame([], "month date, customers bigint, joined bigint, departed bigint, total_amount double, mean_score double")
    versions = changes.profile_versions(updates, ["PurchaseAmount", "SpendingScore"])
    until = F.coalesce(F.add_months(F.trunc("valid_to", "month"), -1), F.lit(last))
    lived = versions.select(S.KEY, "PurchaseAmount", "SpendingScore", F.col("valid_to").isNull().alias("open"),
                            F.trunc("valid_from", "month").alias("since"), until.alias("until"))
    lived = materialize(lived.where("since <= until"))

    month = F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("month")
    amount = F.when(~F.isnan("PurchaseAmount"), F.col("PurchaseAmount"))
    score = F.when(F.col("SpendingScore") != 0, F.col("SpendingScore"))
    levels = lived.select(month, amount.alias("amount"), score.alias("score")).groupBy("month").agg(
        F.count("*").alias("customers"), F.sum("amount").alias("total_amount"), F.avg("score").alias("mean_score"))

    ends = F.array(F.struct(F.col("since").alias("month"), F.lit(1).alias("step")),
                   F.struct(F.when(~F.col("open"), F.add_months("until", 1)).alias("month"), F.lit(-1).alias("step")))
    steps = lived.select(S.KEY, F.inline(ends)).where("month is not null").groupBy(S.KEY, "month").agg(F.sum("step").alias("step"))
    moves = steps.groupBy("month").agg(F.count_if(F.col("step") > 0).alias("joined"), F.count_if(F.col("step") < 0).alias("departed"))

    months = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("customers", "joined", "departed")]
    return months.join(levels, "month", "left").join(moves, "month", "left").select("month", *counts, "total_amount", "mean_score")


# Reference SQL (DuckDB dialect) of the jobs above, used to test them.
CUSTOMER_SPEND_RANKING_SQL = f"""
WITH c AS (
  SELECT CustomerID, max(PurchaseAmount) AS amount FROM customer_purchases
  WHERE Age <> 0 AND AnnualIncome <> 0 AND PurchaseAmount <> 0 AND NOT isnan(PurchaseAmount) AND CustomerID <> {S.GUEST}
  GROUP BY CustomerID
), r AS (
  SELECT CustomerID, amount, rank() OVER (ORDER BY amount DESC) AS spend_rank,
         sum(amount) OVER (ORDER BY amount DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS reached,
         sum(amount) OVER () AS whole
  FROM c
)
SELECT CustomerID, amount, spend_rank, CASE WHEN whole > 0 THEN reached / whole END AS cumulative_share FROM r
"""
MONTHLY_PROFILE_TRENDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchase_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY CustomerID, changed_at ORDER BY update_id DESC) AS rn FROM d),
v AS (SELECT *, lead(changed_at) OVER (PARTITION BY CustomerID ORDER BY changed_at) AS valid_to FROM r WHERE rn = 1),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(changed_at)), date_trunc('month', max(changed_at)), INTERVAL 1 MONTH)) AS TIMESTAMP) AS month
      FROM purchase_updates),
live AS (
  SELECT m.month, v.* FROM m JOIN v
  ON v.op <> 'delete' AND v.changed_at < m.month + INTERVAL 1 MONTH AND (v.valid_to IS NULL OR v.valid_to >= m.month + INTERVAL 1 MONTH)
),
levels AS (
  SELECT month, count(*) AS customers, sum(CASE WHEN NOT isnan(PurchaseAmount) THEN PurchaseAmount END) AS total_amount,
         avg(nullif(SpendingScore, 0)) AS mean_score
  FROM live GROUP BY month
),
arrived AS (
  SELECT month, count(*) AS n FROM live AS a
  WHERE NOT EXISTS (SELECT 1 FROM live AS b WHERE b.CustomerID = a.CustomerID AND b.month = a.month - INTERVAL 1 MONTH)
  GROUP BY month
),
gone AS (
  SELECT month + INTERVAL 1 MONTH AS month, count(*) AS n FROM live AS a
  WHERE NOT EXISTS (SELECT 1 FROM live AS b WHERE b.CustomerID = a.CustomerID AND b.month = a.month + INTERVAL 1 MONTH)
  GROUP BY month
)
SELECT CAST(m.month AS DATE) AS month, coalesce(levels.customers, 0) AS customers, coalesce(arrived.n, 0) AS joined,
       coalesce(gone.n, 0) AS departed, levels.total_amount, levels.mean_score
FROM m LEFT JOIN levels USING (month) LEFT JOIN arrived USING (month) LEFT JOIN gone USING (month)
"""
