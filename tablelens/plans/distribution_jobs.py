"""The numbers behind the analysis' charts, over the whole input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators import distributions as D
from tablelens.plans.common import clean_from_raw, raw_purchases

# (series, table stage, column, bins) of the distribution charts.
HISTOGRAM_SERIES = [
    ("age_raw", "raw", "Age", 30),
    ("score_clean", "clean", "SpendingScore", 30),
    ("amount_clean", "clean", "PurchaseAmount", 30),
    ("bp_clean", "clean", "BloodPressure", 20),
]
# (series, table stage, x, y, hue) of the scatter charts.
SCATTER_SERIES = [
    ("income_score_raw", "raw", "AnnualIncome", "SpendingScore", "Gender"),
    ("age_amount_clean", "clean", "Age", "PurchaseAmount", "Gender"),
    ("amount_score_clean", "clean", "PurchaseAmount", "SpendingScore", None),
]


def _stages(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    raw = raw_purchases(spark, folder)
    return {"raw": raw, "clean": clean_from_raw(raw, exact=True)}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _specs_by_stage(tables: dict[str, DataFrame]) -> dict[str, list[tuple[str, str, int]]]:
    specs: dict[str, list[tuple[str, str, int]]] = {}
    for series, stage, col, bins in HISTOGRAM_SERIES:
        if col in tables[stage].columns:
            specs.setdefault(stage, []).append((series, col, bins))
    return specs


def distribution_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histograms of Age (raw), SpendingScore, PurchaseAmount and
    BloodPressure (clean), empty bins included; two passes per table."""
    tables = _stages(spark, folder)
    return _union([D.histograms(tables[stage], specs) for stage, specs in _specs_by_stage(tables).items()])


def density_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density curves (200 points) of the histogram series,
    also scaled to the histogram's count axis; two passes per table."""
    tables = _stages(spark, folder)
    return _union([D.kdes(tables[stage], specs, 200) for stage, specs in _specs_by_stage(tables).items()])


def purchases_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of TotalPurchases in the clean table."""
    return D.box_stats(_stages(spark, folder)["clean"], "TotalPurchases")


def scatter_point_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Point sets of the three scatter charts, uncapped."""
    tables = _stages(spark, folder)
    return _union([
        D.scatter_points(tables[stage], x, y, series, "CustomerID", hue)
        for series, stage, x, y, hue in SCATTER_SERIES
    ])


# Reference SQL (DuckDB dialect) of the point sets, used to test them.
def _scatter_sql() -> str:
    from tablelens.plans.common import CLEAN_SQL

    parts = []
    for series, stage, x, y, hue in SCATTER_SERIES:
        table = "customer_purchases" if stage == "raw" else "clean"
        h = hue if hue else "CAST(NULL AS VARCHAR)"
        parts.append(
            f"SELECT '{series}' AS series, CustomerID, CAST({x} AS DOUBLE) AS x, CAST({y} AS DOUBLE) AS y, {h} AS hue "
            f"FROM {table} WHERE {x} IS NOT NULL AND {y} IS NOT NULL "
            f"AND (isfinite(CAST({x} AS DOUBLE)) OR isinf(CAST({x} AS DOUBLE))) "
            f"AND (isfinite(CAST({y} AS DOUBLE)) OR isinf(CAST({y} AS DOUBLE)))"
        )
    return f"WITH clean AS ({CLEAN_SQL})\n" + "\nUNION ALL\n".join(parts)


SCATTER_POINT_SETS_SQL = _scatter_sql()


_FINITE = "(isfinite({x}) OR isinf({x}))"


def _histogram_sql() -> str:
    from tablelens.plans.common import CLEAN_SQL

    parts = []
    for series, stage, col, bins in HISTOGRAM_SERIES:
        table = "customer_purchases" if stage == "raw" else "clean"
        x = f"CAST({col} AS DOUBLE)"
        ok = f"{col} IS NOT NULL AND " + _FINITE.format(x=x)
        parts.append(f"""
SELECT '{series}' AS series, g.bin, e.lo + g.bin * e.w AS lower, e.lo + (g.bin + 1) * e.w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS bin_count
FROM (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             (CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END
              - CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END) / {bins} AS w,
             count(*) AS k
      FROM (SELECT {x} AS v FROM {table} WHERE {ok})) AS e
CROSS JOIN (SELECT CAST(range AS INT) AS bin FROM range({bins})) AS g
LEFT JOIN (
  SELECT bin, count(*) AS n FROM (
    SELECT greatest(0, least(
             CASE WHEN i < {bins - 1} AND v >= lo + (i + 1) * w THEN i + 1
                  WHEN v < lo + i * w THEN i - 1 ELSE i END, {bins - 1})) AS bin
    FROM (SELECT v, lo, w, CAST(least(floor((v - lo) / w), {bins - 1}) AS INT) AS i
          FROM (SELECT {x} AS v FROM {table} WHERE {ok}),
               (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
                       (CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END
                        - CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END) / {bins} AS w
                FROM (SELECT {x} AS v FROM {table} WHERE {ok})))
  ) GROUP BY bin
) AS c ON c.bin = g.bin
WHERE e.k > 0""")
    return f"WITH clean AS ({CLEAN_SQL})\n" + "\nUNION ALL\n".join(parts)


DISTRIBUTION_HISTOGRAMS_SQL = _histogram_sql()


def _box_sql() -> str:
    from tablelens.plans.common import CLEAN_SQL

    v = "CAST(TotalPurchases AS DOUBLE)"
    return f"""WITH clean AS ({CLEAN_SQL}),
vals AS (SELECT {v} AS v FROM clean WHERE TotalPurchases IS NOT NULL AND {_FINITE.format(x=v)}),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3 FROM vals
      HAVING count(*) > 0),
wk AS (SELECT min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS wl,
              max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS wh FROM vals, q)
SELECT 'q1' AS item, q1 AS value, CAST(NULL AS BIGINT) AS value_count FROM q
UNION ALL SELECT 'median', med, NULL FROM q
UNION ALL SELECT 'q3', q3, NULL FROM q
UNION ALL SELECT 'whisker_low', wl, NULL FROM wk, q
UNION ALL SELECT 'whisker_high', wh, NULL FROM wk, q
UNION ALL SELECT 'outlier', v, CAST(count(*) AS BIGINT) FROM vals, wk WHERE v < wl OR v > wh GROUP BY v"""


PURCHASES_BOX_STATS_SQL = _box_sql()
