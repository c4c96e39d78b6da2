"""Loading the CSV export files: header checks, typed ingest, quarantine,
type inference, per-file quality and the once-per-file load plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens import schema as S
from tablelens.operators import cleaning
from tablelens.operators.as_of import state_as_of
from tablelens.operators.changes import DELETE
from tablelens.session import deliver, materialize, scratch_path
from tablelens.sources import feed
from tablelens.sources.incremental import load_new_files, read_ledger, read_loaded_rows
from tablelens.sources.tables import read_table

FILES = "feed_files"
LINES = "purchase_feed_lines"


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, FILES), read_table(spark, folder, LINES)


def feed_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed purchase rows of every accepted export line, under the declared schema."""
    files, lines = _inputs(spark, folder)
    known = lines.join(files.select("file_id"), "file_id", "left_semi")
    return feed.accepted_rows(feed.judged_lines(known, files))


def feed_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that are neither skipped nor accepted, with the reason."""
    files, lines = _inputs(spark, folder)
    known = lines.join(files.select("file_id"), "file_id", "left_semi")
    return feed.rejected_lines(feed.judged_lines(known, files))


def feed_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Header validation of every export file."""
    files, lines = _inputs(spark, folder)
    return feed.header_check(lines, files)


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Types header-based inference would give each file's columns."""
    files, lines = _inputs(spark, folder)
    return feed.infer_types(lines, files)


def per_file_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and zero counts per file and column over accepted rows."""
    files, lines = _inputs(spark, folder)
    return feed.file_quality_profile(feed.accepted_rows(feed.judged_lines(lines, files)), files)


def load_feed(spark: SparkSession, folder: str, target: str | None = None) -> str:
    """Load the delivered files that ``target`` doesn't have yet: accepted rows, the
    quarantine of rejected lines, and the ledger. Without ``target`` a new folder is
    taken. Returns the folder."""
    target = target or scratch_path(spark, "feed-load")
    load_new_files(spark, *_inputs(spark, folder), target)
    return target


def feed_incremental_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load each export file once, in arrival order, and return the ledger: the status of
    every delivered file. Run again with the same ``target``, only new files are loaded."""
    return read_ledger(spark, load_feed(spark, folder, target)).drop("batch")


def loaded_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows of the export files, each file loaded once (resends skipped)."""
    return read_loaded_rows(spark, load_feed(spark, folder))


def refreshed_clean_table(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """customer_purchases plus newly loaded export rows, imputed with exact
    medians over the union and cleaned. With ``output_path`` the refreshed clean
    table is written there and read back."""
    base = read_table(spark, folder, "customer_purchases").select(*S.PURCHASE_COLUMNS)
    new = loaded_feed_rows(spark, folder).select(*S.PURCHASE_COLUMNS)
    # The union is materialised once for the median pass and the cleaning.
    union = materialize(base.unionByName(new))
    medians = cleaning.imputation_medians(union, S.IMPUTED_COLUMNS, exact=True)
    clean = cleaning.drop_invalid(cleaning.impute_median(union, medians), S.CRITICAL_COLUMNS)
    if output_path is None:
        return clean
    clean.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def _loaded_files(spark: SparkSession, target: str) -> DataFrame:
    return read_ledger(spark, target).where("status = 'loaded'").select("file_id", "file_name")


def cleaning_audit_after_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rows before, removed and kept by cleaning, for each loaded export file. Cleaning drops rows
    by columns that imputation leaves alone, so no medians are needed."""
    target = load_feed(spark, folder, target)
    kept = F.count_if(cleaning.valid_row(S.CRITICAL_COLUMNS)).alias("kept")
    counts = read_loaded_rows(spark, target).groupBy("file_id").agg(F.count("*").alias("before"), kept)
    before, kept = F.coalesce("before", F.lit(0)), F.coalesce("kept", F.lit(0))
    return _loaded_files(spark, target).join(counts, "file_id", "left").select(
        "file_id", "file_name", before.alias("rows_before"), (before - kept).alias("rows_removed"), kept.alias("rows_kept")
    )


def export_feed_agreement(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """For each loaded export file and profile column: exported rows whose customer had a profile in the
    change feed when the file was written, and those of them whose value differs from it.

    Rows without a customer and those of the guest account aren't compared. Exported rows of
    customers that the feed had deleted by then are written to ``deleted_customers`` in
    ``output`` (a new folder by default)."""
    files, lines = _inputs(spark, folder)
    target = load_feed(spark, folder)
    exported = read_loaded_rows(spark, target).where(F.col(S.KEY) != S.GUEST).join(files.select("file_id", "exported_at"), "file_id")
    change = F.struct("update_id", "op", *S.PROFILE_COLUMNS)
    states = read_table(spark, folder, "purchase_updates").groupBy(S.KEY, "changed_at").agg(F.max(change).alias("state"))
    judged = materialize(state_as_of(exported, states, S.KEY, "exported_at", "changed_at"))
    deleted = judged.where(F.col("state.op") == DELETE).withColumn("update_id", F.col("state.update_id")).drop("state")
    deliver(spark, "export-agreement", {"deleted_customers": deleted}, output)

    differing = [F.count_if(~F.col(c).eqNullSafe(F.col(f"state.{c}"))).alias(c) for c in S.PROFILE_COLUMNS]
    counts = judged.where(F.col("state.op") != DELETE).groupBy("file_id").agg(F.count("*").alias("_rows"), *differing)
    headers = feed.header_check(lines, files).select("file_id", "missing_columns")

    def cell(c: str):
        given = ~F.coalesce(F.array_contains("missing_columns", c), F.lit(False))
        compared, differs = [F.when(given, F.coalesce(n, F.lit(0))).otherwise(0).cast("bigint") for n in ("_rows", c)]
        return F.struct(F.lit(c).alias("column_name"), compared.alias("compared_rows"), differs.alias("differing_rows"))

    of_files = _loaded_files(spark, target).join(counts, "file_id", "left").join(headers, "file_id", "left")
    return of_files.select("file_id", F.inline(F.array(*[cell(c) for c in S.PROFILE_COLUMNS])))


# Reference SQL (DuckDB dialect) of the header check, used to test it.
def _header_check_sql() -> str:
    canon = "[" + ", ".join(f"'{c}'" for c in S.PURCHASE_COLUMNS) + "]"
    lower = "[" + ", ".join(f"'{c.lower()}'" for c in S.PURCHASE_COLUMNS) + "]"
    return f"""
WITH h AS (
  SELECT file_id, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM purchase_feed_lines WHERE line_no = 1
), n AS (
  SELECT file_id, starts_with(t, chr(65279)) AS has_bom,
         list_transform(string_split(CASE WHEN starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END, ','),
                        lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS names
  FROM h
), p AS (
  SELECT file_id, has_bom, names, list_transform(names, lambda x: lower(x)) AS lnames FROM n
), c AS (
  SELECT file_id, has_bom, names, lnames,
         list_filter({canon}, lambda x: NOT list_contains(lnames, lower(x))) AS missing_columns,
         list_filter(names, lambda x: NOT list_contains({lower}, lower(x))) AS extra_columns,
         list_filter(list_transform({lower}, lambda x: list_position(lnames, x)), lambda x: x IS NOT NULL) AS pos
  FROM p
)
SELECT f.file_id, c.has_bom, c.missing_columns, c.extra_columns,
       list_filter(c.missing_columns, lambda x: x <> 'BloodPressure') = [] AS header_ok,
       c.pos = list_sort(c.pos) AS canonical_order
FROM feed_files AS f LEFT JOIN c ON c.file_id = f.file_id
"""


FEED_HEADER_CHECK_SQL = _header_check_sql()
