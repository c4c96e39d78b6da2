"""Parsing CSV export files delivered as lines of text.

Input is a table of lines (file_id, line_no, line) and a manifest of files.
Line 1 of each file is its header. Everything here is a Spark column
expression (regular expressions, arrays and try-casts), so the parsing runs in
the JVM next to the scan; no Python touches a line.

The per-file header is one row per file. It is joined to the lines on
file_id; Spark chooses the join strategy from the measured size of the header
side (adaptive execution broadcasts it only when it is small), and skewed
files are split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens import schema as S

BOM = "﻿"
# One field after a separating comma: a quoted field (quotes doubled inside), with
# any text after its closing quote up to the next comma; a quoted field that is never
# closed, up to the end of the line; or unquoted text. The repetition is possessive: it
# keeps no state for each character of a long field.
QUOTED_PATTERN = r'"(?:[^"]|"")*+"'
FIELD_PATTERN = rf',({QUOTED_PATTERN}[^,]*|"[\s\S]*|[^,]*)'
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

def _not_above(bound: str) -> str:
    """Regex for digit strings of the same length as ``bound`` that do not
    exceed it (built digit by digit)."""
    parts = []
    for i, d in enumerate(bound):
        rest = len(bound) - i - 1
        if d != "0":
            hi = str(int(d) - 1)
            parts.append(f"{bound[:i]}[0-{hi}][0-9]{{{rest}}}" if rest else f"{bound[:i]}[0-{hi}]")
    parts.append(bound)
    return "|".join(parts)


def integer_range_pattern(bits: int) -> str:
    """Regex (no anchors) for an optionally signed integer token inside the
    two's-complement range of ``bits`` bits; leading zeros allowed."""
    top = str(2 ** (bits - 1) - 1)
    low = str(2 ** (bits - 1))
    short = f"[0-9]{{1,{len(top) - 1}}}"
    pos = f"\\+?0*(?:{short}|{_not_above(top)})"
    neg = f"-0*(?:{short}|{_not_above(low)})"
    return f"(?:{pos}|{neg})"


INT_TYPES = {"CustomerID": "bigint", "Age": "int", "AnnualIncome": "int", "SpendingScore": "int",
             "TotalPurchases": "int", "BloodPressure": "int"}
DOUBLE_COLUMNS = {"PurchaseAmount"}
TEXT_COLUMNS = {"Gender", "PurchaseCategory"}


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(text: Column) -> Column:
    """RFC 4180 fields of a line, unquoted (outer quotes removed, doubled quotes
    undone). Malformed quoted fields stay as written. An empty line has one empty field."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    quoted = F.transform(
        raw,
        lambda f: F.when(
            f.rlike(rf"^{QUOTED_PATTERN}\z"),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
    # Lines without a quote (nearly all) split natively at every comma.
    return F.when(F.instr(text, '"') == 0, F.split(text, ",", -1)).otherwise(quoted)


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_headers(lines: DataFrame) -> DataFrame:
    """One row per file from its line 1: has_bom, names (trimmed, as written),
    n_fields, the 1-based position of each purchase column (0 if absent),
    missing_columns, extra_columns, header_ok and canonical_order."""
    head = lines.where(F.col("line_no") == 1).select("file_id", strip_cr(F.col("line")).alias("h"))
    names = F.transform(F.split(F.regexp_replace(F.col("h"), f"^{BOM}", ""), ",", -1), _trim_ws)
    out = head.select(
        "file_id", F.col("h").startswith(BOM).alias("has_bom"), names.alias("names")
    ).withColumn("lower_names", F.transform("names", F.lower))
    pos = {c: F.array_position(F.col("lower_names"), c.lower()).cast("int") for c in S.PURCHASE_COLUMNS}
    out = out.select("file_id", "has_bom", "names", "lower_names", *[p.alias(f"pos_{c}") for c, p in pos.items()])
    canon_lower = F.array(*[F.lit(c.lower()) for c in S.PURCHASE_COLUMNS])
    missing = F.filter(
        F.array(*[F.when(F.col(f"pos_{c}") == 0, F.lit(c)) for c in S.PURCHASE_COLUMNS]), lambda x: x.isNotNull()
    )
    present_pos = F.filter(F.array(*[F.col(f"pos_{c}") for c in S.PURCHASE_COLUMNS]), lambda p: p > 0)
    return out.select(
        "file_id", "has_bom", "names", F.size("names").alias("n_fields"),
        *[F.col(f"pos_{c}") for c in S.PURCHASE_COLUMNS],
        missing.alias("missing_columns"),
        F.filter("names", lambda n: ~F.array_contains(canon_lower, F.lower(n))).alias("extra_columns"),
        F.forall(missing, lambda m: m == F.lit("BloodPressure")).alias("header_ok"),
        (present_pos == F.array_sort(present_pos)).alias("canonical_order"),
    )


def header_check(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Header validation per file of the manifest."""
    h = parse_headers(lines)
    return files.select("file_id").join(h, "file_id", "left").select(
        "file_id", "has_bom", "missing_columns", "extra_columns", "header_ok", "canonical_order"
    )


SEPARATOR = "\u0001"
INT_BITS = {"bigint": 64, "int": 32}


def _token_pattern(column: str) -> str:
    if column in DOUBLE_COLUMNS:
        return f"(?:{DECIMAL_PATTERN[1:-1]}|NaN)"
    return integer_range_pattern(INT_BITS[INT_TYPES[column]])


NUMERIC_COLUMNS = [c for c in S.PURCHASE_COLUMNS if c not in TEXT_COLUMNS]
# All numeric tokens of a line, joined in schema order: each empty or valid.
NUMERIC_ROW_PATTERN = "^" + SEPARATOR.join(f"(?:{_token_pattern(c)})?" for c in NUMERIC_COLUMNS) + "\\z"


def computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated once per row.

    The value is produced by a generator, so filters and projections above it
    read the column instead of inlining (and re-running) the expression.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


# Parsed headers of up to this many files are broadcast to the line scan (a
# header row is a few hundred bytes); beyond it the join shuffles on file_id.
MAX_BROADCAST_FILES = 100_000


def headers_for_join(lines: DataFrame, files: DataFrame | None) -> DataFrame:
    """Parsed headers, marked for broadcast when the manifest proves them small."""
    headers = parse_headers(lines)
    if files is not None and files.count() <= MAX_BROADCAST_FILES:
        return F.broadcast(headers)
    return headers


def judged_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Every line after line 1 with its verdict: status 'skipped', 'accepted' or
    'rejected', reason for rejects ('bad_header', 'field_count', 'bad_value'),
    and the nine typed purchase columns for accepted lines.

    ``files`` (the manifest) bounds the number of headers; with it, a small
    header table is broadcast instead of shuffling the lines."""
    headers = headers_for_join(lines, files).select(
        "file_id", "n_fields", "header_ok", *[f"pos_{c}" for c in S.PURCHASE_COLUMNS]
    )
    body = lines.where(F.col("line_no") > 1).select("file_id", "line_no", "line")
    j = body.join(headers, "file_id").withColumn("text", strip_cr(F.col("line")))
    j = j.withColumn("skip", (F.col("text") == "") | F.col("text").startswith("#"))
    j = computed_once(j, "fields", F.when(~F.col("skip") & F.col("header_ok"), split_fields(F.col("text"))))
    tokens = {c: F.trim(F.get(F.col("fields"), F.col(f"pos_{c}") - 1)) for c in NUMERIC_COLUMNS}
    joined = F.concat_ws(SEPARATOR, *[F.coalesce(tokens[c], F.lit("")) for c in NUMERIC_COLUMNS])
    # One pattern checks every numeric token (format and integer range), so a
    # filter on the verdict stays a single small expression.
    values_ok = joined.rlike(NUMERIC_ROW_PATTERN)
    typed = []
    for c in S.PURCHASE_COLUMNS:
        if c in TEXT_COLUMNS:
            field = F.get(F.col("fields"), F.col(f"pos_{c}") - 1)
            typed.append(F.when(field != "", field).alias(c))
            continue
        tok = tokens[c]
        if c in DOUBLE_COLUMNS:
            value = F.when(tok == "NaN", F.lit(float("nan"))).otherwise(tok.cast("double"))
        else:
            value = tok.cast(INT_TYPES[c])
        # Tokens are only cast once the pattern has accepted them.
        typed.append(F.when(F.col("values_ok") & (tok != ""), value).alias(c))
    # The typed values are a plain projection; only the split above is held
    # behind a generator (a generator evaluates its expression without
    # generated code, which is too slow for the per-column parses).
    j = j.withColumn("values_ok", values_ok)
    j = j.select("file_id", "line_no", "line", "skip", "header_ok", "n_fields", "fields", "values_ok", *typed)
    count_ok = F.size("fields") == F.col("n_fields")
    vok = F.col("values_ok")
    status = (
        F.when(F.col("skip"), "skipped")
        .when(~F.col("header_ok") | ~count_ok | ~vok, "rejected")
        .otherwise("accepted")
    )
    reason = (
        F.when(F.col("skip"), None)
        .when(~F.col("header_ok"), "bad_header")
        .when(~count_ok, "field_count")
        .when(~vok, "bad_value")
    )
    return j.select(
        "file_id", "line_no", "line", status.alias("status"), reason.alias("reason"), *S.PURCHASE_COLUMNS,
    )


def accepted_rows(judged: DataFrame) -> DataFrame:
    """Typed rows of accepted lines: file_id, line_no and the nine columns."""
    return judged.where(F.col("status") == "accepted").select(
        "file_id", F.col("line_no").cast("int"), *[F.col(c).cast(t).alias(c) for c, t in S.PURCHASE_FIELDS]
    )


def rejected_lines(judged: DataFrame) -> DataFrame:
    """Quarantine list: file_id, line_no, reason, original line."""
    return judged.where(F.col("status") == "rejected").select("file_id", F.col("line_no").cast("int"), "reason", "line")


def infer_types(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Column types header-based inference would give each file: INT, BIGINT,
    DOUBLE or STRING from the non-empty (untrimmed) fields of lines whose field
    count matches the header."""
    headers = headers_for_join(lines, files).select("file_id", "names", "n_fields")
    body = lines.where(F.col("line_no") > 1).select("file_id", split_fields(strip_cr(F.col("line"))).alias("fields"))
    data = body.join(headers.select("file_id", "n_fields"), "file_id").where(F.size("fields") == F.col("n_fields"))
    cells = data.select("file_id", F.posexplode("fields").alias("pos0", "v")).where(F.col("v") != "")
    is_int = F.col("v").rlike(INT_PATTERN)
    flags = cells.groupBy("file_id", "pos0").agg(
        F.bool_and(is_int & F.col("v").try_cast("int").isNotNull()).alias("all_int"),
        F.bool_and(is_int & F.col("v").try_cast("bigint").isNotNull()).alias("all_bigint"),
        F.bool_and(F.col("v").rlike(DECIMAL_PATTERN) | (F.col("v") == "NaN")).alias("all_double"),
    )
    names = files.select("file_id").join(headers, "file_id").select(
        "file_id", F.posexplode("names").alias("pos0", "column_name")
    )
    t = (
        F.when(F.col("all_int"), "INT").when(F.col("all_bigint"), "BIGINT").when(F.col("all_double"), "DOUBLE")
        .otherwise("STRING")
    )
    return names.join(flags, ["file_id", "pos0"], "left").select(
        "file_id", (F.col("pos0") + 1).cast("int").alias("position"), "column_name", t.alias("inferred_type")
    )


def file_quality_profile(accepted: DataFrame, files: DataFrame) -> DataFrame:
    """Per file and purchase column: accepted_rows, null_count and zero_count
    (numeric columns other than CustomerID) over accepted rows."""
    zero_cols = [c for c in S.PURCHASE_COLUMNS if c not in TEXT_COLUMNS and c != "CustomerID"]
    aggs = [F.count(F.lit(1)).alias("accepted_rows")]
    for c in S.PURCHASE_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        if c in zero_cols:
            aggs.append(F.count_if(F.col(c) == 0).alias(f"z_{c}"))
    per_file = accepted.groupBy("file_id").agg(*aggs)
    joined = files.select("file_id").join(per_file, "file_id", "left")
    items = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.coalesce(F.col("accepted_rows"), F.lit(0)).cast("bigint").alias("accepted_rows"),
            F.coalesce(F.col(f"n_{c}"), F.lit(0)).cast("bigint").alias("null_count"),
            (F.coalesce(F.col(f"z_{c}"), F.lit(0)) if c in zero_cols else F.lit(None)).cast("bigint").alias("zero_count"),
        )
        for c in S.PURCHASE_COLUMNS
    ])
    return joined.select("file_id", F.inline(items))


def load_plan(files: DataFrame, judged: DataFrame, lines: DataFrame) -> DataFrame:
    """Status of every delivered file when files are taken in arrival order
    (arrived_at, then file_id) and a file whose name was already taken is a
    resend: file_id, file_name, status, rows_loaded, rows_rejected,
    declared_match."""
    first = Window.partitionBy("file_name").orderBy("arrived_at", "file_id")
    ranked = files.select("file_id", "file_name", "declared_rows", F.row_number().over(first).alias("take"))
    counts = judged.groupBy("file_id").agg(
        F.count_if(F.col("status") == "accepted").alias("acc"),
        F.count_if(F.col("status") == "rejected").alias("rej"),
    )
    body = lines.where(F.col("line_no") > 1).groupBy("file_id").agg(F.count(F.lit(1)).alias("body_lines"))
    loaded = F.col("take") == 1
    return (
        ranked.join(counts, "file_id", "left").join(body, "file_id", "left")
        .select(
            "file_id", "file_name",
            F.when(loaded, "loaded").otherwise("skipped_resend").alias("status"),
            F.when(loaded, F.coalesce("acc", F.lit(0))).otherwise(0).cast("bigint").alias("rows_loaded"),
            F.when(loaded, F.coalesce("rej", F.lit(0))).otherwise(0).cast("bigint").alias("rows_rejected"),
            F.when(loaded & F.col("declared_rows").isNotNull(),
                   F.col("declared_rows") == F.coalesce("body_lines", F.lit(0))).alias("declared_match"),
        )
    )


__all__ = [
    "accepted_rows", "file_quality_profile", "header_check", "infer_types", "judged_lines", "load_plan",
    "parse_headers", "rejected_lines", "split_fields", "strip_cr",
]
