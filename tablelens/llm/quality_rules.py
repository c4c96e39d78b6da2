"""Quality rules: a table of thresholds compiled into one Spark projection.

Every feature is a built-in SQL expression over the whole text, and a document
is kept if each feature lies within its bounds. No user function runs.

A missing or empty text has no words, so it fails the length rule. Repeated
rows and equal texts each get the same verdict; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.sources.tables import read_table

#: Very frequent words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be but by for from he in is it not of on or she that the they this to was we were with you "
    "auf aus bei das dem den der des die ein eine er für ich im in ist mit nicht sich sie und von war wird zu "
    "au ce dans de des du elle en est et il la le les ne ou par pas pour que qui se sur un une "
    "al como con de del el en es la las lo los más no o para pero por que se su un una y"
).split()


@dataclass(frozen=True)
class Rule:
    """Bounds of one feature; ``None`` leaves a side open."""

    feature: str
    at_least: float | None = None
    at_most: float | None = None


#: The default threshold table.
RULES = (
    Rule("n_words", at_least=20),
    Rule("repeat_ratio", at_most=0.30),
    Rule("mean_word_length", at_least=2, at_most=14),
    Rule("symbol_ratio", at_most=0.10),
    Rule("stop_word_ratio", at_least=0.04),
    Rule("dup_line_ratio", at_most=0.50),
)

#: Words in a window when looking for repeated passages (a power of two).
WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _joined_pairs(hashes: Column, apart: int) -> Column:
    """Hash each element with the one ``apart`` places on; the end has no partner."""
    return _let(
        hashes,
        lambda h: F.transform(
            F.slice(h, F.lit(1), F.greatest(F.size(h) - apart, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(h, i + apart))
        ),
    )


def _window_hashes(words: Column) -> Column:
    """Hashes of all windows of eight words, from pairs of pairs of pairs."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    apart = 1
    while apart < WINDOW:
        hashes = _joined_pairs(hashes, apart)
        apart *= 2
    return hashes


def _words_covered(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    found_again = _let(
        placed,
        lambda s: F.filter(
            F.transform(
                s,
                lambda x, i: F.when(
                    (x["h"] == F.get(s, i + 1)["h"]) | ((i > 0) & (x["h"] == F.get(s, i - 1)["h"])), x["i"]
                ),
            ),
            lambda p: p.isNotNull(),
        ),
    )
    return _let(
        F.sort_array(found_again),
        lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
            F.lit(0).cast("bigint"),
            lambda total, n: total + n,
        ),
    )


def count_repeated_words(words: Column) -> Column:
    """Words inside any window of eight words that the text has twice or more."""
    return _let(
        _window_hashes(words),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("bigint")).otherwise(_words_covered(w)),
    )


def with_features(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that rules can name. An input column of the
    same name is replaced."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    has_word = r"[^\x20\x09-\x0D]"
    split = df.withColumns(
        {
            "_words": F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), ""),
            "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(has_word)),
        }
    )
    words, lines = F.col("_words"), F.col("_lines")
    counted = split.withColumns(
        {
            "n_words": F.size(words).cast("bigint"),
            "word_chars": F.char_length(F.array_join(words, "")).cast("bigint"),
            "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("bigint"),
            "n_lines": F.size(lines).cast("bigint"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
            "n_repeat_words": count_repeated_words(words),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*sorted(set(STOP_WORDS))))).cast("bigint"),
        }
    ).drop("_words", "_lines")
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counted.withColumns(
        {
            "mean_word_length": share("word_chars", "n_words"),
            "symbol_ratio": share("n_symbols", "word_chars"),
            "dup_line_ratio": share("n_dup_lines", "n_lines"),
            "repeat_ratio": share("n_repeat_words", "n_words"),
            "stop_word_ratio": share("n_stop_words", "n_words"),
        }
    )


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """The whole threshold table as one boolean expression over the features."""
    bounds = [F.col(r.feature) >= r.at_least for r in rules if r.at_least is not None]
    bounds += [F.col(r.feature) <= r.at_most for r in rules if r.at_most is not None]
    return reduce(lambda a, b: a & b, bounds, F.lit(True))


def keep_documents(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    return with_features(df.select(F.struct("*").alias("_row"), F.col(text).alias("text")), "text").where(
        verdict(rules)
    ).select("_row.*")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of every document. ``base_failed`` marks texts of
    fewer than 20 words or with more than 30% of their words in repeated
    passages; such a text is never kept."""
    scored = with_features(read_table(spark, folder, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict()).alias("kept"),
        "symbol_ratio", "stop_word_ratio", "dup_line_ratio", "mean_word_length",
    )
