"""Unsupervised document filtering based on text statistics, using only built-in SQL functions.

Two fixed rules reject documents that are too short or too repetitive for any corpus. Other statistics vary by language
and source, so a robust baseline is fitted for each group and documents that are outliers in their group are rejected.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventspans.llm.columns import let, unique_column_name, valid_text
from eventspans.llm.robust_covariance import (
    chi_squared_quantile,
    fit_robust_estimates,
    squared_mahalanobis_distance,
)
from eventspans.operators.keys import lookup
from eventspans.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_WORD_CHAR = r"[^\x20\x09-\x0D]"
_SYMBOL = "[#*$%&|<>]"
# Ratio features as (numerator, denominator, normalising transform, minimum assumed spread after the transform).
_RATIOS = [
    ("word_chars", "n_words", F.log, 0.06),
    ("n_words", "n_lines", F.log, 0.4),
    ("n_non_letters", "word_chars", F.sqrt, 0.05),
    ("n_symbols", "n_words", F.sqrt, 0.05),
    ("n_dup_lines", "n_lines", F.sqrt, 0.09),
    ("n_repeat_words", "n_words", F.sqrt, 0.1),
]


class GroupBaselines(NamedTuple):
    """Per-group baselines. `estimates` has one row for each combination of values in the `groups` columns."""

    groups: Sequence[str]
    estimates: DataFrame


def compute_text_counts(
    docs: DataFrame, text: str = "text", into: str = "measures"
) -> DataFrame:
    """Add a struct column of exact counts over each full text, without a shuffle. Null text is treated as empty.

    n_words, word_chars: tokens delimited by ASCII whitespace, and their total length in code points.
    n_symbols, n_non_letters: characters in `#*$%&|<>`, and all ASCII digits and punctuation.
    n_lines, n_dup_lines: non-blank lines, and those that duplicate an earlier line.
    n_repeat_words: words covered by any 5-gram that occurs more than once in the text.
    text_hash: distinguishes duplicate texts from different texts with the same counts.
    """

    def compute_counts(text_col: Column) -> Column:
        lines = F.filter(F.split(text_col, "\n"), lambda line: line.rlike(_WORD_CHAR))
        words = F.regexp_extract_all(text_col, F.lit(f"{_WORD_CHAR}+"), 0)
        return let(
            F.array(words, lines),
            lambda parts: _build_counts_struct(text_col, parts[0], parts[1]),
        )

    return docs.withColumn(into, let(valid_text(text), compute_counts))


def fit_group_baselines(
    counts_df: DataFrame,
    groups: Sequence[str] = ("lang", "source"),
    measures: str = "measures",
    min_texts: int = 50,
    support: float = 0.75,
) -> GroupBaselines:
    """Fit a robust baseline for each group from all of its texts that pass the fixed rules.

    Null is a valid group value. Up to `1 - support` of a group may be outliers without shifting its estimate. Texts
    are deduplicated so that repeated copies cannot dominate the baseline. A group with fewer than `min_texts`
    distinct texts falls back to the next coarser group, found by dropping grouping columns from the right. If the
    entire table is too small, no baseline is produced.
    """
    rollup_keys = F.array(
        *(_cohort_key(groups[:depth]) for depth in reversed(range(len(groups) + 1)))
    )
    counts = F.col(measures)
    valid_df = counts_df.filter(~_fails_fixed_rules(counts)).select(
        rollup_keys, counts["text_hash"], _feature_vector(counts)
    )
    deduped_df = materialize(valid_df.toDF("levels", "text_hash", "point").distinct())

    group_sizes_df = deduped_df.groupBy("levels").count()
    rollup_df = group_sizes_df.selectExpr(
        "levels[0] AS own", "count", "posexplode(levels) AS (up, cohort)"
    )
    large_cohorts_df = (
        rollup_df.groupBy("cohort")
        .agg(F.sum("count").alias("texts"))
        .filter(F.col("texts") >= min_texts)
    )
    eligible_df = lookup(rollup_df, large_cohorts_df, ["cohort"], "inner")
    group_to_cohort_df = materialize(
        eligible_df.groupBy("own").agg(F.min_by("cohort", "up").alias("cohort"))
    )

    members_df = deduped_df.selectExpr("explode(levels) AS cohort", "point")
    features_df = materialize(
        lookup(
            members_df,
            group_to_cohort_df.select("cohort").distinct(),
            ["cohort"],
            "left_semi",
        )
    )
    estimates_df = fit_robust_estimates(features_df, len(_RATIOS), support)
    return GroupBaselines(
        tuple(groups),
        materialize(lookup(group_to_cohort_df, estimates_df, ["cohort"], "inner")),
    )


def apply_rules(
    counts_df: DataFrame,
    baselines: GroupBaselines,
    measures: str = "measures",
    into: str = "verdict",
    significance: float = 1e-6,
) -> DataFrame:
    """Add a struct column with `base_failed`, `kept` and the Mahalanobis `distance` from the group baseline.

    `base_failed` flags texts with fewer than 10 words (including null or empty text) or over 20% of their words in
    repeated 5-grams. Other documents are kept unless their chi-squared p-value is below `significance`. The distance
    is null if a fixed rule fails or the group has no baseline. Without a baseline, only the fixed rules apply.
    """
    join_key, baseline_col, features_col = (
        unique_column_name(counts_df, f"{into}_{name}")
        for name in ("cohort", "norm", "point")
    )
    failed = _fails_fixed_rules(F.col(measures))
    keyed_df = counts_df.withColumns(
        {
            join_key: _cohort_key(baselines.groups),
            features_col: F.when(~failed, _feature_vector(F.col(measures))),
        }
    )
    joined_df = lookup(
        keyed_df,
        baselines.estimates.selectExpr("own", "struct(centre, precision)").toDF(
            join_key, baseline_col
        ),
        [join_key],
    )
    squared_distance = squared_mahalanobis_distance(
        F.col(features_col),
        F.col(baseline_col)["centre"],
        F.col(baseline_col)["precision"],
        len(_RATIOS),
    )
    is_inlier = F.coalesce(
        F.col(baseline_col) <= chi_squared_quantile(1 - significance, len(_RATIOS)),
        F.lit(True),
    )
    distance = F.round(F.sqrt(baseline_col), 6)
    result = F.struct(
        failed.alias("base_failed"),
        (~failed & is_inlier).alias("kept"),
        distance.alias("distance"),
    )
    return (
        joined_df.withColumn(baseline_col, squared_distance)
        .withColumn(into, result)
        .drop(join_key, baseline_col, features_col)
    )


def _build_counts_struct(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_non_letters": F.regexp_count(text, F.lit(r"[\p{Punct}0-9]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "text_hash": F.xxhash64(text),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, found by sorting. Most texts have no duplicate n-gram hashes and skip the sort."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["text"] == F.get(sorted_ngrams, i - 1)["text"]) | (
                ngram["text"] == F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        lengths = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                F.get(duplicate_starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)

    n_distinct_hashes = F.size(
        F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
        )
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(n_distinct_hashes > F.size(words) - REPEAT_WINDOW, 0)
        .otherwise(
            let(
                let(
                    F.sort_array(F.transform(starts, build_ngram_struct)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )


def _fails_fixed_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    fails = (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )
    return F.coalesce(fails, F.lit(True))


def _feature_vector(counts: Column) -> Column:
    return F.array(
        *(
            transform(F.try_divide(counts[numerator], counts[denominator])) / scale
            for numerator, denominator, transform, scale in _RATIOS
        )
    )


def _cohort_key(columns: Sequence[str]) -> Column:
    return F.to_json(
        F.array(*(F.col(column).cast("string") for column in columns)).cast(
            "array<string>"
        )
    )
