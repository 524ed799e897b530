"""Test text statistics against a pure-Python reference and robust estimates against an exhaustive subset search."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventspans.llm import queries
from eventspans.llm.quality_rules import (
    apply_rules,
    fit_group_baselines,
    compute_text_counts,
)
from eventspans.llm.robust_covariance import chi_squared_quantile, fit_robust_estimates
from eventspans.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    random_words,
    uses_python_udf,
    read_sample_rows,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_reference_counts(text: str | None) -> tuple:
    word_re = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_re.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_re.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def prose(rng: Random, per_line: int = 25, joint: str = " ") -> str:
    return "\n".join(
        joint.join(random_words(rng, rng.randint(per_line, 2 * per_line))) + "."
        for _ in range(6)
    )


def test_counts_match_python_reference(spark):
    rng = Random(1)
    fragments = [
        "a",
        "b",
        "a b",
        "é😀",
        "#",
        "<|>",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\x85",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "a a a a a a",
        "x\nx\r\nx\n \n \n",
        "a b c d e f a b c d e",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(100)]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(80))) for _ in range(100)]
    counts_df = compute_text_counts(documents(spark, texts))
    assert not uses_python_udf(counts_df)
    actual = [
        tuple(row[name] for name in COUNT_COLUMNS)
        for row in column(counts_df, "measures")
    ]
    assert actual == [compute_reference_counts(text) for text in texts]


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 1, 3.8415), (0.975, 6, 14.4494), (0.5, 2, 1.3863)],
)
def test_chi_squared_quantiles_match_reference_table(probability, degrees, tabled):
    assert chi_squared_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-4)


def test_robust_estimates_match_exhaustive_subset_search(spark):
    def estimate(points, fraction):
        # In two dimensions the chi-squared distribution has a closed form.
        scale = (
            fraction / (fraction + (1 - fraction) * np.log(1 - fraction))
            if fraction < 1
            else 1
        )
        return points.mean(axis=0), np.linalg.inv(
            scale * np.cov(points.T, bias=True) + np.eye(2)
        )

    rng, cohorts = np.random.default_rng(2), {}
    for name, outliers in [
        ("scattered", 90 * rng.standard_normal((4, 2))),
        ("huddled", np.full((4, 2), [50, -50])),
    ]:
        cohorts[name] = np.vstack(
            [rng.standard_normal((12, 2)) @ [[6, 5], [0, 2]], outliers]
        )
    cohorts["equal"] = np.full((16, 2), 7.0)
    rows = [
        (name, point) for name, points in cohorts.items() for point in points.tolist()
    ]
    estimates_df = fit_robust_estimates(
        materialize(spark.createDataFrame(rows, "cohort string, point array<double>")),
        2,
    )
    assert not uses_python_udf(estimates_df)

    actual = estimates_df.collect()
    assert {row.cohort for row in actual} == set(cohorts)
    for name, centre, precision in actual:
        points = cohorts[name]
        best = max(
            map(np.array, combinations(points, 12)),
            key=lambda subset: np.linalg.det(estimate(subset, 1)[1]),
        )
        raw_centre, raw_precision = estimate(best, 0.75)
        distances = ((points - raw_centre) @ raw_precision * (points - raw_centre)).sum(
            axis=1
        )
        expected = estimate(points[distances <= -2 * np.log(0.025)], 0.975)
        assert centre == pytest.approx(expected[0])
        assert precision == pytest.approx(expected[1].ravel())


def test_per_group_baselines_are_robust_to_outliers_and_duplicates(spark):
    rng = Random(3)
    cases = [({"text": prose(rng)}, True) for _ in range(80)]
    cases += [({"text": prose(rng, joint=" | ")}, False) for _ in range(20)]
    cases += [({"text": prose(rng, per_line=2)}, False)] * 400
    cases += [
        ({"text": prose(rng, joint=" | "), "source": None, "lang": None}, True)
        for _ in range(60)
    ]
    cases += [({"text": prose(rng), "source": None, "lang": None}, False)]
    # Two texts are too few to fit a group baseline, so they fall back to the language baseline.
    cases += [
        ({"text": prose(rng, joint=sep), "source": "rare"}, sep == " ")
        for sep in (" ", " # ")
    ]
    cases += [({"text": text}, False) for text in EDGE_CASE_TEXTS]
    colliding_cols = dict.fromkeys(
        ["cohort", "point", "count", "centre", "verdict_norm", "verdict_cohort", "own"],
        F.lit(7),
    )
    docs_df = documents(spark, [row for row, _ in cases]).withColumns(colliding_cols)
    counts_df = materialize(compute_text_counts(docs_df))
    result_df = apply_rules(counts_df, fit_group_baselines(counts_df))

    assert not uses_python_udf(result_df)
    assert result_df.columns == [*docs_df.columns, "measures", "verdict"]
    assert result_df.select(*colliding_cols).distinct().collect() == [
        (7,) * len(colliding_cols)
    ]
    verdicts = column(result_df, "verdict")
    assert [verdict.kept for verdict in verdicts] == [
        should_keep for _, should_keep in cases
    ]
    assert set(verdicts[-len(EDGE_CASE_TEXTS) :]) == {(True, False, None)}


@pytest.mark.parametrize(
    "texts",
    [[], ["one two three four five six seven eight nine ten", "too short", None]],
)
def test_only_fixed_rules_apply_when_sample_is_too_small(spark, texts):
    counts_df = compute_text_counts(documents(spark, texts)).withColumn(
        "measures", F.expr("IF(doc_id < 2, measures, NULL)")
    )
    verdicts = column(apply_rules(counts_df, fit_group_baselines(counts_df)), "verdict")
    assert (
        verdicts
        == [(False, True, None), (True, False, None), (True, False, None)][: len(texts)]
    )


def test_query_matches_reference_counts_and_filters_by_quality(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_rule_results(spark, sample_dir).collect()
    }
    docs = read_sample_rows(sample_dir, "documents")
    assert len(rows_by_id) == len(docs)
    for doc in docs:
        row, counts = rows_by_id[doc["doc_id"]], compute_reference_counts(doc["text"])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.base_failed and row.kept)

    kept_by_label = {0: [], 1: []}
    for label in read_sample_rows(sample_dir, "labels"):
        if not rows_by_id[label["doc_id"]].base_failed:
            kept_by_label[label["quality"]].append(rows_by_id[label["doc_id"]].kept)
    assert np.mean(kept_by_label[1]) > 0.97
    assert np.mean(kept_by_label[0]) < 0.3
