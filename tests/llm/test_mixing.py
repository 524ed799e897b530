from random import Random

import numpy as np
import pytest

from eventspans.llm import queries
from eventspans.llm.mixing import (
    Margin,
    balanced_margins,
    estimate_tokens,
    mix_documents,
    build_mixture_report,
)
from tests.llm.support import EDGE_CASE_TEXTS, column, documents, uses_python_udf

SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
TARGET_PROPORTIONS = {
    "source": {"web": 0.5, "books": 0.3, None: 0.2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"0": 0.25, "1": 0.25, "2": 0.5},
}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate a corpus with correlated source, language and topic, so raking needs multiple iterations."""
    rng, rows = Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None], [6, 2, 2])[0]
        lang = "en" if rng.random() < (0.85 if source == "web" else 0.4) else "de"
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.choice([0, 1, 2, 2 * (lang == "de")]),
                rng.randint(1, 300),
            )
        )
    return rows


def shares(mixed_df, columns: list[str], metric: str) -> dict:
    report = build_mixture_report(mixed_df, columns).collect()
    total = sum(row[metric] for row in report) / len(columns)
    return {(row.margin, row.value): row[metric] / total for row in report}


def test_rates_match_in_memory_raking_and_sample_meets_target_margins(spark, rows):
    margins = [Margin(name, targets) for name, targets in TARGET_PROPORTIONS.items()]
    mixed_df = mix_documents(
        spark.createDataFrame(rows, SCHEMA), margins, fraction=0.3, tolerance=1e-5
    )

    token_counts = np.array([row[4] for row in rows])
    expected_rates = np.ones(len(rows))
    groups = [
        (np.array([str(row[col_idx]) == str(value) for row in rows]), share)
        for col_idx, targets in enumerate(TARGET_PROPORTIONS.values(), 1)
        for value, share in targets.items()
    ]
    for mask, share in groups * 50:
        expected_rates[mask] *= (
            share
            * 0.3
            * token_counts.sum()
            / (expected_rates * token_counts)[mask].sum()
        )
    assert column(mixed_df, "draw.rate") == pytest.approx(expected_rates, rel=1e-3)

    targets = {
        (name, value): share
        for name, values in TARGET_PROPORTIONS.items()
        for value, share in values.items()
    }
    assert shares(mixed_df, list(TARGET_PROPORTIONS), "drawn") == pytest.approx(
        targets, abs=0.02
    )


def test_other_strata_compensate_for_rate_capped_stratum(spark, rows):
    margins = [Margin("source", {"web": 0.6}), Margin("lang", {"de": 0.5})]
    mixed_df = mix_documents(
        spark.createDataFrame(rows, SCHEMA), margins, fraction=0.55
    )
    assert max(column(mixed_df, "draw.rate")) == 1
    proportions = shares(mixed_df, ["source", "lang"], "expected")
    assert [proportions["source", "web"], proportions["lang", "de"]] == pytest.approx(
        [0.6, 0.5], abs=0.005
    )


def test_oversampling_of_rare_source_is_capped_by_max_rate(spark):
    docs = spark.createDataFrame(
        [(0, "rare", "en", 0, 10), (1, "web", "en", 0, 90)], SCHEMA
    )
    uniform_margins = [Margin("source", exponent=0)]
    assert column(mix_documents(docs, uniform_margins, fraction=1, max_rate=9), "draw")[
        0
    ] == (5, 5)
    assert column(mix_documents(docs, uniform_margins, fraction=1), "draw")[0] == (1, 1)


def test_rates_are_defined_for_edge_case_rows_and_missing_categories(spark):
    edge_cases = [
        (0, "a", 10),
        (1, "a", None),
        (2, "a", -5),
        (3, "none", 0),
        (4, "unwanted", 10),
        (5, None, 10),
        (6, "", 10),
    ]
    docs = spark.createDataFrame(
        edge_cases, "doc_id long, source string, n_tokens long"
    )
    margin = Margin("source", {"a": 0.3, None: 0.15, "": 0.05, "absent": 0.5})
    mixed_df = mix_documents(docs, [margin], fraction=0.25)
    assert column(mixed_df, "draw.rate") == pytest.approx([0.6, 0, 0, 0, 0, 0.3, 0.1])


def test_rejects_shares_summing_above_one():
    with pytest.raises(ValueError):
        Margin("source", {"a": 0.7, "b": 0.7})


def test_sampling_depends_on_seed_but_not_partitioning(spark, rows):
    docs = spark.createDataFrame(rows[:500], SCHEMA)
    margins = [Margin("lang")]
    baseline, repartitioned, reseeded = (
        column(
            mix_documents(
                docs.repartition(n_partitions), margins, fraction=0.5, seed=seed
            ),
            "draw.copies",
        )
        for n_partitions, seed in [(1, 0), (5, 0), (1, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_token_estimates_are_consistent_with_and_without_spaces(spark):
    texts = [*EDGE_CASE_TEXTS, "冰" * 4400]
    token_counts = column(
        documents(spark, texts).withColumn("tokens", estimate_tokens("text")), "tokens"
    )
    assert token_counts == [
        sum(-(-len(word) // 4) for word in (text or "").encode().split())
        for text in texts
    ]
    assert token_counts[-1] == 3300


def test_balanced_sample_selects_half_of_tokens_and_matches_raking_without_python_udfs(
    spark, sample_dir
):
    result = queries.balanced_sample(spark, sample_dir)
    assert not uses_python_udf(result)
    docs = result.toPandas().assign(weight=0.5)
    assert np.average(docs.probability, weights=docs.n_tokens) == pytest.approx(
        0.5, abs=0.005
    )

    def get_expected_tokens():
        return docs.n_tokens * docs.weight.clip(upper=1)

    for _ in range(50):
        previous_tokens = get_expected_tokens()
        for margin in balanced_margins():
            group_keys = docs[margin.column].astype(str)
            group_weights = docs.n_tokens.groupby(group_keys).sum() ** margin.exponent
            target_tokens = (
                group_weights / group_weights.sum() * docs.n_tokens.sum() / 2
            )
            docs["weight"] *= group_keys.map(
                target_tokens / get_expected_tokens().groupby(group_keys).sum()
            )
        if (
            get_expected_tokens() - previous_tokens
        ).abs().sum() < 1e-3 * get_expected_tokens().sum():
            break
    assert docs.probability.tolist() == pytest.approx(
        docs.weight.clip(upper=1).tolist(), abs=1e-9
    )
