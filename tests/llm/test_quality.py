import numpy as np
import pytest
from pyspark.sql import functions as F

from eventspans.llm import queries
from eventspans.llm.quality import (
    STATISTICS,
    fit_quality_model,
    compute_quality_statistics,
    score_quality,
)
from tests.llm.support import EDGE_CASE_TEXTS, column, documents, read_sample_rows


def test_scores_match_reference_quadratic_discriminant(spark):
    rng = np.random.default_rng(0)
    labels = np.repeat([0, 1], [150, 450])
    # Both classes share the same mean, so they are separable only by covariance.
    features = (
        rng.normal(size=(600, len(STATISTICS))) * np.where(labels, 1, 2.5)[:, None]
    )
    rows = [
        (doc_id, vector, label)
        for doc_id, (vector, label) in enumerate(
            zip(features.tolist(), labels.tolist())
        )
    ]
    stats_df = spark.createDataFrame(
        rows, "doc_id long, statistics array<double>, quality int"
    )
    scores = column(
        score_quality(
            stats_df, fit_quality_model(stats_df, pooling=0.1, shrinkage=0.2)
        ),
        "score",
    )

    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    densities = []
    for label, prior in enumerate([151 / 602, 451 / 602]):
        blended_cov = 0.9 * class_covs[label] + 0.1 * (
            class_covs[0] / 4 + class_covs[1] * 3 / 4
        )
        covariance = 0.8 * blended_cov + 0.2 * np.diag(features.var(axis=0) + 1e-4)
        centred = features - features[labels == label].mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            prior * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-8)
    assert np.mean((np.array(scores) > 0.5) == labels) > 0.95


def test_statistics_match_expected_counts(spark):
    text = "Go go go!\n| 12\nGo go go!"
    values = dict(
        zip(
            STATISTICS,
            column(
                compute_quality_statistics(documents(spark, ["go!", text, "go!"])),
                "statistics",
            )[1],
        )
    )
    per_word = {
        "commonest_word": 1,
        "repeated_words": 3,
        "doubled_words": 0,
        "bare_signs": 1,
    }
    per_byte = {
        "repeated_lines": 9,
        "capitals": 2,
        "digits": 2,
        "exclamations": 2,
        "symbols": 1,
        "punctuation": 0,
    }
    assert {
        name: round(np.sin(values[name]) ** 2 * 28, 6) for name in per_word
    } == per_word
    assert {
        name: round(np.sin(values[name]) ** 2 * (len(text) + 100), 6)
        for name in per_byte
    } == per_byte


@pytest.mark.parametrize(
    "label", ["int(doc_id = 0)", "int(doc_id % 2)", "if(doc_id < 2, doc_id, NULL)"]
)
def test_scores_are_valid_for_edge_case_texts_and_small_classes(spark, label):
    stats_df = compute_quality_statistics(documents(spark, EDGE_CASE_TEXTS)).withColumn(
        "quality", F.expr(label)
    )
    scores = column(score_quality(stats_df, fit_quality_model(stats_df)), "score")
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1]


@pytest.mark.parametrize(
    ("label", "score"), [("1", 0.8), ("0", 0.2), ("int(NULL)", 0.5)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, label, score):
    stats_df = compute_quality_statistics(
        documents(spark, ["a", "b c", None])
    ).withColumn("quality", F.expr(label))
    assert (
        column(score_quality(stats_df, fit_quality_model(stats_df)), "score")
        == [score] * 3
    )


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    stats_df = compute_quality_statistics(
        documents(spark, ["a", "b c", "b c", "d"])
    ).withColumns(
        {
            "quality": F.expr("int(doc_id > 0)"),
            "statistics": F.expr("IF(doc_id = 3, NULL, statistics)"),
        }
        | dict.fromkeys(["label", "point", "cell"], F.lit("kept"))
    )
    scored_df = score_quality(stats_df, fit_quality_model(stats_df))
    first, second, duplicate, missing = column(scored_df, "score")
    assert (
        first < second == duplicate
        and missing is None
        and scored_df.columns == [*stats_df.columns, "score"]
    )
    assert (
        score_quality(stats_df.limit(0), fit_quality_model(stats_df.limit(0))).collect()
        == []
    )


def test_held_out_documents_are_classified(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    rows = queries.document_quality(spark, sample_dir).collect()
    assert len(rows) == len(read_sample_rows(sample_dir, "documents"))
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    flipped_df = labels_df.withColumn(
        "quality", F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    actual, baseline = (
        column(queries.document_quality(spark, folder), "score")
        for folder in (tmp_path, sample_dir)
    )
    assert actual == pytest.approx(baseline, abs=1e-6)
