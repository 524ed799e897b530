"""Tests for the corpus pipeline. All documents, including any PII they contain, are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventspans.llm.decontamination import find_contamination
from eventspans.llm.fingerprints import fingerprint_documents
from eventspans.llm.language import fit_language_model, identify_languages
from eventspans.llm.main_text import extract_main_text
from eventspans.llm.mixing import Margin, mix_documents
from eventspans.llm.pii.detector import detect_pii, fit_detector
from eventspans.llm.pii.examples import generate_synthetic_examples
from eventspans.llm.pii.patterns import find_base_spans
from eventspans.llm.quality import compute_quality_statistics
from eventspans.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words, read_sample_rows

CONFLICTING_COLUMNS = [
    "language",
    "Contamination",
    "personal",
    "draw",
    "kept",
    "digest",
    "tokens",
    "id",
    "a.b",
    "result_found",
]
OPERATORS = {
    "main text": lambda docs: extract_main_text(docs, "text", "result"),
    "language": lambda docs: identify_languages(
        docs, fit_language_model(docs), into="result"
    ),
    "quality": lambda docs: compute_quality_statistics(docs, into="result"),
    "contamination": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text"), into="result"
    ),
    "fingerprints": lambda docs: fingerprint_documents(docs, into="result"),
    "mixing": lambda docs: mix_documents(
        docs, [Margin("source")], 0.5, "n_chars", "result"
    ),
    "pii": lambda docs: detect_pii(
        docs,
        fit_detector(generate_synthetic_examples(docs, examples=500)),
        into="result",
    ),
}


def with_conflicting_columns(docs):
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Return documents with edge-case texts, nulls in every base column, a duplicate row and invalid UTF-8."""
    nulls = dict.fromkeys(["doc_id", "lang", "source", "n_chars"])
    rows = [
        *EDGE_CASE_TEXTS,
        nulls,
        nulls | {"text": "some words"},
        *[{"doc_id": 99, "text": "twice over"}] * 2,
        "invalid",
    ]
    docs = documents(spark, rows).withColumn(
        "text", F.expr("if(text = 'invalid', string(X'61FF62'), text)")
    )
    return with_conflicting_columns(materialize(docs))


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_rows_and_columns_and_overwrite_only_output_column(
    odd_docs, name
):
    result = OPERATORS[name](odd_docs.withColumn("result", F.lit("old")))
    assert result.columns == [*odd_docs.columns, "result"]
    rows = result.drop("text").collect()
    assert len(rows) == odd_docs.count()
    assert all(
        list(row[4:-1]) == CONFLICTING_COLUMNS and row.result not in (None, "old")
        for row in rows
    )
    first, second = (row for row in rows if row.doc_id == 99)
    assert first == second
    assert OPERATORS[name](odd_docs.limit(0)).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, sample_dir, odd_docs, name, stage
):
    result = stage(spark, odd_docs, sample_dir)
    assert result.dtypes[: len(odd_docs.columns)] == odd_docs.dtypes
    rows = result.drop("text").collect()
    assert all(
        list(row[4 : 4 + len(CONFLICTING_COLUMNS)]) == CONFLICTING_COLUMNS
        for row in rows
    )
    if name != "mixing":
        assert result.columns == odd_docs.columns
        # Seven texts contain letters; language_id drops the unlabelled one because it is out of distribution.
        assert len(rows) == {"language_id": 6, "near_duplicates": 14}.get(name, 15)
    assert stage(spark, odd_docs.limit(0), sample_dir).collect() == []


def test_stages_filter_redact_and_sample_expected_documents(spark, sample_dir):
    rng = Random(0)
    clean = [" ".join(random_words(rng, 200)) for _ in range(40)]
    leaked = read_sample_rows(sample_dir, "benchmark")[0]["text"]
    docs = documents(
        spark,
        [
            *clean,
            "12 34",
            f"{clean[0]} more",
            f"They say: {leaked}",
            "Mail kari@example.org now",
        ],
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_dir))
        outputs[name] = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}

    assert outputs["language_id"].keys() == {*range(40), 41, 42, 43}
    assert outputs["near_duplicates"].keys() == {*range(40), 42, 43}
    assert outputs["decontamination"].keys() == {*range(40), 43}
    unchanged = {doc_id: (text, len(text)) for doc_id, text in enumerate(clean)}
    assert outputs["personal_data"] == unchanged | {43: ("Mail [EMAIL] now", 16)}
    assert (
        10 < len(outputs["mixing"]) < 31
        and outputs["mixing"].items() < outputs["personal_data"].items()
    )


def test_language_stage_keeps_known_languages_and_requires_labels_or_model(
    spark, sample_dir
):
    rows = read_sample_rows(sample_dir, "documents")
    labelled_df = documents(spark, rows)
    stage = corpus_pipeline.keep_known_languages
    mixed_text = " ".join(
        next(row["text"] for row in rows if row["lang"] == lang)[:300]
        for lang in ("en", "de", "es")
    )
    extra_rows = [
        {"doc_id": -1, "text": mixed_text},
        {"doc_id": -2, "text": "Гавань замёрзла рано, и паромы остались в порту."},
    ]
    unlabelled_df = documents(spark, rows + extra_rows).withColumn(
        "lang", F.expr("string(NULL)")
    )
    with pytest.raises(ValueError, match="no document has a lang"):
        stage(spark, unlabelled_df, sample_dir)

    output_ids = {
        row.doc_id
        for row in stage(
            spark, unlabelled_df, sample_dir, fit_language_model(labelled_df)
        ).collect()
    }
    assert (
        -1 in output_ids and -2 not in output_ids and len(output_ids) > 0.98 * len(rows)
    )
    english_ids = {row["doc_id"] for row in rows if row["lang"] == "en"}
    english_model = fit_language_model(labelled_df.filter("lang = 'en'"))
    output_ids = {
        row.doc_id
        for row in stage(spark, unlabelled_df, sample_dir, english_model).collect()
    }
    assert len(output_ids ^ english_ids) < 0.03 * len(rows)


def test_mixing_stage_uses_existing_topic_and_token_count_columns(spark, sample_dir):
    docs = documents(spark, ["text"] * 400).selectExpr(
        "*", "IF(doc_id < 40, 'rare', 'usual') topic", "9 n_tokens"
    )
    rows = corpus_pipeline.sample_mixture(spark, docs, sample_dir).collect()
    rates = {row.topic: row.probability for row in rows}
    assert {row.n_tokens for row in rows} == {9}
    assert rates["rare"] / rates["usual"] == pytest.approx(9**0.3)


def test_pipeline_removes_duplicates_and_pii_from_sample_corpus(spark, sample_dir):
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert 0.35 < len(rows) / len(read_sample_rows(sample_dir, "documents")) < 0.55
    assert len({row.text for row in rows}) == len(rows)
    assert not any(find_base_spans(row.text) for row in rows)
