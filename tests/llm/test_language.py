from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventspans.llm import queries
from eventspans.llm.language import (
    estimate_shares,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    random_words,
    read_sample_rows,
)

# Synthetic languages with distinct alphabets, some of which partially overlap.
ALPHABETS_BY_LANGUAGE = {
    "aa": "abcdefgh",
    "bb": "ghijklmn",
    "cc": "mnopqrsü",
    "dd": "абвгдежз",
}


def prose(language: str, n_words: int, seed: int = 0) -> str:
    return " ".join(
        random_words(Random(seed), n_words, ALPHABETS_BY_LANGUAGE[language])
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(
            spark,
            [
                {"text": prose(lang, 3000, seed=1), "lang": lang}
                for lang in ALPHABETS_BY_LANGUAGE
            ],
        )
    )


def test_identifies_languages_and_proportions_in_multilingual_text(spark, model):
    cases = [
        {"aa": 300},
        {"aa": 210, "cc": 90},
        {"bb": 50, "cc": 100, "dd": 150},
        {"aa": 20, "bb": 4980},
    ]
    texts = [
        " ".join(prose(lang, n_words) for lang, n_words in word_counts.items())
        for word_counts in cases
    ]
    for word_counts, prediction in zip(
        cases, column(identify_languages(documents(spark, texts), model), "language")
    ):
        expected_shares = {
            lang: n_words / sum(word_counts.values())
            for lang, n_words in word_counts.items()
        }
        assert dict(prediction.mixture) == pytest.approx(expected_shares, abs=0.07)
        assert prediction.lang == max(word_counts, key=word_counts.get)
        assert prediction.score == pytest.approx(
            dict(prediction.mixture)[prediction.lang], abs=1e-3
        )


def test_estimated_shares_match_converged_reference_em():
    rng = np.random.default_rng(0)
    sizes = np.array([1, 40, 300, 7])
    likelihoods = rng.random((3, sizes.sum())) ** 2
    counts = rng.integers(1, 5, sizes.sum())
    shares, log_likelihoods = estimate_shares(
        likelihoods, counts, sizes, np.ones((3, len(sizes)), bool)
    )
    for doc_idx, word_indices in enumerate(
        np.split(np.arange(sizes.sum()), np.cumsum(sizes)[:-1])
    ):
        doc_likelihoods = likelihoods[:, np.repeat(word_indices, counts[word_indices])]
        expected = np.full(3, 1 / 3)
        for _ in range(5000):
            expected *= (doc_likelihoods / (expected @ doc_likelihoods)).mean(axis=1)
        assert shares[:, doc_idx] == pytest.approx(expected, abs=0.005)
        assert log_likelihoods[doc_idx] == pytest.approx(
            np.log(expected @ doc_likelihoods).sum(), abs=0.02
        )


def test_fit_score_is_high_for_known_or_mixed_languages_and_low_for_unknown(
    spark, model
):
    unknown_texts = [
        " ".join(random_words(Random(2), 200, alphabet))
        for alphabet in ("αβγδεζηθ", "tuvwxyz", "aeikotsz")
    ]
    texts = [
        prose("aa", 200),
        " ".join(prose(lang, 60) for lang in ALPHABETS_BY_LANGUAGE),
        *unknown_texts,
    ]
    fit_scores = column(
        identify_languages(documents(spark, texts), model), "language.fit"
    )
    assert min(fit_scores[:2]) > 0.9 and max(fit_scores[2:]) < 0.3


def test_penalty_prevents_single_foreign_word_from_adding_language(spark, model):
    docs = documents(spark, [f"{prose('aa', 200)} {prose('cc', 1)}".upper()])
    assert column(identify_languages(docs, model), "language.mixture") == [
        [("aa", 1.0)]
    ]
    assert (
        len(
            column(identify_languages(docs, model, penalty=-2.0), "language.mixture")[0]
        )
        > 1
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = column(
        identify_languages(documents(spark, EDGE_CASE_TEXTS), model), "language"
    )
    for text, prediction in zip(EDGE_CASE_TEXTS, predictions):
        if any(map(str.isalpha, text or "")):
            assert (
                prediction.lang in ALPHABETS_BY_LANGUAGE and 0 < prediction.score <= 1
            )
        else:
            assert prediction == ("und", 0, [], 0)


def test_tie_selects_alphabetically_first_language_and_halves_score(spark):
    docs = documents(
        spark, [{"text": "same words", "lang": lang} for lang in ("zz", "aa", None)]
    )
    predictions = column(identify_languages(docs, fit_language_model(docs)), "language")
    assert [prediction[:3] for prediction in predictions] == [
        ("aa", 0.5, [("aa", 1.0)])
    ] * 3


def test_model_without_training_rows_predicts_undetermined(spark):
    docs = documents(
        spark, [{"text": "words", "lang": None}, {"text": None, "lang": "en"}]
    )
    assert column(
        identify_languages(docs, fit_language_model(docs)), "language.lang"
    ) == ["und", "und"]


def test_model_size_is_bounded_with_many_languages(spark):
    docs = documents(
        spark,
        [{"text": prose("aa", 30, seed), "lang": f"l{seed:03}"} for seed in range(300)],
    )
    model = fit_language_model(docs, weights=1 << 21)
    assert model.log_likelihoods.size <= 1 << 21
    assert column(identify_languages(docs, model), "language.lang") == model.languages


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, tmp_path
):
    docs = queries.read_table(spark, sample_dir, "documents").repartition(7)
    docs = docs.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual, expected = (
        sorted(queries.document_languages(spark, path).collect())
        for path in (tmp_path, sample_dir)
    )
    assert actual == expected
