"""Build a training mixture from raw documents: python corpus_pipeline.py TABLES OUTPUT

Each stage takes a SparkSession, the previous stage's output, and the input table directory. It returns the retained
documents with all their columns. Every stage accepts an empty table and processes texts without truncation. Duplicate
rows are treated identically, except that near-duplicate removal keeps only one of them.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventspans.llm.columns import unique_column_name
from eventspans.llm.decontamination import find_contamination
from eventspans.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from eventspans.llm.mixing import balanced_margins, estimate_tokens, mix_documents
from eventspans.llm.near_duplicates import drop_near_duplicates
from eventspans.llm.pii.detector import detect_pii, fit_detector
from eventspans.llm.pii.examples import generate_synthetic_examples
from eventspans.llm.queries import read_table
from eventspans.llm.topics import with_topics
from eventspans.scratch import materialize
from eventspans.session import build_session

MIN_LANGUAGE_FIT = 0.5
SAMPLE_FRACTION = 0.5


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Keep documents written in one or more languages known to `model`, and set `lang` to the dominant language.

    Documents with a low fit score are dropped unless their existing `lang` matches the detected language. Null texts
    and texts without letters are also dropped. If no model is given, one is fitted on the rows that have a `lang`.
    If there is text but the model has no languages, raises ValueError instead of dropping every row.
    """
    model = model or fit_language_model(docs)
    result_col = unique_column_name(docs, "language")
    if not model.languages and not docs.filter(F.col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError(
            "no document has a lang to learn from: label some, or pass a fitted language model"
        )
    matches_label = (F.col(result_col)["lang"] == F.col("lang")) & (
        F.col(result_col)["score"] > 0
    )
    meets_min_fit = F.col(result_col)["fit"] >= MIN_LANGUAGE_FIT
    identified_df = identify_languages(docs, model, into=result_col).filter(
        meets_min_fit | matches_label
    )
    return identified_df.withColumn("lang", F.col(result_col)["lang"]).drop(result_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group. Texts without words are all kept.

    Uses the default five-word shingles. They match more conservatively than four, and this stage is irreversible.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the `benchmark` table. Null texts are kept."""
    result_col = unique_column_name(docs, "contamination")
    annotated_df = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), into=result_col
    )
    return annotated_df.filter(~F.col(result_col)["contaminated"]).drop(result_col)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and update `n_chars`. No rows are dropped, and rows without PII are unchanged."""
    result_col = unique_column_name(docs, "personal")
    annotated_df = detect_pii(
        docs, fit_detector(generate_synthetic_examples(docs)), into=result_col
    )
    redacted = F.col(result_col)["redacted"]
    is_clean = F.size(F.col(result_col)["spans"]) == 0
    n_chars = F.when(is_clean, F.col("n_chars")).otherwise(F.length(redacted))
    return annotated_df.withColumns({"text": redacted, "n_chars": n_chars}).drop(
        result_col
    )


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balanced by source, language and topic. A null source or language is its own group.

    Existing `topic` and `n_tokens` columns are used as is; missing ones are derived from the text and added.
    Adds a `probability` column, replacing any existing column with that name.
    """
    result_col = unique_column_name(docs, "draw")
    input_columns = set(map(str.lower, docs.columns))
    enriched_df = docs
    if "n_tokens" not in input_columns:
        enriched_df = enriched_df.withColumn("n_tokens", estimate_tokens("text"))
    if "topic" not in input_columns:
        enriched_df = with_topics(enriched_df, "*")
    mixed_df = mix_documents(
        enriched_df, balanced_margins(), SAMPLE_FRACTION, into=result_col
    )
    return (
        mixed_df.filter(F.col(result_col)["copies"] > 0)
        .withColumn("probability", F.col(result_col)["rate"])
        .drop(result_col)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", sample_mixture),
]


def run(
    spark: SparkSession, sf_dir: str, language_model: LanguageModel | None = None
) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for stage in (
        dict(STAGES)
        | {"language_id": partial(keep_known_languages, model=language_model)}
    ).values():
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sampled documents")
    parser.add_argument(
        "--languages",
        help="Parquet table of text and lang to learn from (default: the documents)",
    )
    arguments = parser.parse_args()
    session = build_session()
    fitted = (
        fit_language_model(session.read.parquet(arguments.languages))
        if arguments.languages
        else None
    )
    run(session, arguments.tables, fitted).write.parquet(arguments.output)
