"""Predefined queries built on the corpus operators. Each takes a SparkSession and a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventspans.llm.decontamination import find_contamination
from eventspans.llm.exact_distances import scaled_squared_distance
from eventspans.llm.language import fit_language_model, identify_languages
from eventspans.llm.main_text import extract_main_text
from eventspans.llm.mixing import balanced_margins, estimate_tokens, mix_documents
from eventspans.llm.near_duplicates import find_near_duplicates
from eventspans.llm.pii.detector import detect_pii, fit_detector
from eventspans.llm.pii.examples import generate_synthetic_examples
from eventspans.llm.pii.patterns import BASE_KINDS
from eventspans.llm.quality import (
    fit_quality_model,
    compute_quality_statistics,
    score_quality,
)
from eventspans.llm.quality_rules import (
    apply_rules,
    fit_group_baselines,
    compute_text_counts,
)
from eventspans.llm.topics import with_topics
from eventspans.llm.whitening import fit_whitening, is_finite_vector, whiten
from eventspans.scratch import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages_df = extract_main_text(read_table(spark, folder, "pages"))
    return pages_df.selectExpr(
        "page_id",
        "url",
        "article.text AS text",
        "bigint(length(article.text)) AS n_chars",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's languages. A third of the documents are held out from training to evaluate accuracy."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "language.lang AS lang_pred",
        "language.score AS score",
        "array_join(transform(language.mixture, part -> part.lang || ':' || round(part.share, 3)), ',') AS mixture",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is good. A quarter of the labels are held out to evaluate accuracy."""
    docs = read_table(spark, folder, "documents")
    stats_df = materialize(
        compute_quality_statistics(docs).select(
            "doc_id", (_assign_fold(4) == 2).alias("held_out"), "statistics"
        )
    )
    labels_df = (
        read_table(spark, folder, "labels").select("doc_id", "quality").distinct()
    )
    model = fit_quality_model(stats_df.filter("NOT held_out").join(labels_df, "doc_id"))
    return score_quality(stats_df, model).selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.7) AS predicted"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark contamination, with a count and digest of the matching benchmark items."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select("doc_id", "contamination.*").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the one to keep in each group."""
    return find_near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)


def balanced_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's inclusion probability and sampled flag for a balanced sample of half the tokens."""
    docs = read_table(spark, folder, "documents")
    metadata_df = with_topics(
        docs, "doc_id", "source", "lang", estimate_tokens("text").alias("n_tokens")
    )
    mixed_df = mix_documents(materialize(metadata_df), balanced_margins(), fraction=0.5)
    return mixed_df.selectExpr(
        *metadata_df.columns, "draw.rate AS probability", "draw.copies > 0 AS sampled"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII spans in each document. The counts and digest cover only the well-formed base spans."""
    docs = read_table(spark, folder, "documents")
    detected_df = detect_pii(docs, fit_detector(generate_synthetic_examples(docs)))
    serialize_spans_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return detected_df.selectExpr(
        "doc_id", "personal.spans", "filter(personal.spans, span -> span.base) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({serialize_spans_sql.format('base')}, 256) AS base_sha256",
        f"{serialize_spans_sql.format('spans')} AS spans",
    )


def quality_rule_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text counts, fixed-rule result and outlier result for its language and source."""
    docs = read_table(spark, folder, "documents")
    counts_df = materialize(
        compute_text_counts(docs).select("doc_id", "lang", "source", "measures")
    )
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results_df = apply_rules(counts_df, fit_group_baselines(counts_df))
    return results_df.select(
        "doc_id", *(f"measures.{field}" for field in count_fields), "verdict.*"
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 32 whitened components of each finite embedding, after fixed-point quantisation in steps of 1/64.

    `deviation` is the vector's exact squared distance from the mean, multiplied by n squared. If it overflows a long,
    it is null and the value is stored in the decimal column `wide_deviation` instead.
    """
    finite_df = read_table(spark, folder, "embeddings").filter(
        is_finite_vector("embedding")
    )
    fixed_point_df = finite_df.selectExpr(
        "vec_id",
        "transform(embedding, entry -> floor(64 * double(entry)) + 1000000) AS x",
    )
    model = fit_whitening(fixed_point_df, "x", components=32)
    exact_distance = scaled_squared_distance(
        "x", model.integer_totals(), model.rows
    ).alias("exact")
    whitened_df = whiten(fixed_point_df, model, "x").select(
        "vec_id", exact_distance, "whitened"
    )
    deviation_df = whitened_df.selectExpr("*", "try_cast(exact AS bigint) AS deviation")
    return (
        deviation_df.select("*", F.posexplode_outer("whitened"))
        .filter("pos IS NOT NULL")
        .select(
            "vec_id",
            F.expr("pos + 1 AS component"),
            F.lit(model.rows).cast("long").alias("n"),
            "deviation",
            F.col("col").alias("whitened"),
            F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
                "explained"
            ),
            F.lit(model.identity_error).alias("identity_error"),
            F.expr("IF(deviation IS NULL, exact, NULL) AS wide_deviation"),
        )
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
