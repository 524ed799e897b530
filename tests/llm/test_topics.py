"""Test topic assignment on synthetic texts with known topics."""

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from eventspans.llm.topics import (
    assign_topics,
    fit_topic_model,
    term_vector,
    with_topics,
)
from eventspans.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    random_words,
    uses_python_udf,
)


def test_recovers_known_topics_within_each_language(spark):
    rng, rows, true_topics = Random(1), [], []
    for lang, alphabet in [("aa", "abcdefghijklm"), (None, "абвгдежзиклмн")]:
        common_words = random_words(rng, 600, alphabet)
        for true_topic, size in enumerate([160, 80, 60, 40]):
            topic_words = random_words(rng, 300, alphabet)
            for _ in range(size):
                length = rng.randint(60, 300)
                words = rng.choices(common_words, k=length) + rng.choices(
                    topic_words, k=length
                )
                rows.append({"lang": lang, "text": " ".join(words)})
                true_topics.append((lang, true_topic))
    docs_df = materialize(
        documents(spark, rows).withColumn("terms", term_vector("text"))
    )
    assigned_df = assign_topics(
        docs_df, fit_topic_model(docs_df, topics=4, languages=1)
    )
    assert not uses_python_udf(assigned_df)

    top_pairs = Counter(zip(true_topics, column(assigned_df, "topic"))).most_common(8)
    assert sum(size for _, size in top_pairs) > 0.98 * len(rows)
    assert len({(lang, topic) for ((lang, _), topic), _ in top_pairs}) == 8


def test_topic_is_null_only_without_words_and_equal_for_duplicates(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS * 2).withColumns(
        dict.fromkeys(["terms", "slot", "topic_weights"], F.lit("kept"))
    )
    result_df = with_topics(docs_df, "*")
    assert result_df.dtypes == [*docs_df.dtypes, ("topic", "int")]
    topics = column(result_df, "topic")
    assert [topic is not None for topic in topics] == [
        any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS * 2
    ]
    assert topics[: len(EDGE_CASE_TEXTS)] == topics[len(EDGE_CASE_TEXTS) :]
