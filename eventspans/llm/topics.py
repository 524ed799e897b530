"""Unsupervised topic clustering: spherical k-means on hashed term vectors, using DataFrame operations.

Texts in different languages share no words, so clustering them together would only separate them by language. Each
language therefore has its own centroids, and a topic id is meaningful only within its language.
"""

import json
import math
from collections import defaultdict
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventspans.llm.columns import let, null_safe_key, unique_column_name
from eventspans.scratch import materialize

_NUM_BUCKETS = 1 << 13
_MAX_TERMS = 64
_NUM_SEED_CANDIDATES = 256
# Pack four centroids' weights into a long so one addition updates all four. Each lane fits the sum over a text's terms.
_LANES, _LANE_BITS = 4, 15
_MAX_WEIGHT = (1 << _LANE_BITS) // _MAX_TERMS - 1
# A word is a run of letters, or a single Chinese or Japanese character.
_WORD = r"[a-z\x{c0}-\x{1fff}\x{a000}-\x{d7ff}]+|[\x{3040}-\x{9fff}]"


class TopicModel(NamedTuple):
    """A fitted topic model.

    `centroids` is a single row of quantised `weights`, indexed by language, term bucket and topic, and their `scales`.
    Languages not in `languages` share one fallback set of centroids, so the parameters bound the model's size.
    """

    languages: list[str]
    topics: int
    centroids: DataFrame


def term_vector(text: Column | str) -> Column:
    """Return a sparse vector of the full text: the buckets of its 64 lowest distinct word hashes (a bottom-k sketch).

    All texts use the same hash order, so vector overlap reflects vocabulary overlap. A null text gives an empty vector.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0)
    min_hashes = F.slice(
        F.sort_array(F.array_distinct(F.transform(words, lambda word: F.hash(word)))),
        1,
        _MAX_TERMS,
    )
    return F.array_distinct(
        F.transform(
            min_hashes, lambda word_hash: word_hash.bitwiseAND(_NUM_BUCKETS - 1)
        )
    )


def fit_topic_model(
    docs: DataFrame,
    terms_col: str = "terms",
    lang_col: str = "lang",
    topics: int = 8,
    languages: int = 31,
    tolerance: float = 0.01,
    max_passes: int = 20,
) -> TopicModel:
    """Fit `topics` centroids for each of the `languages` most common languages, and for all others combined.

    `terms_col` holds the output of `term_vector`. Each pass assigns documents to their nearest centroid and recomputes
    the centroids, until the objective's relative improvement is within `tolerance`. Terms are weighted by inverse
    document frequency (IDF). Centroids are initialised from a hash sample of 256 documents per language.
    """
    lang_counts = (
        docs.groupBy(null_safe_key(F.col(lang_col)).alias("key"))
        .count()
        .orderBy(F.desc("count"), "key")
    )
    top_langs = [row.key for row in lang_counts.take(languages)]
    vectors = docs.select(
        _language_index(top_langs, lang_col).alias("slot"),
        F.col(terms_col).alias("terms"),
    ).filter("size(terms) > 0")
    doc_freqs = (
        vectors.selectExpr("slot", "explode(terms) AS term")
        .groupBy("slot", "term")
        .count()
    )
    # Window partitions are bounded: each language has one row per bucket, regardless of its document count.
    idf = F.log((F.max("count").over(Window.partitionBy("slot")) + 1) / F.col("count"))
    grid = docs.sparkSession.range((len(top_langs) + 1) * _NUM_BUCKETS).selectExpr(
        f"id DIV {_NUM_BUCKETS}", f"id % {_NUM_BUCKETS}"
    )
    idf_weights = materialize(
        grid.toDF("slot", "term").join(
            doc_freqs.withColumn("rarity", idf), ["slot", "term"], "left"
        )
    )

    assignments = _assign_initial_topics(vectors, topics)
    prev_objective = 0.0
    for _ in range(max_passes + 1):
        centroids = materialize(_compute_centroids(assignments, idf_weights, topics))
        model = TopicModel(top_langs, topics, centroids)
        objective = centroids.select("fit").first()[0]
        if objective <= prev_objective * (1 + tolerance):
            break
        assignments = _with_nearest_topic(
            vectors, model, F.col("slot"), "terms", "topic"
        )
        prev_objective = objective
    return model


def assign_topics(
    docs: DataFrame,
    model: TopicModel,
    terms_col: str = "terms",
    lang_col: str = "lang",
    into: str = "topic",
) -> DataFrame:
    """Add each document's nearest topic without a shuffle, or null if it has no terms. Ties go to the lowest id."""
    return _with_nearest_topic(
        docs, model, _language_index(model.languages, lang_col), terms_col, into
    )


def with_topics(
    docs: DataFrame, *columns: Column | str, text: str = "text", into: str = "topic"
) -> DataFrame:
    """Fit a topic model on `docs` and return `columns` plus each document's topic. Texts are tokenised only once."""
    terms_col = unique_column_name(docs, "terms")
    features = materialize(docs.select(*columns, term_vector(text).alias(terms_col)))
    return assign_topics(
        features, fit_topic_model(features, terms_col), terms_col, into=into
    ).drop(terms_col)


def _language_index(languages: list[str], lang_col: str) -> Column:
    return F.array_position(
        F.lit(languages).cast("array<string>"), null_safe_key(F.col(lang_col))
    ).cast("int")


def _with_nearest_topic(
    docs: DataFrame, model: TopicModel, lang_index: Column, terms_col: str, into: str
) -> DataFrame:
    model_cols = {
        field: unique_column_name(docs, f"{into}_{field}")
        for field in ("weights", "scales")
    }
    stride = math.ceil(model.topics / _LANES)

    def score_topics(lang: Column) -> Column:
        def sum_weights(offset: Column) -> Column:
            weights = model_cols["weights"]
            return F.aggregate(
                terms_col,
                F.expr("0L"),
                lambda acc, term: acc + F.get(weights, offset + term * stride),
            )

        def unpack_scores(sums: Column) -> Column:
            positions = (divmod(topic, _LANES) for topic in range(model.topics))
            unscaled = F.array(
                *(
                    F.shiftright(sums[i], lane * _LANE_BITS) % (1 << _LANE_BITS)
                    for i, lane in positions
                )
            )
            return F.zip_with(
                unscaled,
                F.get(model_cols["scales"], lang),
                lambda total, scale: total * scale,
            )

        return let(
            F.transform(
                F.array(*(lang * _NUM_BUCKETS * stride + i for i in range(stride))),
                sum_weights,
            ),
            unpack_scores,
        )

    nearest = let(
        let(lang_index, score_topics),
        lambda scores: F.array_position(scores, F.array_max(scores)) - 1,
    )
    docs = docs.withColumns(
        {
            name: model.centroids.select(field).scalar()
            for field, name in model_cols.items()
        }
    )
    return docs.withColumn(
        into, F.when(F.size(terms_col) > 0, nearest).cast("int")
    ).drop(*model_cols.values())


def _assign_initial_topics(vectors: DataFrame, topics: int) -> DataFrame:
    """Take a bounded sample of vectors per language and assign each the `topic` of its most similar seed."""
    sample_window = Window.partitionBy("slot").orderBy(F.xxhash64("terms"), "terms")
    candidates = vectors.withColumn("n", F.row_number().over(sample_window)).filter(
        f"n <= {_NUM_SEED_CANDIDATES}"
    )
    samples = defaultdict(dict)
    for lang_index, terms, _ in sorted(candidates.collect()):
        samples[lang_index][frozenset(terms)] = terms

    assignments = []
    for lang_index, sample in samples.items():
        seeds = _choose_seeds(list(sample), topics)
        for vector, terms in sample.items():
            nearest = max(seeds, key=partial(_jaccard_similarity, vector))
            assignments.append(
                {"slot": lang_index, "topic": seeds.index(nearest), "terms": terms}
            )
    rows = F.from_json(
        F.lit(json.dumps(assignments)),
        "array<struct<slot: int, topic: int, terms: array<int>>>",
    )
    return vectors.sparkSession.tvf.inline(rows)


def _choose_seeds(sample: list[frozenset], num_seeds: int) -> list[frozenset]:
    """Greedily choose seeds to maximise the total similarity of vectors to their nearest seed.

    Self-similarity is excluded so that outliers are not favoured.
    """
    similarities = {
        vector: [
            _jaccard_similarity(vector, other) * (vector is not other)
            for other in sample
        ]
        for vector in sample
    }
    seeds, best_similarities = [], [0.0] * len(sample)
    while similarities and len(seeds) < num_seeds:
        seeds.append(
            max(
                similarities,
                key=lambda vector: sum(
                    map(max, similarities[vector], best_similarities)
                ),
            )
        )
        best_similarities = list(
            map(max, similarities.pop(seeds[-1]), best_similarities)
        )
    return seeds


def _jaccard_similarity(vector: frozenset, other: frozenset) -> float:
    intersection_size = len(vector & other)
    return intersection_size / (len(vector) + len(other) - intersection_size)


def _compute_centroids(
    assignments: DataFrame, idf_weights: DataFrame, topics: int
) -> DataFrame:
    """Compute unit-norm centroids from `assignments`, and the objective `fit`: the sum of all the vectors' scores."""

    def per_topic_sql(template: str) -> str:
        return f"array({', '.join(template.format(topic) for topic in range(topics))})"

    def pack_weights(topic_ids: tuple[int, ...]) -> str:
        quantised = (
            f"bigint(rint(row[{topic}] / heaviest[{topic}] * {_MAX_WEIGHT}))"
            for topic in topic_ids
        )
        return " | ".join(
            f"shiftleft({weight}, {lane * _LANE_BITS})"
            for lane, weight in enumerate(quantised)
        )

    topic_terms = assignments.selectExpr("slot", "topic", "explode(terms) AS term")
    counts = topic_terms.groupBy("slot", "term").agg(
        F.expr(f"{per_topic_sql('count_if(topic = {})')} AS n")
    )
    weight_template = "coalesce(n[{}] * rarity * rarity, 0)"
    return (
        idf_weights.join(counts, ["slot", "term"], "left")
        .groupBy("slot")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(term, {per_topic_sql(weight_template)} AS row))).row AS rows"
            ),
            F.expr(
                f"{per_topic_sql(f'greatest(max({weight_template}), 1e-30)')} AS heaviest"
            ),
            F.expr(
                f"{per_topic_sql('coalesce(sqrt(sum(pow(n[{}] * rarity, 2))), 0)')} AS lengths"
            ),
        )
        .selectExpr(
            "slot",
            f"flatten(transform(rows, row -> array({', '.join(map(pack_weights, batched(range(topics), _LANES)))}))) weights",
            "zip_with(heaviest, lengths, (weight, length) -> coalesce(try_divide(weight, length), 0)) AS scales",
            "aggregate(lengths, 0D, (total, length) -> total + length) AS fit",
        )
        .selectExpr(
            "sort_array(collect_list(struct(slot, weights, scales))) AS slots",
            "sum(fit) AS fit",
        )
        .selectExpr("flatten(slots.weights) AS weights", "slots.scales", "fit")
    )
