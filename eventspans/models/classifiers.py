"""Naive Bayes text classifiers for show category and event size."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventspans.functions.text import words
from eventspans.models.scoring import ScoredPredictions
from eventspans.operators.dimensions import with_category_name
from eventspans.operators.keys import drop_null_keys, lookup
from eventspans.scratch import materialize

RATED_SIZES = ["Small", "Medium", "Large"]

# Each feature is smoothed with a pseudo-count of this value times the log of the training set size.
SMOOTHING = 2.0


def predict_categories(occurrences: DataFrame, test_from: date) -> ScoredPredictions:
    """Predict each show's category from its title and venue, training on shows first seen before `test_from`.

    A show's `label` is its most frequently listed category.
    """
    show_key = ["city", "location", "name"]
    label_expr = "min(IF(event_category IS NULL, NULL, struct(-listings, event_category))).event_category AS label"
    shows = (
        drop_null_keys(occurrences, show_key)
        .groupBy(*show_key, "event_category")
        .agg(F.expr("count(*) AS listings"), F.expr("min(snapshot) AS first_seen"))
        .groupBy(*show_key)
        .agg(F.expr(label_expr), F.expr("min(first_seen) AS first_seen"))
    )
    features = _feature_tokens(title=words("name"), venue=words("location"))
    return classify(
        shows.select(
            *show_key, _split_role(F.col("first_seen") < test_from), "label", features
        )
    )


def predict_sizes(
    events: DataFrame, venues: DataFrame, categories: DataFrame, test_from: date
) -> ScoredPredictions:
    """Predict each event's size from its venue and category, training on labelled events before `test_from`."""
    venue_names = venues.selectExpr("id AS location_id", "name AS location")
    enriched = with_category_name(
        lookup(events, venue_names, ["location_id"]), categories
    )
    labelled = enriched.withColumn(
        "label", F.when(F.col("event_size").isin(RATED_SIZES), F.col("event_size"))
    )
    features = _feature_tokens(
        venue=words("location"),
        place=F.array("location_id"),
        category=F.array("event_category"),
    )
    return classify(
        labelled.select(
            "id", _split_role(F.col("start_date") < test_from), "label", features
        )
    )


def classify(examples: DataFrame) -> ScoredPredictions:
    """Train on rows whose `role` is 'train' and replace every row's features (`clues`) with a `predicted` label.

    The naive Bayes model is stored sparsely, with one row per observed (feature, label) pair, so it supports any
    number of labels and features. Counts are smoothed towards the class priors, which down-weights rare features.
    The scores compare accuracy on the 'test' rows against a majority-class baseline.
    """
    examples = examples.withColumn("clues", F.sort_array(F.array_distinct("clues")))
    examples = materialize(
        examples.withColumn("profile", F.unhex(F.md5(F.to_json("clues"))))
    )
    training = examples.filter("role = 'train'")
    counts = training.groupBy("label").agg(F.expr("count(*) AS taught"))
    total, majority_label = counts.selectExpr(
        "coalesce(sum(taught), 1)", "min(struct(-taught, label)).label"
    ).first()
    majority_label = F.lit(majority_label).cast("string")

    cooccurrences = (
        training.selectExpr("label", "explode(clues) AS clue")
        .groupBy("clue", "label")
        .count()
    )
    priors = counts.select("label", (F.col("taught") / total).alias("prior"))
    log_weight = F.log1p(
        F.col("count") / (F.col("prior") * SMOOTHING * math.log(total + 1))
    )
    weights = lookup(cooccurrences, priors, ["label"]).select(
        "clue", "label", "prior", log_weight.alias("evidence")
    )
    # A label sharing no features with an example cannot beat the majority label. An empty-string sentinel feature
    # makes the majority label a candidate for every example.
    fallback = priors.filter(F.col("label") == majority_label).selectExpr(
        "''", "label", "prior", "0D"
    )
    tokens = (
        examples.select("profile", "clues")
        .distinct()
        .selectExpr("profile", "explode(clues || array('')) AS clue")
    )
    best_labels = (
        lookup(tokens, weights.union(fallback), ["clue"], "inner")
        .groupBy("profile", "label", "prior")
        .agg(F.expr("round(ln(prior) + sum(evidence), 9) AS score"))
        .groupBy("profile")
        .agg(F.expr("min(struct(-score, label)).label AS predicted"))
    )
    predictions = materialize(
        lookup(examples, best_labels, ["profile"]).drop("clues", "profile")
    )
    scores = predictions.filter("role = 'test'").select(
        F.expr("avg(int(predicted <=> label)) AS accuracy"),
        F.avg(F.col("label").eqNullSafe(majority_label).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    return ScoredPredictions(predictions, scores.first().asDict())


def _split_role(is_train: Column) -> Column:
    return (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(is_train, "train")
        .otherwise("test")
        .alias("role")
    )


def _feature_tokens(**sources: Column) -> Column:
    """Combine all tokens into one array, prefixing each with its source name to avoid collisions across sources."""

    def prefix_tokens(source: str) -> Column:
        return F.transform(
            sources[source], lambda value: F.concat(F.lit(f"{source}:"), value)
        )

    return F.array_compact(
        F.flatten(F.array_compact(F.array(*map(prefix_tokens, sources))))
    ).alias("clues")
