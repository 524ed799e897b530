"""Fuzzy matching of unmatched spellings to stored venues, trained on the manually curated alias list."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventspans.functions.text import words
from eventspans.models.scoring import ScoredPredictions
from eventspans.operators.aliases import find_unmatched_spellings
from eventspans.operators.keys import lookup
from eventspans.scratch import materialize

MIN_SCORE = 0.3
MIN_SHARED_WEIGHT = 0.1

# Phrases are unordered skip-bigrams with at most one word skipped. A single-word name is its own phrase.
_PHRASES = """IF(size(words) = 1, words, array_distinct(flatten(transform(words, (word, i) ->
    transform(slice(words, i + 2, 2), other -> concat(least(word, other), ' ', greatest(word, other)))))))"""

_SHARED_WORDS = "size(array_intersect(spelling_words, venue_words))"
_SIMILARITY_FEATURES = [
    f"{_SHARED_WORDS} / size(spelling_words)",
    f"{_SHARED_WORDS} / size(venue_words)",
    "1 - levenshtein(lower(spelling), lower(venue)) / greatest(length(lower(spelling)), length(lower(venue)))",
    "double(contains(lower(spelling), lower(venue)) OR contains(lower(venue), lower(spelling)))",
    # When a venue is stored under two spellings, the alias list prefers the more conventional one.
    "usualness",
]


def match_spellings(
    listings: DataFrame, aliases: DataFrame, venues: DataFrame
) -> ScoredPredictions:
    """Match each unmatched spelling to a `predicted` name from its city's `venues`, with a `score` from 0 to 1.

    Spellings whose alias maps to one of those names use it as their `label`. Labelled spellings of odd length train
    a logistic regression on name similarity features, and those of even length form the test set.
    """
    venues = materialize(_with_suffix_frequency(venues))
    spellings = materialize(
        _label_spellings(
            find_unmatched_spellings(listings, venues.select("city", "venue")),
            aliases,
            venues,
        )
    )
    training = spellings.filter("role = 'train'")
    candidates = _candidates(spellings, venues).withColumn("eligible", F.lit(True))
    pairs = materialize(
        _with_similarity_features(
            candidates.unionByName(
                _sample_negative_pairs(training, venues).withColumn(
                    "eligible", F.lit(False)
                )
            )
        )
    )

    best_matches = (
        _with_score(pairs)
        .filter(F.col("eligible") & (F.col("score") >= MIN_SCORE))
        .groupBy("city", "spelling")
        .agg(F.expr("min(struct(-score, venue, score)) AS best"))
    )
    predictions = spellings.join(best_matches, ["city", "spelling"], "left").selectExpr(
        "city", "spelling", "role", "label", "best.venue AS predicted", "best.score"
    )
    scores = predictions.filter("role = 'test'").selectExpr(
        "avg(int(predicted <=> label)) AS accuracy"
    )
    return ScoredPredictions(predictions, scores.first().asDict())


def _label_spellings(
    spellings: DataFrame, aliases: DataFrame, venues: DataFrame
) -> DataFrame:
    aliased = lookup(
        spellings, aliases.selectExpr("raw_name AS spelling", "canonical"), ["spelling"]
    )
    labels = venues.selectExpr("city", "venue AS canonical", "venue AS label")
    role_expr = "IF(label IS NULL, 'unlabelled', IF(length(spelling) % 2 = 0, 'test', 'train')) AS role"
    return lookup(aliased, labels, ["city", "canonical"]).selectExpr(
        "city", "spelling", role_expr, "label"
    )


def _with_suffix_frequency(venues: DataFrame) -> DataFrame:
    """Add `usualness`, a score from 0 to 1 based on how many venue names end in exactly the same word."""
    with_suffix = venues.withColumn("ending", F.substring_index("venue", " ", -1))
    suffix_scores = with_suffix.groupBy("ending").agg(
        F.expr("1 - 1 / log2(1 + count(*)) AS usualness")
    )
    return lookup(with_suffix, suffix_scores, ["ending"]).drop("ending")


def _candidates(spellings: DataFrame, venues: DataFrame) -> DataFrame:
    """Generate same-city candidate pairs whose shared phrases may reach `MIN_SHARED_WEIGHT` of the venue's weight.

    Phrases are weighted by inverse frequency. Prefix filtering excludes a venue's most frequent phrases from the join
    while their cumulative share is below the threshold, since they cannot reach it alone. This keeps a common phrase
    like "main hall" from pairing every hall.
    """
    phrases = _explode_phrases(venues, "venue")
    weights = phrases.groupBy("phrase").agg(F.expr("1 / count(*) AS weight"))
    weight_window = Window.partitionBy("city", "venue").orderBy("weight", "phrase")
    total = F.sum("weight").over(
        weight_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    selective_phrases = (
        lookup(phrases, weights, ["phrase"])
        .withColumn("share", F.sum("weight").over(weight_window) / total)
        .filter(F.col("share") >= MIN_SHARED_WEIGHT)
    )
    pairs = lookup(
        _explode_phrases(spellings, "spelling"),
        selective_phrases,
        ["city", "phrase"],
        "inner",
    )
    return pairs.select(*spellings.columns, "venue", "usualness")


def _sample_negative_pairs(spellings: DataFrame, venues: DataFrame) -> DataFrame:
    """For each word of a spelling, sample a venue name containing it as a negative example of chance similarity."""
    sample_by_word = (
        venues.withColumn("word", F.explode(words("venue")))
        .groupBy("word")
        .agg(F.expr("min(struct(xxhash64(word, venue), venue, usualness)) AS decoy"))
    )
    pairs = lookup(
        spellings.withColumn("word", F.explode(words("spelling"))),
        sample_by_word,
        ["word"],
        "inner",
    )
    return pairs.select(*spellings.columns, "decoy.venue", "decoy.usualness")


def _explode_phrases(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn("words", words(column)).selectExpr(
        *df.columns, f"explode({_PHRASES}) AS phrase"
    )


def _with_similarity_features(pairs: DataFrame) -> DataFrame:
    """Deduplicate the pairs and add their similarity features as `likeness`."""
    pair_key = ["city", "spelling", "role", "label", "venue"]
    return (
        pairs.groupBy(*pair_key, "usualness")
        .agg(F.bool_or("eligible").alias("eligible"))
        .withColumns(
            {
                f"{side}_words": F.array_distinct(words(side))
                for side in ["spelling", "venue"]
            }
        )
        .selectExpr(
            *pair_key,
            "eligible",
            f"array({', '.join(_SIMILARITY_FEATURES)}) AS likeness",
        )
    )


def _with_score(pairs: DataFrame) -> DataFrame:
    """Score pairs with logistic regression, falling back to mean similarity if the training set lacks either class."""
    featurized = pairs.withColumn("features", array_to_vector(F.col("likeness")))
    training = featurized.filter("role = 'train'").selectExpr(
        "features", "double(venue = label) AS is_match"
    )
    if not training.selectExpr("min(is_match) < max(is_match)").first()[0]:
        return pairs.withColumn(
            "score", F.expr("aggregate(likeness, 0D, (a, b) -> a + b) / size(likeness)")
        )
    model = LogisticRegression(
        labelCol="is_match", regParam=0.01, maxIter=20, tol=1e-4
    ).fit(training)
    return model.transform(featurized).withColumn(
        "score", vector_to_array(F.col("probability"))[1]
    )
