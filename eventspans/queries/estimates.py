"""Approximate queries using sketches, fuzzy matching and ML models. Results have an error bound or a score."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventspans.models.classifiers import predict_categories, predict_sizes
from eventspans.models.forecast import forecast_starts
from eventspans.models.scoring import ScoredPredictions
from eventspans.models.venue_matching import match_spellings
from eventspans.operators import sketches
from eventspans.operators.aliases import stored_venue_names
from eventspans.operators.dimensions import with_location
from eventspans.operators.identity import predict_pair_matches
from eventspans.operators.similarity import similar_names
from eventspans.plans.summaries import reconcile_shows, store_series_sketches
from eventspans.scratch import new_scratch_path
from eventspans.sources.store import Archive

log = logging.getLogger(__name__)

# Train/test split dates: each model is trained on data before its date and evaluated on the rest.
CATEGORY_TEST_START = date(2024, 1, 1)
SIZE_TEST_START = date(2023, 11, 1)
FORECAST_START = date(2023, 10, 30)


def approx_distinct_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct shows per city and snapshot, using stored sketches that are mergeable across both."""
    stored_sketches = store_series_sketches(
        Archive(spark, sf_dir)["occurrences"], new_scratch_path(spark, "sketches")
    )
    return sketches.series_estimates(stored_sketches)


def approx_lead_time_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate listing lead time quantiles in days per category, to tune the horizon and the weekly schedule."""
    return sketches.lead_time_quantiles(Archive(spark, sf_dir)["occurrences"])


def frequent_event_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the most frequent event names (heavy hitters) without keeping a count for every name."""
    return sketches.frequent_names(Archive(spark, sf_dir)["occurrences"])


def similar_event_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find near-duplicate event names within a city, which exact matching stores as separate events."""
    return similar_names(Archive(spark, sf_dir)["occurrences"], ["city"])


def predict_missing_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a show's category from its title and venue, so that uncategorized listings need not be dropped."""
    return _log_scores_and_get_predictions(
        "categories",
        predict_categories(Archive(spark, sf_dir)["occurrences"], CATEGORY_TEST_START),
    )


def predict_event_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the size of events imported as Unknown, using a model trained on staff ratings."""
    tables = Archive(spark, sf_dir)
    size_predictions = predict_sizes(
        tables["event_facts"], tables["venues"], tables["categories"], SIZE_TEST_START
    )
    return _log_scores_and_get_predictions("event sizes", size_predictions)


def learn_venue_aliases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match unknown spellings to stored venues, using a model trained on the manually maintained alias list."""
    tables = Archive(spark, sf_dir)
    venue_names = stored_venue_names(tables["venues"], tables["cities"])
    return _log_scores_and_get_predictions(
        "venue spellings",
        match_spellings(tables["occurrences"], tables["venue_aliases"], venue_names),
    )


def forecast_city_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast event starts per city and day, as needed for days that the request windows do not cover."""
    return _log_scores_and_get_predictions(
        "event starts",
        forecast_starts(_events_with_location(Archive(spark, sf_dir)), FORECAST_START),
    )


def reconcile_event_identity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each show a stable id across renames, moves, postponements and cancellations, and label each change."""
    tables = Archive(spark, sf_dir)
    return reconcile_shows(
        tables["occurrences"], tables, new_scratch_path(spark, "shows")
    )


def check_show_identity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether reconciliation assigns the same show id to both listings in each manually reviewed pair."""
    tables = Archive(spark, sf_dir)
    listings = tables["revised_occurrences"]
    performances = reconcile_shows(listings, tables, new_scratch_path(spark, "shows"))
    return predict_pair_matches(
        tables["show_reviews"], listings, tables["venue_aliases"], performances
    )


def _events_with_location(tables: Archive) -> DataFrame:
    return with_location(tables["event_facts"], tables["venues"], tables["cities"])


def _log_scores_and_get_predictions(
    target_name: str, result: ScoredPredictions
) -> DataFrame:
    log.info("held-out scores for %s: %s", target_name, result.scores)
    return result.predictions
