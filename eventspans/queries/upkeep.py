"""Data quality checks and repairs for stored events."""

from pyspark.sql import DataFrame, SparkSession

from eventspans.operators.audit import find_violations
from eventspans.operators.cleanup import merge_event_runs
from eventspans.operators.dimensions import with_location
from eventspans.operators.events import unlisted_events
from eventspans.operators.links import with_link_count
from eventspans.operators.spans import build_spans
from eventspans.plans import repairs
from eventspans.sources.store import Archive


def refresh_end_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extend stored events whose spans now end later, and return their old and new end dates."""
    tables = Archive(spark, sf_dir)
    extended = repairs.extend_events(
        build_spans(tables["occurrences"], tables["venue_aliases"]),
        tables.trial_store(),
    )
    return extended.selectExpr(
        "id", "start_date", "old_end_date", "end_date AS new_end_date"
    )


def vanished_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find likely cancellations: upcoming events in the latest snapshot's request windows that are no longer listed."""
    tables = Archive(spark, sf_dir)
    events = with_location(tables["event_facts"], tables["venues"], tables["cities"])
    return unlisted_events(
        events, tables["occurrences"], tables["venue_aliases"], tables["city_settings"]
    )


def dedupe_stored_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate stored events, reassigning their links to the surviving record."""
    store = Archive(spark, sf_dir).trial_store()
    deduplicated = repairs.remove_event_copies(store)
    return with_link_count(
        deduplicated.select("id", "removed"), store["event_restaurants"]
    )


def merge_overlapping_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge overlapping or adjacent date ranges of a show that weekly loads stored as separate events."""
    return merge_event_runs(Archive(spark, sf_dir)["event_facts"])


def store_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report stored rows with an orphaned foreign key, a duplicate key, a null name or invalid dates."""
    return find_violations(Archive(spark, sf_dir))
