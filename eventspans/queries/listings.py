"""Queries that transform flat listings into spans and report on dropped or changed records."""

from pyspark.sql import DataFrame, SparkSession

from eventspans.operators import listings, names, spans
from eventspans.operators.history import snapshot_changes
from eventspans.operators.pages import valid_listings
from eventspans.operators.snapshots import snapshot_days
from eventspans.plans import exports, summaries
from eventspans.plans.extract import read_contents
from eventspans.plans.transform import write_spans
from eventspans.schemas import SPAN_COLUMNS
from eventspans.scratch import new_scratch_path
from eventspans.sources.store import Archive


def build_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate listings, collapse each show's consecutive days into spans, and clean venue and event names."""
    tables = Archive(spark, sf_dir)
    return write_spans(
        tables["occurrences"], tables["venue_aliases"], new_scratch_path(spark, "spans")
    ).select(*SPAN_COLUMNS)


def build_spans_clean_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build spans after cleaning names, so that different spellings of a venue do not split a run."""
    tables = Archive(spark, sf_dir)
    return spans.build_spans(
        tables["occurrences"], tables["venue_aliases"], clean_first=True
    ).select(*SPAN_COLUMNS)


def collapse_runs_by_variant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build spans per snapshot from listings on consecutive days that differ only by date."""
    return spans.collapse_variants(
        Archive(spark, sf_dir)["occurrences"], scope=["snapshot"]
    )


def assign_run_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct listing with its run id and the gap in days since the previous listing."""
    return spans.assign_run_ids(Archive(spark, sf_dir)["occurrences"])


def dedupe_occurrences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate listings within each snapshot, keeping the first occurrence."""
    return listings.dedupe_snapshots(Archive(spark, sf_dir)["occurrences"])


def union_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union and deduplicate archived and newly landed listings, with row counts per source."""
    tables = Archive(spark, sf_dir)
    feed_listings = valid_listings(read_contents(tables.responses()))
    return listings.union_listings(archive=tables["occurrences"], feed=feed_listings)


def canonicalize_venues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each venue spelling in the feed to its canonical name and report which step changed it."""
    tables = Archive(spark, sf_dir)
    return names.spelling_report(tables["occurrences"], tables["venue_aliases"])


def name_truncation_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find distinct shows whose stored keys collide after name truncation."""
    tables = Archive(spark, sf_dir)
    return names.truncation_collisions(tables["occurrences"], tables["venue_aliases"])


def listing_loss_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the listings that the import drops as duplicates, for a missing required field, or for a missing date."""
    return listings.loss_report(Archive(spark, sf_dir)["occurrences"])


def export_sorted_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the distinct listings as sorted CSV files, and read them back with their row numbers."""
    output_dir = new_scratch_path(spark, "listings-csv")
    exports.export_listings(Archive(spark, sf_dir)["occurrences"], output_dir)
    return exports.read_exported_listings(spark, output_dir)


def snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return listings added or removed in each snapshot, distinguishing real changes from request coverage gaps."""
    occurrences = Archive(spark, sf_dir)["occurrences"]
    return snapshot_changes(occurrences, snapshot_days(occurrences))


def listing_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each listing's validity intervals, merging the latest snapshot incrementally as a weekly run would."""
    occurrences = Archive(spark, sf_dir)["occurrences"]
    history_dir = new_scratch_path(spark, "history")
    if snapshots := snapshot_days(occurrences):
        summaries.write_history(occurrences, snapshots[:-1], history_dir)
        summaries.record_snapshot(occurrences, snapshots[-1], history_dir)
    return summaries.history_table(spark, history_dir).read()
