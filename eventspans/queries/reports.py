"""Reporting queries that inform restaurants about nearby events."""

from pyspark.sql import DataFrame, SparkSession

from eventspans.operators import calendars
from eventspans.operators.clashes import find_conflicting_events
from eventspans.operators.links import event_links, nearby_restaurants
from eventspans.plans.exports import export_catalog
from eventspans.scratch import new_scratch_path
from eventspans.sources.store import Archive


def restaurant_event_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily counts of linked events per restaurant, used as input for demand forecasting."""
    tables = Archive(spark, sf_dir)
    return calendars.restaurant_daily_counts(
        tables["event_restaurants"], tables["event_facts"], tables["restaurants"]
    )


def link_restaurants_by_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link each event to every restaurant within walking distance of its venue."""
    tables = Archive(spark, sf_dir)
    return event_links(
        tables["event_facts"],
        nearby_restaurants(tables["venues"], tables["restaurants"]),
    )


def event_catalog_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the store as a denormalized catalog with ids resolved to names, partitioned by month."""
    return export_catalog(Archive(spark, sf_dir), new_scratch_path(spark, "catalog"))


def event_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events, event days and venues by city, category and month, with subtotals."""
    tables = Archive(spark, sf_dir)
    return calendars.monthly_rollup(
        tables["event_facts"], tables["venues"], tables["cities"], tables["categories"]
    )


def top_venues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten venues per city, ranked by the number of days with at least one event."""
    tables = Archive(spark, sf_dir)
    return calendars.busiest_venues(
        tables["event_facts"], tables["venues"], tables["cities"]
    )


def venue_clashes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stored events whose dates overlap with a differently named event at the same venue."""
    return find_conflicting_events(Archive(spark, sf_dir)["event_facts"])
