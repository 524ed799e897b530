"""Deduplicate stored events and venues, and remap the foreign keys that reference them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventspans.operators.intervals import (
    with_event_interval,
    merge_intervals,
    span_dates,
)
from eventspans.operators.keys import drop_null_keys, lookup
from eventspans.operators.names import with_canonical_venue
from eventspans.schemas import EVENT_KEY


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Return each duplicate's `id`, `start_date` and `survivor` (the earliest created, then the lowest id)."""
    keyed = drop_null_keys(events, EVENT_KEY).select(
        "id",
        "created_at",
        F.struct(*EVENT_KEY, "audience_type", "end_date").alias("content"),
    )
    survivors = (
        keyed.groupBy("content")
        .agg(
            F.expr("min(struct(created_at IS NULL, created_at, id)).id AS survivor"),
            F.expr("count(*) AS copies"),
        )
        .filter("copies > 1")
    )
    duplicates = lookup(keyed, survivors, ["content"], "inner").filter("id <> survivor")
    return duplicates.select("id", "content.start_date", "survivor")


def resolve_venue_duplicates(venues: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each venue with its canonical name and its `survivor`, the lowest id with that name and city.

    `merged` counts the other venues in its group. A venue without coordinates gets the group's first complete pair.
    """
    dedup_keys = ["name", "cities_id"]
    canonical_venues = with_canonical_venue(venues, aliases, column="name", into="name")
    duplicate_groups = (
        canonical_venues.groupBy(*dedup_keys)
        .agg(
            F.expr("min(id) AS survivor"),
            F.expr("count(*) - 1 AS merged"),
            F.expr(
                "min(IF(latitude IS NULL OR longitude IS NULL, NULL, struct(id, latitude, longitude))) AS donor"
            ),
        )
        .filter("merged > 0")
    )
    missing_coordinates = "latitude IS NULL AND longitude IS NULL"
    return lookup(canonical_venues, duplicate_groups, dedup_keys).selectExpr(
        "id",
        *dedup_keys,
        "created_at",
        f"IF({missing_coordinates}, donor.latitude, latitude) AS latitude",
        f"IF({missing_coordinates}, donor.longitude, longitude) AS longitude",
        "coalesce(survivor, id) AS survivor",
        "coalesce(merged, 0) AS merged",
    )


def remap_foreign_key(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    """Replace each value of `column` that matches an `id` in `id_mapping` with the corresponding `survivor`."""
    joined = lookup(df, id_mapping.selectExpr(f"id AS {column}", "survivor"), [column])
    return joined.withColumn(column, F.coalesce("survivor", column)).drop("survivor")


def merge_event_runs(events: DataFrame) -> DataFrame:
    """Merge each show's overlapping or adjacent stored events into one row per contiguous run."""
    show_keys = ["name", "event_category_id", "location_id"]
    dated_events = with_event_interval(drop_null_keys(events, show_keys))
    intervals = dated_events.selectExpr(
        "*", "1 AS events", "struct(start_date, id) AS first"
    )
    return merge_intervals(intervals, show_keys, events=F.sum, first=F.min).select(
        *show_keys, *span_dates(), "events", F.col("first.id").alias("first_id")
    )
