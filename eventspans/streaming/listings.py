"""Streaming jobs over flattened listings.

Listings can arrive arbitrarily late, so nothing could be evicted from a state store. These jobs keep their state in
their output tables instead. Each micro-batch then runs as a regular batch query, with map-side deduplication and
skew join handling, and writes only the rows that it changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventspans.operators.coordinates import parse_coordinates
from eventspans.operators.dimensions import with_location
from eventspans.operators.events import stored_runs, unknown_performances
from eventspans.operators.intervals import (
    with_event_interval,
    merge_intervals,
    with_single_day_interval,
    span_dates,
)
from eventspans.operators.keys import drop_null_keys
from eventspans.operators.names import with_canonical_venue
from eventspans.schemas import SERIES_KEY, Tables
from eventspans.sources.tables import UpsertTable, Table
from eventspans.streaming.runner import per_edition, start, upsert_once


def announcements_table(spark: SparkSession, path: str) -> Table:
    schema = {
        "city": "string",
        "venue": "string",
        "name": "string",
        "start_date": "date",
    }
    return Table(spark, path, schema, clustered_by="start_date")


def announce_listings(
    listings: DataFrame,
    checkpoint: str,
    tables: Tables,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each listing to `output` when it first appears, unless a stored event already covers that show and date."""
    table = announcements_table(listings.sparkSession, output)

    def append_new_listings(batch_df: DataFrame, _: int) -> None:
        events_df = with_location(
            tables["event_facts"], tables["venues"], tables["cities"]
        )
        runs_df = per_edition(stored_runs(events_df), f"{checkpoint}/stored_runs")
        announced_df = table.read().withColumnRenamed("venue", "location")
        new_df = unknown_performances(
            batch_df, tables["venue_aliases"], runs_df, announced_df
        )
        table.append(new_df.withColumnRenamed("location", "venue"))

    return start(
        listings.writeStream.foreachBatch(append_new_listings),
        checkpoint,
        trigger_interval,
    )


def live_spans_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = dict.fromkeys(SERIES_KEY, "string") | {
        "start_date": "date",
        "end_date": "date",
        "sightings": "bigint",
    }
    return UpsertTable(spark, path, schema, SERIES_KEY)


def track_spans(
    listings: DataFrame,
    checkpoint: str,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each series' spans of consecutive days in `output`. A late-arriving day merges the adjacent spans."""
    table = live_spans_table(listings.sparkSession, output)
    interval_cols = [*SERIES_KEY, "first_day", "last_day"]

    def merge_batch(batch_df: DataFrame) -> DataFrame:
        days_df = with_single_day_interval(
            drop_null_keys(batch_df, [*SERIES_KEY, "start_date"])
        ).selectExpr(*interval_cols, "1L AS sightings")
        existing_df = with_event_interval(table.read(only=days_df)).select(
            *interval_cols, "sightings"
        )
        return merge_intervals(
            days_df.union(existing_df), SERIES_KEY, sightings=F.sum
        ).select(*SERIES_KEY, *span_dates(), "sightings")

    return start(
        listings.writeStream.foreachBatch(upsert_once(table, merge_batch)),
        checkpoint,
        trigger_interval,
    )


def venue_registry_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = {
        "city": "string",
        "venue": "string",
        "first_snapshot": "date",
        "last_snapshot": "date",
        "listings": "bigint",
        "point": "struct<snapshot:date,seq:bigint,latitude:double,longitude:double>",
    }
    return UpsertTable(spark, path, schema, ["city", "venue"])


def register_venues(
    listings: DataFrame,
    checkpoint: str,
    tables: Tables,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row per venue in `output`, with its snapshot range, listing count and earliest valid coordinates.

    `point` includes the snapshot and `seq`, so that an older listing that arrives late can still replace it.
    """
    table = venue_registry_table(listings.sparkSession, output)
    aggregations = [
        F.expr("min(first_snapshot) AS first_snapshot"),
        F.expr("max(last_snapshot) AS last_snapshot"),
        F.expr("sum(listings) AS listings"),
        F.expr("min(point) AS point"),
    ]

    def merge_batch(batch_df: DataFrame) -> DataFrame:
        raw_venues_df = (
            batch_df.filter("location IS NOT NULL")
            .groupBy("city", "location", "snapshot", "latitude", "longitude")
            .agg(F.expr("min(seq) AS seq"), F.expr("count(*) AS listings"))
        )
        incoming_df = with_canonical_venue(
            parse_coordinates(raw_venues_df), tables["venue_aliases"]
        ).selectExpr(
            *table.keys,
            "snapshot AS first_snapshot",
            "snapshot AS last_snapshot",
            "listings",
            "IF(latitude IS NULL OR longitude IS NULL, NULL, struct(snapshot, seq, latitude, longitude)) AS point",
        )
        return (
            incoming_df.unionByName(table.read(only=incoming_df))
            .groupBy(*table.keys)
            .agg(*aggregations)
        )

    return start(
        listings.writeStream.foreachBatch(upsert_once(table, merge_batch)),
        checkpoint,
        trigger_interval,
    )
