"""Flat listings, with one row per show and day. `seq` is the arrival order and may be of any sortable type."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventspans.schemas import LISTING_COLUMNS, SERIES_KEY

# Reasons a distinct listing is dropped instead of becoming an event. The first matching rule applies.
DROP_RULES = {
    "no_category": "event_category IS NULL",
    "no_venue": "location IS NULL",
    "no_name": "name IS NULL",
    "no_coordinates": "latitude IS NULL OR longitude IS NULL",
    "undated": "start_date IS NULL",
}


def dedupe_listings(listings: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate listings within each `partition_by` group, keeping the earliest `seq`."""
    return listings.groupBy(*partition_by, *LISTING_COLUMNS).agg(
        F.min("seq").alias("seq")
    )


def dedupe_snapshots(occurrences: DataFrame) -> DataFrame:
    """Keep the first occurrence of each listing per snapshot, with its occurrence count in `copies`."""
    return (
        occurrences.groupBy("snapshot", *LISTING_COLUMNS)
        .agg(
            F.expr("min(seq) AS seq"),
            F.expr("min_by(starts_at, seq) AS starts_at"),
            F.expr("count(*) AS copies"),
        )
        .select("seq", "snapshot", *LISTING_COLUMNS, "starts_at", "copies")
    )


def listing_order() -> list[Column]:
    """Return the sort order used to group listings into runs."""
    return [
        F.asc_nulls_last(column)
        for column in [*SERIES_KEY, "start_date", "audience_type", "seq"]
    ]


def union_listings(**sources: DataFrame) -> DataFrame:
    """Union and deduplicate `sources`, adding `<source>_rows` counts and each listing's first and last snapshot."""
    labelled = [
        df.select(*LISTING_COLUMNS, "snapshot", F.lit(name).alias("source"))
        for name, df in sources.items()
    ]
    return (
        reduce(DataFrame.union, labelled)
        .groupBy(*LISTING_COLUMNS)
        .agg(
            *(
                F.count_if(F.col("source") == name).alias(f"{name}_rows")
                for name in sources
            ),
            F.min("snapshot").alias("first_snapshot"),
            F.max("snapshot").alias("last_snapshot"),
        )
    )


def loss_report(occurrences: DataFrame) -> DataFrame:
    """Count duplicate, dropped (by each of `DROP_RULES`) and usable listings per snapshot and city."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in DROP_RULES.items()
    )
    return (
        occurrences.groupBy("snapshot", *LISTING_COLUMNS)
        .agg(F.expr("count(*) AS copies"))
        .withColumn("fate", F.expr(f"CASE {when_clauses} ELSE 'usable' END"))
        .groupBy("snapshot", "city")
        .agg(
            F.expr("sum(copies) AS listings"),
            F.expr("sum(copies - 1) AS repeats"),
            *(
                F.expr(f"count_if(fate = '{outcome}') AS {outcome}")
                for outcome in [*DROP_RULES, "usable"]
            ),
        )
    )
