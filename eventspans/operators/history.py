"""Track listing history (SCD Type 2) and changes across feed snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventspans.functions.schedule import DEFAULT_SCHEDULE, Schedule
from eventspans.operators.intervals import merge_intervals, with_single_day_interval
from eventspans.operators.keys import drop_null_keys
from eventspans.operators.snapshots import snapshot_array, with_requesting_snapshots
from eventspans.schemas import PERFORMANCE_KEY

HISTORY_SCHEMA = {
    "city": "string",
    "location": "string",
    "name": "string",
    "start_date": "date",
    "valid_from": "date",
    "valid_to": "date",
    "snapshots": "int",
}


def build_history(occurrences: DataFrame, snapshots: Sequence[date]) -> DataFrame:
    """Build one row per listing and run of consecutive `snapshots` containing it. Other snapshots are ignored.

    `valid_to` is the first later snapshot without the listing, or null while it is still listed.
    """
    return _snapshot_intervals(occurrences, snapshots).select(
        *PERFORMANCE_KEY,
        F.get(snapshot_array(snapshots), "first_day").alias("valid_from"),
        F.get(snapshot_array(snapshots), F.col("last_day") + 1).alias("valid_to"),
        F.expr("last_day - first_day + 1 AS snapshots"),
    )


def extend_history(
    history: DataFrame, occurrences: DataFrame, snapshot: date
) -> DataFrame:
    """Apply the next `snapshot` to the history: extend or close open rows, and insert rows for new listings."""
    snapshot_date = F.lit(snapshot)
    listings = drop_null_keys(occurrences, PERFORMANCE_KEY).filter(
        F.col("snapshot") == snapshot_date
    )
    listing_keys = listings.select(*PERFORMANCE_KEY, "snapshot").distinct()
    updated = (
        history.filter("valid_to IS NULL")
        .join(listing_keys, PERFORMANCE_KEY, "full")
        .select(
            *PERFORMANCE_KEY,
            F.coalesce("valid_from", snapshot_date).alias("valid_from"),
            F.when(F.col("snapshot").isNull(), snapshot_date).alias("valid_to"),
            F.expr("coalesce(snapshots, 0) + int(snapshot IS NOT NULL) AS snapshots"),
        )
    )
    return history.filter("valid_to IS NOT NULL").unionByName(updated)


def snapshot_changes(
    occurrences: DataFrame,
    snapshots: Sequence[date],
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Return the listings each snapshot added or removed. A change is `comparable` if both runs requested its date."""
    return (
        with_requesting_snapshots(
            _snapshot_intervals(occurrences, snapshots), snapshots, schedule
        )
        .selectExpr(
            "*",
            "stack(2, first_day, 'added', last_day + 1, 'removed') AS (number, change)",
        )
        .filter(F.col("number").between(1, len(snapshots) - 1))
        .withColumn("pair", F.slice(snapshot_array(snapshots), F.col("number"), 2))
        .withColumn("comparable", F.expr("size(array_intersect(pair, asked_by)) = 2"))
        .selectExpr("pair[1] AS snapshot", *PERFORMANCE_KEY, "change", "comparable")
    )


def _snapshot_intervals(occurrences: DataFrame, snapshots: Sequence[date]) -> DataFrame:
    """Index the snapshots from 0, and merge each listing's consecutive indices into intervals."""
    index = (F.array_position(snapshot_array(snapshots), F.col("snapshot")) - 1).cast(
        "int"
    )
    listings = drop_null_keys(occurrences, PERFORMANCE_KEY).filter(
        F.col("snapshot").isin(list(snapshots))
    )
    return merge_intervals(
        with_single_day_interval(listings.withColumn("number", index), "number"),
        PERFORMANCE_KEY,
    )
