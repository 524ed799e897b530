"""Snapshot dates and their request windows. There is at most one run per day, so these stay small at any scale."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventspans.functions.schedule import DEFAULT_SCHEDULE, Schedule


def distinct_snapshots(*dfs: DataFrame) -> DataFrame:
    """Return the distinct snapshot dates across all `dfs`."""
    return reduce(DataFrame.union, (df.select("snapshot") for df in dfs)).distinct()


def snapshot_days(df: DataFrame) -> list[date]:
    """Collect the distinct snapshot dates, oldest first."""
    return sorted(row.snapshot for row in distinct_snapshots(df).collect())


def snapshot_array(snapshots: Sequence[date]) -> Column:
    """Return the snapshot dates as an array literal, oldest first."""
    return F.lit(sorted(map(str, snapshots))).cast("array<date>")


def with_windows(df: DataFrame, schedule: Schedule = DEFAULT_SCHEDULE) -> DataFrame:
    """Explode each row into one row per date window of its `snapshot`."""
    return df.select("*", F.inline(schedule.windows(F.col("snapshot"))))


def with_requesting_snapshots(
    df: DataFrame, snapshots: Sequence[date], schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Add `asked_by`, the `snapshots` whose request windows cover the row's `start_date`, oldest first."""
    snapshots_by_date = (
        with_windows(
            df.sparkSession.tvf.explode(snapshot_array(snapshots)).toDF("snapshot"),
            schedule,
        )
        .selectExpr(
            "snapshot", "explode(sequence(window_start, window_end)) AS start_date"
        )
        .groupBy("start_date")
        .agg(F.expr("sort_array(collect_list(snapshot)) AS asked_by"))
    )
    joined = df.join(F.broadcast(snapshots_by_date), "start_date", "left")
    return joined.selectExpr(*df.columns, "coalesce(asked_by, array()) AS asked_by")
