"""Operations on date intervals with inclusive `first_day` and `last_day` columns.

Rows are pre-aggregated to one per key and day, so each window partition is bounded by the date range regardless of
how many rows the key has.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_event_interval(events: DataFrame) -> DataFrame:
    """Add interval columns, dropping undated events. An `end_date` that is null or before the start means one day."""
    return events.filter("start_date IS NOT NULL").selectExpr(
        "*", "start_date AS first_day", "greatest(start_date, end_date) AS last_day"
    )


def with_single_day_interval(
    df: DataFrame, day_column: str = "start_date"
) -> DataFrame:
    """Add an interval that starts and ends on `day_column`."""
    return df.selectExpr("*", f"{day_column} AS first_day", f"{day_column} AS last_day")


def span_dates() -> list[Column]:
    """Return the interval in its stored format: `start_date`, and an `end_date` that is null for a single day."""
    return [
        F.expr("first_day AS start_date"),
        F.expr("nullif(last_day, first_day) AS end_date"),
    ]


def day_count() -> Column:
    return F.expr("datediff(last_day, first_day) + 1")


def merge_intervals(
    df: DataFrame, keys: Sequence[str], **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key. Bounds may be dates or integers.

    `agg_funcs` maps additional columns to aggregate functions, such as `events=F.sum`. Each function must be safe to
    reapply to its own partial results.
    """
    aggregates = [
        agg_func(column).alias(column)
        for column, agg_func in {"last_day": F.max, **agg_funcs}.items()
    ]
    window = Window.partitionBy(*keys).orderBy("first_day")
    previous_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    interval_start = F.expr(
        "CASE WHEN _reach IS NULL OR first_day - 1 > _reach THEN first_day END"
    )
    return (
        df.groupBy(*keys, "first_day")
        .agg(*aggregates)
        .withColumn("_reach", previous_max_end)
        .withColumn(
            "first_day",
            F.max(interval_start).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "first_day")
        .agg(*aggregates)
    )


def sum_active_intervals(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Split each key's timeline at interval boundaries, and sum `measures` over the intervals active in each segment.

    The cost depends on the number of intervals, not their length. The first measure must be positive: segments
    where it sums to 0 have no active intervals and are dropped.
    """
    boundaries = df.selectExpr(
        *keys, *measures, "stack(2, first_day, 1, last_day + 1, -1) AS (_day, _sign)"
    )
    deltas = boundaries.groupBy(*keys, "_day").agg(
        *(F.expr(f"sum(_sign * {column}) AS {column}") for column in measures)
    )
    window = Window.partitionBy(*keys).orderBy("_day")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return deltas.select(
        *keys,
        F.col("_day").alias("first_day"),
        (F.lead("_day").over(window) - 1).alias("last_day"),
        *(F.sum(column).over(cumulative_window).alias(column) for column in measures),
    ).filter(f"{measures[0]} > 0")
