"""Detect overlapping events with different names at the same venue, without a pairwise self-join.

An event's overlap count is the number of events that start before it ends, minus those that ended before it starts.
Both are cumulative counts per venue. They are also computed per name, so that same-name events can be excluded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventspans.operators.intervals import with_event_interval
from eventspans.operators.keys import drop_null_keys, lookup


def find_conflicting_events(events: DataFrame) -> DataFrame:
    """Return each conflicting event with its conflict count (`clashes`) and first conflict date (`first_clash`)."""
    # Each event has two boundaries: its start date and its exclusive end date.
    boundaries = with_event_interval(
        drop_null_keys(events, ["name", "location_id"])
    ).selectExpr(
        "id",
        "location_id",
        "name",
        "stack(2, first_day, true, last_day + 1, false) AS (day, begins)",
    )
    name_counts = _cumulative_counts_by_name(boundaries)
    other_name_counts = lookup(
        name_counts, _cumulative_counts_by_venue(name_counts), ["location_id", "day"]
    ).selectExpr(
        "location_id",
        "name",
        "day",
        "all_begun_before - begun_before AS begun_before",
        "all_ended - ended AS ended",
        "next_contested",
    )
    return (
        lookup(boundaries, other_name_counts, ["location_id", "name", "day"])
        .groupBy("id", "location_id")
        .agg(
            F.expr("sum(IF(begins, -ended, begun_before)) AS clashes"),
            # An event's own name is active for its whole interval, so it first conflicts when a second name is active.
            F.expr("min(IF(begins, next_contested, NULL)) AS first_clash"),
        )
        .filter("clashes > 0")
    )


def _cumulative_counts_by_name(boundaries: DataFrame) -> DataFrame:
    """Count the events started before (`begun_before`) and `ended` by each day, per venue and name.

    `switched` is 1 on a day when the name becomes active, and -1 when it becomes inactive.
    """
    cumulative_window = Window.partitionBy("location_id", "name").orderBy("day")
    return (
        boundaries.groupBy("location_id", "name", "day")
        .agg(
            F.expr("count_if(begins) AS beginning"),
            F.expr("count_if(NOT begins) AS ending"),
        )
        .select(
            "*",
            (F.sum("beginning").over(cumulative_window) - F.col("beginning")).alias(
                "begun_before"
            ),
            F.sum("ending").over(cumulative_window).alias("ended"),
        )
        .withColumn(
            "switched",
            F.expr(
                "int(begun_before + beginning > ended) - int(begun_before > ended - ending)"
            ),
        )
    )


def _cumulative_counts_by_venue(name_counts: DataFrame) -> DataFrame:
    """Roll up the counts per venue and day. `next_contested` is the first day from then with multiple active names."""
    cumulative_window = Window.partitionBy("location_id").orderBy("day")
    lookahead_window = Window.partitionBy("location_id").orderBy(F.desc("day"))
    return (
        name_counts.groupBy("location_id", "day")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ["beginning", "ending", "switched"]
            )
        )
        .select(
            "location_id",
            "day",
            (F.sum("beginning").over(cumulative_window) - F.col("beginning")).alias(
                "all_begun_before"
            ),
            F.sum("ending").over(cumulative_window).alias("all_ended"),
            F.sum("switched").over(cumulative_window).alias("names_on"),
        )
        .withColumn(
            "next_contested",
            F.min(F.expr("IF(names_on > 1, day, NULL)")).over(lookahead_window),
        )
    )
