"""Calendar reports aggregated over the date ranges of stored events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventspans.operators.dimensions import with_category_name, with_location
from eventspans.operators.intervals import (
    with_event_interval,
    day_count,
    merge_intervals,
    sum_active_intervals,
)
from eventspans.operators.keys import lookup

# Conditional counts reported alongside the total in the restaurant calendar: output column -> SQL predicate.
EVENT_KINDS = {
    "family_events": "contains(audience_type, 'Under 18')",
    "large_events": "event_size = 'Large'",
    "sold_out": "is_sold_out",
}


def restaurant_daily_counts(
    links: DataFrame, events: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Count events (in total and by kind) and venues for each restaurant and day with a linked event.

    Event intervals are aggregated with a sweep line, first per venue and then per restaurant. Only the final counts
    are exploded into daily rows.
    """
    valid_links = lookup(
        links,
        restaurants.selectExpr("id AS restaurant_id"),
        ["restaurant_id"],
        "left_semi",
    )
    linked_events = valid_links.join(
        with_event_interval(events).withColumnRenamed("id", "events_id"), "events_id"
    )

    # An event counts towards `starting` only on its first day, so that metric needs a separate one-day interval.
    metrics = ["events", "starting", *EVENT_KINDS]
    full_span_exprs = [
        "last_day",
        "1",
        "0",
        *(f"int(({condition}) IS TRUE)" for condition in EVENT_KINDS.values()),
    ]
    first_day_exprs = ["first_day", "0", "1", *("0" for _ in EVENT_KINDS)]
    intervals = linked_events.selectExpr(
        "restaurant_id",
        "location_id",
        "first_day",
        f"stack(2, {', '.join(full_span_exprs + first_day_exprs)}) AS (last_day, {', '.join(metrics)})",
    )
    per_venue = sum_active_intervals(
        intervals, ["restaurant_id", "location_id"], metrics
    )
    per_restaurant = sum_active_intervals(
        per_venue.selectExpr("*", "int(location_id IS NOT NULL) AS venues"),
        ["restaurant_id"],
        [*metrics, "venues"],
    )
    next_7_days_window = (
        Window.partitionBy("restaurant_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(0, 6)
    )
    return per_restaurant.selectExpr(
        "restaurant_id",
        "explode(sequence(first_day, last_day)) AS day",
        "events",
        "starting",
        "venues",
        *EVENT_KINDS,
    ).withColumn("events_next_7", F.sum("events").over(next_7_days_window))


def monthly_rollup(
    events: DataFrame, venues: DataFrame, cities: DataFrame, categories: DataFrame
) -> DataFrame:
    """Roll up events, event days and venues by city, category and start month. `level` counts the grouping columns."""
    per_venue = (
        with_event_interval(events)
        .groupBy(
            "location_id",
            "event_category_id",
            F.trunc("start_date", "month").alias("month"),
        )
        .agg(F.expr("count(*) AS events"), F.sum(day_count()).alias("event_days"))
    )
    group_cols = ["city", "event_category", "month"]
    return (
        with_category_name(with_location(per_venue, venues, cities), categories)
        .rollup(*group_cols)
        .agg(
            (len(group_cols) - F.bit_count(F.grouping_id())).alias("level"),
            F.expr("sum(events) AS events"),
            F.expr("sum(event_days) AS event_days"),
            F.expr("count(DISTINCT location_id) AS venues"),
        )
        .select("level", *group_cols, "events", "event_days", "venues")
    )


def busiest_venues(
    events: DataFrame, venues: DataFrame, cities: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each city's `top_n` venues, ranked by the number of days with at least one event."""
    venue_activity = (
        merge_intervals(
            with_event_interval(events).withColumn("events", F.lit(1)),
            ["location_id"],
            events=F.sum,
        )
        .groupBy("location_id")
        .agg(F.sum(day_count()).alias("busy_days"), F.sum("events").alias("events"))
    )
    rank_window = Window.partitionBy("city").orderBy(
        F.desc("busy_days"), F.desc("events"), "location_id"
    )
    return (
        with_location(venue_activity, venues, cities)
        .filter("city IS NOT NULL")
        .withColumn("place", F.row_number().over(rank_window))
        # Spark also applies this limit before the shuffle, so a city's task only receives each partition's top N rows.
        .filter(F.col("place") <= top_n)
        .selectExpr(
            "city",
            "place",
            "location_id AS venue_id",
            "location AS venue",
            "busy_days",
            "events",
        )
    )
