"""Feed request planning and coverage gaps for each run."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventspans.functions.schedule import DEFAULT_SCHEDULE, Schedule
from eventspans.operators.keys import lookup
from eventspans.operators.snapshots import (
    distinct_snapshots,
    snapshot_array,
    snapshot_days,
    with_requesting_snapshots,
    with_windows,
)

# Parameters sent with every request.
COUNTRY = "NO"
LOCALE = "*"
PAGE_SIZE = 200

# The feed silently truncates results to this many listings per request.
FEED_LIMIT = 1000


def active_cities(city_settings: DataFrame) -> DataFrame:
    return city_settings.filter("is_active").select("city")


def plan_requests(
    snapshots: Sequence[date],
    city_settings: DataFrame,
    schedule: Schedule = DEFAULT_SCHEDULE,
    country: str = COUNTRY,
    locale: str = LOCALE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Plan one request per snapshot, date window and active city, each with a deterministic `request_id`."""
    city_snapshots = active_cities(city_settings).withColumn(
        "snapshot", F.explode(snapshot_array(snapshots))
    )
    return build_requests(
        with_windows(city_snapshots, schedule), country, locale, page_size
    )


def build_requests(
    windows: DataFrame,
    country: str = COUNTRY,
    locale: str = LOCALE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Build a request for each row of `snapshot`, `city`, `window_start` and `window_end`."""
    requests = windows.select(
        F.xxhash64("snapshot", "window_start", "city").alias("request_id"),
        "snapshot",
        "window_start",
        "window_end",
        "city",
        F.lit(country).alias("country"),
        F.lit(locale).alias("locale"),
        F.lit(page_size).alias("page_size"),
    )
    return with_utc_bounds(requests)


def with_utc_bounds(requests: DataFrame) -> DataFrame:
    """Add each window's inclusive UTC start and end timestamps in the format the feed expects."""
    start = F.expr("string(window_start) || 'T00:00:00Z'")
    end = F.expr("string(window_end) || 'T23:59:59Z'")
    return requests.withColumns({"start_bound": start, "end_bound": end})


def filter_to_request_scope(
    occurrences: DataFrame,
    city_settings: DataFrame,
    schedule: Schedule = DEFAULT_SCHEDULE,
    country: str = COUNTRY,
) -> DataFrame:
    """Keep the listings covered by their own snapshot's requests and add the matching `window_start`."""
    windows = with_windows(distinct_snapshots(occurrences), schedule).selectExpr(
        "snapshot",
        "window_start",
        "CAST(window_start AS timestamp_ntz) AS opens",
        "CAST(window_end + 1 AS timestamp_ntz) - INTERVAL 1 SECOND AS closes",
    )
    in_window = (
        occurrences.filter(F.col("country") == country)
        # Safe to broadcast: there are only a few windows per run and at most one run per calendar day.
        .join(F.broadcast(windows), "snapshot")
        .filter("starts_at BETWEEN opens AND closes")
        .select(*occurrences.columns, "window_start")
    )
    return lookup(in_window, active_cities(city_settings), ["city"], "left_semi")


def uncovered_days(
    snapshots: DataFrame, events: DataFrame, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Return the gaps in window coverage over each run's horizon, with the number of events starting in each gap."""
    gap_days = (
        with_windows(snapshots, schedule)
        .selectExpr(
            "snapshot", "window_end + 1 AS gap_start", "contiguous_end AS gap_end"
        )
        .filter("gap_start <= gap_end")
        .withColumn("start_date", F.expr("explode(sequence(gap_start, gap_end))"))
    )
    daily_counts = events.groupBy("start_date").agg(F.expr("count(*) AS events"))
    return (
        gap_days.join(daily_counts, "start_date", "left")
        .groupBy("snapshot", "gap_start", "gap_end")
        .agg(
            F.expr("int(count(*)) AS days"),
            F.expr("coalesce(sum(events), 0) AS stored_events"),
        )
    )


def expected_listings(
    snapshots: Sequence[date],
    history: DataFrame,
    city_settings: DataFrame,
    schedule: Schedule,
    country: str,
) -> DataFrame:
    """Estimate `listings` for each planned `snapshot`, active `city` and UTC `day` in the snapshot's horizon.

    The estimate is the count from the latest prior snapshot in `history` that requested the day and returned any
    listings for the city. It is null if there is no such snapshot.
    """
    daily_counts = (
        history.filter(F.col("country") == country)
        .groupBy(
            F.col("snapshot").alias("witness"),
            "city",
            F.to_date("starts_at").alias("start_date"),
        )
        .agg(F.expr("count(*) AS listings"))
    )
    snapshots_by_city = daily_counts.groupBy("city").agg(
        F.collect_set("witness").alias("answered")
    )
    days = (
        lookup(active_cities(city_settings), snapshots_by_city, ["city"])
        .withColumn("snapshot", F.explode(snapshot_array(snapshots)))
        .withColumn(
            "start_date",
            F.explode(F.sequence("snapshot", schedule.horizon(F.col("snapshot")) - 1)),
        )
    )
    baseline_snapshot = F.expr(
        "array_max(filter(array_intersect(asked_by, answered), run -> run < snapshot))"
    )
    days_with_baseline = with_requesting_snapshots(
        days, snapshot_days(history), schedule
    ).withColumn("witness", baseline_snapshot)
    return lookup(
        days_with_baseline, daily_counts, ["witness", "city", "start_date"]
    ).selectExpr(
        "snapshot",
        "city",
        "start_date AS day",
        "IF(witness IS NULL, NULL, coalesce(listings, 0)) AS listings",
    )


def fit_windows_to_limit(
    snapshots: Sequence[date],
    history: DataFrame,
    city_settings: DataFrame,
    schedule: Schedule = DEFAULT_SCHEDULE,
    country: str = COUNTRY,
    limit: int = FEED_LIMIT,
) -> DataFrame:
    """Pack days into the fewest contiguous windows of at most `limit` expected listings, per snapshot and active city.

    Days without an estimate are imputed with the city's average over known days and counted in `unknown_days`.
    A day that alone exceeds the limit shares its window only with empty days, and the window is flagged `overfull`.
    """
    # Greedy packing, accumulated latest window first: add each day to that window if it fits, else start a new one.
    packed_windows_sql = f"""reverse(aggregate(
        transform(days, one -> struct(one.day AS day, coalesce(one.listings, usual) AS listings,
            int(one.listings IS NULL) AS unknown_days)),
        array(struct(snapshot AS day, 0L AS listings, 0 AS unknown_days)),
        (windows, next) -> IF(least(windows[0].listings, next.listings) > 0
                AND windows[0].listings + next.listings > {limit:d},
            array_prepend(windows, next),
            array_prepend(slice(windows, 2, size(windows)), struct(windows[0].day AS day,
                windows[0].listings + next.listings AS listings,
                windows[0].unknown_days + next.unknown_days AS unknown_days)))))"""
    return (
        expected_listings(snapshots, history, city_settings, schedule, country)
        .groupBy("snapshot", "city")
        .agg(
            F.expr("sort_array(collect_list(struct(day, listings))) AS days"),
            F.expr("coalesce(ceil(avg(listings)), 0) AS usual"),
            F.expr("max(day) AS last_day"),
        )
        .withColumn("windows", F.expr(packed_windows_sql))
        .selectExpr("*", "posexplode(windows) AS (number, fitted)")
        .selectExpr(
            "snapshot",
            "city",
            "fitted.day AS window_start",
            "coalesce(get(windows, number + 1).day - 1, last_day) AS window_end",
            "fitted.listings",
            "fitted.unknown_days",
            f"fitted.listings > {limit:d} AS overfull",
        )
    )
