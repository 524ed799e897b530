"""End-to-end weekly pipeline: plan requests, fetch pages into the landing zone, load the store, and report metrics."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventspans.functions.stamps import RUN_TIME
from eventspans.operators.dimensions import with_location
from eventspans.operators.keys import anti_join
from eventspans.operators.pages import valid_listings
from eventspans.operators.requests import plan_requests
from eventspans.plans.extract import quarantine_table, read_contents
from eventspans.plans.importing import ImportRules, import_pages
from eventspans.plans.load import inserted_at
from eventspans.plans.resuming import recovered_pages, resume
from eventspans.schemas import Tables
from eventspans.scratch import materialize
from eventspans.sources.feed import Feed, crawl
from eventspans.sources.landing import LandingZone
from eventspans.sources.store import Store
from eventspans.sources.tables import Table

WINDOW = ["snapshot", "city", "window_start"]
REPORT_METRICS = [
    "windows",
    "unanswered",
    "pages",
    "failures",
    "listings",
    "rejects",
    "events_inserted",
    "links_inserted",
]
RANDOM_IDS = ImportRules(random_ids=True)

# Builds the date-window requests for the given run dates and the active cities.
Planner = Callable[[list[date], DataFrame], DataFrame]


def weekly_reports(store: Store) -> Table:
    """Return the table of metrics for completed runs, by snapshot and city. Writes are tagged with the run date."""
    schema = {"snapshot": "date", "city": "string"} | dict.fromkeys(
        REPORT_METRICS, "bigint"
    )
    return Table(store.spark, f"{store.path}/weekly_reports", schema)


def run_week(
    day: date,
    settings: Tables,
    landing: LandingZone,
    store: Store,
    feed: Feed,
    rules: ImportRules = RANDOM_IDS,
    plan: Planner = plan_requests,
    divide: Callable[[DataFrame], DataFrame] | None = None,
    retry_feed: Feed | None = None,
    **batch_options: float,
) -> DataFrame:
    """Run the pipeline for `day` and return its `REPORT_METRICS` for each active city.

    Safe to rerun after an interruption: it fetches only requests that have not landed, inserts only missing rows, and
    reports on the whole run. If the run has already completed, the existing report is returned.

    settings: source of the `city_settings` and `venue_aliases` tables, which may be the store itself.
    divide: maps planned windows to requests, for feeds where a window may need several requests or none.
    retry_feed: a `page_persistently` feed. If given, incomplete requests are resumed before the load, so that recovered
        dates merge into adjacent spans. Recovered pages are also counted in the report.
    batch_options: forwarded to `crawl` and `resume`.
    """
    store, reports, as_of = (
        replace(store, settings=settings),
        weekly_reports(store),
        datetime.combine(day, RUN_TIME),
    )
    if day.isoformat() not in reports.tags():
        windows = materialize(plan([day], settings["city_settings"]))
        requests = materialize(divide(windows)) if divide else windows
        crawl(requests, feed, landing, **batch_options)
        landing.seal([day])
        pages = read_contents(landing.pages(day))
        if retry_feed:
            pages = pages.unionByName(
                recovered_pages(resume(requests, retry_feed, landing, **batch_options))
            )
        import_pages(pages, landing.quarantine, store, as_of, rules, day)
        rejected = quarantine_table(store.spark, landing.quarantine).read_partition(day)
        metrics = _metrics_by_city(windows, pages, rejected, store, as_of)
        reports.append(metrics.withColumn("snapshot", F.lit(day)), day.isoformat())
    return reports.read().filter(F.col("snapshot") == day)


def _metrics_by_city(
    windows: DataFrame,
    pages: DataFrame,
    rejected: DataFrame,
    store: Store,
    as_of: datetime,
) -> DataFrame:
    events, links = (
        inserted_at(store, name, as_of) for name in ["event_facts", "event_restaurants"]
    )
    linked = links.selectExpr("events_id AS id")
    # Older events only gain links after a settings change, so avoid scanning them otherwise.
    linked = linked.join(
        (
            events
            if linked.join(events, "id", "left_anti").isEmpty()
            else store["event_facts"]
        ),
        "id",
    )
    inserted = events.selectExpr("location_id", "true AS is_event").union(
        linked.selectExpr("location_id", "false")
    )
    inserted_with_city = with_location(inserted, store["venues"], store["cities"])
    # Flag each row with the metrics it counts toward, so metrics from the same source share a single scan.
    flag_dfs = [
        windows.selectExpr("city", "true AS windows"),
        anti_join(windows, pages, WINDOW).selectExpr("city", "true AS unanswered"),
        pages.selectExpr(
            "city",
            "true AS pages",
            "outcome IN ('missing', 'failed', 'bad_json') AS failures",
        ),
        valid_listings(pages).selectExpr("city", "true AS listings"),
        rejected.selectExpr("city", "true AS rejects"),
        inserted_with_city.selectExpr(
            "city", "is_event AS events_inserted", "NOT is_event AS links_inserted"
        ),
    ]
    flags = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), flag_dfs
    )
    return (
        flags.groupBy("city")
        .agg(*(F.count_if(name).alias(name) for name in REPORT_METRICS))
        .filter("windows > 0")
    )
