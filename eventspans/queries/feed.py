"""Queries for request planning, feed pagination and response parsing."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventspans.operators import pages, requests
from eventspans.operators.drift import field_profile
from eventspans.operators.keys import lookup
from eventspans.operators.snapshots import (
    distinct_snapshots,
    snapshot_days,
    with_windows,
)
from eventspans.plans import extract, narrowing, resuming
from eventspans.scratch import materialize, new_scratch_path
from eventspans.sources.feed import (
    crawl,
    filter_reachable_pages,
    replay_feed,
    get_recorded_requests,
)
from eventspans.sources.landing import LandingZone
from eventspans.sources.pacing import RateLimit
from eventspans.sources.store import Archive

# Replays are cheap to retry and every batch scans the recording, so two batches are enough at any scale.
REPLAY_PACING = {"instalments": 2, "most_requests": math.inf}
# Replayed requests are never throttled, so the rate limit can be far higher than a live feed would allow.
REPLAY_RATE = RateLimit(per_second=50_000)


def date_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's two-month request windows, with the end dates that would make them contiguous."""
    return with_windows(_run_snapshots(Archive(spark, sf_dir)))


def request_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's requests and their parameters, one row per date window and active city."""
    tables = Archive(spark, sf_dir)
    return requests.plan_requests(
        snapshot_days(_run_snapshots(tables)), tables["city_settings"]
    ).drop("request_id")


def window_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find request coverage gaps in each run's horizon and count the stored events that start in them."""
    tables = Archive(spark, sf_dir)
    return requests.uncovered_days(_run_snapshots(tables), tables["event_facts"])


def fit_request_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan the fewest contiguous windows per run and active city that fit the result limit, based on earlier runs."""
    tables = Archive(spark, sf_dir)
    return requests.fit_windows_to_limit(
        snapshot_days(_run_snapshots(tables)),
        tables["occurrences"],
        tables["city_settings"],
    )


def filter_scope(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter listings to their run's request scope: requested country, active city, and a start inside a window."""
    tables = Archive(spark, sf_dir)
    in_scope = requests.filter_to_request_scope(
        tables["occurrences"], tables["city_settings"]
    )
    return in_scope.select(
        "seq", "snapshot", "window_start", "city", "name", "starts_at"
    )


def read_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay a crawl against recorded responses and report the outcome of each requested page."""
    landing = _replay_crawl(Archive(spark, sf_dir)["feed_pages"])
    return pages.parse_pages(landing.pages()).selectExpr(
        *pages.PAGE_KEY,
        "status",
        "outcome",
        "IF(outcome = 'accepted', listings, 0) AS listings",
    )


def resume_crawl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume incomplete requests after the feed recovers from server errors, and report on each requested page."""
    recording = Archive(spark, sf_dir)["feed_pages"]
    landing = _replay_crawl(recording)
    output_dir = new_scratch_path(spark, "recovered")
    resume_points = resuming.resume_points(landing.pages())
    remaining_pages = (
        lookup(recording, resume_points, ["request_id"], "inner")
        .filter("page >= first_page")
        .select(*recording.columns)
    )
    feed = replay_feed(
        remaining_pages.replace(500, 200, "status"),
        resuming.page_persistently,
        REPLAY_RATE,
    )
    attempts = resuming.resume(
        get_recorded_requests(recording), feed, landing, **REPLAY_PACING
    )
    resuming.write_recovered(
        attempts, f"{output_dir}/listings", f"{output_dir}/quarantine"
    )
    return resuming.last_attempts(attempts)


def crawl_past_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay searches that exceed the result limit, bisecting each window until it fits, and report on each window."""
    capped_pages = Archive(spark, sf_dir)["capped_pages"]
    min_exprs = (
        F.min(column).alias(column) for column in ["snapshot", "city", "window_start"]
    )
    searches = capped_pages.groupBy("search_id").agg(
        *min_exprs, F.max("window_end").alias("window_end")
    )
    first_response = F.expr(
        "min_by(struct(fetched_at, status, body), request_id) AS answer"
    )
    responses = narrowing.with_window_id(
        capped_pages.groupBy(*narrowing.WINDOW, "page").agg(first_response)
    )
    recording = materialize(responses.select(*pages.PAGE_KEY, "answer.*"))
    feed = replay_feed(filter_reachable_pages(recording), narrowing.page_within_limit)
    return narrowing.crawl_with_window_splitting(
        searches,
        feed,
        LandingZone(spark, new_scratch_path(spark, "landing")),
        **REPLAY_PACING,
    )


def read_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each landed page: its copy count, whether it parses, and its reported totals."""
    return pages.describe_pages(
        pages.parse_pages(Archive(spark, sf_dir).trial_landing().pages())
    )


def feed_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten landed pages into a table with one row per valid listing."""
    output_dir = new_scratch_path(spark, "extract")
    responses = Archive(spark, sf_dir).trial_landing().pages()
    return extract.extract_listings(
        responses, f"{output_dir}/listings", f"{output_dir}/quarantine"
    )


def split_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the pages and listings that cannot be imported, each with a rejection reason."""
    contents = extract.read_contents(Archive(spark, sf_dir).responses())
    return extract.quarantine_rejects(
        contents, snapshot_days(contents), new_scratch_path(spark, "quarantine")
    ).drop("json")


def audience_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each listing's audience with and without boolean family flags, to show what strict parsing misses."""
    return pages.audience_report(
        extract.read_contents(Archive(spark, sf_dir).responses())
    )


def fetch_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's cumulative listing count by page."""
    return pages.cumulative_listing_counts(
        pages.materialize_pagination(
            pages.parse_pages(Archive(spark, sf_dir).responses())
        )
    )


def refetch_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return incomplete requests and the page to resume each one from."""
    incomplete = pages.incomplete_requests(
        pages.materialize_pagination(
            pages.parse_pages(Archive(spark, sf_dir).responses())
        )
    )
    return incomplete.select(
        "request_id", "reason", "pages_accepted", "listings", "declared"
    )


def feed_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the feed's fields and JSON types per snapshot, flagging new ones."""
    return field_profile(Archive(spark, sf_dir).responses())


def _replay_crawl(recording: DataFrame) -> LandingZone:
    landing = LandingZone(
        recording.sparkSession, new_scratch_path(recording.sparkSession, "landing")
    )
    crawl(
        get_recorded_requests(recording),
        replay_feed(filter_reachable_pages(recording)),
        landing,
        **REPLAY_PACING,
    )
    return landing


def _run_snapshots(tables: Archive) -> DataFrame:
    return distinct_snapshots(tables["occurrences"], tables["feed_pages"])
