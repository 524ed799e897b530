"""Resume incomplete crawl requests.

A crawl fetches each page once and abandons a request on its first failure. This job resumes those requests from where
they stopped. It retries failed pages, skips any that keep failing, and writes every attempt to the landing zone.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventspans.functions.feed_json import try_decode_page
from eventspans.operators.pages import (
    PAGE_KEY,
    materialize_pagination,
    incomplete_requests,
    parse_pages,
    valid_listings,
)
from eventspans.operators.snapshots import snapshot_days
from eventspans.plans.extract import listings_table, quarantine_rejects
from eventspans.scratch import materialize
from eventspans.sources.feed import Feed, FetchFn, fetch_page, split_into_batches
from eventspans.sources.landing import LandingZone


def page_persistently(
    request: dict, fetch: FetchFn, max_attempts: int = 3, max_empty_pages: int = 2
) -> Iterator[dict]:
    """Resume pagination for a request from `resume_points`, trying each page up to `max_attempts` times.

    Pagination continues past failed pages, up to the highest page count reported for the request. It stops if no page
    count is known, or after `max_empty_pages` consecutive pages that fail or contain no listings.
    """
    total_pages = request["total_pages"] or 0
    prior_attempts = request["earlier_attempts"]
    empty_pages = 0
    for page in count(request["first_page"]):
        for attempt in range(prior_attempts + 1, prior_attempts + max_attempts + 1):
            yield (response := fetch_page(request, fetch, page) | {"attempt": attempt})
            if content := response["status"] == 200 and try_decode_page(
                response["body"]
            ):
                total_pages = max(total_pages, content.total_pages or 0)
                break
        prior_attempts = 0
        empty_pages = 0 if content and content.listings else empty_pages + 1
        if page + 1 >= total_pages or empty_pages == max_empty_pages:
            return


def resume_points(responses: DataFrame) -> DataFrame:
    """Return each incomplete request's `first_page` to fetch, `earlier_attempts` at that page, and `total_pages`."""
    return incomplete_requests(
        materialize_pagination(parse_pages(responses))
    ).selectExpr(
        "request_id",
        "pages_accepted AS first_page",
        "int(ending <> 'accepted') AS earlier_attempts",
        "total_pages",
    )


def resume(
    requests: DataFrame, feed: Feed, landing: LandingZone, **batch_options: float
) -> DataFrame:
    """Resume any crawled `requests` that are incomplete, using a `page_persistently` feed.

    Each request is resumed only once, so a rerun fetches only what an interrupted run did not finish. Return the parsed
    responses for all retry attempts in the requests' snapshots. `batch_options` are forwarded to `split_into_batches`.
    """
    snapshot_filter = F.col("snapshot").isin(snapshot_days(requests))
    resumed_ids = (
        landing.retries().filter(snapshot_filter).select("request_id").distinct()
    )
    pending = resume_points(landing.pages().filter(snapshot_filter)).join(
        resumed_ids, "request_id", "left_anti"
    )
    for batch in split_into_batches(
        requests.join(pending, "request_id"), **batch_options
    ):
        landing.land_retries(feed(batch))
    return materialize(
        parse_pages(landing.retries().filter(snapshot_filter), contents=True)
    )


def recovered_pages(attempts: DataFrame) -> DataFrame:
    """Return the pages from which `resume` recovered listings, in the schema expected by the import job."""
    return (
        attempts.filter("outcome = 'accepted'")
        .drop("attempt")
        .withColumn("reached", F.lit(True))
    )


def write_recovered(
    attempts: DataFrame, output: str, quarantine: str, accept_boolean: bool = False
) -> None:
    """Write recovered listings to `output` and rejects to `quarantine`, overwriting their snapshot partitions.

    Both tables must be separate from those of the initial extract, or its rows would be overwritten.
    """
    pages = recovered_pages(attempts)
    snapshots = snapshot_days(attempts)
    quarantine_rejects(pages, snapshots, quarantine)
    listings_table(pages.sparkSession, output).replace_partitions(
        valid_listings(pages, accept_boolean), snapshots
    )


def last_attempts(attempts: DataFrame) -> DataFrame:
    """Return each page's number of `attempts` and the `status`, `outcome` and `listings` of its latest attempt."""
    latest = "max(struct(attempt AS attempts, status, outcome, IF(outcome = 'accepted', listings, 0) AS listings))"
    return (
        attempts.groupBy(*PAGE_KEY)
        .agg(F.expr(latest).alias("last"))
        .select(*PAGE_KEY, "last.*")
    )
