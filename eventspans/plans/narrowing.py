"""Fetch complete date windows despite the feed's per-request result limit.

A window whose reported total exceeds the limit is bisected repeatedly until each part fits or covers a single day.
Splits depend only on landed responses, so a rerun follows the same steps without refetching anything.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventspans.functions.feed_json import decode_page
from eventspans.operators.keys import lookup
from eventspans.operators.pages import (
    materialize_pagination,
    parse_pages,
    request_totals,
)
from eventspans.operators.requests import FEED_LIMIT, PAGE_SIZE, with_utc_bounds
from eventspans.operators.snapshots import snapshot_days
from eventspans.scratch import materialize
from eventspans.sources.feed import Feed, FetchFn, crawl, page_through
from eventspans.sources.landing import LandingZone

WINDOW = ["search_id", "window_start", "window_end"]

_OUTCOME = f"""CASE
    WHEN declared > {FEED_LIMIT} THEN IF(window_start < window_end, 'split', 'overfull')
    WHEN listings >= declared THEN 'complete'
    ELSE 'incomplete' END"""


def page_within_limit(request: dict, fetch: FetchFn) -> Iterator[dict]:
    """Paginate up to the feed's result limit, stopping after the first page if the window will be split."""
    for response in islice(
        page_through(request, fetch), FEED_LIMIT // request.get("page_size", PAGE_SIZE)
    ):
        yield response
        if response["page"] == 0 and request["window_start"] < request["window_end"]:
            if (decode_page(response["body"]).total_elements or 0) > FEED_LIMIT:
                return


def with_window_id(windows: DataFrame) -> DataFrame:
    return windows.withColumn("request_id", F.xxhash64(*WINDOW))


def crawl_with_window_splitting(
    searches: DataFrame, feed: Feed, landing: LandingZone, **batch_options: float
) -> DataFrame:
    """Crawl `searches` (`search_id`, `snapshot`, `city` and window bounds) using a `page_within_limit` feed.

    Return each requested window with its reported total (`declared`), the number of `listings` received, and its
    `outcome`: 'split', 'overfull' (a single day over the limit), 'complete' or 'incomplete'.
    `batch_options` are forwarded to `crawl`.
    """
    windows, level_results = materialize(searches), []
    snapshots = snapshot_days(windows)
    while not level_results or not windows.isEmpty():
        requests = with_utc_bounds(with_window_id(windows))
        crawl(requests, feed, landing, **batch_options)
        landed = landing.pages().filter(F.col("snapshot").isin(snapshots))
        pages = materialize_pagination(
            parse_pages(landed.join(requests, "request_id", "left_semi"))
        )
        totals = lookup(requests, request_totals(pages), ["request_id"])
        level_results.append(
            materialize(totals.withColumn("outcome", F.expr(_OUTCOME)))
        )
        windows = _bisect_windows(
            level_results[-1].filter("outcome = 'split'").select(*windows.columns)
        )
    listings_expr = "IF(outcome = 'split', 0, listings) AS listings"
    return reduce(DataFrame.union, level_results).selectExpr(
        *WINDOW, "declared", listings_expr, "outcome"
    )


def _bisect_windows(windows: DataFrame) -> DataFrame:
    """Split each window in half. If the day count is odd, the first half gets the extra day."""
    midpoint = "date_add(window_start, int(datediff(window_end, window_start) DIV 2))"
    halves = F.expr(
        f"explode(array(array(window_start, {midpoint}), array({midpoint} + 1, window_end)))"
    )
    bounds = {"window_start": F.col("_half")[0], "window_end": F.col("_half")[1]}
    return windows.withColumn("_half", halves).withColumns(bounds).drop("_half")
