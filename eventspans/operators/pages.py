"""Parsing of raw feed responses into listings.

Pagination starts at page 0 for each request. It continues while the current page is accepted and the next page
number is at most that page's declared page count. Pages after pagination stops are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventspans.functions.feed_json import (
    audience_label,
    parse_wrapped_body,
    flatten_listings,
    json_integer,
    parse_page_struct,
)
from eventspans.operators.keys import lookup, running_total
from eventspans.schemas import LISTING_COLUMNS
from eventspans.scratch import materialize

PAGE_KEY = ["request_id", "page"]
LISTING_KEY = [*PAGE_KEY, "listing_index"]

_OUTCOME = """CASE
    WHEN status IS NULL THEN 'missing'
    WHEN status <> 200 THEN 'failed'
    WHEN NOT readable THEN 'bad_json'
    WHEN listings = 0 THEN 'empty'
    ELSE 'accepted' END"""


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add the result of `parse_wrapped_body` as `_enclosed`. Duplicate JSON keys resolve to the last value.

    Spark has no per-call option to allow duplicate keys, so this enables them for the whole session.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return responses.withColumn("_enclosed", parse_wrapped_body("body"))


def parse_pages(responses: DataFrame, contents: bool = False) -> DataFrame:
    """Replace `body` with the parsed columns `readable`, `total_pages`, `total_elements`, `listings` and `outcome`.

    If `contents` is true, also include the flattened `events` and, for pages with malformed JSON, `broken_body`.
    """
    pages = (
        with_parsed_body(responses)
        .withColumn("_page", parse_page_struct("_enclosed", contents))
        .select(
            "*",
            F.expr("_page IS NOT NULL AS readable"),
            json_integer(F.col("_page.page.totalPages")).alias("total_pages"),
            json_integer(F.col("_page.page.totalElements")).alias("total_elements"),
            F.expr(
                "IF(_page IS NULL, NULL, coalesce(array_size(_page._embedded.events), 0)) AS listings"
            ),
        )
        .withColumn("outcome", F.expr(_OUTCOME))
    )
    if contents:
        events = flatten_listings(F.col("_page._embedded.events"), "_enclosed")
        pages = pages.withColumns(
            {
                "events": events,
                "broken_body": F.expr("IF(outcome = 'bad_json', body, NULL)"),
            }
        )
    return pages.drop("body", "_enclosed", "_page")


def materialize_pagination(parsed_pages: DataFrame) -> DataFrame:
    """Deduplicate pages, materialize them to avoid parsing bodies twice, and apply `mark_reached`."""
    return mark_reached(materialize(parsed_pages.dropDuplicates(PAGE_KEY)))


def filter_reached_pages(stored_pages: DataFrame) -> DataFrame:
    """Return the pages `materialize_pagination` would mark as reached, for wide parsed pages stored in Parquet.

    Unreached and duplicate pages are rare. Materializing their keys lets readers filter them out without shuffling
    the remaining pages.
    """
    pages = stored_pages.withColumn(
        "_copy", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    keys = pages.groupBy(*PAGE_KEY, "outcome", "total_pages").agg(
        F.expr("min(_copy) AS one"), F.expr("count(*) AS n")
    )
    unreached_or_duplicate = mark_reached(keys).filter("NOT reached OR n > 1")
    filter_keys = materialize(
        unreached_or_duplicate.selectExpr(
            "request_id AS _request", "page AS _page", "IF(reached, one, NULL) AS _kept"
        )
    )
    should_drop = F.expr(
        "request_id = _request AND page = _page AND _copy IS DISTINCT FROM _kept"
    )
    return (
        pages.join(filter_keys, should_drop, "left_anti")
        .drop("_copy")
        .withColumn("reached", F.lit(True))
    )


def mark_reached(pages: DataFrame) -> DataFrame:
    """Add each request's `last_page` and a `reached` flag for the pages that pagination visits.

    The last page is the lowest page number at which pagination stops. It is computed by aggregation, so a request's
    pages need not share a task: the candidates are page 0 and the successor of every page that continues pagination,
    excluding those that continue it themselves. The functions below expect this result as `pages`.
    """
    candidates_sql = """inline(IF(outcome = 'accepted' AND page >= 0 AND page < total_pages,
        array(struct(0L, false), struct(page + 0L, true), struct(page + 1L, false)),
        array(struct(0L, false)))) AS (number, leads_on)"""
    last_pages = (
        pages.selectExpr("request_id", candidates_sql)
        .groupBy("request_id", "number")
        .agg(F.bool_or("leads_on").alias("leads_on"))
        .filter("NOT leads_on")
        .groupBy("request_id")
        .agg(F.min("number").alias("last_page"))
    )
    return lookup(pages, last_pages, ["request_id"]).withColumn(
        "reached", F.expr("page BETWEEN 0 AND last_page")
    )


def accepted_pages(pages: DataFrame) -> DataFrame:
    """Return the reached, accepted pages, whose listings are imported."""
    return pages.filter("reached AND outcome = 'accepted'")


def explode_events(pages: DataFrame) -> DataFrame:
    """Explode accepted pages into one row per listing, including invalid listings."""
    return (
        accepted_pages(pages)
        .selectExpr(
            *PAGE_KEY,
            "snapshot",
            "city",
            "posexplode(events) AS (listing_index, event)",
        )
        .select(*LISTING_KEY, "snapshot", "city", "event.*")
    )


def valid_listings(pages: DataFrame, accept_boolean: bool = False) -> DataFrame:
    """Return the valid listings as flat rows. `city` is taken from the request."""
    return (
        explode_events(pages)
        .filter("reject IS NULL")
        .withColumn(
            "audience_type",
            audience_label(F.col("flag_type"), F.col("flag"), accept_boolean),
        )
        .select(*LISTING_KEY, "snapshot", *LISTING_COLUMNS)
    )


def arrival_order() -> Column:
    """Encode `LISTING_KEY` as a numeric sort key. Unlike a struct, it can be used in a hash aggregation buffer."""
    return F.expr(
        f"CAST(request_id AS decimal(19, 0)) * {1 << 62} + (shiftleft(bigint(page), 31) + listing_index)"
    )


def rejects(pages: DataFrame) -> DataFrame:
    """Return rejected pages and listings with their `reason` and `json`. Pages have a `listing_index` of -1."""
    invalid_listings = explode_events(pages).filter("reject IS NOT NULL")
    malformed_pages = pages.filter("reached AND outcome = 'bad_json'")
    return invalid_listings.select(*LISTING_KEY, "snapshot", "city", "reject.*").union(
        malformed_pages.selectExpr(
            *PAGE_KEY, "-1", "snapshot", "city", "outcome", "broken_body"
        )
    )


def audience_report(pages: DataFrame) -> DataFrame:
    """Report each valid listing's audience type under the strict rule and with boolean flags also accepted."""
    flag_cols = F.col("flag_type"), F.col("flag")
    return (
        explode_events(pages)
        .filter("reject IS NULL")
        .select(
            *LISTING_KEY,
            "flag_type",
            audience_label(*flag_cols).alias("strict_type"),
            audience_label(*flag_cols, accept_boolean=True).alias("audience_type"),
        )
    )


def describe_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per page, reached or not, with its metadata and the number of landed `copies`."""
    metadata_cols = ["readable", "total_pages", "total_elements", "listings"]
    return (
        parsed_pages.withColumns(
            {
                column: F.col(column).try_cast("int")
                for column in ["total_pages", "total_elements"]
            }
        )
        .groupBy(*PAGE_KEY, "snapshot", "city", "status", *metadata_cols)
        .agg(F.expr("count(*) AS copies"))
        .select(*PAGE_KEY, "snapshot", "city", "status", "copies", *metadata_cols)
    )


def cumulative_listing_counts(pages: DataFrame) -> DataFrame:
    """Return each accepted page with the running total of listings in its snapshot."""
    page_sizes = accepted_pages(pages).select(
        *PAGE_KEY, "snapshot", "city", "window_start", "listings"
    )
    return running_total(
        page_sizes, ["snapshot"], PAGE_KEY, F.col("listings"), "listings_so_far"
    )


def request_totals(pages: DataFrame) -> DataFrame:
    """Aggregate `ending`, `pages_accepted`, their `listings`, `declared` (on page 0) and `total_pages` per request."""
    return pages.groupBy("request_id").agg(
        F.expr(
            "coalesce(max(IF(page = last_page, outcome, NULL)), 'missing') AS ending"
        ),
        F.expr("int(count_if(reached AND outcome = 'accepted')) AS pages_accepted"),
        F.expr("sum(IF(reached AND outcome = 'accepted', listings, 0)) AS listings"),
        F.expr(
            "max(IF(page = 0 AND outcome IN ('accepted', 'empty'), total_elements, NULL)) AS declared"
        ),
        F.expr(
            "max(IF(reached AND outcome IN ('accepted', 'empty'), total_pages, NULL)) AS total_pages"
        ),
    )


def incomplete_requests(pages: DataFrame) -> DataFrame:
    """Return totals for requests that delivered fewer listings than declared, or failed without declaring a total.

    Each row includes a `reason`. `pages_accepted` is also the page number to resume from.
    """
    reason = F.expr("IF(ending IN ('accepted', 'empty'), 'short', ending)")
    return (
        request_totals(pages)
        .withColumn("reason", reason)
        .filter("coalesce(listings < declared, reason <> 'short')")
    )
