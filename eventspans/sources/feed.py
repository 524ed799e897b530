"""Pagination of the listing feed. Requests are distributed across executors, and each is paginated sequentially."""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import count, groupby, islice
from operator import call, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventspans.functions.feed_json import decode_page
from eventspans.operators.keys import lookup
from eventspans.operators.pages import PAGE_KEY, mark_reached, parse_pages
from eventspans.operators.snapshots import snapshot_days
from eventspans.scratch import materialize
from eventspans.session import get_shuffle_partitions
from eventspans.sources.landing import ATTEMPT_DDL, LandingZone
from eventspans.sources.pacing import RateLimit

log = logging.getLogger(__name__)

REQUEST_COLUMNS = ["request_id", "snapshot", "window_start", "city"]
RESPONSES_PER_BATCH = 256

_ARROW_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "page": pa.int32(),
        "window_start": pa.date32(),
        "city": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "status": pa.int32(),
        "body": pa.string(),
        "snapshot": pa.date32(),
        "attempt": pa.int32(),
    }
)


class Response(NamedTuple):
    status: int
    body: str | None
    fetched_at: datetime | None = None


# Fetches one page, given the request's columns and the page number. Returns None if there was no response.
FetchFn = Callable[[dict, int], Response | None]
# Fetches the pages of one request in order and yields one row per page.
Paginator = Callable[[dict, FetchFn], Iterator[dict]]
# Maps requests to the responses for all fetched pages.
Feed = Callable[[DataFrame], DataFrame]


def crawl(
    requests_df: DataFrame, feed: Feed, landing: LandingZone, **batch_options: float
) -> int:
    """Fetch all requests not yet in the landing zone. Return the number of requests that ended without a response.

    `batch_options` is forwarded to `split_into_batches`. Each batch is written atomically, so an interruption loses
    only the in-flight batch, and a rerun fetches what is missing.
    """
    snapshots = snapshot_days(requests_df.filter("snapshot IS NOT NULL"))

    def read_landed_pages() -> DataFrame:
        return landing.pages().filter(F.col("snapshot").isin(snapshots))

    pending_df = requests_df.join(
        read_landed_pages().select("request_id").distinct(), "request_id", "left_anti"
    )
    for batch_df in split_into_batches(pending_df, **batch_options):
        landing.land(feed(batch_df))

    no_response_count = (
        read_landed_pages()
        .filter("status IS NULL")
        .join(requests_df, "request_id", "left_semi")
        .count()
    )
    log.info("%d requests broke off without an answer", no_response_count)
    return no_response_count


def split_into_batches(
    requests_df: DataFrame, instalments: int = 4, most_requests: float = 5000
) -> Iterator[DataFrame]:
    """Hash-partition requests into `instalments` batches, or more if the average size would exceed `most_requests`."""
    requests_df = materialize(requests_df)
    num_requests = requests_df.count()
    instalments = min(
        max(instalments, math.ceil(num_requests / most_requests)), num_requests
    )
    log.info("fetching %d requests in %d instalments", num_requests, instalments)
    return (
        requests_df.filter(F.pmod(F.xxhash64("request_id"), F.lit(instalments)) == n)
        for n in range(instalments)
    )


def fetch_page(request: dict, fetch: FetchFn, page: int) -> dict:
    """Fetch a page without retrying and return its landing zone row.

    The status is null if there is no response or `fetch` raises. In the latter case, the body holds the exception
    type. The message is omitted because it may include a URL containing an API key.
    """
    try:
        status, body, fetched_at = fetch(request, page) or (None, None, None)
    except Exception as error:
        status, body, fetched_at = None, type(error).__name__, None
    fetched_at = fetched_at or datetime.now(timezone.utc).replace(tzinfo=None)
    return request | {
        "page": page,
        "attempt": 1,
        "status": status,
        "body": body,
        "fetched_at": fetched_at,
    }


def page_through(request: dict, fetch: FetchFn) -> Iterator[dict]:
    """Fetch each page once, starting at 0, until a page fails, is empty or is beyond the declared page count."""
    for page in count():
        yield (row := fetch_page(request, fetch, page))
        listings, total_pages, _ = decode_page(
            row["body"] if row["status"] == 200 else None
        )
        if not listings or total_pages is None or page >= total_pages:
            return


def live_feed(
    fetch: FetchFn,
    connections: int,
    paginator: Paginator = page_through,
    rate: RateLimit | None = None,
) -> Feed:
    """Build a feed that calls `fetch` on executors, from at most `connections` concurrent tasks, limited to `rate`."""

    def fetch_partition(requests: Iterator[dict], throttle: Callable) -> Iterator[dict]:
        return (
            row
            for request in requests
            for row in paginator(request, partial(throttle, fetch))
        )

    return lambda requests_df: _map_request_partitions(
        requests_df, fetch_partition, connections, rate
    )


def replay_feed(
    recording_df: DataFrame,
    paginator: Paginator = page_through,
    rate: RateLimit | None = None,
) -> Feed:
    """Build a feed that replays recorded responses, to repeat a crawl without network access.

    Each request row sorts before its recorded pages, which are then read lazily as they are requested.
    """

    def replay_request(rows: Iterator[dict], throttle: Callable) -> Iterator[dict]:
        request, row = next(rows), next(rows, None)

        def fetch(_: dict, page: int) -> Response | None:
            nonlocal row
            while row and row["page"] < page:
                row = next(rows, None)
            return (
                Response(row["status"], row["body"], row["fetched_at"])
                if row and row["page"] == page
                else None
            )

        if request["page"] is None:
            yield from paginator(request, partial(throttle, fetch))

    def replay_partition(rows: Iterator[dict], throttle: Callable) -> Iterator[dict]:
        return (
            row
            for _, group in groupby(rows, itemgetter("request_id"))
            for row in replay_request(group, throttle)
        )

    def feed(requests_df: DataFrame) -> DataFrame:
        combined_df = pages_df.join(requests_df, "request_id", "left_semi").unionByName(
            requests_df, allowMissingColumns=True
        )
        return _map_request_partitions(
            combined_df,
            replay_partition,
            get_shuffle_partitions(pages_df.sparkSession),
            rate,
            order=PAGE_KEY,
        )

    pages_df = materialize(recording_df.dropDuplicates(PAGE_KEY))
    return feed


def filter_reachable_pages(recording_df: DataFrame) -> DataFrame:
    """Keep only the responses that `page_through` can reach, so a replay does not send unused bodies to Python."""
    keys_df = materialize(
        mark_reached(parse_pages(recording_df))
        .filter("reached")
        .select(*PAGE_KEY)
        .distinct()
    )
    return lookup(recording_df, keys_df, PAGE_KEY, "left_semi")


def get_recorded_requests(recording_df: DataFrame) -> DataFrame:
    """Reconstruct the requests from recorded responses, using the lowest-numbered page of each."""
    first_pages_df = recording_df.groupBy("request_id").agg(
        F.min_by(F.struct(*REQUEST_COLUMNS), "page").alias("request")
    )
    return first_pages_df.select("request.*")


def _map_request_partitions(
    df: DataFrame,
    partition_fn: Callable[..., Iterator[dict]],
    num_tasks: int,
    rate: RateLimit | None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Repartition by request, then call `partition_fn` with each partition's rows and a rate-limiting call wrapper."""
    if rate:
        if df.sparkSession.conf.get("spark.speculation", "false").lower() == "true":
            raise ValueError(
                "turn spark.speculation off: a second copy of a task would exceed the rate"
            )
        num_tasks = rate.tasks(num_tasks)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        throttle = (
            rate.bucket(TaskContext.get().partitionId() % num_tasks, num_tasks).call
            if rate
            else call
        )
        return _to_batches(partition_fn(_to_rows(batches), throttle))

    partitioned_df = df.repartition(num_tasks, "request_id")
    return (
        partitioned_df.sortWithinPartitions(*order) if order else partitioned_df
    ).mapInArrow(process_partition, ATTEMPT_DDL)


def _to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, RESPONSES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _ARROW_SCHEMA)
