"""Tests for streaming output timing and recovery from a crash between the batch write and checkpoint commit."""

from datetime import date, datetime
from functools import partial

import pytest

from eventspans.schemas import TABLES, to_ddl
from eventspans.streaming import listings, pages
from tests.support import (
    SNAPSHOT,
    assert_same_rows,
    day,
    make_df,
    make_json_listing,
    occurrences,
    make_page_body,
    response,
)

NEXT_SNAPSHOT = date(2024, 2, 4)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a job on the same batch twice, simulating a crash after the write but before the checkpoint commit."""

    def run_with_replay(job, table_name, rows):
        input_dir = str(tmp_path / "inbox")
        checkpoint_dir = tmp_path / "checkpoint"
        make_df(spark, table_name, rows).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(to_ddl(TABLES[table_name])).parquet(
            input_dir
        )
        initial_query = job(stream_df, str(checkpoint_dir))
        initial_query.awaitTermination()
        for commit_file in (checkpoint_dir / "commits").glob(
            f"*{initial_query.lastProgress.batchId}*"
        ):
            commit_file.unlink()
        restarted_query = job(stream_df, str(checkpoint_dir))
        restarted_query.awaitTermination()
        assert (
            restarted_query.recentProgress[0].batchId
            == initial_query.lastProgress.batchId
        )

    return run_with_replay


def test_out_of_order_page_is_buffered_until_preceding_pages_arrive(
    spark, deliver, output
):
    def make_page(page_number):
        return response(
            1,
            page_number,
            make_page_body([make_json_listing()] * (page_number + 1), total_pages=2),
        )

    job = partial(pages.release_pages, output=output)
    released_table = pages.released_pages_table(spark, output)
    deliver(job, "feed_pages", [make_page(3), make_page(2), make_page(0)])
    assert_same_rows(released_table.read().select("page", "listings_before"), [(0, 0)])
    deliver(job, "feed_pages", [make_page(1), make_page(0)])
    assert_same_rows(
        released_table.read().select("page", "listings_before"),
        [(0, 0), (1, 1), (2, 3)],
    )


def test_response_is_counted_once_in_its_event_time_window_even_if_late(
    spark, deliver, output
):
    older_ts = datetime(2020, 1, 1, 3, 0)
    newer_ts = datetime(2024, 1, 1, 3, 10)
    throttled_response = response(1, 0, None, status=429, fetched_at=newer_ts)
    job = partial(pages.watch_fetching, output=output)
    deliver(job, "feed_pages", [throttled_response, throttled_response])
    deliver(
        job,
        "feed_pages",
        [
            throttled_response,
            response(2, 0, make_page_body([{}, {}]), fetched_at=older_ts),
        ],
    )
    assert_same_rows(
        pages.health_table(spark, output).read(),
        [(older_ts, 1, 0, 0, 0, 2), (newer_ts, 1, 1, 0, 0, 0)],
    )


def test_announcements_are_deduplicated_across_venue_aliases(
    spark, deliver, output, store_with
):
    store = store_with(
        venue_aliases=[{"raw_name": "Old Hall", "canonical": "Hall X"}],
        cities=[{"id": "c", "name": "Nordvik"}],
        venues=[{"id": "v", "name": "Hall X", "cities_id": "c"}],
        event_facts=[
            {
                "id": "e",
                "name": "Revue",
                "location_id": "v",
                "start_date": day(4),
                "end_date": day(6),
            },
            {
                "id": "endless",
                "name": "Museum",
                "location_id": "v",
                "start_date": day(-9),
                "end_date": date.max,
            },
        ],
    )
    job = partial(listings.announce_listings, tables=store, output=output)
    announcements = listings.announcements_table(spark, output)
    deliver(
        job, "occurrences", occurrences({}, {"start_date": day(5)}, {"name": "Museum"})
    )
    assert_same_rows(announcements.read().select("start_date"), [(day(1),)])
    deliver(
        job,
        "occurrences",
        occurrences({"location": "Old Hall"}, {"start_date": day(7)}),
    )
    assert_same_rows(announcements.read().select("start_date"), [(day(1),), (day(7),)])


def test_late_occurrence_merges_adjacent_spans(spark, deliver, output):
    job = partial(listings.track_spans, output=output)
    table = listings.live_spans_table(spark, output)
    deliver(
        job, "occurrences", occurrences({}, {"start_date": day(3)}, {"name": "Other"})
    )
    assert table.read().count() == 3
    deliver(job, "occurrences", occurrences({}, {"start_date": day(2)}))
    assert_same_rows(
        table.read().select("name", "start_date", "end_date", "sightings"),
        [("Revue", day(1), day(3), 4), ("Other", day(1), None, 1)],
    )


def test_late_listing_from_earlier_snapshot_replaces_registered_coordinates(
    spark, deliver, output, store_with
):
    job = partial(listings.register_venues, tables=store_with(), output=output)
    deliver(job, "occurrences", occurrences({"snapshot": NEXT_SNAPSHOT}))
    deliver(
        job,
        "occurrences",
        occurrences({"seq": 8, "latitude": "1,5"}, {"seq": 9, "latitude": "61"}),
    )
    registry_df = listings.venue_registry_table(spark, output).read()
    assert_same_rows(
        registry_df.select(
            "first_snapshot", "last_snapshot", "listings", "point.latitude"
        ),
        [(SNAPSHOT, NEXT_SNAPSHOT, 3, 61.0)],
    )
