"""Streaming queries. Each replays a full table in several batches and restarts the stream between them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventspans.operators.keys import lookup
from eventspans.operators.links import new_links
from eventspans.schemas import PERFORMANCE_KEY, SERIES_KEY
from eventspans.scratch import new_scratch_path
from eventspans.sources.store import Archive
from eventspans.streaming import listings, pages
from eventspans.streaming.loading import link_events
from eventspans.streaming.runner import replay


def stream_accept_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit each page as soon as all earlier pages of its request have arrived and passed validation."""
    output_path = new_scratch_path(spark, "released")
    replay(
        Archive(spark, sf_dir)["feed_pages"],
        partial(pages.release_pages, output=output_path),
    )
    return pages.released_pages_table(spark, output_path).read()


def stream_fetch_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor feed health by counting responses, throttled requests, failures and listings per ten-minute window."""
    output_path = new_scratch_path(spark, "health")
    replay(
        Archive(spark, sf_dir)["feed_pages"],
        partial(pages.watch_fetching, output=output_path),
    )
    return pages.health_table(spark, output_path).read()


def stream_new_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit each listing once, when it first appears, unless a stored event already covers that show and date."""
    tables = Archive(spark, sf_dir)
    output_path = new_scratch_path(spark, "announcements")
    job = partial(listings.announce_listings, tables=tables, output=output_path)
    replay(tables["occurrences"].select(*PERFORMANCE_KEY), job)
    return listings.announcements_table(spark, output_path).read()


def stream_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain spans of consecutive days, merging two spans when a late-arriving date fills the gap."""
    output_path = new_scratch_path(spark, "spans")
    series_dates = Archive(spark, sf_dir)["occurrences"].select(
        *SERIES_KEY, "start_date"
    )
    replay(series_dates, partial(listings.track_spans, output=output_path))
    return listings.live_spans_table(spark, output_path).read()


def stream_venue_register(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a registry of the venues referenced by listings, keeping the first valid coordinates for each."""
    tables = Archive(spark, sf_dir)
    output_path = new_scratch_path(spark, "register")
    occurrences = tables["occurrences"].select(
        "seq", "snapshot", "city", "location", "latitude", "longitude"
    )
    replay(
        occurrences,
        partial(listings.register_venues, tables=tables, output=output_path),
    )
    registry = listings.venue_registry_table(spark, output_path).read()
    return registry.select("*", "point.latitude", "point.longitude").drop("point")


def stream_link_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link incoming events to their city's restaurants and return the inserted links."""
    tables = Archive(spark, sf_dir)
    store = tables.trial_store()
    replay(
        tables["event_facts"].select("id", "location_id"),
        partial(link_events, store=store),
    )
    inserted_links = new_links(store["event_restaurants"], tables["event_restaurants"])
    return lookup(
        inserted_links,
        store["restaurants"].selectExpr("id AS restaurant_id", "city"),
        ["restaurant_id"],
    )
