"""Incrementally link stored events to the restaurants in their city.

Each write to the link table is tagged with the event table version it covers and a fingerprint of the inputs to the
venue-to-restaurant mapping. While the fingerprint is unchanged, only events appended since can be missing links.
"""

import re
from itertools import takewhile

from pyspark.sql import DataFrame

from eventspans.operators import links
from eventspans.operators.pruning import is_small
from eventspans.schemas import Tables
from eventspans.sources.database import Database
from eventspans.sources.file_index import FileIndex
from eventspans.sources.store import Store

# Venue writes with these tag prefixes insert new ids or backfill coordinates, but never relocate a venue.
LOAD_TAG, FILL_TAG = "load", "fill"
# Event writes with this tag only update end dates, which do not affect links.
EXTEND_TAG = "extend"

_COVERAGE = re.compile(r".*_events(\d+)_(.*)")


def restaurants_by_venue(tables: Tables) -> DataFrame:
    """Map each venue's `location_id` to its `city` and each `restaurant_id` configured for that city."""
    return links.venue_restaurants(tables["venues"], _restaurants_by_city(tables))


def expected_links(events: DataFrame, tables: Tables) -> DataFrame:
    """Return all links required by the configured city-restaurant pairs, stored or not, with their `city`."""
    return links.event_links(events, restaurants_by_venue(tables))


def read_stored_links(events: DataFrame, store: Store) -> DataFrame:
    """Read the existing links for `events`. Files without matches are skipped, so none are read for new events."""
    return FileIndex(store.table("event_restaurants"), "events_id").rows_with(
        events.selectExpr("id AS events_id")
    )


def add_links(store: Store | Database, tag: str = "link") -> DataFrame:
    """Insert missing links for stored events and return the inserted rows.

    All events are scanned on the first run, after a city's restaurants change, and after events, venues or links are
    rewritten other than to extend runs or backfill coordinates. A newly configured pair therefore also applies to
    existing events. A database has no write history, so it always requires a full scan.
    """
    table = store.table("event_restaurants")
    city_restaurants = _restaurants_by_city(store)
    events, existing_links = None, table.read()
    if isinstance(store, Store):
        fingerprint = _pairing_fingerprint(store, city_restaurants)
        tag = f"{tag}_events{store.table('event_facts').edition()}_{fingerprint}"
        events = _unlinked_events(store, fingerprint)
    if events is None:
        events = store["event_facts"]
    elif not is_small(existing_links):
        existing_links = read_stored_links(events, store)
    required_links = links.event_links(
        events, links.venue_restaurants(store["venues"], city_restaurants)
    )
    return table.append(
        links.new_links(required_links, existing_links).drop("city"), tag
    )


def _restaurants_by_city(tables: Tables) -> DataFrame:
    paired = links.paired_restaurants(tables["restaurants"], tables["city_settings"])
    return links.city_restaurants(tables["cities"], paired)


def _pairing_fingerprint(store: Store, city_restaurants: DataFrame) -> str:
    """Return a fingerprint that changes whenever an existing venue may have gained a restaurant."""
    rewrite_versions = (
        write.number
        for write in store.table("venues").writes()
        if not write.tag.startswith((LOAD_TAG, FILL_TAG))
    )
    pairs_hash = city_restaurants.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(cities_id, restaurant_id)), 0))"
    )
    return f"venues{next(rewrite_versions, 0)}-{pairs_hash.first()[0]}"


def _unlinked_events(store: Store, fingerprint: str) -> DataFrame | None:
    """Return events appended since links were last complete for `fingerprint`, or None if a full scan is needed."""
    appends = takewhile(
        lambda write: write.kind == "append", store.table("event_restaurants").writes()
    )
    coverage = next(
        filter(None, (_COVERAGE.fullmatch(write.tag) for write in appends)), None
    )
    if coverage is None or coverage[2] != fingerprint:
        return None
    return store.table("event_facts").appended_since(
        int(coverage[1]), ignoring=EXTEND_TAG
    )
