"""Load step: incrementally load a batch of spans into the store.

Each stage compares its input with the current state of the store and writes the missing rows atomically. Parent rows
are written before the rows that reference them, so an interrupted load can be completed by rerunning it.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventspans.functions.stamps import NewId, clock, snapshot_clock, surrogate_id
from eventspans.operators import links
from eventspans.operators.dimensions import (
    new_categories,
    new_cities,
    with_category_name,
    with_city_id,
    with_city_name,
    with_location,
)
from eventspans.operators.events import (
    NAMED_KEY,
    VenueScope,
    first_loads,
    new_events,
    resolve_ids,
)
from eventspans.operators.keys import lookup
from eventspans.operators.pruning import in_months_of, is_small, likely_matches
from eventspans.operators.spans import build_spans
from eventspans.operators.venues import lasting_offers, offered_venues, venue_changes
from eventspans.plans.linking import LOAD_TAG, add_links
from eventspans.schemas import EVENT_KEY, Tables
from eventspans.scratch import materialize
from eventspans.sources.database import Database
from eventspans.sources.store import Store

# Rows inserted or backfilled by a load, keyed by table name.
WrittenTables = Mapping[str, DataFrame]
AnyStore = Store | Database


class VenueLoad(NamedTuple):
    venues: DataFrame
    skipped: DataFrame


def load_spans(
    spans: DataFrame,
    store: AnyStore,
    as_of: datetime,
    venue_scope: VenueScope = "city",
    new_id: NewId = surrogate_id,
    saved: bool = False,
) -> WrittenTables:
    """Load one batch in order: cities, categories, venues, events, links. Existing events are never updated.

    Foreign keys are resolved against the store, so an interrupted load can be resumed with a different id generator.
    Set `saved` to skip materializing spans that are already persisted in files the load does not modify.
    """
    spans = spans if saved else materialize(spans)
    created_at = clock(as_of)
    tag = _load_tag(as_of)
    # Three stages need only the batch's names or months, and venue candidates are read for both updates and inserts.
    batch_keys = materialize(_distinct_city_category_months(spans))
    candidates = materialize(offered_venues(spans))
    return {
        **add_names(batch_keys, store, created_at, new_id),
        "venues": add_venues(candidates, store, created_at, new_id),
        "event_facts": add_events(
            spans, store, created_at, venue_scope, new_id, tag, months=batch_keys
        ),
        "event_restaurants": add_links(store, tag),
    }


def inserted_at(store: Store, name: str, as_of: datetime) -> DataFrame:
    """Return the events or links that `load_spans` inserted for timestamp `as_of`, across all attempts."""
    return store.table(name).appended_under(_load_tag(as_of))


def load_snapshots(
    occurrences: DataFrame, aliases: DataFrame, store: AnyStore
) -> WrittenTables:
    """Backfill all snapshots in one pass. Equivalent to loading them sequentially, each on its snapshot date."""
    spans = materialize(build_spans(occurrences, aliases, scope=["snapshot"]))
    created_at = snapshot_clock(F.col("snapshot"))
    candidates = lasting_offers(offered_venues(spans, scope=["snapshot"]))
    first_seen_spans = lookup(
        spans, first_loads(spans), [*NAMED_KEY, "snapshot"], "left_semi"
    )
    return {
        **add_names(spans, store, created_at),
        "venues": add_venues(candidates, store, created_at),
        "event_facts": add_events(materialize(first_seen_spans), store, created_at),
        "event_restaurants": add_links(store),
    }


def append_to_database(
    spans: DataFrame, database: Database, as_of: datetime
) -> DataFrame:
    """Append new events whose foreign keys resolve, and read them back from the database. No other table changes."""
    events = add_events(materialize(spans), database, clock(as_of))
    return database["event_facts"].join(events.select("id"), "id", "left_semi")


def add_names(
    spans: DataFrame, store: AnyStore, created_at: Column, new_id: NewId = surrogate_id
) -> WrittenTables:
    """Insert cities and categories that have no exact name match in the store."""
    return {
        "cities": store.table("cities").append(
            new_cities(spans, store["cities"], created_at, new_id)
        ),
        "categories": store.table("categories").append(
            new_categories(spans, store["categories"], created_at, new_id)
        ),
    }


def add_venues(
    candidates: DataFrame,
    store: AnyStore,
    created_at: Column,
    new_id: NewId = surrogate_id,
) -> DataFrame:
    """Insert new venues and backfill missing coordinates. Return the upserted rows with their `action`."""
    candidates = with_city_id(candidates, store["cities"])
    table = store.table("venues")
    return table.upsert(
        venue_changes(table.read(), candidates, created_at, table.edition(), new_id),
        LOAD_TAG,
    )


def upsert_venues(
    candidates: DataFrame, store: AnyStore, created_at: Column
) -> VenueLoad:
    """Run `add_venues`. Return the full table with each row's `action`, and candidates skipped for an unknown city."""
    actions = add_venues(candidates, store, created_at).select("id", "action")
    venues = store["venues"].join(actions, "id", "left").fillna({"action": "kept"})
    skipped = (
        with_city_id(candidates, store["cities"])
        .filter("cities_id IS NULL")
        .drop("cities_id")
    )
    return VenueLoad(venues, skipped)


def add_events(
    spans: DataFrame,
    store: AnyStore,
    created_at: Column,
    venue_scope: VenueScope = "city",
    new_id: NewId = surrogate_id,
    tag: str = LOAD_TAG,
    months: DataFrame | None = None,
) -> DataFrame:
    """Insert spans as events if their foreign keys resolve and they are not already stored.

    Existing events are pruned to the spans' months, and only those that may match a span's key are shuffled.
    To avoid an extra scan of `spans`, pass `months` with a `start_date` in each of their months.
    """
    resolved = resolve_ids(
        spans, store["cities"], store["categories"], store["venues"], venue_scope
    )
    existing = store["event_facts"]
    if not is_small(existing):
        resolved = materialize(resolved)
        existing = likely_matches(
            in_months_of(existing, resolved if months is None else months),
            resolved,
            EVENT_KEY,
        )
    return store.table("event_facts").append(
        new_events(resolved, existing, created_at, new_id), tag
    )


def links_per_pair(written: WrittenTables, tables: Tables) -> DataFrame:
    """Count a load's `links_inserted` for each configured `city` and `restaurant`, including zero counts."""
    paired = links.paired_restaurants(tables["restaurants"], tables["city_settings"])
    counts = paired.join(
        written["event_restaurants"].groupBy("restaurant_id").count(), "restaurant_id"
    )
    pairs = (
        tables["city_settings"]
        .filter("restaurant IS NOT NULL")
        .join(counts, "city", "left")
    )
    return pairs.groupBy("city", "restaurant").agg(
        F.expr("coalesce(sum(count), 0) AS links_inserted")
    )


def city_totals(tables: Tables) -> DataFrame:
    """Count `venues`, `events` and `links` per `city` name, resolved through their foreign keys."""
    events = links.with_link_count(
        tables["event_facts"].select("id", "location_id"), tables["event_restaurants"]
    )
    by_venue = (
        events.groupBy("location_id")
        .agg(F.count("*"), F.sum("links"))
        .toDF("id", "events", "links")
    )
    venues = with_city_name(
        tables["venues"].select("id", "cities_id"), tables["cities"]
    ).join(by_venue, "id", "left")
    sums = (
        F.expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in ["events", "links"]
    )
    return (
        venues.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(F.expr("count(*) AS venues"), *sums)
    )


def with_names(events: DataFrame, tables: Tables) -> DataFrame:
    """Enrich events with category, venue, city and coordinates from the dimension tables."""
    return with_location(
        with_category_name(events, tables["categories"]),
        tables["venues"],
        tables["cities"],
    )


def row_counts(written: WrittenTables) -> DataFrame:
    """Count the `rows` that a load wrote to each `table_name`."""
    counts = (
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS rows")
        for name, df in written.items()
    )
    return reduce(DataFrame.union, counts)


def change_log(written: WrittenTables, store: AnyStore) -> DataFrame:
    """Combine all rows written by a load into one change log, with ids resolved to names."""
    linked = (
        written["event_restaurants"]
        .withColumnRenamed("events_id", "id")
        .join(store["event_facts"], "id")
    )
    events = with_names(
        linked.unionByName(written["event_facts"], allowMissingColumns=True), store
    ).selectExpr(
        "IF(restaurant_id IS NULL, 'event_facts', 'event_restaurants') AS table_name",
        "'inserted' AS action",
        *[
            "city",
            "event_category",
            "location",
            "name",
            "audience_type",
            "start_date",
            "end_date",
        ],
        "double(NULL) AS latitude",
        "double(NULL) AS longitude",
        "restaurant_id",
    )
    dimension_changes = [
        written["cities"].selectExpr(
            "'cities' AS table_name", "'inserted' AS action", "name AS city"
        ),
        written["categories"].selectExpr(
            "'categories' AS table_name",
            "'inserted' AS action",
            "name AS event_category",
        ),
        with_city_name(written["venues"], store["cities"]).selectExpr(
            "'venues' AS table_name",
            "action",
            "city",
            "name AS location",
            "latitude",
            "longitude",
        ),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        dimension_changes,
        events,
    )


def _distinct_city_category_months(spans: DataFrame) -> DataFrame:
    """Return one row per city, category and month in `spans`, with `start_date` truncated to the month."""
    return spans.select(
        "city", "event_category", F.trunc("start_date", "month").alias("start_date")
    ).distinct()


def _load_tag(as_of: datetime) -> str:
    return f"{LOAD_TAG}-{as_of:%Y%m%d-%H%M%S-%f}"
