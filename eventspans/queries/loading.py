"""Queries that load the store: end-to-end imports, individual stages and dry runs."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventspans.functions.stamps import clock
from eventspans.operators.events import key_groups
from eventspans.operators.keys import drop_null_keys, lookup
from eventspans.operators.links import count_links, with_link_count
from eventspans.operators.snapshots import snapshot_days
from eventspans.operators.spans import build_spans
from eventspans.operators.venues import cleaned_variants, offered_venues
from eventspans.plans import linking, load, preview, weekly
from eventspans.plans.importing import run_import
from eventspans.queries.drills import (
    CrashOnceStore,
    run_with_restarts,
    make_crash_once_feed,
)
from eventspans.queries.feed import REPLAY_PACING
from eventspans.schemas import SETTINGS_TABLES, STORE_TABLES, VARIANT_KEY
from eventspans.scratch import materialize, new_scratch_path
from eventspans.sources.database import trial_database
from eventspans.sources.feed import (
    filter_reachable_pages,
    replay_feed,
    get_recorded_requests,
)
from eventspans.sources.landing import LandingZone
from eventspans.sources.store import Archive, Store
from eventspans.streaming.loading import (
    city_report,
    import_into_database,
    import_snapshots,
)

log = logging.getLogger(__name__)

# Use a fixed timestamp so that runs are reproducible and comparable.
AS_OF = datetime(2024, 2, 4, 3, 0)

_NAMED_EVENT_COLUMNS = [
    "city",
    "event_category",
    "location",
    "name",
    "audience_type",
    "start_date",
    "end_date",
]


def event_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full import, from landed pages to restaurant links, and return every inserted or backfilled row."""
    tables = Archive(spark, sf_dir)
    store = tables.trial_store()
    return load.change_log(run_import(tables.trial_landing(), store, AS_OF), store)


def event_import_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the streaming import with a restart after the first snapshot, and return the inserted events."""
    tables = Archive(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "import")
    store = tables.trial_store()
    landing = LandingZone(spark, f"{scratch_dir}/landing")
    _ingest_snapshots(
        tables["feed_pages"],
        landing,
        lambda: import_snapshots(landing, store, f"{scratch_dir}/checkpoint"),
    )
    inserted = store.table("event_facts").appended_under(linking.LOAD_TAG)
    return _enrich_events(inserted, store).select(
        *_NAMED_EVENT_COLUMNS, "created_at", "latitude", "longitude", "links"
    )


def fetch_and_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run each weekly job with random ids, simulating mid-fetch and mid-load crashes. Return the per-city reports."""
    tables = Archive(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "weekly")
    store = CrashOnceStore(spark, f"{scratch_dir}/store", tables)
    landing = LandingZone(spark, f"{scratch_dir}/landing")
    recording = tables["feed_pages"]
    feed = make_crash_once_feed(replay_feed(filter_reachable_pages(recording)))
    recorded_requests = materialize(get_recorded_requests(recording))
    split_requests = partial(
        lookup, recorded_requests, keys=weekly.WINDOW, how="left_semi"
    )
    for snapshot in snapshot_days(recording):
        run_with_restarts(
            partial(
                weekly.run_week,
                snapshot,
                tables,
                landing,
                store,
                feed,
                divide=split_requests,
                **REPLAY_PACING,
            )
        )
    return weekly.weekly_reports(store).read()


def database_weekly_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream into a temporary database with file-based settings and one restart, and return the per-city report."""
    tables = Archive(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "import")
    landing = LandingZone(spark, f"{scratch_dir}/landing")
    responses = tables["feed_pages"]
    seed_tables = {
        name: tables[name] for name in STORE_TABLES if name not in SETTINGS_TABLES
    }
    with trial_database(spark, seed_tables, settings=tables) as database:
        _ingest_snapshots(
            responses,
            landing,
            lambda: import_into_database(
                landing, database, f"{scratch_dir}/checkpoint"
            ),
        )
    return city_report(f"{scratch_dir}/checkpoint", responses, tables["city_settings"])


def load_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the archive's spans as one batch and return the inserted events."""
    tables = Archive(spark, sf_dir)
    store = tables.trial_store()
    inserted = load.load_spans(_build_event_spans(tables), store, AS_OF)["event_facts"]
    return _enrich_events(inserted, store).select(
        "id", *_NAMED_EVENT_COLUMNS, "event_size", "is_sold_out", "created_at", "links"
    )


def rebuild_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill an empty store as if each archived snapshot had been loaded on its date, and return the events."""
    tables = Archive(spark, sf_dir)
    store = Store(spark, new_scratch_path(spark, "store"))
    load.load_snapshots(tables["occurrences"], tables["venue_aliases"], store)
    return load.with_names(store["event_facts"], store).select(
        *_NAMED_EVENT_COLUMNS, "created_at"
    )


def sync_cities_and_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert missing cities and categories referenced by the listings, and return the union of both tables."""
    tables = Archive(spark, sf_dir)
    store = tables.trial_store()
    variants = drop_null_keys(tables["occurrences"], VARIANT_KEY)
    load.add_names(
        materialize(variants.select("city", "event_category").distinct()),
        store,
        clock(AS_OF),
    )

    def read_dimension(table_name: str, description_expr: str) -> DataFrame:
        dimension_df = store[table_name].join(
            tables[table_name].selectExpr("id", "id AS stored_id"), "id", "left"
        )
        return dimension_df.selectExpr(
            f"'{table_name}' AS table_name",
            "stored_id",
            "name",
            description_expr,
            "created_at",
        )

    return read_dimension("categories", "description").union(
        read_dimension("cities", "NULL")
    )


def upsert_venues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert new venues, backfill missing coordinates on existing ones, and return the full table."""
    tables = Archive(spark, sf_dir)
    incoming_venues = materialize(
        offered_venues(cleaned_variants(tables["occurrences"], tables["venue_aliases"]))
    )
    venues, skipped = load.upsert_venues(
        incoming_venues, tables.trial_store(), clock(AS_OF)
    )
    log.info("venues skipped for an unknown city: %d", skipped.count())
    stored_id_expr = "IF(action = 'inserted', NULL, id) AS stored_id"
    return venues.selectExpr(
        stored_id_expr,
        "name",
        "cities_id",
        "latitude",
        "longitude",
        "created_at",
        "action",
    )


def link_restaurants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link every stored event to the restaurants configured for its city. Return all links, flagging new ones."""
    store = Archive(spark, sf_dir).trial_store()
    existing_links = store["event_restaurants"].distinct()
    new_links = linking.add_links(store).selectExpr(*existing_links.columns, "true")
    return existing_links.selectExpr("*", "false AS is_new").union(new_links)


def database_append_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append new events over JDBC to a temporary, process-local database and read them back."""
    tables = Archive(spark, sf_dir)
    seed_tables = {
        name: tables[name] for name in ["cities", "categories", "venues", "event_facts"]
    }
    with trial_database(spark, seed_tables) as database:
        return materialize(
            load.append_to_database(_build_event_spans(tables), database, AS_OF)
        )


def load_dry_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each span as new, already stored, or unresolvable against the current store."""
    tables = Archive(spark, sf_dir)
    return preview.dry_run(_build_event_spans(tables), tables).selectExpr(
        *_NAMED_EVENT_COLUMNS,
        "cities_id AS city_id",
        "event_category_id AS category_id",
        "location_id AS venue_id",
        "verdict",
    )


def load_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the cities, categories, venues and events that each snapshot would insert in a week-by-week backfill."""
    tables = Archive(spark, sf_dir)
    return preview.catch_up_counts(tables["occurrences"], tables)


def link_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count stored and missing links per configured city and restaurant, including unmatched pairs."""
    tables = Archive(spark, sf_dir)
    expected_links = linking.expected_links(tables["event_facts"], tables)
    return count_links(
        expected_links,
        tables["event_restaurants"],
        tables["restaurants"],
        tables["city_settings"],
    )


def event_key_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group spans by name, category, venue name and start date to identify duplicate keys."""
    return key_groups(_build_event_spans(Archive(spark, sf_dir)))


def _ingest_snapshots(
    responses: DataFrame,
    landing: LandingZone,
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Land the first snapshot and then the rest, running a new streaming query to completion after each batch."""
    snapshots = snapshot_days(responses)
    for batch in filter(None, [snapshots[:1], snapshots[1:]]):
        landing.land(responses.filter(F.col("snapshot").isin(batch)))
        landing.seal(batch)
        start_query().awaitTermination()


def _build_event_spans(tables: Archive) -> DataFrame:
    return build_spans(tables["occurrences"], tables["venue_aliases"])


def _enrich_events(events: DataFrame, store: Store) -> DataFrame:
    return with_link_count(load.with_names(events, store), store["event_restaurants"])
