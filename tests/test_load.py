"""Tests for loading spans into the store, including crash recovery and idempotency."""

from dataclasses import replace
from datetime import date, datetime
from unittest.mock import patch

import pytest

from eventspans.functions.feed_json import FAMILY_AUDIENCE
from eventspans.operators.audit import find_violations
from eventspans.operators.spans import build_spans
from eventspans.plans import load
from eventspans.scratch import materialize
from eventspans.sources.store import Archive
from tests.support import (
    AS_OF,
    NO_AUTO_BROADCAST_CONF,
    assert_same_rows,
    day,
    make_df,
    occurrences,
    settings,
    stop_while_writing,
)

LOAD_STAGES = ["cities", "categories", "venues", "event_facts", "event_restaurants"]
OLD_TIMESTAMP = datetime(2020, 1, 1)
PARENT_TABLES = {
    "cities": [{"id": "c", "name": "Nordvik"}],
    "categories": [{"id": "k", "name": "Music"}],
    "venues": [
        {
            "id": "v",
            "name": "Hall X",
            "cities_id": "c",
            "latitude": 1.0,
            "longitude": 1.0,
        }
    ],
}


def make_spans(store, *overrides):
    return build_spans(
        make_df(store.spark, "occurrences", occurrences(*overrides)),
        store["venue_aliases"],
    )


@pytest.fixture(scope="module")
def loaded(spark, odd_dir):
    """Return the edge-case tables, their spans, and the store after one uninterrupted load."""
    tables = Archive(spark, odd_dir)
    spans = materialize(build_spans(tables["occurrences"], tables["venue_aliases"]))
    store = tables.trial_store()
    load.load_spans(spans, store, AS_OF)
    return tables, spans, store


def test_load_interrupted_at_every_stage_matches_uninterrupted_load(loaded):
    tables, spans, expected_store = loaded
    store = tables.trial_store()
    for stage in LOAD_STAGES:
        with stop_while_writing(stage):
            load.load_spans(spans, store, AS_OF)
        assert_same_rows(store[stage], tables[stage])
    assert_same_rows(store["event_facts"], expected_store["event_facts"])

    written = load.load_spans(spans, store, AS_OF)
    assert all(
        written[stage].isEmpty() for stage in ["cities", "categories", "event_facts"]
    )
    assert load.add_links(store).isEmpty()
    for stage in LOAD_STAGES:
        assert_same_rows(store[stage], expected_store[stage])


def test_load_preserves_id_uniqueness_and_referential_integrity(loaded):
    tables, _, store = loaded
    new_violations = find_violations(store).subtract(find_violations(tables))
    assert {(row.table_name, row.rule) for row in new_violations.collect()} == {
        ("event_facts", "repeated_key")
    }
    for stage in LOAD_STAGES[:4]:
        assert store[stage].groupBy("id").count().filter("count > 1").isEmpty()


def test_load_skips_extended_span_with_existing_key_but_inserts_later_start(store_with):
    event = {"name": "Revue", "event_category_id": "k", "location_id": "v"}
    existing_events = [
        event | {"id": "1", "start_date": day(1)},
        event | {"id": "2", "start_date": day(10), "end_date": day(12)},
    ]
    store = store_with(**PARENT_TABLES, event_facts=existing_events)
    listings = [{"start_date": day(number)} for number in (1, 2, 11, 12, 20)]
    spans = make_spans(
        store, *listings, {"start_date": day(20), "audience_type": FAMILY_AUDIENCE}
    )
    assert_same_rows(
        load.load_spans(spans, store, AS_OF)["event_facts"].select(
            "start_date", "end_date"
        ),
        [(day(11), day(12)), (day(20), None), (day(20), None)],
    )


def test_undated_listing_loads_dimensions_but_no_event(store_with):
    store = store_with()
    written = load.load_spans(make_spans(store, {"start_date": None}), store, AS_OF)
    assert_same_rows(load.row_counts(written), zip(LOAD_STAGES, [1, 1, 1, 0, 0]))


def test_names_months_and_venues_are_read_from_batch_summaries(spark, store_with):
    store = store_with(**PARENT_TABLES)
    spans = make_spans(
        store,
        *(
            {"name": f"Show {number}", "start_date": day(number)}
            for number in range(1, 41)
        ),
    )
    with (
        settings(spark, NO_AUTO_BROADCAST_CONF),
        patch.object(load, "add_names", wraps=load.add_names) as names_spy,
        patch.object(load, "in_months_of", wraps=load.in_months_of) as months_spy,
        patch.object(load, "add_venues", wraps=load.add_venues) as venues_spy,
    ):
        assert load.load_spans(spans, store, AS_OF)["event_facts"].count() == 40

    input_dfs = [
        names_spy.call_args.args[0],
        months_spy.call_args.args[1],
        venues_spy.call_args.args[0],
    ]
    assert [spark.read.parquet(*df.inputFiles()).count() for df in input_dfs] == [
        2,
        2,
        1,
    ]


def test_batch_summaries_preserve_null_names_and_duplicate_rows(spark, store_with):
    event = {
        "id": "e",
        "name": "Revue",
        "event_category_id": "k",
        "location_id": "v",
        "start_date": day(45),
    }
    store = store_with(
        **PARENT_TABLES | {"venues": PARENT_TABLES["venues"] * 2},
        event_facts=[event, event],
    )
    null_overrides = [
        {column: None}
        for column in ["city", "event_category", "location", "start_date"]
    ]
    listings = make_df(
        spark,
        "occurrences",
        occurrences({}, {}, {"start_date": day(45)}, *null_overrides),
    )
    spans = listings.selectExpr(
        "*", "date(NULL) AS end_date", "location AS raw_location", "name AS full_name"
    )
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        written = load.load_spans(spans, store, AS_OF)

    for stage in LOAD_STAGES[:3]:
        assert_same_rows(written[stage].select("name"), [(None,)])
    assert_same_rows(
        written["event_facts"].select("start_date"), [(day(1),), (day(1),)]
    )


def test_materialized_spans_are_read_in_place_with_same_result(spark, store_with):
    baseline_store, in_place_store = (
        store_with(**PARENT_TABLES | {"venues": PARENT_TABLES["venues"] * 2})
        for _ in range(2)
    )
    spans = materialize(
        make_spans(
            baseline_store, {}, {}, {"name": None}, {"start_date": None}, {"city": "Ås"}
        )
    )
    load.load_spans(spans, baseline_store, AS_OF)
    with patch.object(load, "add_events", wraps=load.add_events) as events_spy:
        load.load_spans(spans, in_place_store, AS_OF, saved=True)

    assert events_spy.call_args.args[0].inputFiles() == spans.inputFiles()
    for stage in LOAD_STAGES:
        assert_same_rows(in_place_store[stage], baseline_store[stage])
