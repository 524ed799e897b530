"""Tests that incremental linking covers every event without rescanning the full history."""

import pytest
from eventspans.plans import linking, load
from tests.support import assert_same_rows, make_df, settings

PAIRED_TABLES = {
    "cities": [{"id": "c", "name": "Nordvik"}, {"id": "d", "name": "Ås"}],
    "venues": [
        {"id": "v", "name": "Hall X", "cities_id": "c"},
        {"id": "w", "name": "Tent", "cities_id": "d"},
    ],
    "restaurants": [
        {"id": "r", "name": "Sentrum", "city": "Nordvik"},
        {"id": "s", "name": "Havna", "city": "Ås"},
    ],
    "city_settings": [{"city": "Nordvik", "is_active": True, "restaurant": "Sentrum"}],
    "event_facts": [
        {"id": "old", "location_id": "v"},
        {"id": "far", "location_id": "w"},
    ],
}


def make_links(spark, start: int, stop: int):
    return spark.range(start, stop, numPartitions=2).selectExpr(
        "md5(string(id)) AS events_id", "'r' AS restaurant_id"
    )


@pytest.mark.parametrize(
    ("name", "rows", "added"),
    [
        (
            "city_settings",
            [{"city": "Ås", "is_active": False, "restaurant": "Havna"}],
            ("far", "s"),
        ),
        (
            "restaurants",
            [{"id": "twin", "name": "Sentrum", "city": "Nordvik"}],
            ("old", "twin"),
        ),
        ("cities", [{"id": "d", "name": "Nordvik"}], ("far", "r")),
        ("venues", [{"id": "w", "cities_id": "c"}], ("far", "r")),
        ("event_facts", [{"id": "far", "location_id": "v"}], ("far", "r")),
        ("event_restaurants", [], ("old", "r")),
    ],
)
def test_table_changes_backfill_links_for_existing_events(
    spark, store_with, name, rows, added
):
    store = store_with(**PAIRED_TABLES)
    linking.add_links(store)
    store.table(name).replace(make_df(spark, name, rows))
    assert_same_rows(linking.add_links(store), [added])
