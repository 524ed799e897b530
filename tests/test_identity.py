"""Tests that show IDs stay stable as listings change across snapshots."""

from collections import defaultdict
from datetime import date
from unittest.mock import patch

import pytest

from eventspans.operators import identity
from eventspans.operators.identity import retired_id_mapping
from eventspans.plans.summaries import reconcile_shows, show_registry_table
from eventspans.queries.common_sql import VENUE_LISTINGS_SQL
from eventspans.queries.estimates import check_show_identity, reconcile_event_identity
from eventspans.scratch import new_scratch_path
from eventspans.sources.store import Archive
from tests.support import assert_same_rows, day, occurrences, run_sql, write_tables

SNAPSHOT_DATES = [date(2024, 1, 1), date(2024, 2, 1), date(2024, 2, 8)]
LONG_TITLE = "An evening of songs about the sea and all who sail on her"
GAP_DATE = date(2024, 4, 3)

# Synthetic performances: (show, venue, name, start date, indexes of snapshots that list it, expected status).
SCENARIOS = [
    ("steady", "Hall A", "Aria Night", day(1), [0, 1, 2], "listed"),
    ("steady", "Hall A", "ARIA NIGHT!", day(2), [2], "listed"),
    ("steady", "Hall A", "Aria Night VIP", day(1), [1, 2], "listed"),
    ("steady", "Hal A", "Aria Night", day(1), [2], "listed"),
    ("renamed", "Hall B", "Brass Band Tour", day(3), [0], "renamed"),
    ("renamed", "Hall B", "Brass Band Farewell", day(3), [1, 2], "listed"),
    ("moved", "Hall C", "Cabaret", day(4), [0, 1], "moved"),
    ("moved", "Hall D", "Cabaret", day(4), [2], "listed"),
    ("postponed", "Hall E", "Duet", day(5), [0, 1], "postponed"),
    ("postponed", "Hall E", "Duet", day(19), [2], "listed"),
    ("cancelled", "Hall F", "Elegy", day(6), [0], "cancelled"),
    ("stand-in", "Hall F", "Farce", day(6), [1, 2], "listed"),
    ("played", "Hall G", "Gala", date(2024, 1, 20), [0], "played"),
    ("not asked for", "Hall G", "Harp", GAP_DATE, [0, 1], "unconfirmed"),
    ("everyday here", "Hall H", "Open Mic", day(7), [0, 1, 2], "listed"),
    ("everyday there", "Hall I", "Open Mic", day(7), [0, 1, 2], "listed"),
    ("stored", "Hall J", LONG_TITLE, day(8), [2], "listed"),
    ("stored", "Hall J", LONG_TITLE[:50], date(2023, 12, 1), [], "played"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    listings = [
        {
            "location": venue,
            "name": name,
            "start_date": start,
            "snapshot": SNAPSHOT_DATES[snapshot_index],
            "latitude": f"60.{ord(venue[-1])}",
        }
        for _, venue, name, start, snapshot_indexes, _ in SCENARIOS
        for snapshot_index in snapshot_indexes
    ]
    event = {"name": LONG_TITLE[:50], "location_id": "v"}
    folder = write_tables(
        tmp_path_factory.mktemp("stories"),
        occurrences=occurrences(*listings),
        cities=[{"id": "c", "name": "Nordvik"}],
        venues=[{"id": "v", "name": "Hall J", "cities_id": "c"}],
        event_facts=[
            event | {"id": "e1", "start_date": date(2023, 12, 1)},
            event | {"id": "e2", "start_date": day(8)},
        ],
    )
    return Archive(spark, folder)


def collect_identified_shows(
    tables, last_snapshot, first_snapshot=date.min, registry_path=None
):
    listings = tables["occurrences"].filter(
        f"snapshot BETWEEN '{first_snapshot}' AND '{last_snapshot}'"
    )
    shows = reconcile_shows(
        listings, tables, registry_path or new_scratch_path(tables.spark, "shows")
    )
    return {(row.venue, row.name, row.start_date): row for row in shows.collect()}


@pytest.fixture(scope="module")
def performances(tables):
    return collect_identified_shows(tables, SNAPSHOT_DATES[-1])


def test_each_scenario_resolves_to_one_distinct_show_id(performances):
    ids_by_show = defaultdict(set)
    for scenario in SCENARIOS:
        ids_by_show[scenario[0]].add(performances[scenario[1:4]].show_id)
    assert {show: len(ids) for show, ids in ids_by_show.items()} == dict.fromkeys(
        ids_by_show, 1
    )
    assert len(set().union(*ids_by_show.values())) == len(ids_by_show)


def test_each_performance_has_expected_status(performances):
    assert {key: row.status for key, row in performances.items()} == {
        scenario[1:4]: scenario[5] for scenario in SCENARIOS
    }
    assert [row.new_date for row in performances.values() if row.new_date] == [day(19)]
    assert performances["Hall J", LONG_TITLE, day(8)].event_id == "e2"


def test_show_ids_are_stable_across_snapshots(tables, performances):
    def get_show_ids(rows):
        # A stored performance has a truncated name until the feed lists it, so key it by event ID.
        return {row.event_id or key: row.show_id for key, row in rows.items()}

    initial_ids = get_show_ids(collect_identified_shows(tables, SNAPSHOT_DATES[0]))
    assert len(initial_ids) == 11
    assert initial_ids.items() <= get_show_ids(performances).items()


def test_moved_status_is_kept_when_old_venue_relists_title(spark, tmp_path):
    scenario = zip(
        SNAPSHOT_DATES[:2] + SNAPSHOT_DATES[2:] * 2,
        ["Hall C", "Hall D", "Hall D", "Hall C"],
        [4, 4, 4, 20],
    )
    listings = [
        {
            "snapshot": snapshot,
            "location": venue,
            "start_date": day(n),
            "latitude": None,
        }
        for snapshot, venue, n in scenario
    ]
    rows = collect_identified_shows(
        Archive(spark, write_tables(tmp_path, occurrences=occurrences(*listings))),
        SNAPSHOT_DATES[2],
    )
    assert len({row.show_id for row in rows.values()}) == 1
    assert rows["Hall C", "Revue", day(4)].status == "moved"


@pytest.mark.parametrize(
    ("week", "venue", "name", "on", "shows"),
    [
        pytest.param(
            2, "Hall D", "Open Choir Night", 4, 1, id="moved a snapshot later"
        ),
        pytest.param(
            1,
            "Hall D",
            "Open Choir Night: the winter songs",
            4,
            1,
            id="moved and renamed",
        ),
        pytest.param(
            1, "Hall C", "New date: Open Choir Night", 20, 1, id="postponed and renamed"
        ),
        pytest.param(
            1, "Hall D", "Red Oak Choir Night", 4, 2, id="another act elsewhere"
        ),
    ],
)
def test_withdrawn_show_is_matched_to_its_new_listing(
    spark, tmp_path, week, venue, name, on, shows
):
    scenario = [
        (SNAPSHOT_DATES[0], "Hall C", "Open Choir Night", day(4)),
        (SNAPSHOT_DATES[week], venue, name, day(on)),
    ]
    listings = [
        dict(zip(["snapshot", "location", "name", "start_date"], row), latitude=None)
        for row in scenario
    ]
    unrelated = [{"snapshot": snapshot} for snapshot in SNAPSHOT_DATES]
    result = reconcile_event_identity(
        spark, write_tables(tmp_path, occurrences=occurrences(*listings, *unrelated))
    )
    assert (
        result.filter("name <> 'Revue'").select("show_id").distinct().count() == shows
    )


def test_predicted_matches_agree_with_held_out_labels(spark, sample_dir):
    reviews = check_show_identity(spark, sample_dir).collect()
    assert len(reviews) == Archive(spark, sample_dir)["show_reviews"].count()
    labeled = [row for row in reviews if row.held_out and row.same_show is not None]
    assert sum(row.predicted == row.same_show for row in labeled) > 0.9 * len(labeled)


def test_registered_ids_change_only_by_recorded_merge_and_never_split(spark, tmp_path):
    scenario = [
        (0, "Revue", 1),
        (0, "Revue VIP", 2),
        (1, "Revue VIP", 1),
        (2, "Revue", 5),
        (2, "Revue VIP", 6),
    ]
    listings = [
        {"snapshot": SNAPSHOT_DATES[index], "name": name, "start_date": day(n)}
        for index, name, n in scenario
    ]
    tables = Archive(spark, write_tables(tmp_path, occurrences=occurrences(*listings)))
    registry_path = str(tmp_path / "ids")
    # The last run excludes the snapshot in which the two titles shared a start date.
    initial_ids, merged_ids, final_ids = (
        {
            row.show_id
            for row in collect_identified_shows(
                tables, last_snapshot, first_snapshot, registry_path
            ).values()
        }
        for last_snapshot, first_snapshot in zip(
            SNAPSHOT_DATES, [date.min, date.min, SNAPSHOT_DATES[2]]
        )
    )
    assert len(initial_ids) == 2 and final_ids == merged_ids < initial_ids
    assert_same_rows(
        retired_id_mapping(show_registry_table(spark, registry_path).read()),
        [(*(initial_ids - merged_ids), *merged_ids)],
    )


def test_shows_are_not_cancelled_when_snapshot_omits_their_city(spark, tmp_path):
    listings = occurrences(
        {"snapshot": SNAPSHOT_DATES[0], "city": "Ås"},
        {"snapshot": SNAPSHOT_DATES[0]},
        {"snapshot": SNAPSHOT_DATES[1]},
    )
    shows = reconcile_event_identity(
        spark, write_tables(tmp_path, occurrences=listings)
    )
    assert_same_rows(
        shows.select("city", "status"), [("Ås", "unconfirmed"), ("Nordvik", "listed")]
    )


def test_every_listed_performance_appears_once(spark, odd_dir):
    query = f"""
        SELECT city, venue, name, start_date, min(snapshot), max(snapshot) FROM ({VENUE_LISTINGS_SQL})
        WHERE venue || name || start_date IS NOT NULL GROUP BY ALL"""
    shows = reconcile_event_identity(spark, odd_dir).dropna(
        subset=["show_id", "first_seen"]
    )
    assert_same_rows(
        shows.select("city", "venue", "name", "start_date", "first_seen", "last_seen"),
        run_sql(odd_dir, query),
    )


def test_isolated_listings_are_excluded_from_connected_components(spark, tmp_path):
    listings = [
        {"name": f"Solo{number}", "start_date": date(1960 + number, 1, 1)}
        for number in range(300)
    ]
    listings += [{"name": "Aria Night"}, {"name": "Aria Night VIP"}]
    with patch.object(
        identity, "label_components", wraps=identity.label_components
    ) as components_spy:
        shows = reconcile_event_identity(
            spark, write_tables(tmp_path, occurrences=occurrences(*listings))
        ).collect()
    expected = [
        (row["name"], row["start_date"], row["snapshot"])
        for row in occurrences(*listings)
    ]
    assert_same_rows(
        [(row.name, row.start_date, row.last_seen) for row in shows], expected
    )
    assert len({row.show_id for row in shows}) == 301
    assert 2 <= components_spy.call_args.args[0].count() < 10


def test_pair_prediction_joins_only_reviewed_performances(spark, tmp_path):
    listings = occurrences(*({"name": str(number)} for number in range(1000)))
    tables = Archive(spark, write_tables(tmp_path, occurrences=listings))
    key_exprs = ["city", "location AS venue", "name", "start_date"]
    shows = tables["occurrences"].selectExpr(*key_exprs, "string(seq DIV 2) AS show_id")
    pairs = spark.createDataFrame(
        [(0, 1), (1, 2), (2, 5000)], "seq_a bigint, seq_b bigint"
    )
    with patch.object(identity, "lookup", wraps=identity.lookup) as lookup_spy:
        predictions = identity.predict_pair_matches(
            pairs, tables["occurrences"], tables["venue_aliases"], shows
        )
    assert_same_rows(predictions, [(0, 1, True), (1, 2, False), (2, 5000, None)])
    assert (
        max(df.count() for call in lookup_spy.call_args_list for df in call.args[:2])
        < 20
    )
