"""Tests that the weekly report counts malformed, incomplete and duplicate rows and avoids redundant source scans."""

from datetime import timedelta
from unittest.mock import patch

from eventspans.plans.weekly import run_week
from eventspans.sources.feed import Response, live_feed
from eventspans.sources.landing import LandingZone
from eventspans.sources.tables import Table
from tests.support import SNAPSHOT, assert_same_rows, make_json_listing, make_page_body


def test_reports_dirty_data_and_empty_week_without_redundant_scans(
    spark, store_with, tmp_path
):
    # The listings and the malformed response body are synthetic test data.
    bodies = [
        make_page_body([make_json_listing(), make_json_listing(on="soon")]),
        "{broken",
    ]
    feed = live_feed(lambda request, page: Response(200, bodies[page]), 1)
    venue = {"id": "v", "name": "Hall X", "cities_id": "c", "latitude": 1.0}
    store = store_with(
        city_settings=[{"city": "Nordvik", "is_active": True, "restaurant": "Sentrum"}],
        restaurants=[{"id": "r", "name": "Sentrum", "city": "Nordvik"}],
        cities=[{"id": "c", "name": "Nordvik"}, {"id": "nameless"}],
        venues=[venue, venue, {"id": "nowhere"}],
        event_facts=[{"id": "old", "location_id": "v"}, {"id": "unplaced"}],
    )
    landing = LandingZone(spark, str(tmp_path / "landing"))
    next_snapshot = SNAPSHOT + timedelta(7)
    with patch.object(
        Table, "append", autospec=True, side_effect=Table.append
    ) as append_spy:
        report_df = run_week(SNAPSHOT, store, landing, store, feed, instalments=1)
    empty_week_df = run_week(
        next_snapshot,
        store,
        landing,
        store,
        feed,
        divide=lambda windows: windows.limit(0),
    )

    assert_same_rows(report_df, [(SNAPSHOT, "Nordvik", 3, 0, 6, 3, 3, 6, 2, 8)])
    assert_same_rows(
        empty_week_df, [(next_snapshot, "Nordvik", 3, 3, 0, 0, 0, 0, 0, 0)]
    )
    plan = append_spy.call_args.args[1]._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation [" in line]
    assert [
        sum(f"{column}#" in scan for scan in scans)
        for column in ["outcome", "cities_id"]
    ] == [3, 1]
