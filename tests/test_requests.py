"""Tests for date windows and request planning."""

from datetime import date, datetime, time, timedelta
from itertools import pairwise

import pytest

from eventspans.functions.schedule import Schedule
from eventspans.operators.requests import fit_windows_to_limit
from eventspans.operators.snapshots import with_windows
from tests.support import SNAPSHOT, assert_same_rows, day, make_df, occurrences


def windows(spark, snapshot, **schedule_kwargs):
    rows = with_windows(
        spark.sql(f"SELECT DATE '{snapshot}' AS snapshot"), Schedule(**schedule_kwargs)
    ).collect()
    return [(row.window_start, row.window_end) for row in rows]


@pytest.mark.parametrize(
    ("snapshot", "expected"),
    [
        ("2024-01-01", ["01-01 02-29", "03-01 04-30", "05-01 06-30"]),
        ("2024-06-16", ["06-16 07-31", "08-16 09-30", "10-16 11-30"]),
        ("2024-07-31", ["07-31 08-31", "09-30 10-31", "11-30 12-31", "01-30 02-28"]),
    ],
)
def test_default_window_boundaries(spark, snapshot, expected):
    assert [
        f"{start:%m-%d} {end:%m-%d}" for start, end in windows(spark, snapshot)
    ] == expected


@pytest.mark.parametrize("step_months", [1, 2, 4, 6])
def test_contiguous_windows_cover_horizon_without_gaps_or_overlaps(spark, step_months):
    date_ranges = windows(spark, "2024-07-31", step_months=step_months, contiguous=True)
    assert (date_ranges[0][0], date_ranges[-1][1]) == (
        date(2024, 7, 31),
        date(2025, 1, 30),
    )
    assert all(
        end + timedelta(1) == start for (_, end), (start, _) in pairwise(date_ranges)
    )


def test_windows_are_sized_from_latest_snapshot_covering_each_utc_day(spark):
    first_run = date(2024, 1, 1)
    planned_run = date(2024, 3, 1)
    # The later run's windows exclude 1 to 27 March, so only the first run has the high count for 5 March.
    daily_counts = {
        (first_run, 5): 250,
        (first_run, 30): 150,
        (SNAPSHOT, 30): 60,
        (SNAPSHOT, 31): 50,
        (planned_run, 9): 500,
    }
    listings = [
        {
            "snapshot": run,
            "start_date": day(number + 1),
            "starts_at": datetime.combine(day(number), time(23, 30)),
        }
        for (run, number), count in daily_counts.items()
        for _ in range(count)
    ]
    cities = make_df(
        spark,
        "city_settings",
        [{"city": "Nordvik", "is_active": True}, {"city": "Ås", "is_active": False}],
    )
    fitted_windows = fit_windows_to_limit(
        [planned_run],
        make_df(spark, "occurrences", occurrences(*listings)),
        cities,
        limit=200,
    )
    # No earlier run covers July or August, so those days use the observed daily average: 360 / 122, rounded up.
    assert_same_rows(
        fitted_windows.drop("snapshot", "city"),
        [
            (day(1), day(29), 250, 0, True),
            (day(30), date(2024, 7, 30), 200, 30, False),
            (date(2024, 7, 31), date(2024, 8, 31), 96, 32, False),
        ],
    )
