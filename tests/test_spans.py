"""Tests for collapsing listings into spans, using hand-computed expected results."""

import pytest

from eventspans.functions.feed_json import ADULT_AUDIENCE as ADULT
from eventspans.functions.feed_json import FAMILY_AUDIENCE as FAMILY
from eventspans.operators.spans import build_spans, collapse_runs, collapse_variants
from eventspans.queries.common_sql import raw_spans_sql
from eventspans.schemas import SPAN_COLUMNS
from eventspans.sources.store import Archive
from tests.support import assert_same_rows, day, make_df, occurrences, run_sql


def make_spans(spark, *overrides, **options):
    aliases = make_df(
        spark, "venue_aliases", [{"raw_name": "Old Hall", "canonical": "Hall X"}]
    )
    return build_spans(
        make_df(spark, "occurrences", occurrences(*overrides)), aliases, **options
    )


def on(day_number, audience=ADULT, **overrides):
    return {
        "start_date": None if day_number is None else day(day_number),
        "audience_type": audience,
        **overrides,
    }


def test_consecutive_days_collapse_into_one_span_per_show(spark):
    days_by_show = {"Aria": [1, 2], "Brass": [5], "Cabaret": [7, 8]}
    spans = make_spans(
        spark,
        *(
            on(number, name=name)
            for name in days_by_show
            for number in days_by_show[name]
        ),
    )
    assert_same_rows(
        spans.select("name", "start_date", "end_date"),
        [
            ("Aria", day(1), day(2)),
            ("Brass", day(5), None),
            ("Cabaret", day(7), day(8)),
        ],
    )


@pytest.mark.parametrize(
    ("listings", "expected"),
    [
        pytest.param([on(1), on(1), on(2)], [(1, 2, ADULT)], id="second showing"),
        pytest.param(
            [on(-1), on(1)],
            [(-1, None, ADULT), (1, None, ADULT)],
            id="leap day missing",
        ),
        pytest.param([on(-1), on(0), on(1)], [(-1, 1, ADULT)], id="leap day listed"),
        pytest.param(
            [on(1), on(1, FAMILY), on(2), on(2, FAMILY)],
            [(1, None, ADULT), (1, None, FAMILY), (2, None, ADULT), (2, None, FAMILY)],
            id="two audiences a day break the run",
        ),
        pytest.param(
            [on(1), on(2, FAMILY), on(3)],
            [(1, 3, ADULT), (2, None, FAMILY)],
            id="another audience bridges",
        ),
        pytest.param(
            [on(1), on(2, latitude=None), on(3)],
            [(1, 3, ADULT)],
            id="a dropped listing still bridges",
        ),
        pytest.param([on(1, event_category=None)], [], id="no category"),
        pytest.param(
            [on(1), on(None), on(None)],
            [(1, None, ADULT), (None, None, ADULT)],
            id="undated",
        ),
    ],
)
def test_span_boundaries(spark, listings, expected):
    expected_rows = [
        (on(start)["start_date"], on(end)["start_date"], audience)
        for start, end, audience in expected
    ]
    assert_same_rows(
        make_spans(spark, *listings).select("start_date", "end_date", "audience_type"),
        expected_rows,
    )


def test_collapse_variants_handles_each_audience_independently(spark):
    listings = make_df(
        spark, "occurrences", occurrences(on(1), on(1, FAMILY), on(2, FAMILY), on(3))
    )
    assert_same_rows(
        collapse_variants(listings).select("start_date", "end_date", "audience_type"),
        [(day(1), None, ADULT), (day(3), None, ADULT), (day(1), day(2), FAMILY)],
    )


def test_venue_alias_splits_span_unless_names_are_cleaned_first(spark):
    listings = on(1), on(2, location='"Old Hall"')
    columns = "location", "start_date", "end_date"
    assert_same_rows(
        make_spans(spark, *listings).select(*columns),
        [("Hall X", day(1), None), ("Hall X", day(2), None)],
    )
    assert_same_rows(
        make_spans(spark, *listings, clean_first=True).select(*columns),
        [("Hall X", day(1), day(2))],
    )


def test_cleaning_preserves_inner_quotes_and_case_and_does_not_deduplicate(spark):
    spans = make_spans(
        spark,
        {"location": '""Hall "B" East""'},
        {"location": "old hall"},
        {"name": "🎭" * 50 + "a"},
        {"name": "🎭" * 50 + "b"},
    )
    assert_same_rows(
        spans.select("location", "name"),
        [
            ('Hall "B" East', "Revue"),
            ("old hall", "Revue"),
            ("Hall X", "🎭" * 50),
            ("Hall X", "🎭" * 50),
        ],
    )


@pytest.mark.parametrize("day_slices", [1, 3])
def test_spans_are_independent_of_day_slices_and_partitioning(
    spark, odd_dir, day_slices
):
    listings = Archive(spark, odd_dir)["occurrences"].repartition(7)
    expected = run_sql(
        odd_dir,
        f"SELECT {', '.join(SPAN_COLUMNS)} FROM ({raw_spans_sql('occurrences')})",
    )
    assert_same_rows(collapse_runs(listings, day_slices=day_slices), expected)
