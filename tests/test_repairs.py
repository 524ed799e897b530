"""Tests that repairs and summaries are idempotent and safe to interrupt between writes."""

import pytest

from eventspans.operators.history import build_history
from eventspans.operators.snapshots import snapshot_days
from eventspans.operators.spans import build_spans
from eventspans.plans import summaries
from eventspans.plans.load import load_spans
from eventspans.sources.store import Archive
from eventspans.sources.tables import Table
from tests.support import assert_same_rows, day, occurrences

EVENT = {
    "name": "Revue",
    "event_category_id": "k",
    "location_id": "v1",
    "start_date": day(1),
}


def test_incremental_history_matches_full_rebuild(spark, odd_dir, tmp_path):
    listings = Archive(spark, odd_dir)["occurrences"]
    output_dir = str(tmp_path)
    snapshots = snapshot_days(listings)
    for snapshot in [*snapshots, snapshots[-1]]:
        summaries.record_snapshot(listings, snapshot, output_dir)
    assert_same_rows(
        summaries.history_table(spark, output_dir).read(),
        build_history(listings, snapshots),
    )
    with pytest.raises(ValueError, match="rebuild"):
        summaries.record_snapshot(listings, snapshots[0], output_dir)
