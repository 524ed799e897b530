"""Tests that landed responses are compressed and round-trip unchanged. All responses are synthetic."""

import gzip

from eventspans.sources.landing import LandingZone
from tests.support import (
    assert_same_rows,
    make_df,
    make_json_listing,
    make_page_body,
    response,
)


def test_landing_writes_small_gzip_files_and_also_reads_uncompressed_files(
    spark, tmp_path
):
    rows = [
        response(number, 0, make_page_body([make_json_listing(f"Révue {number}")] * 3))
        for number in range(4500)
    ]
    responses = make_df(spark, "feed_pages", rows)
    landing = LandingZone(spark, str(tmp_path))
    landing.land(responses.coalesce(1))
    files = list(tmp_path.glob("pages/*/part-*"))
    assert (
        sum(file.stat().st_size for file in files)
        < sum(len(row["body"]) for row in rows) / 10
    )
    assert len(files) == 3
    assert_same_rows(landing.pages().select(*responses.columns), responses)

    for file in files:
        file.with_suffix("").write_bytes(gzip.decompress(file.read_bytes()))
    assert_same_rows(
        landing.pages().select(*responses.columns), responses.union(responses)
    )
