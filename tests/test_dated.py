"""Tests that corrections to stored events rewrite only the affected date range."""

from datetime import date

from pyspark.sql import functions as F
from eventspans.operators.spans import build_spans
from eventspans.sources import dated
from eventspans.sources.dated import DateClusteredTable
from tests.support import assert_same_rows, day, stop_while_writing

SHOW = {"name": "Revue", "event_category_id": "k", "location_id": "v"}
HISTORY_TABLES = {
    "cities": [{"id": "c", "name": "Nordvik"}],
    "categories": [{"id": "k", "name": "Music"}],
    "venues": [
        {"id": "v", "name": "Hall X", "cities_id": "c"},
        {"id": "w", "name": "Old Hall", "cities_id": "c"},
    ],
    "venue_aliases": [{"raw_name": "Old Hall", "canonical": "Hall X"}],
    "restaurants": [{"id": "r", "name": "Sentrum", "city": "Nordvik"}],
    "city_settings": [{"city": "Nordvik", "is_active": True, "restaurant": "Sentrum"}],
    "event_facts": [
        SHOW | {"id": str(number), "start_date": day(number)}
        for number in range(-998, 2)
    ],
}


def count_last_written_rows(store) -> int:
    return store.spark.read.parquet(
        next(store.table("event_facts").writes()).folder
    ).count()


def test_reads_are_consistent_after_overlapping_rewrites_and_appends(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dated, "MOST_PERIODS", 3)
    table = DateClusteredTable(
        spark,
        str(tmp_path / "table"),
        {"day": "date", "value": "int"},
        clustered_by="day",
    )
    expected = []

    def append(*days):
        expected.extend(rows := [(d, 0) for d in days])
        table.append(spark.createDataFrame(rows, "day date, value int"))

    def increment_values(*days) -> list[tuple[str, int]]:
        is_selected = F.coalesce(
            F.col("day").isin([d for d in days if d]), F.lit(None in days)
        )
        previous_version = table.edition()
        new_value = F.col("value") + is_selected.cast("int")
        table.rewrite(
            table.read().filter(is_selected),
            lambda df: df.withColumn("value", new_value),
        )
        expected[:] = [(d, count + (d in days)) for d, count in expected]
        assert_same_rows(table.read(), expected)
        new_writes = [
            write for write in table.writes() if write.number > previous_version
        ]
        return [
            (write.kind.partition("_")[0], spark.read.parquet(write.folder).count())
            for write in new_writes
        ]

    append(None, pre_epoch_date := date(1969, 7, 1), *map(day, range(10)))
    assert increment_values(day(99)) == []
    assert increment_values(day(2), day(5)) == [("days", 4)]
    append(day(5), None)
    with stop_while_writing("table"):
        increment_values(day(0), day(9))
    assert increment_values(day(4), day(6)) == [("days", 4)]
    assert increment_values(pre_epoch_date) == [("days", 1)]
    assert increment_values(day(1)) == [("full", 14)]
    assert increment_values(None, day(1)) == [("full", 14)]
