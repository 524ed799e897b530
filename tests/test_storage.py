"""Tests for tables, CSV files, the database and the scratch directory."""

import csv
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import DEFAULT, patch

import pytest
from pyspark.sql import functions as F

from eventspans import scratch
from eventspans.plans.exports import (
    export_catalog,
    export_listings,
    read_catalog,
    read_exported_listings,
)
from eventspans.sources import files
from eventspans.sources.buckets import NUM_BUCKETS, BucketedTable
from eventspans.sources.store import Archive
from eventspans.sources.tables import UpsertTable, Table
from tests.support import Stopped, assert_same_rows, day, settings, stop_while_writing

SCHEMA = {"key": "string", "value": "int"}


def pairs(spark, **values):
    return spark.sql(f"VALUES {', '.join(map(str, values.items()))}").toDF(*SCHEMA)


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_interrupted_write_is_not_visible_to_readers(spark, tmp_path, write):
    table = Table(spark, str(tmp_path / "table"), SCHEMA)
    table.append(pairs(spark, a=1), tag="first")
    with stop_while_writing("table"):
        write(table, pairs(spark, b=2, c=3), tag="torn")
    assert table.last_tag() == "first"
    table.append(pairs(spark, d=4))
    assert_same_rows(table.read(), [("a", 1), ("d", 4)])


def test_replacing_table_from_itself_does_not_affect_readers_or_seed(spark, tmp_path):
    seed_path = str(tmp_path / "seed")
    pairs(spark, a=1).write.parquet(seed_path)
    table = Table(spark, str(tmp_path / "table"), SCHEMA, seed_path)
    table.append(pairs(spark, b=2))
    original_df = table.read()
    table.replace(original_df.withColumn("value", F.col("value") * 10))

    assert_same_rows(table.read(), [("a", 10), ("b", 20)])
    assert_same_rows(original_df, [("a", 1), ("b", 2)])
    assert_same_rows(spark.read.parquet(seed_path), [("a", 1)])


def test_append_rejects_mismatched_column_type(spark, tmp_path):
    with pytest.raises(ValueError, match="`value` int"):
        Table(spark, str(tmp_path), SCHEMA).append(pairs(spark, a="one"))


def test_upserts_replace_by_key_and_are_compacted(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], max_folders=2)
    for batch_id, rows in enumerate([{"a": 1, "b": 1}, {"a": 2}, {"c": 3}, {"c": 4}]):
        table.append(pairs(spark, **rows), tag=str(batch_id))
    assert_same_rows(table.read(), [("a", 2), ("b", 1), ("c", 4)])
    assert (len(table.folders()), table.last_tag()) == (2, "3")


def test_reexporting_month_overwrites_only_that_partition(spark, store_with, tmp_path):
    def export_and_read(months=(), **start_dates):
        events = [
            {"id": event_id, "start_date": start_date}
            for event_id, start_date in start_dates.items()
        ]
        export_catalog(store_with(event_facts=events), str(tmp_path), months)
        return spark.read.parquet(str(tmp_path)).selectExpr("id", "left(month, 7)")

    export_and_read(march=day(1), april=day(40), undated=None)
    updated_df = export_and_read(
        ["2024-03", "undated"], new_march=day(2), new_april=day(41)
    )
    assert_same_rows(updated_df, [("new_march", "2024-03"), ("april", "2024-04")])
    assert_same_rows(export_and_read(may=day(70)), [("may", "2024-05")])
    assert [path.name for path in tmp_path.glob("month=*")] == ["month=2024-05"]
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)).count()
        == 1
    )


@pytest.mark.parametrize("moves", range(4))
def test_export_interrupted_between_moves_loses_no_partitions(
    spark, store_with, tmp_path, moves
):
    def make_store(**starts):
        return store_with(
            event_facts=[
                {"id": event_id, "start_date": start}
                for event_id, start in starts.items()
            ]
        )

    output_path = str(tmp_path)
    export_catalog(make_store(march=day(1), april=day(40)), output_path)
    with patch.object(
        files, "move", wraps=files.move, side_effect=[DEFAULT] * moves + [Stopped]
    ):
        with pytest.raises(Stopped):
            export_catalog(make_store(new_march=day(2), may=day(70)), output_path)
    assert_same_rows(
        read_catalog(spark, output_path).select("id"), [("new_march",), ("may",)]
    )

    export_catalog(make_store(undated=None), output_path, ["undated"])
    assert_same_rows(
        spark.read.parquet(output_path).select("id"),
        [("new_march",), ("may",), ("undated",)],
    )


def test_bucketed_upsert_minimizes_rows_written(spark, tmp_path):
    expected = dict.fromkeys(range(20 * NUM_BUCKETS), "seed")
    spark.createDataFrame(expected.items(), "id long, value string").write.parquet(
        seed_path := str(tmp_path / "seed")
    )
    table = BucketedTable(
        spark, str(tmp_path / "table"), {"id": "bigint", "value": "string"}, seed_path
    )

    def upsert(value: str, *ids: int) -> list[tuple[str, int]]:
        previous_version = table.edition()
        updates = [(row_id, value, "note") for row_id in ids]
        table.upsert(
            spark.createDataFrame(updates, "id long, value string, note string")
        )
        expected.update(dict.fromkeys(ids, value))
        assert_same_rows(table.read(), expected.items())
        new_writes = [
            write for write in table.writes() if write.number > previous_version
        ]
        return [
            (write.kind.partition("-")[0], spark.read.parquet(write.folder).count())
            for write in new_writes
        ]

    bucket_size = (
        table.read()
        .filter(
            f"pmod(xxhash64(id), {NUM_BUCKETS}) = pmod(xxhash64(-1L), {NUM_BUCKETS})"
        )
        .count()
        + 1
    )
    assert upsert("none") == []
    assert upsert("new", -1, -2) == [("append", 2)]
    with stop_while_writing("table"):
        upsert("torn", 7, -9)
    assert upsert("changed", -1) == [("buckets", bucket_size)]
    assert upsert("again", -1, -3) == [("buckets", bucket_size + 1)]
    assert upsert("several", -3, *range(40))[0][1] < len(expected) / 5
    assert upsert("most", *range(0, len(expected), 9)) == [("full", len(expected))]


def test_csv_export_is_globally_sorted_in_filename_order(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "csv"
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "200",
        },
    ):
        export_listings(Archive(spark, odd_dir)["occurrences"], str(output_dir))
    records, paths = [], sorted(output_dir.glob("*.csv"))
    for path in paths:
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)

    assert len(paths) > 10
    assert [record["city"] for record in records] == sorted(
        record["city"] for record in records
    )
    numbered_df = read_exported_listings(spark, str(output_dir)).select("row_no", "seq")
    assert_same_rows(
        numbered_df,
        [(row_no, int(record["seq"])) for row_no, record in enumerate(records, 1)],
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={scratch.CHECKPOINT_DIR_KEY: str(tmp_path)},
        sparkContext=spark.sparkContext,
    )
    assert Path(scratch.new_scratch_path(session, "rows")).is_relative_to(tmp_path)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_dir(session)
