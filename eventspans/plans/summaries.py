"""Summary tables over the listings archive, updated incrementally by snapshot."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventspans.operators.dimensions import with_location
from eventspans.operators.history import HISTORY_SCHEMA, build_history, extend_history
from eventspans.operators.identity import REGISTER_SCHEMA, identify_shows
from eventspans.operators.sketches import SERIES_SKETCH_SCHEMA, series_sketches
from eventspans.schemas import Tables
from eventspans.sources.tables import PartitionedTable, Table


def history_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, HISTORY_SCHEMA)


def write_history(
    occurrences: DataFrame, snapshots: Sequence[date], output: str
) -> None:
    """Rebuild the history table from scratch for the given `snapshots`."""
    latest_tag = max(snapshots).isoformat() if snapshots else None
    history_table(occurrences.sparkSession, output).replace(
        build_history(occurrences, snapshots), tag=latest_tag
    )


def record_snapshot(occurrences: DataFrame, snapshot: date, output: str) -> None:
    """Merge the next `snapshot` into the history table. Merging the latest snapshot again is a no-op."""
    table = history_table(occurrences.sparkSession, output)
    snapshot_tag = snapshot.isoformat()
    latest_tag = table.last_tag() or ""
    if snapshot_tag < latest_tag:
        raise ValueError(
            f"the history has reached {latest_tag}; rebuild it to take in {snapshot_tag}"
        )
    if snapshot_tag > latest_tag:
        table.replace(
            extend_history(table.read(), occurrences, snapshot), tag=snapshot_tag
        )


def store_series_sketches(occurrences: DataFrame, output: str) -> DataFrame:
    """Overwrite the sketch partitions for the snapshots in `occurrences`, and return the full sketch table."""
    table = PartitionedTable(
        occurrences.sparkSession, output, SERIES_SKETCH_SCHEMA, "snapshot"
    )
    table.replace_partitions(series_sketches(occurrences))
    return table.read()


def show_registry_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, REGISTER_SCHEMA)


def reconcile_shows(
    occurrences: DataFrame, tables: Tables, registry_path: str
) -> DataFrame:
    """Return every performance with its show id, and persist the ids at `registry_path` for later runs."""
    table = show_registry_table(occurrences.sparkSession, registry_path)
    events = with_location(tables["event_facts"], tables["venues"], tables["cities"])
    shows = identify_shows(occurrences, tables["venue_aliases"], events, table.read())
    table.replace(shows.register)
    return shows.performances
