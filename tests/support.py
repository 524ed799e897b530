"""Test helpers for building small tables and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from eventspans.functions.feed_json import ADULT_AUDIENCE
from eventspans.schemas import TABLES, to_ddl
from eventspans.sources.tables import SUCCESS_MARKER_KEY, Table

SNAPSHOT = date(2024, 1, 28)
AS_OF = datetime(2024, 2, 4, 3, 0)
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-03-01."""
    return date(2024, 2, 29) + timedelta(number)


def occurrences(*overrides: dict) -> list[dict]:
    """Build one occurrence row per dict in `overrides`, using default values and an increasing `seq`."""
    defaults = {
        "snapshot": SNAPSHOT,
        "city": "Nordvik",
        "event_category": "Music",
        "location": "Hall X",
        "name": "Revue",
        "start_date": day(1),
        "audience_type": ADULT_AUDIENCE,
        "latitude": "59.9",
        "longitude": "10.7",
        "country": "NO",
    }
    return [
        defaults | {"seq": seq} | override for seq, override in enumerate(overrides)
    ]


def make_json_listing(
    name: str = "Revue", on: object = day(1), venue: str = "Hall X", **overrides: object
) -> dict:
    """Build a synthetic listing in the feed's JSON format."""
    return {
        "name": name,
        "dates": {"start": {"localDate": str(on)}},
        "classifications": [{"family": False, "segment": {"name": "Music"}}],
        "_embedded": {
            "venues": [
                {"name": venue, "location": {"latitude": "59.9", "longitude": "10.7"}}
            ]
        },
    } | overrides


def make_page_body(listings: list, total_pages: int = 1) -> str:
    return json.dumps(
        {"_embedded": {"events": listings}, "page": {"totalPages": total_pages}}
    )


def response(request_id: int, page: int, body: str | None, **overrides: object) -> dict:
    defaults = {
        "snapshot": SNAPSHOT,
        "window_start": SNAPSHOT,
        "city": "Nordvik",
        "fetched_at": AS_OF,
        "status": 200,
    }
    return defaults | {"request_id": request_id, "page": page, "body": body} | overrides


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
        ),
    )


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` with the declared schema of table `name`. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), to_ddl(TABLES[name]))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to `folder` as Parquet, empty unless rows are given for it."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to 10 significant digits for cross-engine comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(_normalize_value(value) for value in row) for row in rows)


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    if unexpected or missing:
        raise AssertionError(
            f"{unexpected.total()} surplus rows such as {list(unexpected)[:3]}, "
            f"{missing.total()} lacking such as {list(missing)[:3]}"
        )


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_while_writing(table_name: str) -> Iterator[None]:
    """Interrupt the first write to `table_name`, leaving partial data without a success marker; assert the block fails."""
    original_write = Table._write

    def write_partial_and_fail(table: Table, df: DataFrame, folder: str) -> DataFrame:
        if not table.path.endswith(table_name):
            return original_write(table, df, folder)
        df.limit(1).write.option(SUCCESS_MARKER_KEY, False).parquet(folder)
        raise Stopped

    with patch.object(Table, "_write", write_partial_and_fail), pytest.raises(
        (Stopped, StreamingQueryException)
    ) as exc_info:
        yield
    assert "Stopped" in repr(exc_info.value) + str(exc_info.value)
