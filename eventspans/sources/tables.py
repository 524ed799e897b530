"""Versioned Parquet tables with atomic writes.

Every write goes to a new numbered directory, such as `00000007.append`, and is committed once Spark adds its `_SUCCESS`
marker. Incomplete writes are never read, and files are never modified or deleted, so concurrent readers are
unaffected and no atomic rename is needed. Each table supports one writer at a time.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventspans.schemas import Schema, to_ddl
from eventspans.sources import files

SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Write(NamedTuple):
    number: int
    kind: str
    tag: str
    folder: str


class _Versions:
    """Base class that manages a table's numbered version directories."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.path = path
        self.schema = schema

    def writes(self) -> Iterator[Write]:
        """Yield the committed writes, newest first."""
        for name in reversed(files.list_names(self.spark, self.path)):
            if files.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                version, kind, *tag = name.split(".", 2)
                yield Write(int(version), kind, "".join(tag), f"{self.path}/{name}")

    def _next_number(self) -> int:
        return (
            max(
                (
                    int(name.split(".")[0])
                    for name in files.list_names(self.spark, self.path)
                ),
                default=0,
            )
            + 1
        )

    def next_folder(self, kind: str, tag: str | None = None) -> str:
        """Return the output directory for the next write."""
        return f"{self.path}/{self._next_number():08d}.{kind}" + (
            f".{tag}" if tag else ""
        )

    def _check(self, df: DataFrame) -> None:
        missing_columns = dict(self.schema.items() - set(df.dtypes))
        if missing_columns:
            raise ValueError(
                f"rows for {self.path} lack the columns {to_ddl(missing_columns)}"
            )

    def _empty(self) -> DataFrame:
        return self.spark.sql(
            f"SELECT inline(CAST(array() AS array<struct<{to_ddl(self.schema)}>>)) LIMIT 0"
        )


class Table(_Versions):
    """A table that supports appends and full overwrites.

    `seed` is the path of existing Parquet data to use as the initial contents. It is read in place and never modified.
    Written rows may have columns outside the schema, such as change metadata. These are returned by the write but
    not by `read`. A `tag` identifies a write, so that a restarted job can check whether it was committed.
    Appends are compacted into one full version whenever a reader would have to open more than `max_folders`.

    Full versions are sorted globally by `clustered_by`, and appends within each file, so filters on that column can
    skip files and pages using Parquet statistics. Ties are broken by hash to spread skewed values across files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        seed: str | None = None,
        max_folders: int = 256,
        clustered_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.seed = seed
        self.max_folders = max_folders
        self.clustered_by = clustered_by

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the returned DataFrame."""
        return self._scan(self.folders())

    def appended_since(
        self, version: int, ignoring: str | None = None
    ) -> DataFrame | None:
        """Return the rows appended after `version`, or None if existing rows may have changed since then.

        Non-append writes tagged `ignoring` are skipped, and their changes are not reflected in the result.
        """
        newer_writes = list(
            takewhile(lambda write: write.number > version, self.writes())
        )
        if any(
            write.kind != "append" and write.tag != ignoring for write in newer_writes
        ):
            return None
        return self._scan(
            [write.folder for write in newer_writes if write.kind == "append"]
        )

    def appended_under(self, tag_prefix: str) -> DataFrame:
        """Return the rows appended with a tag starting with `tag_prefix`, as originally written."""
        appends = (write for write in self.writes() if write.kind == "append")
        return self._scan(
            [write.folder for write in appends if write.tag.startswith(tag_prefix)]
        )

    def folders(self) -> list[str]:
        """Return the active directories: the latest full version and all subsequent writes."""
        active_folders = []
        for write in self.writes():
            active_folders.append(write.folder)
            if write.kind == "full":
                return active_folders
        return [*active_folders, self.seed] if self.seed else active_folders

    def edition(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return next((write.number for write in self.writes()), 0)

    def tags(self) -> Iterator[str]:
        """Return the tags of committed writes, newest first."""
        return (write.tag for write in self.writes() if write.tag)

    def last_tag(self) -> str | None:
        return next(self.tags(), None)

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append `df` and return its rows read back from storage."""
        df = df.sortWithinPartitions(self.clustered_by) if self.clustered_by else df
        written_df = self._write(df, self.next_folder("append", tag))
        if (
            self._next_number() > self.max_folders
            and len(self.folders()) > self.max_folders
        ):
            self.replace(self.read())
        return written_df

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table and return the rows read back from storage. `df` may be derived from the table itself."""
        return self._write(self._clustered(df), self.next_folder("full", tag))

    def _clustered(self, df: DataFrame) -> DataFrame:
        return (
            df.sort(self.clustered_by, F.xxhash64(*self.schema))
            if self.clustered_by
            else df
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(self.schema)).parquet(*folders)
            if folders
            else self._empty()
        )

    def _write(self, df: DataFrame, folder: str) -> DataFrame:
        self._check(df)
        df.write.option(SUCCESS_MARKER_KEY, True).parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)


class UpsertTable(Table):
    """A merge-on-read table in which appended rows supersede all older rows with the same key.

    An upsert writes only the incoming rows, and a reader skips at most `max_folders` stale versions of a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: list[str],
        max_folders: int = 16,
    ):
        super().__init__(
            spark, path, schema | {"_version": "int"}, max_folders=max_folders
        )
        self.keys = keys

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the latest rows for each key, optionally restricted to the keys in `only`."""
        df = super().read()
        if only is not None:
            df = df.join(only.select(*self.keys).distinct(), self.keys, "left_semi")
        latest_version = F.max("_version").over(Window.partitionBy(*self.keys))
        return (
            df.withColumn("_newest", latest_version)
            .filter("_version = _newest")
            .drop("_version", "_newest")
        )

    def _write(self, df: DataFrame, folder: str) -> DataFrame:
        return (
            super()
            ._write(df.withColumn("_version", F.lit(self._next_number())), folder)
            .drop("_version")
        )


class PartitionedTable(_Versions):
    """A table partitioned by `column`, with dynamic partition overwrite semantics."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema, column: str):
        super().__init__(spark, path, schema)
        self.column = column

    def folders(self) -> dict[str, list[str]]:
        """Return the active partition directories, grouped by version directory."""
        seen: set[str] = set()
        active_folders = {}
        for *_, version_dir in self.writes():
            unseen_partitions = [
                part
                for part in files.list_names(self.spark, version_dir)
                if part not in seen
            ]
            seen.update(unseen_partitions)
            if unseen_partitions:
                active_folders[version_dir] = [
                    f"{version_dir}/{part}" for part in unseen_partitions
                ]
        return active_folders

    def values(self) -> list[str]:
        """Return the partition values as they appear in the directory names."""
        return [
            folder.rpartition("=")[2]
            for folders in self.folders().values()
            for folder in folders
        ]

    def read(self) -> DataFrame:
        version_dfs = [
            self.spark.read.schema(to_ddl(self.schema))
            .option("basePath", version_dir)
            .parquet(*folders)
            for version_dir, folders in self.folders().items()
        ]
        return reduce(DataFrame.unionByName, version_dfs, self._empty())

    def read_partition(self, value: object) -> DataFrame:
        """Read the latest version of the partition for `value`, without opening older writes."""
        for *_, version_dir in self.writes():
            if files.exists(
                self.spark, folder := f"{version_dir}/{self.column}={value}"
            ):
                return (
                    self.spark.read.schema(to_ddl(self.schema))
                    .option("basePath", version_dir)
                    .parquet(folder)
                )
        return self._empty()

    def replace_partitions(self, df: DataFrame, clear: Iterable[object] = ()) -> None:
        """Overwrite the partitions present in `df`. Those in `clear` are overwritten even if they receive no rows."""
        self._check(df)
        folder = self.next_folder("partitions")
        for value in clear:
            files.make_dir(self.spark, f"{folder}/{self.column}={value}")
        df.write.option(SUCCESS_MARKER_KEY, True).partitionBy(self.column).mode(
            "append"
        ).parquet(folder)
