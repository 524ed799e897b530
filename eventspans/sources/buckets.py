"""Hash-bucketed Parquet table that supports upserts without a full rewrite."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventspans.scratch import materialize
from eventspans.sources.tables import Table, Write

NUM_BUCKETS = 256

_PARTIAL_WRITE_PREFIX = "buckets-"


class BucketedTable(Table):
    """A table that is hash-bucketed by `id` and supports overwriting individual buckets.

    A partial overwrite encodes its buckets as a bitmask in the directory name, and readers exclude those buckets from
    all older directories. Like any other write, it produces a single directory and is therefore atomic.
    """

    def read(self) -> DataFrame:
        overwritten_mask = 0
        folders_by_mask = defaultdict(list)
        masks = {
            write.folder: _parse_bucket_mask(write) for write in self._partial_writes()
        }
        for folder in self.folders():
            folders_by_mask[overwritten_mask].append(folder)
            overwritten_mask |= masks.get(folder, 0)
        current_df = self._scan(folders_by_mask.pop(0, []))
        older_dfs = (
            self._scan(folders).filter(~_in_buckets(mask))
            for mask, folders in folders_by_mask.items()
        )
        return reduce(DataFrame.union, older_dfs, current_df)

    def upsert(self, updates_df: DataFrame, tag: str | None = None) -> DataFrame:
        """Upsert `updates_df` by `id` and return the materialized updates.

        Only new rows and the buckets containing updated rows are written, so an empty input writes nothing. Falls back
        to a full overwrite once readers would have to skip more than half a table's worth of stale rows.
        """
        updates_df = materialize(updates_df)
        existing_df = self.read()
        matched_buckets = (
            existing_df.join(updates_df, "id", "left_semi")
            .select(_bucket_id())
            .distinct()
            .collect()
        )
        mask = sum(1 << bucket for (bucket,) in matched_buckets)
        upserts_df = updates_df.select(*self.schema)
        unchanged_df = existing_df.join(updates_df, "id", "left_anti")
        if not mask:
            if not updates_df.isEmpty():
                self.append(upserts_df, tag)
        elif (
            2
            * sum(
                m.bit_count()
                for m in [mask, *map(_parse_bucket_mask, self._partial_writes())]
            )
            > NUM_BUCKETS
        ):
            self.replace(unchanged_df.unionByName(upserts_df), tag)
        else:
            self._write(
                unchanged_df.filter(_in_buckets(mask)).unionByName(upserts_df),
                self.next_folder(f"{_PARTIAL_WRITE_PREFIX}{mask:x}", tag),
            )
        return updates_df

    def fill(
        self, updates_df: DataFrame, columns: Sequence[str], tag: str | None = None
    ) -> DataFrame:
        """Upsert rows with backfilled `columns`. The table has a single writer, so the stored values are still null."""
        return self.upsert(updates_df, tag)

    def _partial_writes(self) -> list[Write]:
        active_writes = takewhile(lambda write: write.kind != "full", self.writes())
        return [
            write
            for write in active_writes
            if write.kind.startswith(_PARTIAL_WRITE_PREFIX)
        ]


def _bucket_id() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(NUM_BUCKETS))


def _in_buckets(mask: int) -> Column:
    """Test whether a row's bucket is set in `mask`. A single literal lets Spark reuse generated code across masks."""
    return (
        F.substr(
            F.lit(f"{mask:0{NUM_BUCKETS}b}"),
            (NUM_BUCKETS - _bucket_id()).cast("int"),
            F.lit(1),
        )
        == "1"
    )


def _parse_bucket_mask(write: Write) -> int:
    return int(write.kind.removeprefix(_PARTIAL_WRITE_PREFIX), 16)
