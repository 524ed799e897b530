"""Date-clustered table that supports updating recent rows without reading or rewriting older ones."""

from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventspans.sources.tables import Table

# Each overwritten date range adds a scan to the read plan, so fall back to a full overwrite beyond this limit.
MOST_PERIODS = 16

_PARTIAL = "days_"

# An inclusive date range, in days since the Unix epoch.
Period = tuple[int, int]


class DateClusteredTable(Table):
    """A table that is clustered by the date column `clustered_by` and supports overwriting a single date range.

    A partial overwrite encodes its range in the directory name, and readers exclude that range from all older
    directories with a pushed-down filter. Like any other write, it produces a single directory and is therefore atomic.
    """

    def read(self) -> DataFrame:
        periods = self._periods()
        overwritten = ()
        folders_by_exclusions = defaultdict(list)
        for folder in self.folders():
            folders_by_exclusions[overwritten].append(folder)
            if folder in periods:
                overwritten += (periods[folder],)
        current_df = self._scan(folders_by_exclusions.pop((), []))
        older_dfs = (
            reduce(self._outside, exclusions, self._scan(folders))
            for exclusions, folders in folders_by_exclusions.items()
        )
        return reduce(DataFrame.union, older_dfs, current_df)

    def rewrite(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        tag: str | None = None,
    ) -> DataFrame:
        """Apply `transform` to the date range spanned by `affected_df` and return the rows read back from storage.

        `transform` may update or drop rows, but must not change their dates. Nothing is written if `affected_df` is
        empty, and a null date in it triggers a full overwrite.
        """
        day = F.unix_date(self.clustered_by)
        min_day, max_day, null_count = affected_df.select(
            F.min(day), F.max(day), F.count_if(day.isNull())
        ).first()
        if min_day is None and not null_count:
            return transform(self._empty())
        if null_count or len(self._periods()) >= MOST_PERIODS:
            return self.replace(transform(self.read()), tag)
        updated_df = transform(self.read().filter(self._within((min_day, max_day))))
        return self._write(
            self._clustered(updated_df),
            self.next_folder(f"{_PARTIAL}{min_day}_{max_day}", tag),
        )

    def _periods(self) -> dict[str, Period]:
        """Return the date ranges overwritten since the last full version, keyed by directory."""
        active_writes = takewhile(lambda write: write.kind != "full", self.writes())
        partial_writes = (
            write for write in active_writes if write.kind.startswith(_PARTIAL)
        )
        return {
            write.folder: tuple(map(int, write.kind.removeprefix(_PARTIAL).split("_")))
            for write in partial_writes
        }

    def _within(self, period: Period) -> Column:
        return F.col(self.clustered_by).between(
            *(F.date_from_unix_date(F.lit(day)) for day in period)
        )

    def _outside(self, rows: DataFrame, period: Period) -> DataFrame:
        return rows.filter(F.col(self.clustered_by).isNull() | ~self._within(period))
