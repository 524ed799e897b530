"""Split a run's date range into windows to stay under the feed's per-request limit."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Schedule:
    """Date windows that start every `step_months` from the snapshot date, up to `horizon_months` ahead.

    Each window ends on the last day of the month before the next one starts, which leaves gaps unless the snapshot
    date is the first of a month. With `contiguous`, each window ends the day before the next one starts instead.
    """

    horizon_months: int = 6
    step_months: int = 2
    contiguous: bool = False

    def horizon(self, snapshot_date: Column) -> Column:
        """Return the exclusive end date of the horizon."""
        return F.add_months(snapshot_date, self.horizon_months)

    def windows(self, snapshot_date: Column) -> Column:
        """Return an array of (window_no, window_start, window_end, contiguous_end). End dates are inclusive.

        Each start date is derived from the previous one, so month-end clamping carries forward and can add a window.
        """
        horizon = self.horizon(snapshot_date)
        start = snapshot_date
        windows = []
        for window_no in range(self.horizon_months // self.step_months + 1):
            next_start = F.add_months(start, self.step_months)
            contiguous_end = F.date_sub(F.least(next_start, horizon), 1)
            end = (
                contiguous_end
                if self.contiguous
                else F.date_sub(F.trunc(next_start, "month"), 1)
            )
            window = F.struct(
                F.lit(window_no).alias("window_no"),
                start.alias("window_start"),
                end.alias("window_end"),
                contiguous_end.alias("contiguous_end"),
            )
            windows.append(F.when(start < horizon, window))
            start = next_start
        return F.array_compact(F.array(*windows))


DEFAULT_SCHEDULE = Schedule()
