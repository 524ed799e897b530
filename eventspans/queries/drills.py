"""Fault injection helpers that crash a job mid-run to verify that it completes after a restart."""

from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame

from eventspans.sources.feed import Feed
from eventspans.sources.store import Store
from eventspans.sources.tables import Table


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def make_crash_once_feed(feed: Feed) -> Feed:
    """Wrap `feed` so that it raises `SimulatedCrash` once, on the second batch of requests."""
    batch_counter = count(1)

    def crash_once_feed(requests: DataFrame) -> DataFrame:
        if next(batch_counter) == 2:
            raise SimulatedCrash
        return feed(requests)

    return crash_once_feed


@dataclass(frozen=True)
class CrashOnceStore(Store):
    """A store whose first load crashes after writing events but before linking them to restaurants."""

    visits: Iterator[int] = field(default_factory=count)

    def table(self, name: str) -> Table:
        if name == "event_restaurants" and next(self.visits) == 0:
            raise SimulatedCrash
        return super().table(name)


def run_with_restarts[Result](job: Callable[[], Result]) -> Result:
    """Run `job`, restarting it after each simulated crash as a scheduler would."""
    while True:
        with suppress(SimulatedCrash):
            return job()
