"""Holding many tasks together to one rate of calls.

The tasks share no clock and do not talk to each other. The calls allowed per second are dealt out among them in whole
numbers beforehand, and each task keeps to its own share with a token bucket.
"""

import time
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class RateLimit:
    """At most `per_second` calls in any second. Above one, a fraction is rounded down."""

    per_second: float

    def __post_init__(self):
        if not 0 < self.per_second < float("inf"):
            raise ValueError("the rate must be a positive number of calls per second")

    def tasks(self, wanted: int) -> int:
        """How many of the `wanted` tasks can have a share."""
        return min(wanted, self._tokens)

    def bucket(self, task: int, tasks: int) -> "TokenBucket":
        """The share of one `task`, numbered from 0."""
        return TokenBucket(
            len(range(task, self._tokens, tasks)), period=max(1 / self.per_second, 1)
        )

    @property
    def _tokens(self) -> int:
        return max(int(self.per_second), 1)


class TokenBucket:
    """Each call takes one of `tokens`, which comes back `period` seconds after the call has ended.

    However long a call is under way, the far side thus sees no more than `tokens` of them in a period. Tokens are
    handed out at even intervals, the first after one interval, so a task that takes over from another adds no burst.
    """

    def __init__(self, tokens: int, period: float):
        self._period = period
        self._interval = period / tokens
        self._returns = deque(maxlen=tokens)
        self._next_start = time.monotonic() + self._interval

    def call[Result](
        self, function: Callable[..., Result], *arguments: object
    ) -> Result:
        """Wait for a token, and then call `function`. A call that raises has used its token too."""
        ready = self._next_start
        if len(self._returns) == self._returns.maxlen:
            ready = max(ready, self._returns[0])
        time.sleep(max(ready - time.monotonic(), 0))
        self._next_start = time.monotonic() + self._interval
        try:
            return function(*arguments)
        finally:
            self._returns.append(time.monotonic() + self._period)
