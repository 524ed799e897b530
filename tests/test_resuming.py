"""Tests for rate limiting and resuming interrupted requests. The feed and all its responses are synthetic."""

import time
from functools import partial
from random import Random
from types import SimpleNamespace

import pytest

from eventspans.plans import resuming
from eventspans.sources import pacing
from eventspans.sources.feed import REQUEST_COLUMNS, Response, crawl, live_feed
from eventspans.sources.landing import LandingZone
from eventspans.sources.pacing import RateLimit
from tests.support import make_df, make_json_listing, make_page_body, response


def make_requests(spark, count: int):
    return make_df(
        spark,
        "feed_pages",
        [response(request_id, 0, None) for request_id in range(count)],
    ).select(*REQUEST_COLUMNS)


def max_calls_in_window(timestamps: list[float], window_seconds: float = 1) -> int:
    return max(
        sum(start <= ts < start + window_seconds - 1e-9 for ts in timestamps)
        for start in timestamps
    )


@pytest.mark.parametrize(
    ("per_second", "wanted"), [(0.25, 4), (1, 4), (5, 3), (7.9, 2), (40, 8)]
)
def test_buckets_respect_global_rate_limit_with_variable_latency(
    monkeypatch, per_second, wanted
):
    now = [0.0]
    rng = Random(1)
    arrival_times = []
    rate_limit = RateLimit(per_second)

    def fake_sleep(seconds):
        now[0] += seconds

    def fake_request():
        fake_sleep(rng.choice([0, 0, 0, 0.2]))
        arrival_times.append(now[0])

    monkeypatch.setattr(
        pacing, "time", SimpleNamespace(monotonic=lambda: now[0], sleep=fake_sleep)
    )
    for task in range(rate_limit.tasks(wanted)):
        now[0] = 0.0
        bucket = rate_limit.bucket(task, rate_limit.tasks(wanted))
        while now[0] < 30:
            bucket.call(fake_request)
    assert max_calls_in_window(arrival_times, max(1 / per_second, 1)) <= max(
        per_second, 1
    )
    assert len(arrival_times) > 0.75 * 30 * per_second


def test_rate_limit_prevents_feed_throttling(spark, tmp_path):
    def fetch(call_log, request, page):
        now = time.time()
        with call_log.open("a") as file:
            file.write(f"{now}\n")
        recent_calls = sum(
            now - 1 < float(ts) <= now for ts in call_log.read_text().split()
        )
        return Response(429 if recent_calls > 15 else 200, "{}")

    for name, rate_limit, expected_statuses in [
        ("unpaced", None, {200, 429}),
        ("paced", RateLimit(15), {200}),
    ]:
        landing = LandingZone(spark, str(tmp_path / name))
        feed = live_feed(
            partial(fetch, tmp_path / f"{name}.calls"), connections=4, rate=rate_limit
        )
        crawl(
            make_requests(spark, 70), feed, landing, instalments=2 if rate_limit else 1
        )
        assert {row.status for row in landing.pages().collect()} == expected_statuses


@pytest.mark.parametrize("per_second", [0, -1, float("inf"), float("nan")])
def test_rate_limit_rejects_non_positive_or_non_finite_rate(per_second):
    with pytest.raises(ValueError):
        RateLimit(per_second)


GOOD, LONGER = (
    Response(200, make_page_body([make_json_listing()], total)) for total in (4, 5)
)
EMPTY = Response(200, "{}")
BROKEN = Response(200, "[]")
FAILED = Response(504, GOOD.body)


@pytest.mark.parametrize(
    ("total_pages", "answers", "asked"),
    [
        pytest.param(4, [GOOD] * 3, "1.2 2.1 3.1", id="up to the declared count"),
        pytest.param(
            4, [None, BROKEN, GOOD, GOOD, GOOD], "1.2 1.3 1.4 2.1 3.1", id="a third try"
        ),
        pytest.param(
            4,
            [FAILED] * 3 + [GOOD, EMPTY],
            "1.2 1.3 1.4 2.1 3.1",
            id="past a broken page",
        ),
        pytest.param(
            9, [EMPTY] + [FAILED] * 3, "1.2 2.1 2.2 2.3", id="two misses in a row"
        ),
        pytest.param(
            None, [LONGER, GOOD, GOOD, GOOD], "1.2 2.1 3.1 4.1", id="the largest count"
        ),
        pytest.param(None, [FAILED] * 3, "1.2 1.3 1.4", id="no count"),
    ],
)
def test_pagination_with_retries(total_pages, answers, asked):
    request, answers = {
        "first_page": 1,
        "earlier_attempts": 1,
        "total_pages": total_pages,
    }, iter(answers)
    rows = resuming.page_persistently(request, lambda *_: next(answers))
    assert " ".join(f"{row['page']}.{row['attempt']}" for row in rows) == asked
