"""Fetcher retry rules with fake transports (responses made up for the tests)."""

import json

import pytest

from strata.sources import api

DATA = json.dumps({"status": "success", "data": [{"transaction_id": "T1"}]})
EMPTY = json.dumps({"status": "success", "data": []})


class Scripted:
    def __init__(self, replies):
        self.replies = list(replies)
        self.calls = 0

    def __call__(self, url, params, headers, timeout):
        self.calls += 1
        reply = self.replies.pop(0)
        if isinstance(reply, Exception):
            raise reply
        return reply


def test_throttled_four_times_then_read():
    waits = []
    t = Scripted([(429, {"Retry-After": "3"}, None)] * 4 + [(200, {}, DATA)])
    attempts = api.fetch_page(t, "u", {"page": 1}, None, api.RetryPolicy(), sleep=waits.append)
    assert [a[2] for a in attempts] == [429, 429, 429, 429, 200]
    assert waits == [3.0, 3.0, 3.0, 3.0]


def test_five_failures_raise():
    t = Scripted([TimeoutError("slow")] * 5)
    with pytest.raises(api.PageFetchError):
        api.fetch_page(t, "u", {"page": 1}, None, api.RetryPolicy(), sleep=lambda s: None)
    assert t.calls == 5


def test_backoff_is_bounded():
    p = api.RetryPolicy()
    assert [p.wait(i) for i in range(1, 6)] == [2.0, 4.0, 8.0, 16.0, 30.0]


def test_not_found_is_not_retried():
    t = Scripted([(404, {}, "missing")])
    with pytest.raises(api.PageFetchError):
        api.fetch_page(t, "u", {"page": 1}, None, api.RetryPolicy(), sleep=lambda s: None)
    assert t.calls == 1


class PagesFactory:
    """A made-up API: pages 1..5 have data, later pages are empty."""

    def __call__(self):
        return lambda url, params, headers, timeout: (200, {}, DATA if int(params["page"]) <= 5 else EMPTY)


def test_waves_stop_after_stop_page(spark):
    waves = api.fetch_run(spark, "u", "r1", PagesFactory(), wave=4, policy=api.RetryPolicy(min_wait_s=0, max_wait_s=0))
    assert len(waves) == 2
    pages = sorted(r.page_no for w in waves for r in w.collect())
    assert pages == list(range(1, 9))


class BrokenPagesFactory:
    """A made-up API: pages 1 and 2 have data, page 3 is empty, and one page is missing."""

    def __init__(self, missing):
        self.missing = missing

    def __call__(self):
        def reply(url, params, headers, timeout):
            page = int(params["page"])
            return (404, {}, None) if page == self.missing else (200, {}, DATA if page <= 2 else EMPTY)
        return reply


def test_a_missing_page_matters_only_before_the_stop_page(spark):
    (wave,) = api.fetch_run(spark, "u", "r1", BrokenPagesFactory(4), wave=4)
    assert {r.page_no: r.http_status for r in wave.collect()} == {1: 200, 2: 200, 3: 200, 4: 404}
    with pytest.raises(api.PageFetchError):
        api.fetch_run(spark, "u", "r1", BrokenPagesFactory(2), wave=4)


def test_retry_after_is_honoured_as_given():
    assert api.RetryPolicy().wait(1, "120") == 120.0
