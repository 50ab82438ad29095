"""Tests for WARC revisit resolution. All archive records are synthetic."""

import datetime as dt
import random

import pytest

from factorloom.llm.http_headers import merge_headers, validators_match
from factorloom.llm.revisits import RECORD_SCHEMA, resolve_revisits
from factorloom.llm.urls import with_canonical_url
from tests.llm.support import by_id
from tests.support import frame, collect_sorted_rows

NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
PAGE_URL = "http://example.com/"


def make_timestamp(seconds: float | None) -> dt.datetime | None:
    return (
        None
        if seconds is None
        else dt.datetime(2025, 1, 1, tzinfo=dt.UTC) + dt.timedelta(seconds=seconds)
    )


def response(
    name, seconds, headers='ETag: "1"', url=PAGE_URL, status=200, truncated=None
):
    return (
        name,
        "response",
        url,
        make_timestamp(seconds),
        None,
        truncated,
        status,
        headers,
        name and name.encode(),
    )


def revisit(
    name, seconds, headers='ETag: "1"', url=PAGE_URL, profile=NOT_MODIFIED_PROFILE
):
    return (
        name,
        "revisit",
        url,
        make_timestamp(seconds),
        profile,
        None,
        304,
        headers,
        None,
    )


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://User:pw@Example.COM:80": "http://example.com/",
        "<https://example.com.:443/a/./b/../c/..#top>": "https://example.com/a/",
        "https://example.com:80/../A//b": "https://example.com:80/A//b",
        " http://example.com/%7euser/%2f%c3%a9 x%zz% ": "http://example.com/~user/%2F%C3%A9%20x%zz%",
        "http://example.com/?b=2&utm_source=x&a=9&&a=1&fbclid": "http://example.com/?a=9&a=1&b=2",
        "http://[::1]:8080?utm_medium=y": "http://[::1]:8080/",
        "http://example.com/" + "x/" * 50_000: "http://example.com/" + "x/" * 50_000,
        **dict.fromkeys(["example.com/a", "dns:example.com", "http:///a", "", None]),
    }
    urls_df = frame(spark, {"url": "string"}, zip(expected))
    assert dict(with_canonical_url(urls_df, "url").collect()) == expected


def test_compares_etag_and_last_modified_validators(spark):
    modified_monday = "Last-Modified: Mon"
    modified_tuesday = "last-modified:  Tue "
    cases = [
        ('ETag: "1"', 'etag:"1"', True),
        ('ETag: "1"', 'ETag: W/"1"', True),
        ('ETag: W/"1"', 'ETag: W/"1"', True),
        ('ETag: W/"1"', 'ETag: "1"', False),
        (f'ETag: "1"\r\n{modified_monday}', f'{modified_monday}\r\nETag: "2"', False),
        (f'ETag: "1"\r\n{modified_monday}', modified_monday, True),
        (modified_monday, modified_tuesday, False),
        ('X-ETag: "1"\r\nETag:\r\nAge: 1', 'ETag: "1"', None),
        (None, 'ETag: "1"', None),
    ]
    headers_df = frame(
        spark, {"stored": "string", "reply": "string", "expected": "boolean"}, cases
    )
    assert (
        headers_df.filter(
            f"NOT expected <=> {validators_match('stored', 'reply')}"
        ).collect()
        == []
    )


def test_merges_only_permitted_headers(spark):
    stored_headers = "HTTP/1.1 200 OK\r\nContent-Length: 5\r\nLink: a\r\nLink: b\r\nX-Hop: old\r\nServer: one\r\n two\r\n\r\n"
    revisit_headers = "content-length: 0\nConnection: close, X-Hop\nX-Hop: new\nLINK: c\nLINK: d\nTransfer-Encoding: x\nAge: 3"
    headers_df = frame(
        spark,
        {"stored": "string", "reply": "string"},
        [(stored_headers, revisit_headers), (None, None)],
    )
    assert collect_sorted_rows(
        headers_df.selectExpr(merge_headers("stored", "reply"))
    ) == [
        ("",),
        (
            "Content-Length: 5\r\nX-Hop: old\r\nServer: one two\r\nLINK: c\r\nLINK: d\r\nAge: 3",
        ),
    ]


def test_assigns_each_outcome_and_handles_edge_case_records(spark):
    records = [
        revisit("too early", 0),
        revisit("same instant", 10),
        *[response("first", 10)] * 2,
        response("another", 10, 'ETag: "0"'),
        response("cut off", 20, truncated="length"),
        response("error", 30, status=500),
        *[
            revisit(
                "days later",
                500_000,
                'ETag: "1"\r\nAge: 7',
                url="HTTP://EXAMPLE.com:80#x",
            )
        ]
        * 2,
        revisit("no profile", 40, profile=None),
        revisit(
            "other profile",
            40,
            profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        revisit("no headers", 50, None),
        response("changed", 600_000, 'ETag: "2"'),
        revisit("stale", 600_001),
        revisit("no time", None),
        revisit("no address", 60, url=None),
        response(None, 0, url=PAGE_URL + "b"),
        revisit(None, 0.5, url=PAGE_URL + "b"),
        (),
    ]
    df = frame(spark, RECORD_SCHEMA, records).selectExpr(
        "*", "1 AS canonical_url", "2 AS capture", "3 AS _path"
    )
    result_df = resolve_revisits(df)
    assert collect_sorted_rows(
        result_df, "record_id", "outcome", "original_id", "http_headers", "payload"
    ) == [
        (None, "resolved", None, 'ETag: "1"', b""),
        *[("days later", "resolved", "first", 'ETag: "1"\r\nAge: 7', b"first")] * 2,
        ("no address", "unplaced", None, None, None),
        ("no headers", "unverified", "first", None, None),
        ("no profile", "resolved", "first", 'ETag: "1"', b"first"),
        ("no time", "unplaced", None, None, None),
        ("same instant", "no_original", None, None, None),
        ("stale", "mismatch", "changed", None, None),
        ("too early", "no_original", None, None, None),
    ]
    assert resolve_revisits(df.limit(0)).collect() == []


@pytest.mark.usefixtures("tiny_tasks")
def test_resolution_of_skewed_urls_matches_brute_force(spark):
    rng = random.Random(3)
    captures = [
        (f"{i:03d}", rng.randrange(-500, 500), PAGE_URL + rng.choice("aaaabcd"))
        for i in range(400)
    ]
    response_captures = captures[:40]
    records = [
        (response if c in response_captures else revisit)(c[0], c[1], url=c[2])
        for c in captures
    ]
    rows_by_id = by_id(
        resolve_revisits(frame(spark, RECORD_SCHEMA, records), slice_seconds=20)
    )
    assert {record_id: row.original_id for record_id, row in rows_by_id.items()} == {
        record_id: max(
            ((t, n) for n, t, u in response_captures if u == url and t < time),
            default=(0, None),
        )[1]
        for record_id, time, url in captures[40:]
    }
