"""WARC revisit resolution tests. All records are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import random

from riskline.llm.revisits import parse_records, resolve_revisits
from riskline.llm.urls import canonicalize_url
from tests.llm.corpus import with_conflicting_columns
from tests.support import at, collect_by_key, frame, collect_records

NOT_MODIFIED_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/server-not-modified"
)


def record(
    record_id, record_type, url, minute, status, headers=(), payload=b"", fields=()
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + payload
    warc_header = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        *fields,
    ]
    warc_header += [
        f"WARC-Date: {at(minutes=minute):%Y-%m-%dT%H:%M:%SZ}",
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(warc_header).encode() + block + b"\r\n\r\n"


def response(
    record_id, url, minute, *headers, payload=b"page", status=200, fields=()
) -> bytes:
    return record(record_id, "response", url, minute, status, headers, payload, fields)


def revisit(record_id, url, minute, *headers) -> bytes:
    return record(
        record_id, "revisit", url, minute, 304, headers, fields=[NOT_MODIFIED_HEADER]
    )


def resolved(spark, raw_records):
    raw_df = frame(
        spark, "record binary", [{"record": raw_record} for raw_record in raw_records]
    )
    parsed_df = parse_records(with_conflicting_columns(raw_df, "head"))
    return resolve_revisits(with_conflicting_columns(parsed_df, "url", "at", "outcome"))


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://User@WWW.Example.COM.:80": "example.com/",
        "<https://example.com:443/A/./b/../c?z=1&utm_source=x&&a=2#top>": "example.com/A/c?a=2&z=1",
        "https://example.com:80/../a/b/..?fbclid=1": "example.com:80/a/",
        "http://[::1]:8080/.well-known": "[::1]:8080/.well-known",
        "dns:example.com": None,
        "http://": None,
        "two\nlines\n": None,
        "": None,
        None: None,
    }
    urls = frame(spark, "url string", [{"url": url} for url in expected])
    assert dict(urls.select("url", canonicalize_url("url")).collect()) == expected


def test_revisit_gets_original_payload_and_updated_headers(spark):
    payload = b"\xff\xfe\r\n\r\n" + "é".encode() * 1_000_000
    old_headers = [
        "Content-Type: text/html;\r\n charset=é",
        'etag: "1"',
        "Vary: A",
        "Vary: B",
        "Content-Length: 9",
    ]
    new_headers = [
        'ETag: "1"',
        "Vary: C",
        "Content-Length: 0",
        "Set-Cookie: x",
        "Date: today",
    ]
    raw_records = [
        response("full", "http://a.test/", 0, *old_headers, payload=payload),
        revisit("r", "https://www.A.test#x", 5, *new_headers),
    ]

    (row,) = collect_records(resolved(spark, raw_records))

    assert (row["outcome"], row["response_id"], row["response_date"]) == (
        "resolved",
        "full",
        at(),
    )
    assert row["payload"] == payload
    assert [tuple(header.values()) for header in row["headers"]] == [
        ("Content-Type", "text/html; charset=é"),
        ("Content-Length", "9"),
        ("ETag", '"1"'),
        ("Vary", "C"),
        ("Date", "today"),
    ]


def test_cache_validators_determine_outcome(spark):
    cases = [
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        (
            ['ETag: "1"', "Last-Modified: x"],
            ['ETag: "2"', "Last-Modified: x"],
            "validator_mismatch",
        ),
        (['ETag: "1"', "Last-Modified: x"], ["Last-Modified: x"], "resolved"),
        (["Last-Modified: x"], ["Last-Modified: y"], "validator_mismatch"),
        (['ETag: "1"'], [], "no_common_validator"),
        ([], [], "resolved"),
    ]
    raw_records = [
        response("full", f"http://a.test/{i}", 0, *old_headers)
        for i, (old_headers, _, _) in enumerate(cases)
    ]
    raw_records += [
        revisit(i, f"http://a.test/{i}", 1, *new_headers)
        for i, (_, new_headers, _) in enumerate(cases)
    ]

    rows = [
        row
        for _, row in sorted(
            collect_by_key(resolved(spark, raw_records), "record_id").items()
        )
    ]

    assert [row["outcome"] for row in rows] == [outcome for *_, outcome in cases]
    assert all(
        (row["payload"] is not None) == (row["outcome"] == "resolved") for row in rows
    )


def test_revisit_resolves_to_latest_prior_complete_response(either):
    rng = random.Random(2)
    captures = [
        (f"http://a.test/{rng.choice([0, 0, 0, 1, i])}", rng.randrange(40))
        for i in range(400)
    ]
    raw_records = [
        response(f"{i:03}", *captures[i], payload=b"%d" % i) for i in range(40)
    ]
    raw_records += [
        response("error", *capture, status=404) for capture in captures[40:70]
    ]
    raw_records += [
        response("cut", *capture, fields=["WARC-Truncated: time"])
        for capture in captures[70:90]
    ]
    raw_records += [
        response("short", *capture)[:-6] for capture in captures[90:100]
    ] + raw_records[:10]
    raw_records += [revisit(i, *captures[i]) for i in range(100, 400)]

    rows_by_id = collect_by_key(resolved(either, raw_records), "record_id")

    for i, (url, minute) in list(enumerate(captures))[100:]:
        candidates = [
            (resp_minute, resp_id)
            for resp_id, (resp_url, resp_minute) in enumerate(captures[:40])
            if resp_url == url and resp_minute < minute
        ]
        expected = (
            ("resolved", b"%d" % max(candidates)[1])
            if candidates
            else ("no_earlier_response", None)
        )
        assert (
            rows_by_id[str(i)]["outcome"],
            rows_by_id[str(i)]["payload"],
        ) == expected


def test_handles_malformed_and_duplicate_records(spark):
    undated = revisit("undated", "http://a.test/", 1).replace(
        b"WARC-Date: 2", b"WARC-Date: x"
    )
    other_profile = record("digest", "revisit", "http://a.test/", 1, 200)
    raw_records = [
        None,
        b"",
        b"\xff garbage",
        undated,
        other_profile,
        *[revisit("unplaced", "nowhere", 1)] * 2,
    ]

    assert sorted(
        (row["record_id"], row["outcome"])
        for row in collect_records(resolved(spark, raw_records))
    ) == [
        ("undated", "invalid_record"),
        ("unplaced", "invalid_record"),
        ("unplaced", "invalid_record"),
    ]
    assert collect_records(resolved(spark, [])) == []
