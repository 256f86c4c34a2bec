"""Tests for WARC parsing and revisit resolution. All archives are synthetic."""

import gzip
from datetime import datetime, timedelta
from itertools import product
from random import Random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from orderloom.llm.revisits import canonical_url, resolve_revisits
from orderloom.llm.warc import parse_records, read_warc, split_archive
from orderloom.sources.facts import create_local_df
from tests.helpers import assert_same_rows, physical_plan, values

NOT_MODIFIED = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def record(record_id, url, offset_seconds, status, headers=(), payload=b"", fields=()):
    http_response = (
        "\r\n".join([f"HTTP/1.1 {status} Any", *headers, "", ""]).encode() + payload
    )
    timestamp = (
        offset_seconds is not None
        and (datetime(2025, 1, 1) + timedelta(seconds=offset_seconds)).isoformat()
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"warc-date: {timestamp}Z",
        *fields,
        f"WARC-Profile: {NOT_MODIFIED}",
        f"Content-Length: {len(http_response)}",
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + http_response


def parse_raw_records(spark, records):
    return parse_records(
        create_local_df(spark, [(raw,) for raw in records], "record binary")
    )


def test_splits_files_by_content_length_and_preserves_payload_bytes(spark, tmp_path):
    binary_payload = b"\xff\xfe\r\n\r\nWARC/1.1\r\n\r\n\x00\xe2"
    first = record(
        "a",
        "<http://x.example/>",
        1,
        200,
        ["Vary: one,", "\ttwo", "Vary:3"],
        binary_payload,
    )
    second = record("b", "http://x.example/", 2, 304)
    (tmp_path / "plain.warc").write_bytes(b"\r\n\r\n".join([first, second, first[:-3]]))
    members = [gzip.compress(raw + b"\r\n\r\n") for raw in (first, second, first)]
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(members)[:-40])
    records_df = read_warc(spark, str(tmp_path)).select(
        "record_id",
        "url",
        F.second("captured_at"),
        "status",
        "headers.value",
        "payload",
    )
    expected = [
        ("a", "http://x.example/", 1, 200, ["one, two", "3"], binary_payload),
        ("b", "http://x.example/", 2, 304, [], b""),
    ]
    assert_same_rows(records_df, 2 * expected)
    plan = physical_plan(resolve_revisits(read_warc(spark, str(tmp_path))))
    assert (plan.count("substring_index"), plan.count("Exchange")) == (2, 1)


def test_corrupt_byte_affects_only_its_own_record():
    bodies = [Random(0).randbytes(30_000), b"some text " * 3000, b""]
    records = [
        record(n, "http://x.example/", n, 200, [], body)
        for n, body in enumerate(bodies)
    ]
    first, middle, last = (gzip.compress(raw + b"\r\n\r\n") for raw in records)
    assert list(split_archive(first + middle + last)) == records
    assert list(split_archive(gzip.compress(b"\r\n\r\n".join(records)))) == records
    for pos in range(len(middle)):
        # Corrupt one byte. Bytes 4 to 9 of a gzip member (MTIME, XFL, OS) have no checksum.
        corrupted = middle[:pos] + bytes([middle[pos] ^ 0xFF]) + middle[pos + 1 :]
        expected = [records[0], records[1] if 4 <= pos < 10 else None, records[2]]
        assert list(split_archive(first + corrupted + last)) == expected
    for size in range(1, len(middle)):
        assert list(split_archive(first + middle[:size] + last)) == [
            records[0],
            None,
            records[2],
        ]


def test_corrupt_file_does_not_fail_the_job(spark, tmp_path):
    first = record("a", "http://x.example", 1, 200)
    second = record("b", "http://x.example", 2, 304)
    # Deliberately corrupt: garbage between gzip members and a Content-Length too large to allocate.
    oversized = b"WARC/1.1\r\nContent-Length: " + b"9" * 5000 + b"\r\n\r\nshort"
    parts = [
        gzip.compress(first),
        b"stray bytes",
        gzip.compress(second),
        gzip.compress(oversized),
    ]
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(parts))
    records_df = read_warc(spark, str(tmp_path))
    assert_same_rows(
        records_df.select("record_id", "payload"),
        [("a", b""), (None, None), ("b", b"")],
    )
    assert values(resolve_revisits(records_df), "record_id", "original_id") == [
        ("b", "a")
    ]


def test_dot_segment_resolution_matches_urljoin(spark):
    segment_lists = (
        segments
        for size in range(1, 5)
        for segments in product(["a", ".b", ".", ".."], repeat=size)
    )
    paths = [
        f"/{'/'.join(segments)}{suffix}"
        for segments in segment_lists
        for suffix in ("", "/")
    ]
    cases = [
        (f"http://x.example{path}", urljoin("http://x.example", path)) for path in paths
    ]
    urls = create_local_df(spark, [case[:1] for case in cases], "url string")
    assert values(urls.withColumn("canonical", canonical_url(F.col("url")))) == cases


def test_canonicalizes_urls(spark):
    cases = [
        ("HTTP://me@X.Example:80", "http://x.example/"),
        (
            "https://x.example:443/A?b=2&utm_source=f&a=1#top",
            "https://x.example/A?a=1&b=2",
        ),
        ("https://x.example:80/?gclid=1", "https://x.example:80/"),
        (
            "http://x.example:/%7e%41%2fb%c3%a9?q=%2d%26",
            "http://x.example/~A%2Fb%C3%A9?q=-%26",
        ),
        ("http://x.example/a/%2E%2e/b//c?to=/../d", "http://x.example/b//c?to=/../d"),
        ("http://x.example/100%/%zz%4", "http://x.example/100%/%zz%4"),
        ("dns:X.example", "dns:X.example"),
        (None, None),
    ]
    urls = create_local_df(spark, [case[:1] for case in cases], "url string")
    assert values(urls.withColumn("canonical", canonical_url(F.col("url")))) == cases


def test_revisit_resolution_checks_etag_and_last_modified(spark):
    monday = "Last-Modified: Mon"
    tuesday = "last-modified: Tue"
    cases = [
        (['ETag: "1"'], ['etag: "1"'], True),
        (['ETag: "1"'], ['ETag: W/"1"'], True),
        (['ETag: W/"1"'], ['ETag: W/"1"'], True),
        (['ETag: W/"1"'], ['ETag: "1"'], False),
        (['ETag: "1"', monday], ['ETag: "2"', monday], False),
        ([monday], ['ETag: "1"', monday], True),
        ([monday], [tuesday], False),
        ([], ['ETag: "1"'], False),
        (['ETag: "1"'], [], True),
    ]
    records = []
    for n, (original_headers, revisit_headers, _) in enumerate(cases):
        records += [
            record("old", f"http://x.example/{n}", 1, 200, original_headers, b"body")
        ]
        records += [record(n, f"http://X.example/{n}#top", 2, 304, revisit_headers)]
    result = resolve_revisits(parse_raw_records(spark, records)).select(
        "record_id", "outcome", "payload"
    )
    outcomes = {True: ("resolved", b"body"), False: ("validator_mismatch", None)}
    assert_same_rows(
        result, [(str(n), *outcomes[case[2]]) for n, case in enumerate(cases)]
    )


def test_only_permitted_headers_are_merged(spark):
    original_headers = [
        "Content-Length: 4",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Server: s",
        "X-Hop: old",
    ]
    revisit_headers = [
        "content-length: 0",
        "set-cookie: c",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Age: 5",
    ]
    url = "http://x.example"
    records = [
        record("a", url, 1, 200, original_headers),
        record("b", url, 2, 304, revisit_headers),
    ]
    merged = resolve_revisits(parse_raw_records(spark, records)).first().headers
    expected = [
        "Content-Length: 4",
        "Server: s",
        "X-Hop: old",
        "set-cookie: c",
        "Age: 5",
    ]
    assert [": ".join(header) for header in merged] == expected


def test_revisit_resolution_handles_edge_case_records(spark):
    url = "http://x.example/"
    large_payload = b"x" * 3_000_000
    records = [
        *(
            record(record_id, url, 1, 200, payload=body)
            for record_id, body in [("a", b""), ("b", large_payload)] * 2
        ),
        record("partial", url, 2, 206),
        record("cut", url, 3, 200, fields=["WARC-Truncated: length"]),
        record("undated", url, None, 200),
        record("nowhere", "", 0, 200),
        record(
            "digest", url, 5, 304, fields=["WARC-Profile: identical-payload-digest"]
        ),
        *[record("later", url, 9, 304)] * 2,
        record("same instant", url, 1, 304),
        record("no date", url, None, 304),
        record("no address", "", 9, 304),
        *(None, b"", b"\xff not a record"),
    ]
    records_df = parse_raw_records(spark, records).withColumns(
        {"original": F.lit(1), "outcome": F.lit(1)}
    )
    expected = [("later", "resolved", "b", large_payload)] * 2
    for record_id in ("same instant", "no date", "no address"):
        expected += [(record_id, "no_original", None, None)]
    result = resolve_revisits(records_df).select(
        "record_id", "outcome", "original_id", "payload"
    )
    assert_same_rows(result, expected)
    assert values(resolve_revisits(parse_raw_records(spark, []))) == []


def test_revisit_resolution_matches_brute_force_on_skewed_urls(spark, as_if_large):
    rng = Random(0)
    captures = [
        (
            f"{n:03}",
            f"http://x.example/{rng.choice([0, n % 40])}",
            rng.randrange(99),
            status,
        )
        for n, status in enumerate(rng.choices([200, 304, 404], [1, 12, 2], k=400))
    ]

    def find_original_id(revisit_url, revisit_ts):
        responses = [
            (ts, record_id)
            for record_id, url, ts, status in captures
            if (url, status) == (revisit_url, 200)
        ]
        return max(
            (response for response in responses if response[0] < revisit_ts),
            default=[None],
        )[-1]

    result = resolve_revisits(
        parse_raw_records(spark, [record(*capture) for capture in captures])
    )
    expected = [
        (record_id, find_original_id(url, ts))
        for record_id, url, ts, status in captures
        if status == 304
    ]
    assert_same_rows(result.select("record_id", "original_id"), expected)
