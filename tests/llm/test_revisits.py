"""Tests for WARC parsing and revisit resolution. All records are synthetic, and some are deliberately corrupt."""

import gzip
import random
from datetime import datetime, timedelta

import pytest

from leadloom.llm import urls
from leadloom.llm.revisits import resolve_revisits
from leadloom.llm.warc import parse_records, read_warc
from tests.helpers import collect_rows
from tests.llm.helpers import table

LAST_MODIFIED_HEADER = "Last-Modified: Sun, 06 Nov 1994 08:49:37 GMT"


def record(
    warc_type: str,
    name: str,
    url: str,
    hour: int,
    http_lines: list[str],
    payload: bytes = b"",
    *fields: str,
) -> bytes:
    block = "\r\n".join([*http_lines, "", ""]).encode() + payload
    date_header = (
        f"WARC-Date: {datetime(2023, 1, 1) + timedelta(hours=hour):%Y-%m-%dT%H:%M:%SZ}"
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {name}",
        f"WARC-Target-URI: {url}",
        date_header,
        *fields,
    ]
    return (
        "\r\n".join([*warc_headers, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def response(name: str, url: str, hour: int, *headers: str) -> bytes:
    return record(
        "response", name, url, hour, ["HTTP/1.1 200 OK", *headers], name.encode()
    )


def revisit(name: str, url: str, hour: int, *headers: str) -> bytes:
    profile = (
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
    )
    return record(
        "revisit",
        name,
        url,
        hour,
        ["HTTP/1.1 304 Not Modified", *headers],
        b"",
        profile,
    )


def resolved(spark, records: list[bytes | None]):
    parsed_df = parse_records(
        table(spark, "record BINARY", [(raw_record,) for raw_record in records])
    )
    return resolve_revisits(
        parsed_df.selectExpr(
            "*", "1 AS key", "2 AS latest", "3 AS outcome", "4 AS is_full"
        )
    )


def test_cache_validators_determine_revisit_outcome(spark):
    cases = [
        (['ETag: "a"'], ['etag:"a"'], "resolved"),
        (['ETag: "a"'], ['ETag: W/"a"'], "resolved"),
        (['ETag: W/"a"'], ['ETag: "a"'], "mismatch"),
        (
            ['ETag: "a"', LAST_MODIFIED_HEADER],
            ['ETag: "b"', LAST_MODIFIED_HEADER],
            "mismatch",
        ),
        (
            ['ETag: "a"', LAST_MODIFIED_HEADER],
            ["Last-Modified: Sunday, 06-Nov-94 08:49:37 GMT"],
            "resolved",
        ),
        ([LAST_MODIFIED_HEADER], ["Last-Modified: yesterday"], "mismatch"),
        (['ETag: "a"'], [LAST_MODIFIED_HEADER], "unvalidated"),
        ([], [], "resolved"),
    ]
    records = []
    for index, (response_headers, revisit_headers, _) in enumerate(cases):
        records += [
            response("r", f"http://a.test/{index}", 0, *response_headers),
            revisit("v", f"http://a.test/{index}", 1, *revisit_headers),
        ]
    assert collect_rows(
        resolved(spark, records), "canonical_url", "outcome", "payload"
    ) == [
        (f"http://a.test/{index}", outcome, b"r" if outcome == "resolved" else None)
        for index, (*_, outcome) in enumerate(cases)
    ]


def test_merges_only_allowed_headers_and_preserves_payload(spark):
    payload = bytes(range(256)) * 9000 + b"\r\n\r\nWARC/1.1\r\n"
    response_lines = [
        "HTTP/1.1 200 OK",
        "Content-Length: 9",
        "Set-Cookie: old",
        "Server: één",
        "Link: one,\r\n\ttwo",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "Set-Cookie: a",
        "set-cookie: b",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Age: 3",
    ]
    records = [
        record("response", "r", "http://a.test", 0, response_lines, payload),
        revisit("v", "HTTP://A.test:80/#x", 1, *revisit_headers),
    ]
    row = resolved(spark, records).first()
    assert row.payload == payload
    assert [f"{name}: {value}" for name, value in row.http_headers] == [
        "content-length: 9",
        "server: één",
        "link: one, two",
        "set-cookie: a",
        "set-cookie: b",
        "age: 3",
    ]


def test_as_of_join_matches_brute_force_with_skewed_urls(splitting_spark):
    rng = random.Random(1)
    captures = [
        (
            f"id{index:03}",
            rng.choice(["hot", f"p{rng.randrange(30)}"]),
            rng.randrange(40),
            rng.choice("ffvvvte"),
        )
        for index in range(500)
    ]
    record_factories = {
        "f": response,
        "v": revisit,
        "t": lambda *args: record(
            "response", *args, ["HTTP/1.1 200 OK"], b"part", "WARC-Truncated: length"
        ),
        "e": lambda *args: record("response", *args, ["HTTP/1.1 503 Busy"], b"later"),
    }
    records = [
        record_factories[kind](record_id, f"http://{host}.test/", hour)
        for record_id, host, hour, kind in captures
    ]
    expected = [("nowhere", None)]
    for record_id, host, hour, _ in (
        capture for capture in captures if capture[3] == "v"
    ):
        prior_responses = [
            (other_hour, other_id)
            for other_id, other_host, other_hour, kind in captures
            if (other_host, kind) == (host, "f") and other_hour < hour
        ]
        expected.append(
            (record_id, max(prior_responses)[1].encode() if prior_responses else None)
        )
    malformed_records = [
        None,
        b"",
        b"\xff garbage",
        response("cut", "http://hot.test/", 5)[:-6],
        revisit("nowhere", "no url", 9),
    ]
    resolved_df = resolved(splitting_spark, records + records[:100] + malformed_records)
    assert collect_rows(resolved_df, "record_id", "payload") == sorted(expected)


def test_empty_input_returns_no_revisits(spark):
    assert collect_rows(resolved(spark, [])) == []


def test_canonicalizes_equivalent_urls(spark):
    raw_urls = [
        "<HTTPS://A.test:443?b=2&a=1#top>",
        "https://a.test/?a=1&utm_source=x&b=2&",
        "http://a.test:443/A",
        "a",
        None,
    ]
    urls_df = table(spark, "page_id INT, url STRING", list(enumerate(raw_urls)))
    expected = [
        "https://a.test/?a=1&b=2",
        "https://a.test/?a=1&b=2",
        "http://a.test:443/A",
        None,
        None,
    ]
    assert collect_rows(urls_df, "page_id", urls.canonicalize_url("url")) == list(
        enumerate(expected)
    )


def test_reads_plain_gzipped_and_truncated_files(spark, tmp_path):
    records = [response(f"r{index}", "http://a.test/", index) for index in range(6)]
    (tmp_path / "a.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[2:4])))
    (tmp_path / "c.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[4:]))[:-60]
    )
    raw_df = read_warc(spark, str(tmp_path))
    assert collect_rows(parse_records(raw_df.filter("damage IS NULL")), "payload") == [
        (b"r%d" % n,) for n in range(5)
    ]
    assert collect_rows(
        raw_df.filter("damage LIKE '%ends inside%'"), "right(file, 9)"
    ) == [("c.warc.gz",)]


@pytest.mark.parametrize(
    "member, place", [(3, 60), (3, -6), (0, 0)], ids=["data", "checksum", "magic"]
)
def test_corrupt_gzip_member_loses_one_record_and_other_revisits_resolve(
    spark, tmp_path, member, place
):
    noise_header = f"X-Noise: {random.Random(1).randbytes(20_000).hex()}"
    records = [
        response(f"r{page}", f"http://a.test/{page}", 1, noise_header)
        for page in range(50)
    ]
    records += [revisit(f"v{page}", f"http://a.test/{page}", 2) for page in range(50)]
    members = [bytearray(gzip.compress(raw_record)) for raw_record in records]
    members[member][place] ^= 0xFF
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))

    raw_df = read_warc(spark, str(tmp_path))
    ((error_message,),) = collect_rows(raw_df.filter("record IS NULL"), "damage")
    assert raw_df.count() == 100 and error_message.startswith(
        f"gzip member at byte {sum(map(len, members[:member]))}:"
    )
    payloads = dict(
        collect_rows(
            resolve_revisits(parse_records(raw_df)), "record_id", "string(payload)"
        )
    )
    assert payloads == {
        f"v{page}": None if page == member else f"r{page}" for page in range(50)
    }
