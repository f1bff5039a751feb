"""Tests for WARC round trips and revisit resolution. All records and URLs are synthetic."""

import gzip
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from leadgrid.llm.revisits import canonical_url, resolve_revisits
from leadgrid.llm.warc import RECORD_SCHEMA, list_records, with_payloads, write_warc
from leadgrid.session import temporary_settings
from leadgrid.sources.literals import create_dataframe

NOT_MODIFIED = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
START = datetime(2025, 1, 1, tzinfo=UTC)


def make_warc_record(
    name, kind, url, second, status, headers, profile=None, digest=None, truncated=None
):
    date = None if second is None else START + timedelta(seconds=second)
    payload = f"body of {name}\r\n\r\nWARC/1.1".encode() if kind == "response" else None
    return (
        name,
        kind,
        url,
        date,
        profile,
        digest,
        truncated,
        status,
        headers,
        None,
        None,
        payload,
        "block",
        "row",
    )


def response(name, url, second, headers=None, status=200, **more):
    return make_warc_record(name, "response", url, second, status, headers, **more)


def revisit(name, url, second, headers=None, **more):
    return make_warc_record(
        name, "revisit", url, second, 304, headers, NOT_MODIFIED, **more
    )


def table(spark, rows):
    return create_dataframe(
        spark, rows, f"{RECORD_SCHEMA}, payload binary, block string, row string"
    )


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://Example.ORG:80": "http://example.org/",
        " https://user@example.org:443/A?b=2&utm_source=x&&a=1#top ": "https://example.org/A?a=1&b=2",
        "https://example.org:80/?gclid=1": "https://example.org:80/",
        "http://[::1]:80/a?q=why?": "http://[::1]/a?q=why?",
        "example.org/a": None,
        "": None,
        None: None,
    }
    urls_df = create_dataframe(spark, [(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_resolves_revisits_from_written_warc_files(spark, tmp_path):
    url_a, url_b, url_c, url_d = (f"http://example.org/{page}" for page in "abcd")
    original_headers = [
        ("ETag", '"2"'),
        ("Content-Length", "9"),
        ("Link", "x"),
        ("Link", "y"),
        ("Server", "s"),
        ("X-Hop", "old"),
    ]
    revisit_headers = [("etag", 'W/"2"'), ("Content-Length", "0"), ("LINK", "z")]
    revisit_headers += [("Connection", "close, X-Hop"), ("X-Hop", "new")]
    rows = [
        response("a1", url_a, 1, [("ETag", '"1"')]),
        response("a2", url_a, 2, original_headers),
        response("a3", url_a, 3, status=404),
        response("a4", url_a, 4, truncated="length"),
        response("a5", url_a, 5),
        revisit(
            "merged",
            "HTTP://EXAMPLE.org:80/a#top",
            5,
            [*revisit_headers, (None, "x"), ("X-Null", None)],
        ),
        revisit("older tag", url_a, 3, [("ETag", '"1"')]),
        revisit("too early", url_a, 1),
        response("b1", url_b, 1, [("ETag", 'W/"1"'), ("Last-Modified", "Monday")]),
        revisit(
            "strong for weak", url_b, 2, [("ETag", '"1"'), ("Last-Modified", "Monday")]
        ),
        revisit("same date", url_b, 2, [("Last-Modified", "Monday")]),
        revisit("other date", url_b, 2, [("Last-Modified", "Friday")]),
        response("c1", url_c, 1, digest="sha1:A"),
        response("c2", url_c, 1, digest="sha1:B"),
        revisit("other digest", url_c, 2, digest="sha1:A"),
        revisit("twice", url_c, 2),
        revisit("twice", url_c, 2),
        response("no date", url_d, None),
        response("no address", None, 1),
        revisit("after no date", url_d, 2),
        revisit("undated", url_a, None),
        revisit("nowhere", None, 2),
        make_warc_record(
            "other profile", "revisit", url_a, 9, 200, None, "identical-payload-digest"
        ),
        make_warc_record(None, None, None, None, None, None),
    ]
    warc_dir = str(tmp_path / "a crawl")
    assert write_warc(table(spark, rows), warc_dir) == len(rows)
    results = with_payloads(resolve_revisits(list_records(spark, warc_dir))).collect()
    assert sorted(
        (row.record_id, row.outcome, row.validator, row.original_record_id)
        for row in results
    ) == [
        ("after no date", "no_earlier_response", None, None),
        ("merged", "resolved", "etag", "a2"),
        ("nowhere", "no_earlier_response", None, None),
        ("older tag", "validator_mismatch", "etag", "a2"),
        ("other date", "validator_mismatch", "last-modified", "b1"),
        ("other digest", "validator_mismatch", "payload-digest", "c2"),
        ("same date", "resolved", "last-modified", "b1"),
        ("strong for weak", "validator_mismatch", "etag", "b1"),
        ("too early", "no_earlier_response", None, None),
        ("twice", "resolved", None, "c2"),
        ("twice", "resolved", None, "c2"),
        ("undated", "no_earlier_response", None, None),
    ]
    for row in results:
        body = f"body of {row.original_record_id}\r\n\r\nWARC/1.1".encode()
        assert (row.status, row.payload) == (
            (200, body) if row.outcome == "resolved" else (None, None)
        )
    merged_headers = next(row.headers for row in results if row.record_id == "merged")
    assert merged_headers == [
        ("content-length", "9"),
        ("server", "s"),
        ("x-hop", "old"),
        ("etag", 'W/"2"'),
        ("link", "z"),
    ]


def test_skewed_url_across_partitions_matches_linear_search(spark):
    rng = random.Random(1)
    urls = [
        f"http://example.org/{page}" for page in rng.choices("aahhhhhhhhhhmz", k=1_500)
    ]
    seconds = [rng.choice([500, rng.randrange(1_000)]) for _ in urls]
    factories = rng.choices([response, revisit], [1, 150], k=len(urls))
    rows = [
        factory(f"r{i}", urls[i], seconds[i]) for i, factory in enumerate(factories)
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        results = (
            resolve_revisits(table(spark, rows))
            .select("record_id", "original_record_id")
            .collect()
        )

    responses = sorted(
        (seconds[i], f"r{i}", urls[i])
        for i, factory in enumerate(factories)
        if factory is response
    )

    def find_previous_response_id(i):
        return next(
            (
                name
                for second, name, url in responses[::-1]
                if url == urls[i] and second < seconds[i]
            ),
            None,
        )

    expected = {
        f"r{i}": find_previous_response_id(i)
        for i, factory in enumerate(factories)
        if factory is revisit
    }
    assert dict(results) == expected and len(results) == len(expected)


@pytest.mark.parametrize(
    ("name", "pack"), [("one.warc", bytes), ("one.warc.gz", gzip.compress)]
)
def test_reads_third_party_files_up_to_truncated_record(spark, tmp_path, name, pack):
    block = b"HTTP/1.0 200 OK\nX-Folded: one\n two\n\n" + random.Random(1).randbytes(
        100_000
    )
    warc_header = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: <http://example.org/>\r\nWARC-Date: someday\r\n"
    record_bytes = pack(
        warc_header + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"
    )
    (tmp_path / name).write_bytes(record_bytes + record_bytes + record_bytes[:200])
    *valid_rows, corrupt_row = with_payloads(
        list_records(spark, str(tmp_path))
    ).collect()
    expected = (
        "http://example.org/",
        None,
        200,
        [("x-folded", "one two")],
        block[-100_000:],
        None,
    )
    assert [
        (row.url, row.date, row.status, row.headers, row.payload, row.error)
        for row in valid_rows
    ] == [expected] * 2
    assert (corrupt_row.location.offset, corrupt_row.payload) == (
        2 * len(record_bytes),
        None,
    ) and corrupt_row.error


def test_empty_input_returns_no_rows(spark, tmp_path):
    warc_dir = str(tmp_path / "crawl")
    assert write_warc(table(spark, []), warc_dir) == 0
    assert (
        with_payloads(resolve_revisits(list_records(spark, warc_dir))).collect() == []
    )
