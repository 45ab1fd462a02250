"""Tests for WARC archives and their index. All pages and URLs are synthetic."""

import gzip
import hashlib
from datetime import UTC, datetime

import pytest

from fleettrail.llm import queries, warc
from fleettrail.llm.queries_sql import WARC_ROUND_TRIP
from fleettrail.llm.warc_records import build_capture_record, parse_capture
from tests.llm.support import (
    assert_matches_corpus_sql,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, records, collect_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_urls_df(spark, *urls: str):
    return frame(spark, "url string", zip(urls))


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\r\n" + generate_text(1, 400_000)
    pages = [
        (1, "http://a.example/1", large_html, "revisit", 30),
        (30, "http://b.example/é", large_html, "response", None),
        (2, None, large_html, "revisit", 30),
        (3, "http://a.example/1", small_html, "response", None),
        (4, "http://a.example/" + "long" * 900, small_html, "response", None),
        (5, "no address", None, "response", None),
        (None, "http://a.example/\r\nPage-ID:9", "", "response", None),
        (7, "http://c.example/", warc_like_html, "response", None),
        (7, "http://c.example/", warc_like_html, "revisit", 7),
    ]
    input_df = with_conflicting_columns(
        frame(spark, PAGES_SCHEMA, [page[:3] for page in pages]),
        "key",
        "payload",
        "fetched_at",
    )
    path = str(tmp_path / "an archive")
    warc.write_archive(input_df, path, block_entries=2)

    def build_expected_row(page_id, url, html, record_type, refers_to) -> tuple:
        payload = (html or "").encode()
        return (
            page_id,
            record_type,
            refers_to,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            payload,
        )

    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    actual = collect_tuples(
        warc.resolve_revisit_payloads(warc.fetch_captures(input_df, path), path),
        *columns,
    )
    assert sorted(actual, key=str) == sorted(
        (build_expected_row(*page) for page in pages), key=str
    )
    with pytest.raises(FileExistsError):
        warc.write_archive(input_df, path)


def test_lookups_span_blocks_and_files_and_read_only_required_byte_ranges(
    spark, tmp_path
):
    hosts = ["busy.example"] * 3 + [
        "a.example",
        "www.a.example",
        "a.example:81",
        "aa.example",
        "z.example",
    ]
    fetched_at = datetime(2024, 2, 29, 12, tzinfo=UTC)
    pages = [
        (n, f"http://{hosts[n % 8]}/{n * (n % 8 > 2)}", f"page {n}", fetched_at)
        for n in range(160)
    ]
    path = str(tmp_path)
    warc.write_archive(
        frame(spark, f"{PAGES_SCHEMA}, fetched_at timestamp", pages),
        path,
        file_bytes=5000,
        block_entries=7,
    )
    assert collect_tuples(
        warc.read_archive(spark, path), "page_id", "url", "fetched_at"
    ) == [(*p[:2], fetched_at) for p in pages]
    hot_url_captures_df = warc.fetch_captures(
        make_urls_df(
            spark, "https://BUSY.example/0#a", "busy.example/0", "none.example"
        ),
        path,
    )
    assert collect_tuples(hot_url_captures_df, "page_id") == [
        (n,) for n in range(160) if n % 8 < 3
    ]
    assert collect_tuples(warc.fetch_domain(spark, path, "a.example"), "page_id") == [
        (n,) for n in range(160) if n % 8 in (3, 4, 5)
    ]

    warc_files = sorted(tmp_path.glob("records/*.warc.gz"))
    archive_bytes = b"".join(gzip.decompress(file.read_bytes()) for file in warc_files)
    assert (
        archive_bytes.count(b"WARC/1.1\r\nWARC-Type: warcinfo") == len(warc_files) > 5
    )
    assert archive_bytes.count(b"\r\n\r\nWARC/1.1\r\nWARC-Type: response") == 160

    # Intentionally corrupt the start of every file; looking up the last URL should not read those bytes.
    for file in [*warc_files, *tmp_path.glob("index/*.cdx.gz")]:
        file.write_bytes(b"?" * 20 + file.read_bytes()[20:])
    (capture,) = records(warc.fetch_captures(make_urls_df(spark, "z.example/95"), path))
    assert capture["payload"] == b"page 95"


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.write_archive(frame(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).collect() == []


def test_rejects_payload_digest_mismatch():
    record = build_capture_record(
        {"WARC-Record-ID": "<urn:example>"}, 3, hashlib.sha1(b"one").hexdigest(), b"two"
    )
    with pytest.raises(ValueError, match="damaged"):
        parse_capture(record)


def test_query_matches_sql(spark, data_dir):
    assert_matches_corpus_sql(
        queries.warc_round_trip(spark, data_dir), data_dir, WARC_ROUND_TRIP
    )
