"""Tests for WARC archives and the sorted capture index."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from kerbflow.llm import capture_index, queries, warc
from kerbflow.llm.task_files import list_files
from kerbflow.sources.tables import create_small_dataframe
from tests.llm.corpora import LONG_TEXT, collect_row_counts, read_stored_rows

# Synthetic pages, including one whose text and URL mimic WARC record headers.
EDGE_CASE_PAGES = [
    (1, "http://example.org/a", "<p>é</p>"),
    (7, "http://example.org/b", "<p>é</p>"),
    (None, "http://example.org/c", "<p>é</p>"),
    (2, None, None),
    (3, "", ""),
    (
        4,
        "http://example.org/x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ),
    (5, "http://example.org/long", LONG_TEXT),
    (6, "http://example.org/twice", "repeated row"),
    (6, "http://example.org/twice", "repeated row"),
]
RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def make_pages_df(spark, rows):
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    return pages_df.withColumns(
        {name: F.lit("mine") for name in ("capture", "payload", "original")}
    )


def expected_records(rows, min_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(row for row in payloads if row[0] is not None)
    }
    records = Counter()
    for page_id, payload in payloads:
        is_response = len(payload) < min_bytes or page_id == max_id_by_payload[payload]
        type_and_reference = (
            ("response", None)
            if is_response
            else ("revisit", max_id_by_payload[payload])
        )
        records[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
        ] += 1
    return records


def test_archived_captures_returns_all_pages_in_global_order(spark, data_root):
    rows = read_stored_rows(data_root / "sf0.01", "pages", "page_id", "url", "html")
    result_df = queries.archived_captures(spark, str(data_root / "sf0.01"))
    assert collect_row_counts(result_df, *RESULT_COLUMNS) == expected_records(rows)
    expected_order = sorted(
        (capture_index.url_key(url), page_id) for page_id, url, _ in rows
    )
    assert sorted(collect_row_counts(result_df, "position", "url_key", "page_id")) == [
        (i, *key) for i, key in enumerate(expected_order)
    ]


@pytest.mark.parametrize("min_bytes", [0, 9, 10])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes):
    archive_dir = f"file:{tmp_path}/my crawl"
    files = warc.write_archives(
        make_pages_df(spark, EDGE_CASE_PAGES),
        archive_dir,
        min_revisit_bytes=min_bytes,
        file_bytes=500,
    )
    records_df = warc.resolve_revisits(
        capture_index.build_capture_index(warc.read_archives(files, with_payloads=True))
    )
    assert collect_row_counts(records_df, *RESULT_COLUMNS) == expected_records(
        EDGE_CASE_PAGES, min_bytes
    )
    payload_by_id = {
        page_id: (text or "").encode() for page_id, _, text in EDGE_CASE_PAGES
    }
    assert all(
        row.payload == (b"" if row.refers_to else payload_by_id[row.page_id])
        for row in records_df.collect()
    )


def test_offsets_point_to_records_and_orphan_files_are_ignored(spark, tmp_path):
    warc.write_archives(make_pages_df(spark, EDGE_CASE_PAGES), str(tmp_path))
    (tmp_path / "part-00000-of-a-lost-attempt.warc.gz").write_bytes(b"\x1f\x8b")
    records = warc.read_archives(list_files(spark, str(tmp_path))).collect()
    assert len(records) == len(EDGE_CASE_PAGES)
    for row in records:
        expected_header = f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\nWARC-Record-ID: {row.record_id}"
        archive = Path(row.file.removeprefix("file:")).read_bytes()
        assert gzip.decompress(archive[row.offset :]).startswith(
            expected_header.encode()
        )
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(make_pages_df(spark, EDGE_CASE_PAGES), str(tmp_path))


def test_reads_third_party_archives_and_reports_corrupt_file_name(spark, tmp_path):
    lines = [
        "WARC/1.0",
        "warc-type: resource",
        "WARC-Target-URI:",
        " http://a.b/",
        "Content-Length: 2",
        "",
        "hi",
        "",
    ]
    record = "".join(f"{line}\r\n" for line in lines).encode()
    (tmp_path / "plain one.warc").write_bytes(record * 2)
    (tmp_path / "one-member.warc.gz").write_bytes(gzip.compress(record * 3))
    records_df = warc.read_archives(
        list_files(spark, str(tmp_path)), with_payloads=True
    )
    assert collect_row_counts(records_df, "record_type", "url", "payload") == {
        ("resource", "http://a.b/", b"hi"): 5
    }
    # Deliberately truncate the archive.
    (tmp_path / "short.warc.gz").write_bytes(gzip.compress(record)[:-12])
    with pytest.raises(PythonException, match="short.warc.gz"):
        warc.read_archives(list_files(spark, str(tmp_path))).collect()


def test_capture_index_is_sorted_across_runs_and_merges(spark, tmp_path, small_batches):
    rng = random.Random(0)
    urls = [
        "https://www.Example.org/",
        "http://example.org#top",
        *(f"http://s{i}.example.com/p" for i in range(4)),
    ]
    rows = [(i, rng.choice(urls), f"page {i % 50}") for i in range(600)]
    captured_at = F.when(
        F.col("page_id") % 10 > 0,
        F.timestamp_seconds(F.col("page_id") * 7919 % 101 * 86_400),
    )
    files = warc.write_archives(
        make_pages_df(spark, rows), str(tmp_path), captured_at=captured_at
    )
    index_df = capture_index.build_capture_index(
        warc.read_archives(files), merge_rows=25
    )
    expected_order = sorted(
        (capture_index.url_key(url), i * 7919 % 101 * 86_400 * (i % 10 > 0), i)
        for i, url, _ in rows
    )
    url_keys = [key for key, _, _ in expected_order]
    columns = (
        "position",
        "url_key",
        F.unix_seconds("captured_at"),
        "page_id",
        "capture_number",
        "captures",
    )
    assert sorted(collect_row_counts(index_df, *columns)) == [
        (
            position,
            *capture,
            position - url_keys.index(capture[0]) + 1,
            url_keys.count(capture[0]),
        )
        for position, capture in enumerate(expected_order)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)), max_size=13))
def test_merge_sorted_handles_any_number_of_runs(runs):
    assert list(capture_index.merge_sorted([sorted(run) for run in runs])) == sorted(
        sum(runs, [])
    )


@settings(deadline=None, database=None)
@given(st.text("a:/?#@.1\n "))
def test_url_key_accepts_malformed_urls(text):
    assert isinstance(capture_index.url_key(text), str)


def test_url_key_canonicalizes_urls():
    assert (
        capture_index.url_key("HTTPS://me@www.Example.org:443/A/?b=2&a=1#top")
        == "org,example)/a?a=1&b=2"
    )
    assert (
        capture_index.url_key("http://blog.example.org:8080")
        == "org,example,blog:8080)/"
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    files = warc.write_archives(make_pages_df(spark, []), str(tmp_path))
    assert warc.resolve_revisits(
        capture_index.build_capture_index(warc.read_archives(files))
    ).isEmpty()
