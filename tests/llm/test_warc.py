import gzip
import hashlib
from collections import Counter
from itertools import chain

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, repeat

from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows
from tests.support import timestamp_at
from tonewatch.llm import loser_tree, warc, warc_format
from tonewatch.llm.capture_index import build_capture_histories
from tonewatch.session import create_literal_df

PAGES_SCHEMA = "page_id long, url string, html string, seen timestamp"
LARGE, SMALL = "é" * 500, "x" * 999
ROWS = [
    *(
        (n, f"http://example.org/{n % 3}", text, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *(
        (100 + n, "https://www.Example.org/hot#top", LARGE, timestamp_at(hours=n % 7))
        for n in range(60)
    ),
    *(
        (200 + n, f"http://a{n % 5}.example.com/?b=1&a=2", SMALL, timestamp_at(days=-n))
        for n in range(20)
    ),
    (300, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n", timestamp_at()),
    (-5, "http://example.net/a b\r\nWARC-Type: fake/é", None, timestamp_at()),
    (None, "", LARGE, timestamp_at()),
    *[(400, "http://example.net/", "twin" * 300, timestamp_at())] * 2,
]


def create_pages_df(spark, rows):
    conflicting_columns = ("capture", "payload", "digest", "original", "value")
    return (
        create_literal_df(spark, rows, PAGES_SCHEMA)
        .repartition(3)
        .withColumns({n: lit(0) for n in conflicting_columns})
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "archives"
    warc.write_archives(
        create_pages_df(spark, ROWS), str(path), time_col="seen", archive_bytes=4_000
    )
    return path


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted)))
def test_loser_tree_merge_is_stable(runs):
    tagged_items = sorted(
        chain(
            *([(item, run_index) for item in run] for run_index, run in enumerate(runs))
        )
    )
    assert list(loser_tree.merge(runs)) == [run_index for _, run_index in tagged_items]


def test_pages_round_trip_with_deduplicated_payloads(spark, folder):
    expected = []
    for page_id, _, html, _ in ROWS:
        payload = (html or "").encode()
        refers_to = 159 if html == LARGE and page_id != 159 else None
        metadata = len(payload), hashlib.sha1(payload).hexdigest(), refers_to
        expected.append(
            (
                page_id,
                *metadata,
                *(("revisit", None) if refers_to else ("response", payload)),
            )
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
        "payload",
    )
    assert sort_rows(
        warc.read_pages(spark, str(folder)).select(*columns).collect()
    ) == sort_rows(expected)


def test_archives_are_valid_gzip_and_revisits_reference_existing_record(folder):
    archives = [file.read_bytes() for file in folder.glob("part-*")]
    assert len(archives) > 3
    assert all(
        gzip.decompress(archive).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for archive in archives
    )
    headers = [
        record.fields
        for archive in archives
        for record in warc_format.iter_records(archive)
    ]
    response_ids = {
        h["warc-record-id"] for h in headers if h["warc-type"] == "response"
    }
    (referenced_id,) = {
        h["warc-refers-to"] for h in headers if h["warc-type"] == "revisit"
    }
    assert referenced_id in response_ids
    with pytest.raises(ValueError, match="cut off"):
        list(warc_format.iter_records(archives[0][:-1]))


@pytest.mark.parametrize("captures_per_range", [7, 10_000])
def test_capture_histories_are_globally_sorted_across_ranges(
    spark, folder, captures_per_range
):
    rows = sorted(
        build_capture_histories(spark, str(folder), captures_per_range).collect()
    )
    assert [row.position for row in rows] == list(range(len(ROWS)))
    sort_keys = [
        (row.url_key, row.captured_at, row.page_id is not None, row.page_id)
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
    capture_counts = Counter()
    for row in rows:
        capture_counts[row.url_key] += 1
        assert row.capture_number == capture_counts[row.url_key]
        record = gzip.decompress(
            (folder / row.archive).read_bytes()[row.offset :][: row.length]
        )
        assert f"WARC-Target-URI: {row.url}\r\n".encode() in record
    assert (
        capture_counts["org,example)/hot"] == 60
        and capture_counts["com,example,a0)/?a=2&b=1"] == 4
    )


def test_handles_record_larger_than_16_mb(spark, tmp_path):
    page_df = spark.range(1).select(col("id").alias("page_id"), lit("u").alias("url"))
    warc.write_archives(
        page_df.withColumn("html", repeat(lit("abc"), 6_000_000)), str(tmp_path / "a")
    )
    assert [
        row.payload_bytes
        for row in build_capture_histories(spark, str(tmp_path / "a")).collect()
    ] == [18_000_000]


def test_handles_empty_input(spark, tmp_path):
    warc.write_archives(create_pages_df(spark, []), str(tmp_path / "none"))
    assert build_capture_histories(spark, str(tmp_path / "none")).collect() == []


def build_external_record(
    record_type: str, url_path: str, block: bytes, digest: str | None = None
) -> bytes:
    """Build a synthetic WARC record as a third-party writer might produce it."""
    header = (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Date: 2025-03-01T00:00:00Z\r\n"
    )
    header += f"WARC-Payload-Digest: {digest}\r\n" if digest else ""
    header += f"WARC-Target-URI: http://example.com/{url_path}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "one_member"])
def test_reads_all_records_from_external_writer(spark, tmp_path, pack):
    nested_record = build_external_record("response", "inner", b"x")
    records = [
        build_external_record(
            "response", "a", b"HTTP/1.1 200 OK\r\n\r\n" + nested_record
        ),
        build_external_record(
            "response", "b", b"raw", f"sha256:{hashlib.sha256(b'raw').hexdigest()}"
        ),
        build_external_record("revisit", "b", b""),
        build_external_record(
            "revisit", "c", b"", f"sha1:{hashlib.sha1(b'raw').hexdigest()}"
        ),
    ]
    (tmp_path / "other.warc").write_bytes(pack(b"".join(records)))
    pages_df = warc.read_pages(spark, str(tmp_path))
    assert [
        tuple(row) for row in pages_df.select("payload", "payload_digest").collect()
    ] == [
        (nested_record, hashlib.sha1(nested_record).hexdigest()),
        (b"raw", hashlib.sha1(b"raw").hexdigest()),
        (None, None),
        (None, hashlib.sha1(b"raw").hexdigest()),
    ]
    assert build_capture_histories(spark, str(tmp_path)).count() == len(records)
    for length in (30, len(records[0]) - 10):
        with pytest.raises(ValueError, match="cut off"):
            list(warc_format.iter_records(pack(records[1] + records[0][:length])))
