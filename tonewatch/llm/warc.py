"""Write web pages to WARC archives with payload deduplication, and read them back."""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha1,
    struct,
    unhex,
    unix_micros,
    when,
)

from tonewatch.llm import warc_format
from tonewatch.llm.batches import (
    Batches,
    column,
    map_batches,
    slice_batches,
    text_or_empty,
)
from tonewatch.llm.warc_format import Capture
from tonewatch.operators.joins import lookup_join_wide
from tonewatch.storage import Scratch

# A task holds a whole archive in memory, and rolls over to a new one once it reaches this size.
ARCHIVE_BYTES = 8 * 2**20
MIN_REVISIT_BYTES = 1_000
# Approximate number of pages with the same payload per task, to limit skew if pages are shuffled.
PAGES_PER_TASK = 10_000
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
CAPTURE_SCHEMA = (
    "url_key string, captured_at string, page_id long, url string, record_type string,"
    " payload_bytes long, payload_digest string, refers_to long,"
    " archive string, offset long, length long"
)


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    time_col: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row to a new directory of gzip-compressed WARC files.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is the ``response`` and the others are ``revisit``
    records that refer to it. Spark's text writer is used, so any file system is supported and task
    retries leave no partial output; it names the files ``part-*.txt``.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and a null or
    missing time defaults to the Unix epoch. A null id is omitted from its record and sorts lowest.
    Duplicate rows each get a record of the same type. Pages may have any length, and empty input
    produces a directory with no records.
    """
    timestamp = (
        coalesce(column(time_col), lit(UNKNOWN_TIME)) if time_col else lit(UNKNOWN_TIME)
    )
    capture = struct(
        column(id_col).cast("long").alias("id"),
        make_valid_utf8(column(url_col).cast("string")).alias("url"),
        unix_micros(timestamp).alias("micros"),
    )
    payload = text_or_empty(html_col).cast("binary")
    rows = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )

    def build_archives(batches: Batches) -> Iterator[list]:
        archive = bytearray()
        for batch in slice_batches(batches, "payload"):
            for current, body, original in zip(
                *batch.to_pydict().values(), strict=True
            ):
                current = _row_to_capture(current)
                original = original and _row_to_capture(original)
                record = warc_format.build_page_record(current, body, original)
                if not archive:
                    archive += warc_format.build_info_record(current.date, record)
                archive += record
                if len(archive) >= archive_bytes:
                    yield [[_strip_trailing_zero_byte(archive)]]
                    archive = bytearray()
        if archive:
            yield [[_strip_trailing_zero_byte(archive)]]

    with Scratch(pages.sparkSession, "warc") as scratch:
        originals = (
            rows.filter(octet_length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("capture").alias("original"), count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        originals = scratch.store(originals.drop("copies"), "originals")
        refers_to = when(col("original") != col("capture"), col("original"))
        joined = lookup_join_wide(
            rows, originals, "digest", ["original.url"], PAGES_PER_TASK
        )
        records = joined.select("capture", "payload", refers_to.alias("original"))
        files = map_batches(records, build_archives, "value binary").select(
            col("value").cast("string")
        )
        files.write.options(lineSep="\0", maxRecordsPerFile=1, compression="none").text(
            path
        )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per response or revisit under ``path``. Only responses have a ``payload``."""

    def parse_archives(batches: Batches) -> Iterator[Iterator]:
        for name, content in iter_archives(batches):
            rows = [
                (*capture, payload) for capture, payload in iter_captures(name, content)
            ]
            if rows:
                yield map(list, zip(*rows, strict=True))

    return map_batches(
        read_archive_files(spark, path),
        parse_archives,
        f"{CAPTURE_SCHEMA}, payload binary",
    )


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def iter_archives(batches: Batches) -> Iterator[tuple[str, memoryview]]:
    """Yield the file name and content of each row from :func:`read_archive_files`."""
    for batch in batches:
        for path, content in zip(*batch.columns, strict=True):
            yield path.as_py().rpartition("/")[2], memoryview(content.as_buffer())


def iter_captures(
    name: str, content: memoryview
) -> Iterator[tuple[tuple, bytes | None]]:
    """Yield a ``CAPTURE_SCHEMA`` row and the payload for each response or revisit record."""
    for record in warc_format.iter_records(content):
        fields = record.fields
        if fields["warc-type"] in (warc_format.RESPONSE, warc_format.REVISIT):
            payload, size, digest = warc_format.extract_payload(record)
            url = fields["warc-target-uri"]
            page_id = record.number(warc_format.PAGE_ID)
            refers_to = record.number(warc_format.REFERS_TO_PAGE_ID)
            metadata = (
                warc_format.url_key(url),
                fields["warc-date"],
                page_id,
                url,
                fields["warc-type"],
            )
            yield (
                *metadata,
                size,
                digest,
                refers_to,
                name,
                record.offset,
                record.length,
            ), payload


def _row_to_capture(row: dict) -> Capture:
    timestamp = UNKNOWN_TIME + timedelta(microseconds=row["micros"])
    date = timestamp.isoformat(timespec="microseconds").replace("+00:00", "Z")
    return Capture(row["id"], row["url"], date)


def _strip_trailing_zero_byte(archive: bytearray) -> bytes:
    """Drop the final zero byte, which the text writer restores as its line separator.

    A gzip member ends in a zero byte unless its uncompressed size is 16 MB or more. In that case an
    empty member is appended first.
    """
    if archive[-1]:
        archive += warc_format.compress(b"")
    return bytes(archive[:-1])
