"""Build and parse individually compressed WARC 1.1 records, and compute URL sort keys."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
# Used when the URL is missing, since the target URI is a required field.
PLACEHOLDER_URL = "about:blank"
# Extension fields, which the WARC format allows and other readers ignore.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_GZIP, _LEVEL, _READ_BYTES = 31, 1, 2**13
_MAGIC = b"WARC/"
_LINE_ENDS = re.compile(rb"[\r\n]*")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:\d*)?([^?#]*)\??([^#]*)"
)


class Capture(NamedTuple):
    """The identifying fields of a record. ``date`` is UTC, e.g. ``2025-03-01T12:00:00.000000Z``."""

    page_id: int | None
    url: str | None
    date: str

    @property
    def target(self) -> str:
        """The URL, percent-encoded for use in a header."""
        return quote(self.url, _URL_PUNCTUATION) if self.url else PLACEHOLDER_URL

    def record_id(self, digest: bytes) -> str:
        """Return a deterministic record id, so that a revisit can refer to a record written by
        another task."""
        name = f"{self.page_id} {self.date} {self.target} {digest.hex()}"
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


class Record(NamedTuple):
    """A parsed record: its byte range in the archive, its header fields with lowercase names, and
    its content block. Records in the same gzip member share a byte range."""

    offset: int
    length: int
    fields: Mapping[str, str]
    block: bytes

    def number(self, field: str) -> int | None:
        value = self.fields.get(field.lower())
        return None if value is None else int(value)


def build_info_record(date: str, first_record: bytes) -> bytes:
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, hashlib.sha1(first_record).hexdigest())
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:uuid:{record_id}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        fields, b"software: tonewatch\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit record if ``original`` already stores the payload."""
    digest = hashlib.sha1(payload).digest()
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": original.date,
            REFERS_TO_PAGE_ID: original.page_id,
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return _build_record(fields, http_headers.encode() + (b"" if original else payload))


def compress(data: bytes) -> bytes:
    return zlib.compress(data, _LEVEL, _GZIP)


def iter_records(archive: bytes | memoryview) -> Iterator[Record]:
    """Yield all records in an archive, whether compressed individually, together or not at all.
    A truncated or corrupt archive raises an error."""
    if archive[: len(_MAGIC)] == _MAGIC:
        yield from _iter_uncompressed_records(bytes(archive))
        return
    offset = 0
    while offset < len(archive):
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        end = offset
        while not decompressor.eof:
            if end >= len(archive):
                raise ValueError(f"The record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(archive[end : end + _READ_BYTES]))
            end = min(end + _READ_BYTES, len(archive))
        end -= len(decompressor.unused_data)
        for record in _iter_uncompressed_records(b"".join(chunks)):
            yield record._replace(offset=offset, length=end - offset)
        offset = end


def extract_payload(record: Record) -> tuple[bytes | None, int | None, str | None]:
    """Return the payload, its length and its SHA-1 hex digest.

    A revisit has no payload, and has a length and digest only if its headers declare them. For a
    response, both are computed and the payload is verified against any declared digest.
    """
    is_http = record.block.startswith(b"HTTP/")
    http_headers, payload = (
        _split_headers(record.block) if is_http else ({}, record.block)
    )
    algorithm, declared_digest = _parse_payload_digest(record)
    if record.fields["warc-type"] == REVISIT:
        length = (
            int(http_headers["content-length"])
            if "content-length" in http_headers
            else None
        )
        return None, length, declared_digest if algorithm == "sha1" else None
    digest = hashlib.sha1(payload).hexdigest()
    if (
        declared_digest not in (None, digest)
        and declared_digest != hashlib.new(algorithm, payload).hexdigest()
    ):
        raise ValueError(
            f"The payload at byte {record.offset} does not match its digest"
        )
    return payload, len(payload), digest


def url_key(target: str) -> str:
    """Return the SURT-style sort key of a URL, e.g. ``com,example)/path?a=1&b=2``.

    The URL is lowercased, the host labels are reversed and the query parameters are sorted. The
    scheme, a leading ``www``, default ports and the fragment are dropped.
    """
    host, port, path, query = _URL_PATTERN.match(target.lower()).groups("")
    labels = re.sub(r"^www\d*\.", "", host).strip(".").split(".")
    port = "" if port in (":", ":80", ":443") else port
    query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(reversed(labels))}{port}){path or '/'}{query}"


def _build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return compress(
        f"WARC/1.1\r\n{headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _iter_uncompressed_records(content: bytes) -> Iterator[Record]:
    """Split records by ``Content-Length``, as a block may contain anything, even other records."""
    start = 0
    while start < len(content):
        header_end = content.find(b"\r\n\r\n", start)
        fields, _ = _split_headers(content[start : max(header_end, start)])
        if not (
            content.startswith(_MAGIC, start)
            and fields.get("content-length", "").isdigit()
        ):
            raise ValueError("A record is cut off or does not begin with a WARC header")
        block_end = header_end + 4 + int(fields["content-length"])
        if block_end > len(content):
            raise ValueError("A record is cut off before the end of its block")
        end = _LINE_ENDS.match(content, block_end).end()
        yield Record(start, end - start, fields, content[header_end + 4 : block_end])
        start = end


def _parse_payload_digest(record: Record) -> tuple[str | None, str | None]:
    """Parse a hex or Base32 payload digest into its algorithm and hex value."""
    algorithm, _, value = (
        record.fields.get("warc-payload-digest", "").lower().partition(":")
    )
    algorithm = algorithm.replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None, None
    if "=" not in value and len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, value
    return (
        algorithm,
        base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex(),
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body
