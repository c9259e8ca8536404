"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

READ_BYTES = 1 << 14
# Beyond this size, a member is buffered only up to the record size declared by its Content-Length.
UNFRAMED_BYTES = 1 << 24
# A record with one of these fields holds only part of its payload.
PARTIAL_PAYLOAD_FIELDS = ("warc-truncated", "warc-segment-number")

_GZIP_WBITS = 16 + zlib.MAX_WBITS
# The gzip magic bytes, and how many bytes to probe when checking whether a member holds a record.
_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_PROBE_BYTES = 1 << 12
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FOLDING = re.compile(r"\r?\n[ \t]+")
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")


class WarcError(ValueError):
    """Raised when an archive or one of its records is corrupt."""


class WarcRecord(NamedTuple):
    """A decoded record with lowercase field names. If it holds no HTTP message, the payload is the whole block."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def encode_record(headers: dict[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, adding the block's digest and length and omitting null ``headers``."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join((head.encode(), _BLANK_LINE, block, _BLANK_LINE)), level, _GZIP_WBITS
    )


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield (compressed length, content) for each member, decompressing in chunks and buffering one record at a time.

    A large member that exceeds its declared size, such as a whole archive gzipped as a single member, is read to
    the end but buffered only far enough for ``decode_record`` to reject it.
    """
    pending = b""
    while pending := pending or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        bytes_read = 0
        limit = None
        while not decompressor.eof:
            if not pending:
                raise WarcError("the archive ends inside a record")
            bytes_read += len(pending)
            try:
                chunk = decompressor.decompress(pending)
            except zlib.error as error:
                raise WarcError(f"broken gzip member: {error}") from error
            if limit is None or len(content) <= limit:
                content += chunk
            if limit is None and len(content) > UNFRAMED_BYTES:
                limit = _declared_record_size(content)
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else stream.read(READ_BYTES)
            )
        yield bytes_read - len(pending), bytes(content)


def seek_record(stream: BinaryIO, start: int) -> int:
    """Seek to the first gzip member at or after ``start`` that begins a record, or to EOF. Return the offset."""
    stream.seek(start)
    chunk = stream.read(_PROBE_BYTES)
    while chunk:
        next_chunk = stream.read(_PROBE_BYTES)
        window = chunk + next_chunk
        for match in _GZIP_MAGIC.finditer(window):
            if match.start() < len(chunk) and _is_record_start(window[match.start() :]):
                return stream.seek(start + match.start())
        start, chunk = start + len(chunk), next_chunk
    return start


def decode_record(member: bytes) -> WarcRecord:
    """Parse the record in a decompressed member, validating its Content-Length and digests."""
    head, _, rest = member.partition(_BLANK_LINE)
    if not head.startswith(_VERSION_PREFIX):
        raise WarcError("no WARC version line")
    headers = _parse_header_fields(head)
    length = declared_length(headers)
    if length is None or rest[length:] != _BLANK_LINE:
        raise WarcError("the Content-Length does not frame the record")
    block = payload = rest[:length]
    _verify_digest(headers, "warc-block-digest", block)
    http_headers = {}
    if headers.get("content-type", "").startswith("application/http") and (
        separator := _HTTP_HEAD_END.search(block)
    ):
        http_headers = _parse_header_fields(block[: separator.start()])
        payload = block[separator.end() :]
    # Skip revisits and partial records: they declare the digest of a payload that they don't hold in full.
    if headers.get("warc-type") != "revisit" and headers.keys().isdisjoint(
        PARTIAL_PAYLOAD_FIELDS
    ):
        _verify_digest(headers, "warc-payload-digest", payload)
    return WarcRecord(headers, http_headers, payload)


def declared_length(fields: dict[str, str]) -> int | None:
    length = fields.get("content-length", "")
    return int(length) if re.fullmatch("[0-9]{1,18}", length) else None


def _is_record_start(compressed: bytes) -> bool:
    try:
        return (
            zlib.decompressobj(_GZIP_WBITS).decompress(compressed, len(_VERSION_PREFIX))
            == _VERSION_PREFIX
        )
    except zlib.error:
        return False


def _declared_record_size(prefix: bytes) -> int:
    """Return the total record size implied by the headers in ``prefix``, or 0 if they declare none."""
    head, blank_line, _ = prefix.partition(_BLANK_LINE)
    length = declared_length(_parse_header_fields(head)) if blank_line else None
    return 0 if length is None else len(head) + length + 2 * len(_BLANK_LINE)


def _parse_header_fields(head: bytes) -> dict[str, str]:
    lines = _HEADER_FOLDING.sub(" ", head.decode(errors="replace")).split("\n")[1:]
    return {
        name.lower(): value.strip(" \t\r")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _verify_digest(headers: dict[str, str], field: str, content: bytes) -> None:
    """Check ``content`` against the ``algorithm:value`` digest in ``field``, if present. Accepts hex or base32."""
    if field not in headers:
        return
    algorithm, _, expected = (
        headers[field].lower().replace("sha-", "sha").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise WarcError(f"unknown algorithm in {field}")
    digest = hashlib.new(algorithm, content).digest()
    if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
        digest
    ).decode().lower().rstrip("="):
        raise WarcError(f"{field} does not match")
