"""Serialize and parse WARC 1.1 files (ISO 28500) in which each record is a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
# Deflate's maximum compression ratio is about 1000:1, so this also bounds the output of one decompression step.
_READ_BYTES = 16 * 1024
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class DamagedRecord(ValueError):
    """Raised when a record's compression, framing or digest is invalid."""


class Record(NamedTuple):
    """A record read from the gzip member of ``length`` bytes at ``offset``. Header names are lowercased."""

    offset: int
    length: int
    headers: dict[str, str] | None
    payload: bytes | None
    error: str | None


def sha1_label(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def compress_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a gzip member, adding the block's digest and length to the headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": sha1_label(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]), wbits=_GZIP
    )


def _verify_digest(
    headers: Mapping[str, str], header_name: str, content: bytes
) -> None:
    """Verify ``content`` against a Base32 or hex digest header. Missing digests and unknown algorithms are skipped."""
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise DamagedRecord(f"{header_name} does not match")


def _parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = member.partition(_BLANK_LINE)
    version, *lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    if not version.startswith("WARC/"):
        raise DamagedRecord("not a WARC record")
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or headers.get("content-length", "?").lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise DamagedRecord("content-length does not frame the record")
    _verify_digest(headers, "warc-block-digest", block)
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # Revisit and truncated records do not contain the full payload that their digest describes.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _decompress_member(
    stream: BinaryIO, pending: bytes, max_bytes: int
) -> tuple[bytes | None, bytes]:
    """Decompress the gzip member that starts with ``pending``.

    Return its contents (None if they exceed ``max_bytes``) and any bytes read past its end.
    """
    decompressor = zlib.decompressobj(_GZIP)
    parts = []
    size = 0
    while not decompressor.eof:
        if not (chunk := pending or stream.read(_READ_BYTES)):
            raise zlib.error("the file ends inside a member")
        part = decompressor.decompress(chunk)
        pending = b""
        size += len(part)
        if size <= max_bytes:
            parts.append(part)
    return b"".join(parts) if size <= max_bytes else None, decompressor.unused_data


def _skip_to_member(stream: BinaryIO, position: int) -> bytes:
    """Scan from ``position`` for the next gzip header and return the buffered bytes starting at that header."""
    stream.seek(position)
    window = b""
    while chunk := stream.read(_READ_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if _GZIP_MAGIC in window:
            return window[window.index(_GZIP_MAGIC) :]
    return b""


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield one record per gzip member. A corrupt member yields an error record, and reading resumes at the next."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        headers = payload = error = None
        try:
            member, pending = _decompress_member(stream, pending, max_record_bytes)
            if member is None:
                raise DamagedRecord(f"larger than {max_record_bytes} bytes")
            headers, payload = _parse_record(member)
        except DamagedRecord as exc:
            error = str(exc)
        except zlib.error:
            error, pending = "broken gzip member", _skip_to_member(stream, offset + 1)
        end = stream.tell() - len(pending)
        yield Record(offset, end - offset, headers, payload, error)
        offset = end
