"""Serialize and parse individual WARC records (ISO 28500)."""

import base64
import gzip
import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

COMPRESSION_LEVEL = 4


@dataclass(frozen=True)
class Record:
    """A parsed WARC record. Field names are lowercased, and a field can have multiple values."""

    fields: dict[str, list[str]]
    block: bytes

    def field(self, name: str) -> str | None:
        """Return the first value of a field, or None if the field is missing."""
        return self.fields.get(name, [None])[0]

    def head_and_payload(self) -> tuple[bytes, bytes]:
        """Split the block into its head (HTTP headers or WARC fields) and its payload."""
        content_type = (self.field("content-type") or "").lower()
        if content_type.startswith("application/http"):
            head, _, payload = self.block.partition(b"\r\n\r\n")
            return head, payload
        if content_type.startswith("application/warc-fields"):
            return self.block, b""
        return b"", self.block


def base32_sha1(data: bytes) -> str:
    """Return the Base32 SHA-1 digest conventional in WARC files, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_header_lines(fields: Mapping[str, object]) -> str:
    """Format fields as header lines, omitting None values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )


def build_gzipped_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, so that readers can seek to it."""
    header = (
        f"WARC/1.1\r\n{format_header_lines(fields)}Content-Length: {len(block)}\r\n\r\n"
    )
    return gzip.compress(
        header.encode() + block + b"\r\n\r\n", COMPRESSION_LEVEL, mtime=0
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, raising ``ValueError`` on malformed input.

    Blocks are read by ``Content-Length``, so they can contain arbitrary bytes.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:20]!r}")
        fields: dict[str, list[str]] = {}
        values = [""]
        while header_line := stream.readline().decode(errors="replace").rstrip():
            if header_line[0] in " \t":
                values[-1] = f"{values[-1]} {header_line.strip()}".strip()
            else:
                name, _, value = header_line.partition(":")
                values = fields.setdefault(name.lower(), [])
                values.append(value.strip())
        content_length = fields.get("content-length", [""])[0]
        if not content_length.isdigit():
            raise ValueError("a record has no length")
        block = stream.read(int(content_length))
        if len(block) < int(content_length):
            raise ValueError("the last record is cut off")
        yield Record(fields, block)
