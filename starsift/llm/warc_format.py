"""Read and write individual records in the WARC format (ISO 28500)."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
GZIP_WINDOW = 16 + zlib.MAX_WBITS

_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Record:
    """A streamed WARC record. Its ``block`` must be consumed before reading the next record."""

    header: bytes
    fields: Mapping[str, str]
    block: Iterator[bytes]


def header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Build a WARC or HTTP header with its terminating blank line, omitting null fields."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    escaped = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return "\r\n".join([start_line, *escaped]).encode() + RECORD_END


def parse_header_fields(header_bytes: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase name, joining folded lines."""
    fields: dict[str, str] = {}
    name = None
    for line in header_bytes.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 hash used as a WARC payload digest."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def iter_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream by Content-Length, reading their blocks lazily.

    Raises ``ValueError`` for a truncated record or any non-blank content between records.
    """
    while line := stream.readline(_CHUNK_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        lines = [line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        header_bytes = b"".join(lines)
        fields = parse_header_fields(header_bytes)
        if not lines[-1] or not fields.get("content-length", "").isdecimal():
            raise ValueError("A record's header is cut off or has no Content-Length")
        yield Record(
            header_bytes, fields, _read_chunks(stream, int(fields["content-length"]))
        )


def gzip_member(chunks: Iterable[bytes], level: int) -> Iterator[bytes]:
    """Compress the chunks into a single gzip member. The output is deterministic."""
    compressor = zlib.compressobj(level, wbits=GZIP_WINDOW)
    yield from filter(None, map(compressor.compress, chunks))
    yield compressor.flush()


def _read_chunks(stream: BinaryIO, size: int) -> Iterator[bytes]:
    while size:
        chunk = stream.read(min(size, _CHUNK_BYTES))
        if not chunk:
            raise ValueError("A record is cut off")
        size -= len(chunk)
        yield chunk
