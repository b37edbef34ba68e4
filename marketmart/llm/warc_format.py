"""Parse WARC 1.1 (ISO 28500) records from byte streams gzipped per file or per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

CRLF = "\r\n"
RECORD_END = b"\r\n\r\n"

# Exceptions raised when reading a corrupt archive. Storage I/O errors are not included.
CORRUPTION_ERRORS = (EOFError, ValueError, gzip.BadGzipFile, zlib.error)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_HEADER_BYTES = 1 << 24
_COPY_BYTES = 1 << 20
_EMPTY_LINE_PATTERN = re.compile(rb"\n\r?\n")
_LINE_FOLD_PATTERN = re.compile(rb"\r?\n[ \t]+")


def iter_gzip_members(
    source: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and the record recompressed as its own gzip member.

    The source is decompressed in one pass and may consist of one or more gzip streams, split at
    arbitrary offsets. Content blocks are streamed, so only one compressed record is held in memory
    at a time.
    """
    with gzip.GzipFile(fileobj=source, mode="rb") as stream:
        while header := _read_header(stream):
            fields = parse_fields(header)
            remaining = int(fields.get("content-length", ""))
            if remaining < 0:
                raise ValueError("negative Content-Length")
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            chunks = [compressor.compress(header)]
            while remaining:
                if not (data := stream.read(min(remaining, _COPY_BYTES))):
                    raise EOFError("the archive ends inside a record")
                chunks.append(compressor.compress(data))
                remaining -= len(data)
            if stream.readline(2).strip():
                raise ValueError("a record is longer than its Content-Length")
            yield fields, b"".join(
                [*chunks, compressor.compress(RECORD_END), compressor.flush()]
            )


def parse_gzip_member(member: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields and payload of the record in a gzip member.

    The payload is the content block with any HTTP header removed. It is not decoded further.
    """
    record = zlib.decompress(member, _GZIP_WBITS)
    header = _read_header(io.BytesIO(record))
    fields = parse_fields(header)
    block = record[len(header) : -len(RECORD_END)]
    if fields.get("content-type", "").startswith("application/http"):
        block = b"".join(_EMPTY_LINE_PATTERN.split(block, maxsplit=1)[1:])
    return fields, block


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the version line, lowercasing names and joining folded lines."""
    lines = (
        _LINE_FOLD_PATTERN.sub(b" ", header).decode(errors="replace").split("\n")[1:]
    )
    pairs = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, colon, value in pairs if colon}


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next header, including its terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"expected a record, found {line[:20]!r}")
    header = bytearray(line)
    while line.strip(b"\r\n"):
        line = stream.readline(_MAX_HEADER_BYTES - len(header))
        if not line.endswith(b"\n"):
            raise EOFError("a record's header does not end")
        header += line
    return bytes(header)
