"""Serialisation and parsing of WARC 1.1 records (ISO 28500), plus executor-side file I/O."""

import posixpath
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem

RECORD_END = b"\r\n\r\n"

# Content blocks are streamed in chunks of this size, so a record never has to fit in memory.
_READ_CHUNK_BYTES = 1 << 20
_MAX_HEAD_BYTES = 16 << 20

_CONTROL_ESCAPES = {code: f"%{code:02X}" for code in (*range(0x20), 0x7F)}


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise one record, omitting None fields and percent-encoding control characters in field values."""
    lines = [
        f"{name}: {_escape_control_chars(str(value))}"
        for name, value in fields.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), RECORD_END, block, RECORD_END])


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lowercase name, or None at end of stream."""
    line = stream.readline(_MAX_HEAD_BYTES)
    while line in (b"\r\n", b"\n"):
        line = stream.readline(_MAX_HEAD_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {line[:20]!r}")
    header, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEAD_BYTES)) not in (b"\r\n", b"\n"):
        header += line
        if not line or len(header) > _MAX_HEAD_BYTES:
            raise ValueError("a record's head does not end")
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip(" \t\r\n")
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r\n")
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    return bytes(header + line), fields


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield chunks of the content block that follows a header."""
    remaining = int(fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, _READ_CHUNK_BYTES))
        if not chunk:
            raise ValueError("a record is cut off")
        remaining -= len(chunk)
        yield chunk


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the content block with any HTTP header stripped."""
    return (
        block.partition(RECORD_END)[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task never exposes partial output."""
    fs, path = _resolve_uri(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_CHUNK_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _escape_control_chars(value: str) -> str:
    return value if value.isprintable() else value.translate(_CONTROL_ESCAPES)
