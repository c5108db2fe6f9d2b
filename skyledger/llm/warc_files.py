"""Stream WARC 1.1 (ISO 28500) files to and from chunk rows within a single task."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import NamedTuple
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_GZIP_WINDOW = 31
_GZIP_LEVEL = 3


class Chunk(NamedTuple):
    """A slice of a record's payload, with the cumulative length and digest through this slice."""

    archive: str
    record_id: str | None = None
    chunk_no: int | None = None
    is_last: bool = False
    header: str = ""
    http_header: str | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    data: bytes = b""
    error: str | None = None


def read_archive(path: str, chunk_bytes: int, strict: bool = True) -> Iterator[Chunk]:
    """Yield one or more chunks for each record in a plain or compressed archive.

    Corrupt input raises ``ValueError`` if ``strict``; otherwise reading stops with an ``error`` row.
    """
    filesystem, fs_path = _resolve_path(path)
    with io.BufferedReader(filesystem.open_input_stream(fs_path), 1 << 16) as stream:
        try:
            while header := _read_header(stream, _MAX_HEADER_BYTES):
                yield from _read_record(path, stream, header, chunk_bytes)
        except (OSError, ValueError) as error:
            if strict:
                raise ValueError(f"cannot read the archive {path}: {error}") from error
            yield Chunk(path, error=str(error))


def write_archives(
    chunks: Iterable[tuple[bytes | None, bytes, bool]],
    path_prefix: str,
    archive_bytes: int,
) -> Iterator[tuple[str, int, int]]:
    """Write (headers, data, is_last) chunks; yield each file's path, record count and byte size.

    Only a record's first chunk has headers. Each record is a separate gzip member. Files are
    written to a hidden temporary path and renamed on completion, so a failed attempt leaves no
    partial archive and retries are idempotent.
    """
    chunks = iter(chunks)
    for file_index, first_chunk in enumerate(chunks):
        path = f"{path_prefix}-{file_index:05d}.warc.gz"
        filesystem, fs_path = _resolve_path(path)
        directory = fs_path.rpartition("/")[0]
        filesystem.create_dir(directory)
        temp_path = f"{directory}/.{uuid4().hex}.open"
        with filesystem.open_output_stream(temp_path, None, 1 << 20) as sink:
            record_count = _write_records(
                chain([first_chunk], chunks), sink, archive_bytes
            )
            file_bytes = sink.tell()
        filesystem.move(temp_path, fs_path)
        yield path, record_count, file_bytes


def _write_records(
    chunks: Iterator[tuple[bytes | None, bytes, bool]],
    sink: pa.NativeFile,
    archive_bytes: int,
) -> int:
    record_count, compressor = 0, None
    for headers, data, is_last in chunks:
        if (headers is None) == (compressor is None):
            raise ValueError("the chunks of a record must follow one another in order")
        if compressor is None:
            compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WINDOW)
            sink.write(compressor.compress(headers))
        sink.write(compressor.compress(data))
        if is_last:
            sink.write(compressor.compress(_BLANK_LINE) + compressor.flush())
            record_count, compressor = record_count + 1, None
            if sink.tell() >= archive_bytes:
                break
    if compressor is not None:
        raise ValueError("a record lacks its last chunk")
    return record_count


def _read_record(
    path: str, stream: io.BufferedReader, raw_header: bytes, chunk_bytes: int
) -> Iterator[Chunk]:
    header = raw_header.decode(errors="replace").rstrip("\r\n")
    content_length = _field(header, "Content-Length")
    if not header.startswith("WARC/") or not (content_length or "").isdigit():
        raise ValueError(f"no record starts at {header[:40]!r}")
    remaining = int(content_length)
    record_id = _field(header, "WARC-Record-ID")
    http_header = None
    if (_field(header, "Content-Type") or "").startswith(
        "application/http"
    ) and remaining:
        raw_http_header = _read_header(stream, min(remaining, _MAX_HEADER_BYTES))
        # Latin-1 maps every byte to a character, so the header round-trips unchanged.
        remaining = remaining - len(raw_http_header)
        http_header = raw_http_header.decode("latin-1")

    digest = hashlib.sha1(usedforsecurity=False)
    total_bytes = remaining
    for chunk_no in count():
        read_size = min(remaining, chunk_bytes)
        data = stream.read(read_size)
        remaining -= read_size
        if len(data) < read_size or (not remaining and stream.read(4) != _BLANK_LINE):
            raise ValueError(f"record {record_id} does not end where its length says")
        digest.update(data)
        payload_stats = (
            total_bytes - remaining,
            base64.b32encode(digest.digest()).decode(),
        )
        yield Chunk(
            path,
            record_id,
            chunk_no,
            not remaining,
            header,
            http_header,
            *payload_stats,
            data,
        )
        if not remaining:
            return


def _read_header(stream: io.BufferedReader, limit: int) -> bytes:
    """Read through the first blank line, stopping early at EOF or after ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def field_pattern(name: str) -> str:
    """Return a regex, valid in both Python and Spark, that captures a header field's value."""
    return rf"(?i)\n{name}:[ \t]*([^\r\n]*)"


def _field(header: str, name: str) -> str | None:
    match = re.search(field_pattern(name), header)
    return match[1].rstrip() if match else None


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (not percent-encoded) to a filesystem and a path within it."""
    scheme, authority, *_ = urlsplit(path)
    fs_path = path.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), fs_path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + fs_path
