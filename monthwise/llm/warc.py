"""Write, scan and verify WARC files (ISO 28500), either uncompressed or with one gzip member per record."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame

from monthwise.llm.texts import map_text_batches, split_text_batches
from monthwise.session import materialize
from monthwise.sources.blobs import new_file, prepare_output_dir, get_task_file_name

FILE_PATTERN = "*.{warc,warc.gz}"

_RECORD_END = b"\r\n\r\n"
_PLAIN_START = re.compile(rb"\r\n\r\n(?=WARC/1\.[01]\r\n)")
_GZIP_START = re.compile(rb"\x1f\x8b\x08")
_GZIP_WINDOW = 31
# Matches a header field or an indented continuation line.
_HEADER_LINE = re.compile(r"([!-9;-~]+(?=:)|(?=[ \t])).([^\x00-\x08\x0a-\x1f]*)\r\n")
# Enough compressed bytes to decompress the start of a gzip member.
_LOOKAHEAD = 2**11
_READ_BYTES = 2**20
_MAX_HEADER_LINES = 1_000
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    *,
    gzip_level: int | None = 6,
) -> DataFrame:
    """Write ``pages`` (``url``, ``html``) as resource records, one file per partition; return ``file`` and ``records``.

    ``output_dir`` must be new or empty. ``gzip_level=None`` disables compression. Null HTML produces an empty record,
    and a null URL becomes ``about:blank``. Duplicate rows are all written, and empty input produces no files.
    """
    output_dir = prepare_output_dir(pages.sparkSession, output_dir)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_text_batches(batches, "html")
            for row in batch.to_pylist()
        )
        if (row := next(rows, None)) is None:
            return
        file_name = get_task_file_name(".warc" if gzip_level is None else ".warc.gz")
        count = 0
        with new_file(output_dir, file_name) as stream:
            while row is not None:
                record = _serialize_record(
                    f"{file_name}#{count}",
                    row["url"] or "about:blank",
                    row["html"] or b"",
                    date,
                )
                stream.write(
                    record
                    if gzip_level is None
                    else zlib.compress(record, gzip_level, _GZIP_WINDOW)
                )
                row, count = next(rows, None), count + 1
        yield pa.record_batch({"file": [file_name], "records": [count]})

    binary_pages = pages.selectExpr("url", "CAST(html AS BINARY) AS html")
    return materialize(
        map_text_batches(binary_pages, write_partition, "file string, records bigint")
    )


def hash_records(
    file: pa.NativeFile, gzipped: bool, start: int, stop: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, length and SHA-256 of the stored bytes of each record that starts in a byte range.

    The first record starts at byte 0, and each extends to the next record marker regardless of its declared length.
    Corruption therefore cannot desynchronize the scan, and every byte belongs to exactly one record. A marker inside a
    payload splits that record, but does so identically in every copy of the file.
    """
    offset, digest = None, hashlib.sha256()
    for position, is_record_start, chunk in _pieces(file, gzipped, start):
        if is_record_start and offset is not None:
            yield offset, position - offset, digest.digest()
        if position >= stop and (is_record_start or offset is None):
            return
        if is_record_start:
            offset, digest = position, hashlib.sha256()
        digest.update(chunk)
    if offset is not None:
        yield offset, file.size() - offset, digest.digest()


def verify_record(
    file: pa.NativeFile, gzipped: bool, offset: int, length: int
) -> tuple[str | None, bool]:
    """Return a record's target URI, if it can be parsed, and whether its checksums and declared length are valid."""
    raw_stream = file.get_stream(offset, length)
    stream = (
        gzip.GzipFile(fileobj=raw_stream) if gzipped else io.BufferedReader(raw_stream)
    )
    headers = {}
    try:
        if not stream.readline(_READ_BYTES).startswith(b"WARC/1."):
            return None, False
        for line in islice(
            iter(partial(stream.readline, _READ_BYTES), b"\r\n"), _MAX_HEADER_LINES
        ):
            if not (field := _HEADER_LINE.fullmatch(line.decode())):
                raise ValueError("Not a header line")
            headers[field[1].lower()] = field[2].strip()
        is_valid = _is_valid_block(
            stream, int(headers["content-length"]), headers.get("warc-block-digest")
        )
    except (gzip.BadGzipFile, zlib.error, EOFError, KeyError, ValueError):
        is_valid = False
    return headers.get("warc-target-uri"), is_valid


def _serialize_record(place: str, url: str, block: bytes, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {place} {digest}')}>\r\n"
        f"WARC-Date: {date}\r\n"
        f"WARC-Target-URI: {quote(url, _URI_PUNCTUATION)}\r\n"
        f"WARC-Block-Digest: sha1:{digest}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + _RECORD_END


def _pieces(
    file: pa.NativeFile, gzipped: bool, start: int
) -> Iterator[tuple[int, bool, memoryview]]:
    """Read from ``start`` in chunks split at record markers, yielding (offset, is_record_start, bytes) for each."""
    size = file.size()
    for position in range(start, size, _READ_BYTES):
        read_offset = max(0, position - len(_RECORD_END))
        data = memoryview(
            file.read_at(position - read_offset + _READ_BYTES + _LOOKAHEAD, read_offset)
        )
        end = min(position + _READ_BYTES, size)
        record_starts = {0, *(read_offset + marker for marker in _marks(data, gzipped))}
        boundaries = sorted(
            {
                position,
                end,
                *(marker for marker in record_starts if position < marker < end),
            }
        )
        for chunk_start, chunk_end in zip(boundaries, boundaries[1:]):
            yield chunk_start, chunk_start in record_starts, data[
                chunk_start - read_offset : chunk_end - read_offset
            ]


def _marks(data: memoryview, gzipped: bool) -> list[int]:
    if not gzipped:
        return [match.end() for match in _PLAIN_START.finditer(data)]
    member_starts = (match.start() for match in _GZIP_START.finditer(data))
    return [
        start
        for start in member_starts
        if _is_gzipped_record(data[start : start + _LOOKAHEAD])
    ]


def _is_gzipped_record(prefix: memoryview) -> bool:
    try:
        return zlib.decompressobj(_GZIP_WINDOW).decompress(prefix, 5) == b"WARC/"
    except zlib.error:
        return False


def _is_valid_block(stream: BinaryIO, length: int, declared: str | None) -> bool:
    algorithm, _, expected = (declared or "sha1:").partition(":")
    digest = hashlib.new(algorithm.lower().replace("-", ""))
    while length > 0 and (chunk := stream.read(min(length, _READ_BYTES))):
        digest.update(chunk)
        length -= len(chunk)
    accepted_digests = (
        "",
        digest.hexdigest().upper(),
        base64.b32encode(digest.digest()).decode().rstrip("="),
    )
    is_complete = length == 0 and stream.read(len(_RECORD_END) + 1) == _RECORD_END
    return is_complete and expected.upper().rstrip("=") in accepted_digests
