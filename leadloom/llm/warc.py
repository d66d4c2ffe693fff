"""Read WARC files and parse their records with Spark SQL expressions.

Header names may repeat, so headers are stored as ordered arrays of ``name`` and ``value`` structs. Names are lowercased.
"""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leadloom.functions.sql import literal
from leadloom.session import pickle_by_value

_BATCH_BYTES = 16 << 20
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,9})\s*$", re.IGNORECASE | re.MULTILINE
)


def header(headers: str, name: str) -> str:
    """Return a SQL expression for the first value of a header, or null if it is missing."""
    return f"get({headers}, CAST(array_position({headers}.name, {literal(name)}) AS INT) - 1).value"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per raw ``record``, with its source ``file``.

    Gzip is not splittable, so a task holds a whole file in memory as stored, conventionally at most 1 GB. A corrupt
    or truncated gzip member produces one row with a null record and the offset and error in ``damage``. Reading then
    resumes at the next member. An empty file produces no rows.
    """

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for chunk in _batch_records(_iter_file_records(content.as_py())):
                    records, errors = zip(*chunk)
                    columns = [
                        [file] * len(chunk),
                        pa.array(records, pa.binary()),
                        pa.array(errors, pa.string()),
                    ]
                    yield pa.record_batch(columns, ["file", "record", "damage"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        pickle_by_value(split_records), "file STRING, record BINARY, damage STRING"
    )


def parse_records(raw: DataFrame) -> DataFrame:
    """Parse each binary ``record``. Missing or malformed fields are null, as are the fields of a null record.

    Returns ``record_id, warc_type, target_uri, warc_date, warc_headers, status, http_headers, payload`` and
    ``is_truncated``, which is true if the crawler flagged the record or it is shorter than its declared length.
    The payload keeps its original transfer and content encodings.
    """
    with_warc_headers = _opened(
        raw.selectExpr("CAST(record AS BINARY) AS rest"), "warc"
    )
    content_length = f"try_cast({header('warc_headers', 'content-length')} AS INT)"
    is_incomplete = f"coalesce(length(rest) < {content_length}, true)"
    content_blocks = with_warc_headers.selectExpr(
        "warc_headers",
        f"{header('warc_headers', 'warc-truncated')} IS NOT NULL OR {is_incomplete} AS is_truncated",
        f"substring(rest, 1, {content_length}) AS rest",
    )
    status_pattern = literal(r"^HTTP/\S+ +(\d{3})")
    return _opened(content_blocks, "http").selectExpr(
        f"{header('warc_headers', 'warc-record-id')} AS record_id",
        f"lower({header('warc_headers', 'warc-type')}) AS warc_type",
        f"{header('warc_headers', 'warc-target-uri')} AS target_uri",
        f"try_cast({header('warc_headers', 'warc-date')} AS TIMESTAMP) AS warc_date",
        "warc_headers",
        f"try_cast(nullif(regexp_extract(http_head, {status_pattern}, 1), '') AS INT) AS status",
        "http_headers",
        "rest AS payload",
        "is_truncated",
    )


def _opened(df: DataFrame, prefix: str) -> DataFrame:
    """Parse the start line and the (possibly folded) headers from ``rest``, leaving the body in ``rest``."""
    other_columns = [column for column in df.columns if column != "rest"]
    with_head = df.selectExpr(
        "*", r"substring_index(CAST(rest AS STRING), '\r\n\r\n', 1) AS head"
    )
    fold_pattern = literal(r"\r\n[ \t]+")
    field_pattern = literal(r"\r\n([^:\r\n]+:[^\r\n]*)")
    header_lines = f"regexp_extract_all(regexp_replace(make_valid_utf8(head), {fold_pattern}, ' '), {field_pattern}, 1)"
    header_struct = r"""named_struct(
        'name', lower(trim(substring_index(line, ':', 1))), 'value', btrim(substring(line, instr(line, ':') + 1), ' \t')
    )"""
    return with_head.selectExpr(
        *other_columns,
        f"head AS {prefix}_head",
        f"transform({header_lines}, line -> {header_struct}) AS {prefix}_headers",
        "substring(rest, octet_length(head) + 5) AS rest",
    )


class _GzipMemberReader(io.RawIOBase):
    """Stream that decompresses one gzip member. At EOF, the checksum is verified and ``end`` is its end offset."""

    def __init__(self, content: bytes, start: int):
        self._content, self.end = content, start
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._content[self.end : self.end + len(buffer)]
            data = self._inflater.decompress(compressed, len(buffer))
            self.end += len(compressed) - len(
                self._inflater.unused_data or self._inflater.unconsumed_tail
            )
            if not compressed and not data:
                raise EOFError("the file ends inside the member")
        buffer[: len(data)] = data
        return len(data)


def _iter_file_records(content: bytes) -> Iterator[tuple[bytes | None, str | None]]:
    """Yield ``(record, error)`` pairs. A gzip member's last record is yielded only after its checksum is verified."""
    if content.lstrip(b"\r\n").startswith(b"WARC/") or _GZIP_MAGIC not in content:
        yield from (
            (record, None) for record in _iter_stream_records(io.BytesIO(content))
        )
        return
    start, is_resyncing = 0, False
    while 0 <= start < len(content):
        member = _GzipMemberReader(content, start)
        pending = []
        try:
            for record in _iter_stream_records(io.BufferedReader(member)):
                yield from pending
                pending = [(record, None)]
        except (EOFError, zlib.error) as error:
            if not is_resyncing:
                yield None, f"gzip member at byte {start}: {error}"
            start, is_resyncing = content.find(_GZIP_MAGIC, start + 1), True
        else:
            yield from pending
            start, is_resyncing = member.end, False


def _iter_stream_records(stream: BinaryIO) -> Iterator[bytes]:
    for line in stream:
        if line.startswith(b"WARC/"):
            header_lines = [line]
            while header_lines[-1].strip():
                header_lines.append(stream.readline())
            header_block = b"".join(header_lines)
            length_match = _CONTENT_LENGTH.search(header_block)
            yield header_block + stream.read(
                int(length_match[1]) if length_match else 0
            )


def _batch_records(records: Iterator[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for record, error in records:
        batch.append((record, error))
        batch_bytes += len(record or error)
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
