"""Read WARC archives (ISO 28500) into one row per record."""

import re
import zlib
from collections.abc import Iterator
from io import BufferedIOBase, BufferedReader, BytesIO, RawIOBase
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*0*(\d{1,18})", re.IGNORECASE | re.MULTILINE
)
_BYTES_PER_BATCH = 2**23


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all plain or gzipped WARC files under ``path`` and parse them with ``parse_records``.

    Each task loads one raw file at a time and decompresses it record by record. A corrupt section
    of a gzipped file produces one all-null row so that it can be counted, and reading continues.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, batch_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in split_archive(content.as_py()):
                records.append(record)
                if (batch_bytes := batch_bytes + len(record or b"")) > _BYTES_PER_BATCH:
                    yield pa.record_batch({"record": pa.array(records, pa.binary())})
                    records, batch_bytes = [], 0
        yield pa.record_batch({"record": pa.array(records, pa.binary())})

    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return parse_records(
        files.select("content").mapInArrow(extract_records, "record binary")
    )


def split_archive(content: bytes) -> Iterator[bytes | None]:
    """Split a file into records by Content-Length, dropping a truncated final record.

    Yields None for each run of gzip members that fail decompression or checksum validation.
    Crawlers compress each record as a separate member, so only the corrupt records are lost.
    """
    if not content.startswith(_GZIP_MAGIC):
        yield from _iter_records(BytesIO(content))
        return
    start, in_corrupt_section = 0, False
    while 0 <= start < len(content):
        member = _GzipMemberReader(content, start)
        try:
            # Look ahead so a member's last record is yielded only after its checksum is verified.
            for record, _ in pairwise(
                chain(_iter_records(BufferedReader(member)), [None])
            ):
                yield record
            start, in_corrupt_section = member.position, False
        except (zlib.error, EOFError) as error:
            start = content.find(_GZIP_MAGIC, start + 1)
            is_truncated = isinstance(error, EOFError) and start < 0
            if not (in_corrupt_section or is_truncated):
                yield None
            in_corrupt_section = True


class _GzipMemberReader(RawIOBase):
    """Stream that decompresses one gzip member. ``position`` is the current offset in the file."""

    def __init__(self, content: bytes, position: int):
        self.position = position
        self._content = content
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, data = self._inflater, b""
        while not (data or inflater.eof):
            compressed = self._content[self.position : self.position + len(buffer)]
            data = inflater.decompress(compressed, len(buffer))
            self.position += len(compressed) - len(
                inflater.unused_data or inflater.unconsumed_tail
            )
            if not (compressed or data):
                raise EOFError("the file ends inside a gzip member")
        buffer[: len(data)] = data
        return len(data)


def _iter_records(stream: BufferedIOBase) -> Iterator[bytes]:
    parts = []
    for line in stream:
        if parts or line.startswith(b"WARC/"):
            parts.append(line)
        if parts and line == b"\r\n":
            remaining = (
                int(match[1])
                if (match := _CONTENT_LENGTH.search(b"".join(parts)))
                else 0
            )
            # Read in chunks to avoid allocating memory for an untrusted Content-Length.
            while chunk := stream.read(min(remaining, _BYTES_PER_BATCH)):
                parts.append(chunk)
                remaining -= len(chunk)
            if not remaining:
                yield b"".join(parts)
            parts = []


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column: WARC headers, a blank line, and the content block.

    The result has ``record_id``, ``warc_type``, ``url``, ``captured_at``, ``profile``,
    ``truncated``, and the HTTP message's ``status``, ``headers`` and ``payload``. Headers are an
    array of name-value structs that preserves order and duplicates. A non-HTTP block is returned
    whole as the payload. Missing or malformed fields are null.
    """
    warc_parts = _split_headers(
        records.select(F.col("record").alias("rest")), F.lit(True), "warc"
    )
    is_http = F.substring("rest", 1, 5) == F.lit(b"HTTP/")
    parts = _split_headers(warc_parts, is_http, "http")

    def extract_field(name: str) -> Column:
        return F.nullif(
            F.trim(F.regexp_extract("warc", rf"(?i)\n{name}:(.*)", 1)), F.lit("")
        )

    def parse_header(line: Column) -> Column:
        pair = F.split(line, ":", 2)
        return F.struct(
            pair[0].alias("name"), F.btrim(pair[1], F.lit(" \t")).alias("value")
        )

    header_lines = F.regexp_extract_all("http", F.lit(r"\n([^:\s]+:[^\r\n]*)"))
    return parts.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        F.lower(extract_field("WARC-Type")).alias("warc_type"),
        F.btrim(extract_field("WARC-Target-URI"), F.lit("<>")).alias("url"),
        extract_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        extract_field("WARC-Profile").alias("profile"),
        extract_field("WARC-(?:Truncated|Segment-Number)")
        .isNotNull()
        .alias("truncated"),
        F.regexp_extract("http", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.transform(header_lines, parse_header).alias("headers"),
        F.col("rest").alias("payload"),
    )


def _split_headers(df: DataFrame, has_headers: Column, output_col: str) -> DataFrame:
    """Split ``rest`` at its first blank line and move the unfolded headers to ``output_col``."""
    rest = F.col("rest")
    # Both casts preserve the raw bytes regardless of encoding.
    headers = F.substring_index(rest.cast("string"), _BLANK_LINE.decode(), 1).cast(
        "binary"
    )
    body = F.substr(rest, F.length(output_col) + len(_BLANK_LINE) + 1)
    unfolded = F.regexp_replace(
        F.make_valid_utf8(F.col(output_col).cast("string")), r"\r\n[ \t]+", " "
    )
    df = df.withColumn(output_col, F.when(has_headers, headers)).withColumn(
        "rest", F.coalesce(body, rest)
    )
    # The generator blocks predicate pushdown, which would split the record again for each filter.
    return df.withColumn(output_col, F.explode_outer(F.array(unfolded)))
