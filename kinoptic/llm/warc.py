"""Read and write WARC (ISO 28500) records and archives. DataFrames hold each record as bytes in ``record``."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.llm.frames import column
from kinoptic.tasks import ship_package

Headers = list[tuple[str, str]]
# Spark's size limit for a single DataFrame value.
MAX_BLOCK_BYTES = 2**31 - 1
_TERMINATOR = b"\r\n\r\n"
_BATCH_BYTES = 4 << 20
_READ_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "record": pa.binary(),
        "problem": pa.string(),
    }
)


class WarcRecord(NamedTuple):
    """The header fields of a record, in order, and its content block."""

    headers: Headers
    block: bytes

    @classmethod
    def read(cls, stream: BinaryIO) -> WarcRecord | None:
        """Read the next record, or return None at EOF. Raises ``ValueError`` if the record is malformed."""
        version = next((line for line in stream if line.strip()), None)
        if version is None:
            return None
        if not version.startswith(b"WARC/"):
            raise ValueError("no WARC version line")
        headers = read_headers(stream)
        length = first_header_values(headers).get("content-length", "")
        if not length.isdecimal() or len(length) > 10 or int(length) > MAX_BLOCK_BYTES:
            raise ValueError("no usable Content-Length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError("the content block is cut off")
        return cls(headers, block)

    def to_bytes(self) -> bytes:
        """Serialise the record in WARC format, recomputing ``Content-Length``."""
        fields = [
            f"{name}: {value}\r\n"
            for name, value in self.headers
            if name.lower() != "content-length"
        ]
        header = (
            f"WARC/1.1\r\n{''.join(fields)}Content-Length: {len(self.block)}\r\n\r\n"
        )
        return header.encode() + self.block + _TERMINATOR


def read_headers(stream: BinaryIO) -> Headers:
    """Read WARC or HTTP header fields up to the blank line, joining folded lines."""
    headers: Headers = []
    while (
        line := stream.readline()
        .rstrip(b"\r\n")
        .decode(errors="replace")
        .replace("\r", " ")
    ):
        if line[0] in " \t" and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return headers


def first_header_values(headers: Headers) -> dict[str, str]:
    """Return the first value of each header field, keyed by lowercase name."""
    return {name.lower(): value for name, value in reversed(headers)}


def digest(content: bytes) -> str:
    """Return a digest in the conventional WARC format: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected: str | None, content: bytes) -> bool | None:
    """Verify a Base32 or hex digest. Return None if the digest is missing or its algorithm is unsupported."""
    algorithm, _, value = (expected or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value.lower() == actual.hex() or value.upper().rstrip(
        "="
    ) == base64.b32encode(actual).decode().rstrip("=")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives into rows of ``file``, ``position``, ``record`` and ``problem``.

    A task holds one raw file in memory and decompresses it record by record. For a corrupt file, the
    records before the error are returned, followed by a row with a ``problem`` and a null record.
    """
    ship_package(spark)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for file, content in (
            pair for batch in batches for pair in zip(batch["path"], batch["content"])
        ):
            for position, (record, error) in enumerate(
                _iter_records(content.as_buffer())
            ):
                rows.append(
                    {
                        "file": file.as_py(),
                        "position": position,
                        "record": record,
                        "problem": error,
                    }
                )
                if (n_bytes := n_bytes + len(record or b"")) > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        parse_archives, "file string, position long, record binary, problem string"
    )


def write_archives(
    records: DataFrame, path: str, *, record_col: str = "record", compress: bool = True
) -> None:
    """Write the non-null records to a new directory, one archive per partition.

    Spark's text writer passes the bytes through unchanged and uses the standard file commit protocol.
    """
    record = column(record_col)
    unterminated = F.substring(record, 1, F.length(record) - len(_TERMINATOR)).cast(
        "string"
    )
    writer = records.where(record.isNotNull()).select(unterminated).write
    writer.text(
        path, compression="gzip" if compress else "none", lineSep=_TERMINATOR.decode()
    )


def _iter_records(content: pa.Buffer) -> Iterator[tuple[bytes | None, str | None]]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    try:
        while record := WarcRecord.read(stream):
            yield record.to_bytes(), None
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield None, str(error)
