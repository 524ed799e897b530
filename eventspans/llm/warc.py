"""Read and write WARC files (ISO 28500) as DataFrames of records.

Each record is a row with a `header` (the raw version line and named fields) and a `block` (the content).
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventspans.llm.columns import CHUNK_BYTES
from eventspans.llm.storage import create_file, resolve_folder_uri, open_file
from eventspans.session import get_shuffle_partitions

MANIFEST = "_manifest"

_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "ordinal": pa.int64(),
        "header": pa.string(),
        "block": pa.binary(),
        "problem": pa.string(),
    }
)


def read_warc(files: DataFrame) -> DataFrame:
    """Read plain or gzipped WARC `files` (`path`) into rows of `path`, `ordinal`, `header`, `block` and `problem`.

    Each file is streamed by a single task, one record at a time. A truncated or corrupt file yields the records before
    the error, then a final row with a null header and the error message in `problem`. Paths are deduplicated, and null
    paths are ignored.
    """
    paths = (
        files.select("path")
        .dropna()
        .repartition(get_shuffle_partitions(files.sparkSession), "path")
        .distinct()
    )
    return paths.mapInArrow(
        _read_files,
        "path string, ordinal long, header string, block binary, problem string",
    )


def write_warc(
    records: DataFrame, folder: str, file_bytes: int = 1 << 30, level: int = 1
) -> DataFrame:
    """Write `records` to a new `folder`, one gzip member each, and return a manifest of `path`, `length`, `records`.

    Each task writes its own files and rolls over to a new one after `file_bytes`. The manifest is stored as Parquet
    under `_manifest` and is the source of truth, since a failed task can leave an orphan file. Rows with a null header
    are skipped, and a null block is written as empty.
    """
    spark = records.sparkSession
    write_partition = partial(
        _write_files,
        folder=resolve_folder_uri(spark, folder),
        file_bytes=file_bytes,
        level=level,
    )
    valid_records = records.filter("header IS NOT NULL").selectExpr(
        "header", "coalesce(block, X'') AS block"
    )
    manifest = valid_records.mapInArrow(
        write_partition, "path string, length long, records long"
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}/files")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/{MANIFEST}/files")


def header_field(name: str, header: Column | str = "header") -> Column:
    """Extract the value of the first header field called `name` (case-insensitive), or null if missing or empty."""
    value = F.regexp_extract(header, rf"\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def parse_fields(header: str) -> list[tuple[str, str]]:
    """Parse the (name, value) pairs after the first line of a WARC or HTTP header, preserving order and duplicates."""
    lines = (
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(" ", header).split("\n")[1:]
    )
    return [
        (name.strip(), value.strip(" \t\r")) for name, colon, value in lines if colon
    ]


def make_header(fields: Mapping[str, str | None], block: bytes) -> str:
    """Build a WARC header from the non-empty `fields`, followed by the digest and length of `block`."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields.items()
        if value
    ]
    return "\r\n".join(["WARC/1.1", *lines])


def digest(content: bytes) -> str:
    """Return the conventional WARC digest: base32-encoded SHA-1."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def make_record_id(name: str) -> str:
    """Derive a deterministic record id from `name`, so that a retried task writes the same records."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group `records` into Arrow batches of bounded size."""
    buffer, buffer_size = [], 0
    for record in records:
        buffer.append(record)
        buffer_size += len(record.get("header", "")) + len(record.get("block", b"")) + 1
        if buffer_size >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def iter_headers_and_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for header, block in zip(batch["header"], batch["block"]):
            yield header.as_py(), block.as_py()


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    return to_record_batches(
        chain.from_iterable(map(_read_file, paths)), _RECORD_SCHEMA
    )


def _read_file(path: str) -> Iterator[dict]:
    with io.BufferedReader(open_file(path), CHUNK_BYTES) as file:
        stream = (
            gzip.GzipFile(fileobj=file)
            if file.peek(2).startswith(_GZIP_MAGIC)
            else file
        )
        ordinal = 0
        try:
            while record := _read_record(stream):
                yield {"path": path, "ordinal": ordinal} | record
                ordinal += 1
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            yield {"path": path, "ordinal": ordinal, "problem": str(error)}


def _read_record(stream: BinaryIO) -> dict | None:
    lines = []
    while line := stream.readline(CHUNK_BYTES):
        if line not in (b"\r\n", b"\n"):
            if not lines and not line.startswith(b"WARC/"):
                raise ValueError("no record starts where the one before it ends")
            lines.append(line)
        elif lines:
            break
    if not lines:
        return None

    lengths = [
        line[15:].strip() for line in lines if line[:15].lower() == b"content-length:"
    ]
    if not line or not lengths or not lengths[0].isdigit():
        raise ValueError("the header is cut off or states no length")
    # Content-Length may be corrupt, so read in chunks instead of allocating the full length up front.
    chunks, remaining = [], int(lengths[0])
    while remaining:
        chunks.append(stream.read(min(remaining, CHUNK_BYTES)))
        if not chunks[-1]:
            raise EOFError("the file ends inside a record")
        remaining -= len(chunks[-1])
    return {
        "header": b"".join(lines).rstrip(b"\r\n").decode(errors="replace"),
        "block": b"".join(chunks),
    }


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    members = (
        zlib.compress(
            b"".join([header.encode(), _RECORD_END, block, _RECORD_END]),
            level,
            wbits=31,
        )
        for header, block in iter_headers_and_blocks(batches)
    )
    for first_member in members:
        path, file = create_file(folder, ".warc.gz")
        length = 0
        with file:
            for record_count, member in enumerate(chain([first_member], members), 1):
                length += file.write(member)
                if length >= file_bytes:
                    break
        yield pa.record_batch(
            {"path": [path], "length": [length], "records": [record_count]}
        )
