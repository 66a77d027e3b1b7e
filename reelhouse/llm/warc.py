"""Read and write web archives: WARC 1.1 files with one gzip member per record.

Tasks stream the files through Arrow's file systems, so a folder may be local, on HDFS or in an object store.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.frames import materialise_frame
from reelhouse.sources import files
from reelhouse.sources.files import resolve_arrow_path

INDEX_SCHEMA = "page_id long, url string, file string, offset long, length long"
RECORD_SCHEMA = "file string, offset long, stored binary, record binary"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = "\r\n\r\n"
_READ_BYTES = 1 << 14
_BATCH_BYTES = 1 << 22


def write_archive(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    gzip_level: int = 1,
) -> DataFrame:
    """Write pages (`page_id`, `url`, `html`) to a new folder as response records and return an `INDEX_SCHEMA` index.

    Each task writes its own files to avoid a shuffle, rolling over when a file reaches `file_bytes`. Files are written
    to temporary paths and renamed when the task finishes, so readers never see partial output from a failed task.

    Null HTML is stored as an empty body, and a null ID or URL is omitted from the header. Control characters and
    spaces in URLs are percent-encoded. Rows are not deduplicated. Other columns are ignored.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    files.make_folder(spark, folder)
    folder = files.qualify_path(spark, folder)
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_arrow_path(folder)
        task, temp_paths = TaskContext.get(), {}
        schema = pa.schema(
            {
                "page_id": pa.int64(),
                "url": pa.string(),
                "file": pa.string(),
                "offset": pa.int64(),
                "length": pa.int64(),
            }
        )
        page_iter = (page for batch in batches for page in batch.to_pylist())
        for file_index, first_page in zip(count(), page_iter):
            name = f"part-{task.partitionId():05}-{file_index:03}.warc.gz"
            entries = []
            temp_paths[name] = f"{root}/_{name}.{task.taskAttemptId()}"
            with file_system.open_output_stream(
                temp_paths[name], compression=None, buffer_size=_BATCH_BYTES
            ) as stream:
                for page in chain([first_page], page_iter):
                    record = _build_response_record(
                        page["page_id"], page["url"], page.pop("html"), date
                    )
                    compressed = zlib.compress(record, gzip_level, _GZIP_WBITS)
                    entries.append(
                        page
                        | {
                            "file": name,
                            "offset": stream.tell(),
                            "length": len(compressed),
                        }
                    )
                    stream.write(compressed)
                    if stream.tell() >= file_bytes:
                        break
            yield pa.RecordBatch.from_pylist(entries, schema)
        for name, path in temp_paths.items():
            file_system.move(path, f"{root}/{name}")

    pages = pages.selectExpr("bigint(page_id) AS page_id", "url", "html")
    return materialise_frame(pages.mapInArrow(write_partition, INDEX_SCHEMA), "index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the `.warc.gz` files in a folder into `RECORD_SCHEMA` rows that cover every input byte.

    `file` is relative to the folder, `stored` holds the raw bytes at `offset`, and `record` holds the decompressed
    bytes. Data that fails decompression or its checksum produces a row with a null `record`. Reading resumes at the
    next gzip member, so only the corrupt records are lost.
    """
    folder = files.qualify_path(spark, folder)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_arrow_path(folder)
        row_type = pa.struct(
            {
                "file": pa.string(),
                "offset": pa.int64(),
                "stored": pa.binary(),
                "record": pa.binary(),
            }
        )
        rows, buffered_bytes = [], 0
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with file_system.open_input_file(f"{root}/{name}") as file:
                for offset, compressed, record in _iter_gzip_members(file):
                    rows.append((name, offset, compressed, record))
                    buffered_bytes += len(compressed) + len(record or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    listing = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return listing.select(
        F.substr("path", F.lit(len(folder) + 2)).alias("file")
    ).mapInArrow(read_files, RECORD_SCHEMA)


def extract_pages(records: DataFrame) -> DataFrame:
    """Extract `page_id`, `url` and `html` from intact response records, replacing invalid UTF-8 bytes."""
    parts = F.split(F.make_valid_utf8(F.col("record").cast("string")), _BLANK_LINE, 3)
    parsed = records.select(
        F.get(parts, 0).alias("header"), F.get(parts, 2).alias("body")
    )
    record_type, page_id, url = (
        F.get(F.regexp_extract_all("header", F.lit(f"(?i)\n{name}: *([^\r]*)")), 0)
        for name in ("WARC-Type", "WARC-Page-ID", "WARC-Target-URI")
    )
    html = F.left("body", F.length("body") - len(_BLANK_LINE))
    return parsed.filter(record_type == "response").select(
        page_id.try_cast("long").alias("page_id"), url.alias("url"), html.alias("html")
    )


def _build_response_record(
    page_id: int | None, url: str | None, html: str | None, date: str
) -> bytes:
    body = (html or "").encode()
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}"
    block = (http_header + _BLANK_LINE).encode() + body
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {date} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), url),
        "WARC-Page-ID": page_id,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return (header + _BLANK_LINE).encode() + block + _BLANK_LINE.encode()


def _iter_gzip_members(
    file: pa.NativeFile,
) -> Iterator[tuple[int, bytes, bytes | None]]:
    # Buffer the file so that small reads and backward seeks need few file system requests.
    offset = 0
    size = file.size()
    stream = io.BufferedReader(file, _BATCH_BYTES)
    while offset < size:
        compressed, record = _decompress_member(stream, offset) or (
            _read_until_next_member(stream, offset),
            None,
        )
        yield offset, compressed, record
        offset += len(compressed)


def _decompress_member(
    stream: io.BufferedReader, offset: int
) -> tuple[bytes, bytes] | None:
    """Return the compressed and decompressed bytes of the gzip member at `offset`, or None if truncated or corrupt."""
    stream.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    compressed = bytearray()
    record = bytearray()
    while not decompressor.eof:
        chunk = stream.read(_READ_BYTES)
        if not chunk:
            return None
        compressed += chunk
        try:
            record += decompressor.decompress(chunk)
        except zlib.error:
            return None
    return bytes(compressed[: len(compressed) - len(decompressor.unused_data)]), bytes(
        record
    )


def _read_until_next_member(stream: io.BufferedReader, offset: int) -> bytes:
    stream.seek(offset)
    lookahead = stream.read(_BATCH_BYTES + len(_GZIP_MAGIC))
    magic_offset = lookahead.find(_GZIP_MAGIC, 1)
    return lookahead[: _BATCH_BYTES if magic_offset < 0 else magic_offset]
