"""Read and write web archives (WARC 1.1) with one gzip member per record.

Tasks stream files through Arrow's file system API, so the directory must be on a file system that
both Spark and Arrow support, such as HDFS, S3 or a shared mount. Files are never fully loaded into
memory.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pinpost.llm.batches import SLICE_BYTES, slice_batches
from pinpost.llm.frames import skew_safe_join, text_byte_length
from pinpost.sources.location import Location
from pinpost.sources.scratch import materialize

MIN_REVISIT_BYTES = 100
PLACEHOLDER_URL = "about:invalid"

_RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, page_id long, url string,"
    " refers_to long, payload_bytes long, payload_digest string, payload binary, problem string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_LEVEL = 4
_BLANK_LINE = b"\r\n\r\n"
_READ_BUFFER_BYTES = 2**20
_DECOMPRESS_CHUNK_BYTES = 2**13
_HEADER_ESCAPES = {code: f"%{code:02X}" for code in (*range(0x21), 0x7F)}


class _GzipMember(NamedTuple):
    offset: int
    content: bytes | None


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: datetime | None = None,
) -> None:
    """Publish a directory of WARC files with one record per (page_id, url, html) row.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a response record,
    and the others get revisit records that refer to it. A null id counts as the smallest only if
    there is no other id. Duplicate rows are preserved.

    Spaces and control characters in URLs are percent-encoded, and a null URL becomes
    ``PLACEHOLDER_URL``. Ids are integers, and other columns are ignored. An empty input produces an
    empty directory, and an existing directory is left unchanged.
    """
    html = coalesce("html", lit(""))
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        "url",
        html.alias("html"),
        text_byte_length(html).alias("size"),
        sha2(html, 256).alias("digest"),
    )
    by_digest = hashed_pages.where(col("size") >= min_revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.min("page_id").alias("first_id"), count("*").alias("copies")
    )
    duplicates = materialize(duplicates.where("copies > 1").drop("copies"), "originals")
    original_id = when(~col("page_id").eqNullSafe(col("first_id")), col("first_id"))
    records = skew_safe_join(hashed_pages, duplicates, "digest", "left").select(
        "page_id",
        "url",
        "size",
        "digest",
        original_id.alias("original"),
        when(original_id.isNull(), col("html"))
        .otherwise("")
        .cast("binary")
        .alias("payload"),
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archives(folder: str) -> None:
        Location(pages.sparkSession, folder).make_folder()
        files = records.mapInArrow(
            partial(_write_file, folder, timestamp), "file string"
        )
        files.write.format("noop").mode("append").save()

    Location(pages.sparkSession, path).publish_once(write_archives)


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read a directory of ``.warc.gz`` files as one row per record. Files are not split across tasks.

    ``file`` and ``offset`` locate the record's gzip member, and ``payload`` is the HTTP body. For a
    revisit record, ``payload_bytes`` and the hex SHA-256 ``payload_digest`` describe the page it
    ``refers_to``. A record with a corrupt gzip member, invalid length or digest mismatch has only
    its location and ``problem`` set, and reading resumes at the next member.
    """
    location = Location(spark, path).must_exist()
    files = spark.read.format("binaryFile").load(
        location.pattern, pathGlobFilter="*.warc.gz"
    )
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    read_partition = partial(_read_files, to_arrow_schema(schema), with_payload)
    return files.select("path").mapInArrow(read_partition, schema)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_file(
    folder: str, stamp: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write to a hidden temporary file and rename it, so task retries leave one complete file."""
    filesystem, output_dir = _resolve_filesystem(folder)
    temp_path = f"{output_dir}/_{uuid.uuid4().hex}"
    filename = f"part-{TaskContext.get().partitionId():06}.warc.gz"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_BUFFER_BYTES
    ) as stream:
        for batch in slice_batches(batches, "payload"):
            for row in batch.to_pylist():
                stream.write(
                    zlib.compress(_record(stamp, **row), _GZIP_LEVEL, _GZIP_WBITS)
                )
        is_empty = stream.tell() == 0
    if is_empty:
        filesystem.delete_file(temp_path)
    else:
        filesystem.move(temp_path, f"{output_dir}/{filename}")
        yield pa.record_batch({"file": [filename]})


def _record(
    stamp: str,
    page_id: int | None,
    url: str | None,
    size: int,
    digest: str,
    original: int | None,
    payload: bytes,
) -> bytes:
    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_page_id}/{digest}').urn}>"

    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    block = http_headers.encode() + _BLANK_LINE + payload
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": stamp,
        "WARC-Target-URI": (url or PLACEHOLDER_URL).translate(_HEADER_ESCAPES),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(original)
        headers["Refers-To-Page-ID"] = original
    header_text = "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join(
        (f"WARC/1.1{header_text}".encode(), _BLANK_LINE, block, _BLANK_LINE)
    )


def _read_files(
    layout: pa.Schema, with_payload: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, resolved_path = _resolve_filesystem(path)
        with filesystem.open_input_file(resolved_path) as stream:
            for offset, content in _iter_gzip_members(stream):
                try:
                    row = _parse_record(content)
                except ValueError as error:
                    row = {"problem": str(error)}
                if not with_payload:
                    row["payload"] = None
                rows.append(row | {"file": path, "offset": offset})
                buffered_bytes += len(content or _GZIP_MAGIC)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, layout)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, layout)


def _iter_gzip_members(stream: BinaryIO) -> Iterator[_GzipMember]:
    """Yield each gzip member, decompressing in chunks. A corrupt member's content is ``None``."""
    offset, buffer = 0, memoryview(b"")
    while buffer := buffer or memoryview(stream.read(_READ_BUFFER_BYTES)):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        end = offset
        try:
            while not decompressor.eof:
                if not (
                    buffer := buffer or memoryview(stream.read(_READ_BUFFER_BYTES))
                ):
                    raise EOFError
                chunk = buffer[:_DECOMPRESS_CHUNK_BYTES]
                parts.append(decompressor.decompress(chunk))
                bytes_consumed = len(chunk) - len(decompressor.unused_data)
                end, buffer = end + bytes_consumed, buffer[bytes_consumed:]
        except (zlib.error, EOFError):
            yield _GzipMember(offset, None)
            offset, buffer = _seek_next_member(stream, offset + 1), memoryview(b"")
        else:
            yield _GzipMember(offset, b"".join(parts))
            offset = end


def _seek_next_member(stream: BinaryIO, offset: int) -> int:
    """Seek to the next gzip magic bytes, or to EOF if there are none, and return the offset."""
    while True:
        stream.seek(offset)
        data = stream.read(_READ_BUFFER_BYTES)
        magic_index = data.find(_GZIP_MAGIC)
        if magic_index >= 0 or len(data) < _READ_BUFFER_BYTES:
            offset += magic_index if magic_index >= 0 else len(data)
            stream.seek(offset)
            return offset
        offset += len(data) - len(_GZIP_MAGIC)


def _parse_record(content: bytes | None) -> dict:
    if content is None:
        raise ValueError("damaged gzip member")
    if not content.startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    headers, body = _split_headers_and_body(content)
    length = int(headers.get("content-length", -1))
    if length < 0 or body[length:] != _BLANK_LINE:
        raise ValueError("Content-Length doesn't frame the record")
    block = body[:length]
    _verify_digest(headers, "warc-block-digest", block)

    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_headers_and_body(block) if is_http else ({}, block)
    if headers.get("warc-type") == "revisit":
        algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
        digest = digest if algorithm == "sha256" and len(digest) == 64 else None
        size = _parse_optional_int(http_headers.get("content-length"))
        payload = None
    else:
        _verify_digest(headers, "warc-payload-digest", payload)
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "page_id": _parse_optional_int(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return a message's headers, keyed by lowercase name, and its body. Skip the start line."""
    raw_headers, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def _verify_digest(headers: dict[str, str], name: str, data: bytes) -> None:
    """Validate ``data`` against a hex or Base32 digest header, if present."""
    if name in headers:
        algorithm, _, expected = headers[name].lower().partition(":")
        actual = hashlib.new(algorithm.replace("-", ""), data).digest()
        actual_base32 = base64.b32encode(actual).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (actual.hex(), actual_base32):
            raise ValueError(f"{name} doesn't match")
