"""Read and write WARC archives (ISO 28500), deduplicating page payloads with revisit records on write."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbflow.llm.task_files import (
    commit_files,
    create_file,
    repartition_by_bytes,
    open_file,
)
from kerbflow.runtime import materialize_as_table
from kerbflow.sources.files import qualify_path

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "page_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_READ_BYTES = 1 << 14
_BATCH_BYTES = 16 << 20
_BATCH_ROWS = 10_000


class ArchiveError(ValueError):
    """Raised when an archive is truncated, is malformed, or fails digest verification."""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new directory and return its manifest.

    The payload is the UTF-8 encoded HTML. Payloads of at least `min_revisit_bytes` are deduplicated: the page with
    the largest id is written as a response and the others as revisits of it. Smaller payloads are always responses.

    Null HTML and URLs become empty strings, null ids rank lowest, and a missing `captured_at` defaults to
    1970-01-01. Exact duplicate rows produce identical records. Each record is a separate gzip member, and a task
    rolls over to a new file after `file_bytes`. Empty input produces no archive files.
    """
    output_dir = qualify_path(pages.sparkSession, output_dir)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    epoch_micros = (
        F.lit(0)
        if captured_at is None
        else F.coalesce(F.unix_micros(captured_at), F.lit(0))
    )
    utc_timestamp = F.timestamp_add(
        "MICROSECOND",
        epoch_micros.cast("long"),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
        F.concat(
            F.replace(utc_timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
        ).alias("date"),
        F.sha1(payload).alias("sha1"),
    )
    captures = pages.select(capture.alias("capture"), payload.alias("payload"))
    revisits = _find_revisits(
        captures.filter(F.length("payload") >= min_revisit_bytes).select("capture")
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_record(**row) for batch in batches for row in batch.to_pylist()
        )
        for first_record in records:
            path, stream = create_file(output_dir, ".warc.gz")
            bytes_written = record_count = 0
            with stream:
                for record in chain([first_record], records):
                    bytes_written += stream.write(
                        gzip.compress(record, compresslevel=3, mtime=0)
                    )
                    record_count += 1
                    if bytes_written >= file_bytes:
                        break
            yield pa.record_batch(
                {"file": [path], "bytes": [bytes_written], "records": [record_count]}
            )

    # Join on capture rather than digest to avoid skew from heavily duplicated payloads.
    rows_to_write = captures.join(revisits, "capture", "left")
    return commit_files(
        rows_to_write.mapInArrow(write_files, "file string, bytes long, records long"),
        output_dir,
    )


def read_archives(files: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Read the plain or gzipped archives in `files` (`file`, `bytes`) into one row per record.

    `offset` is the byte offset of the record or its enclosing gzip member. `payload_bytes` and `payload_digest`
    (Base32 SHA-1) are computed from the record's content after any HTTP headers, which is empty for a revisit;
    see `resolve_revisits`. A corrupt archive raises `ArchiveError` with its path.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["file"].to_pylist()):
            for record in _read_file(path):
                rows.append(record if with_payloads else record | {"payload": None})
                buffered_bytes += record["payload_bytes"] if with_payloads else 0
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    records = repartition_by_bytes(files.select("file", "bytes")).mapInArrow(
        read_files, from_arrow_schema(_RECORD_SCHEMA)
    )
    typed_records = records.withColumns(
        {
            "captured_at": F.try_to_timestamp("captured_at"),
            "page_id": F.col("page_id").try_cast("long"),
        }
    )
    return typed_records if with_payloads else typed_records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's `payload_bytes`, `payload_digest` and `refers_to` (page id) from its original response.

    All three are null if the response is missing from `records`. The input is scanned twice.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses_by_id = records.filter(~is_revisit).groupBy(
        F.col("record_id").alias("target")
    )
    originals = responses_by_id.agg(
        F.max(F.struct("page_id", "payload_bytes", "payload_digest")).alias("original")
    )
    # Responses join on their own id, because a null join key would shuffle them all to one partition.
    keyed_records = records.withColumn(
        "target", F.coalesce("refers_to_record", "record_id")
    )
    payload_columns = {
        name: F.when(is_revisit, F.col("original")[name]).otherwise(F.col(name))
        for name in ("payload_bytes", "payload_digest")
    }
    joined = keyed_records.join(materialize_as_table(originals), "target", "left")
    resolved = joined.withColumns(
        {**payload_columns, "refers_to": F.when(is_revisit, F.col("original.page_id"))}
    )
    return resolved.drop("target", "original")


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Map each distinct non-canonical `capture` to the canonical capture (`original`) with the same payload."""
    captures = materialize_as_table(captures).withColumn("sha1", F.col("capture.sha1"))
    payloads = captures.groupBy("sha1").agg(
        F.max("capture").alias("original"), F.count("*").alias("copies")
    )
    originals = materialize_as_table(payloads.filter(F.col("copies") > 1))
    duplicates = captures.join(originals, "sha1").filter(
        F.col("capture") != F.col("original")
    )
    return materialize_as_table(
        duplicates.groupBy("capture").agg(F.any_value("original").alias("original"))
    )


def _format_record(capture: dict, payload: bytes, original: dict | None) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _sanitize_url(capture["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(capture["sha1"])).decode(),
        "WARC-Block-Digest": "sha1:" + _sha1(block),
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _sanitize_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(capture: dict) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, capture.values()))).urn}>"
    )


def _sanitize_url(url: str) -> str:
    return url.strip().replace("\r", "%0D").replace("\n", "%0A")


def _sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _read_file(path: str) -> Iterator[dict]:
    try:
        with io.BufferedReader(open_file(path), 1 << 20) as source:
            if source.peek(2).startswith(b"\x1f\x8b"):
                while source.peek(1):
                    offset = source.tell()
                    member = io.BufferedReader(_GzipMember(source))
                    while record := _read_record(member):
                        yield {"file": path, "offset": offset, **record}
            else:
                offset = 0
                while record := _read_record(source):
                    yield {"file": path, "offset": offset, **record}
                    offset = source.tell()
    except (ValueError, zlib.error) as error:
        raise ArchiveError(f"{path}: {error}") from error


class _GzipMember(io.RawIOBase):
    """A stream that decompresses one gzip member and leaves `source` positioned at the start of the next."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(
                _READ_BYTES
            )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._source.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not decompressed:
                raise ValueError("the last gzip member is cut off")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_record(stream: BinaryIO) -> dict | None:
    version = next((line for line in stream if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError("a record does not start with a WARC version")
    fields = _read_fields(stream)
    length = int(fields.get("content-length", "missing"))
    block = stream.read(length)
    if len(block) != length or stream.read(4) != b"\r\n\r\n":
        raise ValueError("a record is cut off, or its length is wrong")
    algorithm, _, expected_digest = fields.get("warc-block-digest", "").partition(":")
    if (
        algorithm == "sha1"
        and len(expected_digest) == 32
        and expected_digest.upper() != _sha1(block)
    ):
        raise ValueError(
            f"record {fields.get('warc-record-id')} does not match its digest"
        )
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "page_id": fields.get("page-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": _sha1(payload),
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name. A line starting with whitespace continues the previous field."""
    fields: dict[str, str] = {}
    name = ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields
