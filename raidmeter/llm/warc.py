"""Read and write web pages as WARC 1.1 archives, with one gzip member per record."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from raidmeter.llm.batches import Batches, split_batches, use_small_batches
from raidmeter.llm.corpus import deduplicate_by_id
from raidmeter.llm.staging import join_aggregate, staged
from raidmeter.llm.task_files import (
    TaskFolder,
    new_file_name,
    repartition_by_file,
    create_output_folder,
    read_manifest,
    write_manifest,
)
from raidmeter.scaling.joins import with_join_hint
from raidmeter.scaling.scratch import checkpoint_with_stats

# WARC profile URI for a revisit record whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "filename": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_READ_BYTES = 1 << 14
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is written as a response record, and the rest as revisit records that refer to it and omit
    the payload. ``time_column`` names the capture timestamp (timezone-naive UTC); missing
    timestamps default to the Unix epoch.

    Null html is written as an empty payload, and long html is not truncated. A null or empty url
    becomes ``about:blank``, and spaces and control characters in urls are percent-encoded. Rows
    with a null id are dropped, and duplicate ids are resolved by keeping the maximum html value.
    Other columns are ignored. Empty input produces no archives.
    """
    use_small_batches(pages.sparkSession)
    target = create_output_folder(pages.sparkSession, folder)
    capture_time = (F.col(time_column) if time_column else F.lit(None)).cast(
        "timestamp_ntz"
    )
    pages = pages.select(
        F.expr("CAST(page_id AS BIGINT) AS page_id"),
        F.expr("coalesce(nullif(url, ''), 'about:blank') AS url"),
        F.coalesce(capture_time, F.expr("TIMESTAMP_NTZ '1970-01-01'")).alias("time"),
        F.expr("CAST(coalesce(html, '') AS BINARY) AS payload"),
    )
    pages = deduplicate_by_id(pages, "page_id", "payload")
    candidates = pages.where(f"length(payload) >= {min_revisit_bytes:d}")
    digest_expr = "unhex(sha2(payload, 256)) AS digest"
    with staged(
        candidates.selectExpr("struct(page_id, url, time) AS page", digest_expr)
    ) as digests:
        originals = digests.groupBy("digest").agg(F.expr("min(page) AS original"))
        duplicates = join_aggregate(digests, originals, "digest").where(
            "page != original"
        )
        revisits = checkpoint_with_stats(duplicates.select("page.page_id", "original"))
    records = pages.join(with_join_hint(revisits), "page_id", "left")
    write_partition = partial(_write_archives, target, archive_bytes)
    return write_manifest(
        records.mapInArrow(write_partition, "filename STRING, n_bytes BIGINT"), folder
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records written by ``write_archives``, with each one's filename, offset and length.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) always describe the full payload. For
    revisit records, ``payload`` is null and ``refers_to`` is the id of the page that stores it.
    A truncated record or digest mismatch raises an error.
    """
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if payloads
        else _RECORD_SCHEMA
    )
    read_partition = partial(_read_archives, TaskFolder(spark, folder), schema)
    return repartition_by_file(read_manifest(spark, folder)).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _get_record_identity(page: dict) -> tuple[str, str, str]:
    """Return the WARC record id, target URI and date for a page."""
    date = f"{page['time'].isoformat(timespec='seconds')}Z"
    url = re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"])
    return f"<urn:page:{date}:{page['page_id']}>", url, date


def _parse_page_id(record_id: str) -> int:
    return int(record_id.rpartition(":")[2].removesuffix(">"))


def _serialize_record(page: dict) -> bytes:
    payload = page["payload"]
    original = page["original"]
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    headers = {"WARC-Type": "revisit" if original else "response"}
    headers.update(
        zip(
            ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
            _get_record_identity(page),
        )
    )
    if original:
        header_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        headers.update(zip(header_names, _get_record_identity(original)))
        headers["WARC-Profile"] = _REVISIT_PROFILE
    else:
        block += payload
    headers["WARC-Payload-Digest"] = f"sha1:{_compute_payload_digest(payload)}"
    headers["Content-Type"] = "application/http;msgtype=response"
    headers["Content-Length"] = len(block)
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def _write_archives(
    target: TaskFolder, archive_bytes: int, batches: Batches
) -> Batches:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, "payload")
    )
    for first_page in pages:
        filename, n_bytes = new_file_name(".warc.gz"), 0
        with target.create(filename) as file:
            for page in chain([first_page], pages):
                n_bytes += file.write(
                    gzip.compress(_serialize_record(page), compresslevel=4, mtime=0)
                )
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch({"filename": [filename], "n_bytes": [n_bytes]})


def _iter_gzip_members(file: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        chunks = [decompressor.decompress(buffer)]
        length = len(buffer)
        while not decompressor.eof:
            if not (buffer := file.read(_READ_BYTES)):
                raise ValueError(f"the record at offset {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer)
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(chunks)
        offset += length - len(buffer)


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )


def _parse_record(record: bytes) -> dict:
    headers, body = _split_message(record)
    http_headers, payload = _split_message(body[: int(headers["Content-Length"])])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_revisit = headers["WARC-Type"] == "revisit"
    if not is_revisit and _compute_payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": _parse_page_id(headers["WARC-Record-ID"]),
        "url": headers["WARC-Target-URI"],
        "timestamp": headers["WARC-Date"],
        "record_type": headers["WARC-Type"],
        "refers_to": _parse_page_id(headers["WARC-Refers-To"]) if is_revisit else None,
        "payload_bytes": (
            int(http_headers["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }


def _read_archives(source: TaskFolder, schema: pa.Schema, batches: Batches) -> Batches:
    for filename in chain.from_iterable(
        batch["filename"].to_pylist() for batch in batches
    ):
        records, n_bytes = [], 0
        with source.open(filename) as raw_file, pa.BufferedInputStream(
            raw_file, _BATCH_BYTES
        ) as file:
            for offset, length, record in _iter_gzip_members(file):
                location = {"filename": filename, "offset": offset, "length": length}
                records.append(_parse_record(record) | location)
                n_bytes += len(record)
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)
