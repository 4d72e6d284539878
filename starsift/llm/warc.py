"""Write pages to WARC archives, make whole-file gzip archives seekable, and read them by index.

An archive compressed as a single gzip stream is not splittable, so one task must read it
sequentially. ``normalise_archives`` does this once and rewrites each record as a separate gzip
member at a known offset. Tasks can then read a file in parallel or fetch individual records.
"""

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import unquote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, octet_length, sha1, unhex

from starsift.execution import spread
from starsift.llm import warc_format
from starsift.llm.batches import Batches, map_batches, iter_text_slices
from starsift.llm.frames import join_by_key, prepare_join_side, sanitize_text
from starsift.llm.record_files import (
    StagedFile,
    require_empty_folder,
    partition_index_by_bytes,
    read_indexed_records,
    resolve_file_system,
)
from starsift.llm.warc_format import GZIP_WINDOW, RECORD_END, gzip_member, sha1_base32
from starsift.sources.storage import create_marker, glob_paths, qualify_path

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "file string, offset long, length long, record_type string, url string"

# Standard profile URI for a revisit whose payload is identical to the referenced record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_OUTPUT_BATCH_BYTES = 16 << 20
_CONTENT_FIELDS = {
    "record_id": ("string", pa.string()),
    "page_id": ("long", pa.int64()),
    "refers_to": ("long", pa.int64()),
    "payload_bytes": ("long", pa.int64()),
    "payload_digest": ("string", pa.string()),
    "payload": ("binary", pa.binary()),
}


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    level: int = 1,
) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) into whole-file gzip archives.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    and the others as revisits that reference it and have no payload. A page with a null id is
    always a response, and a null url is omitted from the header. Duplicate rows produce duplicate
    records. Other columns are ignored.

    Rolls over to a new archive once one reaches ``file_bytes``. The folder must be new or empty.
    """
    folder = require_empty_folder(pages.sparkSession, folder)
    sanitized_df = spread(pages).select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        sanitize_text("html").alias("text"),
    )
    digest = unhex(sha1("text"))
    duplicates_df = (
        sanitized_df.filter(octet_length("text") >= min_revisit_bytes)
        .groupBy(digest.alias("key"))
        .agg(F.max("page_id").alias("response"), F.min("page_id").alias("least"))
        .filter(col("least") < col("response"))
    )
    joined_df = join_by_key(
        sanitized_df, digest, prepare_join_side(duplicates_df.drop("least"), 64)
    )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    write_fn = partial(_write_partition, folder, date, file_bytes, level)
    # Sort so a retried task splits its archives at the same records, regardless of input order.
    sorted_df = joined_df.sortWithinPartitions(*sanitized_df.columns)
    _write_success_marker(map_batches(sorted_df, write_fn, "file string"), folder)


def normalise_archives(
    spark: SparkSession,
    source: str,
    folder: str,
    level: int = 6,
    pattern: str = "*.warc{,.gz}",
) -> DataFrame:
    """Rewrite the archives under ``source`` with one gzip member per record; return their index.

    Each file is decompressed in one streaming pass, so no file or record has to fit in memory.
    Input may be single-member gzip, multi-member gzip or uncompressed. Record bytes and order are
    preserved. Each new archive gets a JSON Lines sidecar with one ``INDEX_SCHEMA`` row per record.

    A corrupt archive raises an error that includes its path. The folder must be new or empty.
    """
    folder = require_empty_folder(spark, folder)
    files = spark.read.load(
        source, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    paths = files.select(col("_metadata.file_path").alias("path"))
    _write_success_marker(
        map_batches(paths, partial(_normalise_files, folder, level), "file string"),
        folder,
    )
    return read_archive_index(spark, folder)


def read_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes from a folder of normalised archives."""
    if not glob_paths(spark, f"{folder}/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no finished set of archives")
    return spark.read.json(
        folder, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by the given index rows.

    Adds ``record_id``, ``page_id``, ``refers_to`` (the page a revisit references), ``payload``
    (without its HTTP header), ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1). A revisit
    has a null payload but reports the size and digest of the referenced payload.
    """
    folder = qualify_path(index.sparkSession, folder)
    index = index.drop(*_CONTENT_FIELDS)
    content_schema = ", ".join(
        f"{name} {spark_type}" for name, (spark_type, _) in _CONTENT_FIELDS.items()
    )
    read_fn = partial(_read_partition, folder)
    return map_batches(
        partition_index_by_bytes(index), read_fn, content_schema, passed=index.columns
    )


def _write_success_marker(files_df: DataFrame, folder: str) -> None:
    files_df.write.save(format="noop", mode="append")
    create_marker(files_df.sparkSession, f"{folder}/_SUCCESS")


def _write_partition(
    folder: str, date: str, file_bytes: int, level: int, batches: Batches
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    pages = (page for batch in iter_text_slices(batches) for page in batch.to_pylist())
    records = (_build_page_record(date=date, **page) for page in pages)

    def take_until_full(file: StagedFile, pending: Iterator[bytes]) -> Iterator[bytes]:
        for record in pending:
            yield record
            if file.size >= file_bytes:
                return

    for file_number, first_record in enumerate(records):
        with StagedFile(folder) as file:
            for chunk in gzip_member(
                take_until_full(file, chain([first_record], records)), level
            ):
                file.write(chunk)
            name = file.publish(f"part-{partition_id:07}-{file_number:04}.warc.gz")
        yield pa.record_batch({"file": [name]})


def _build_page_record(
    page_id: int | None, url: str | None, text: str, response: int | None, date: str
) -> bytes:
    payload = text.encode()
    digest = sha1_base32(payload)
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_format.header("HTTP/1.1 200 OK", http_fields)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
    }
    if page_id is None or response in (None, page_id):
        block += payload
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(response, digest),
            "WARC-Refers-To-Page-ID": response,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return warc_format.header("WARC/1.1", fields) + block + RECORD_END


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _normalise_files(folder: str, level: int, batches: Batches) -> Batches:
    for uri in (unquote(uri) for batch in batches for uri in batch["path"].to_pylist()):
        file_system, path = resolve_file_system(uri)
        stem = path.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
        name = f"{stem}-{hashlib.sha1(uri.encode()).hexdigest()[:12]}.warc.gz"
        with io.BufferedReader(
            file_system.open_input_stream(path, compression=None)
        ) as raw:
            stream = (
                gzip.GzipFile(fileobj=raw)
                if raw.peek(2).startswith(_GZIP_MAGIC)
                else raw
            )
            try:
                _rewrite_archive(stream, folder, name, level)
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{uri} is damaged: {error}") from error
        yield pa.record_batch({"file": [name]})


def _rewrite_archive(stream: BinaryIO, folder: str, name: str, level: int) -> None:
    with StagedFile(folder) as archive, StagedFile(folder) as sidecar:
        for record in warc_format.iter_records(stream):
            offset = archive.size
            for chunk in gzip_member(
                chain([record.header], record.block, [RECORD_END]), level
            ):
                archive.write(chunk)
            entry = {
                "file": name,
                "offset": offset,
                "length": archive.size - offset,
                "record_type": record.fields.get("warc-type"),
                "url": record.fields.get("warc-target-uri"),
            }
            sidecar.write(json.dumps(entry).encode() + b"\n")
        archive.publish(name)
        sidecar.publish(name + INDEX_SUFFIX)


def _read_partition(folder: str, index: Batches) -> Batches:
    for index_rows, members in read_indexed_records(folder, index):
        contents, buffered_bytes = [], 0
        for num_read, member in enumerate(members, start=1):
            record_bytes = zlib.decompress(member, GZIP_WINDOW)
            contents.append(_parse_record_content(record_bytes))
            buffered_bytes += len(record_bytes)
            if buffered_bytes >= _OUTPUT_BATCH_BYTES or num_read == len(members):
                batch = index_rows[num_read - len(contents) : num_read]
                for name, (_, arrow_type) in _CONTENT_FIELDS.items():
                    batch = batch.append_column(
                        name, pa.array([c[name] for c in contents], arrow_type)
                    )
                yield batch
                contents, buffered_bytes = [], 0


def _parse_record_content(record_bytes: bytes) -> dict:
    record = next(warc_format.iter_records(io.BytesIO(record_bytes)))
    fields = record.fields
    http_header = b""
    payload = b"".join(record.block)
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(RECORD_END)
    if fields.get("warc-type") == "revisit":
        size = _parse_int(
            warc_format.parse_header_fields(http_header).get("content-length")
        )
        payload = None
        digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
    else:
        size, digest = len(payload), sha1_base32(payload)
    return {
        "record_id": fields.get("warc-record-id"),
        "page_id": _parse_int(fields.get("warc-page-id")),
        "refers_to": _parse_int(fields.get("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
