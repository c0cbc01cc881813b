"""Write pages to WARC archives and read archives into a DataFrame, deduplicating repeated payloads.

Tasks stream archives through Arrow file systems (local or mounted disks, HDFS, S3, GCS and Azure), so a task
processes one record at a time regardless of archive size.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BufferedReader
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    isnull,
    length,
    lit,
    sha1,
    sha2,
    struct,
    when,
)

from gaugewell.llm.batches import Columns, map_batches, iter_slices
from gaugewell.llm.warc_format import Record, compress_record, read_records, sha1_label
from gaugewell.operators.joins import FEW_SALTS, lookup_join, salted_join
from gaugewell.sources.storage import Storage, materialize

ARCHIVE_BYTES = 256 * 1024 * 1024
MAX_RECORD_BYTES = 256 * 1024 * 1024

_SUFFIX = ".warc.gz"
_ARCHIVE_SCHEMA = "path string, records bigint, bytes bigint"
_BATCH_BYTES = 4 * 1024 * 1024
_BATCH_RECORDS = 2000
_PAGE_ID_HEADER = "X-Page-ID"
# WARC profile for a revisit record whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(uri_path)}"
    )


def _record_id(page_id_col: str) -> Column:
    return format_string("<urn:page:%s:%s>", page_id_col, "sha1")


def plan_records(pages: DataFrame, min_revisit_bytes: int = 1000) -> DataFrame:
    """Build one record per page from its ``page_id``, ``url`` and ``html``, as input for ``write_archives``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id stores the payload,
    and the others become revisit records whose ``refers_to`` is that page's ``record_id``.

    A null ``html`` becomes an empty payload. Rows with the same id and payload produce duplicate records, and a null
    id sorts before all others. Other columns are ignored, and empty input produces empty output.
    """
    payloads = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    # Archives record SHA-1 digests, but SHA-1 is vulnerable to collision attacks, so deduplicate on SHA-256.
    content_hash = when(length("payload") >= min_revisit_bytes, sha2("payload", 256))
    payloads = payloads.withColumns({"sha1": sha1("payload"), "content": content_hash})
    originals = payloads.groupBy("content").agg(
        F.max("page_id").alias("holder"), count("content").alias("copies")
    )
    duplicated = materialize(originals.filter(col("copies") > 1))
    is_revisit = col("holder").isNotNull() & ~col("holder").eqNullSafe(col("page_id"))
    return lookup_join(payloads, duplicated, ["content"], "left").select(
        "page_id",
        "url",
        "sha1",
        _record_id("page_id").alias("record_id"),
        when(is_revisit, _record_id("holder")).alias("refers_to"),
        length("payload").alias("payload_bytes"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def _serialize_record(record: dict, date: str) -> bytes:
    headers = {
        "WARC-Type": "revisit" if record["refers_to"] else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["url"] or "about:blank", _URL_SAFE_CHARS),
        "WARC-Payload-Digest": sha1_label(bytes.fromhex(record["sha1"])),
        "Content-Type": "application/http;msgtype=response",
    }
    if record["refers_to"]:
        headers |= {
            "WARC-Refers-To": record["refers_to"],
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        }
    if record["page_id"] is not None:
        headers[_PAGE_ID_HEADER] = record["page_id"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_bytes']}"
    return compress_record(headers, f"{http}\r\n\r\n".encode() + record["payload"])


def _write_temp_archive(
    temp_path: str, first_member: bytes, members: Iterator[bytes], archive_bytes: int
) -> Columns:
    """Write gzip members to a temporary archive until it reaches ``archive_bytes`` or the input is exhausted."""
    fs, target = _resolve_filesystem(temp_path)
    with fs.open_output_stream(target, compression=None) as stream:
        record_count, size = 1, stream.write(first_member)
        while size < archive_bytes and (member := next(members, None)):
            record_count, size = record_count + 1, size + stream.write(member)
    return {"draft": [temp_path], "records": [record_count], "bytes": [size]}


def _commit_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for archive in (archive for batch in batches for archive in batch.to_pylist()):
        (fs, temp_path), (_, target) = _resolve_filesystem(
            archive["draft"]
        ), _resolve_filesystem(archive["path"])
        if not fs.get_file_info(target).is_file:
            fs.move(temp_path, target)
        yield {name: [value] for name, value in archive.items()}


def write_archives(
    records: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write ``plan_records`` output to a new folder and return each archive's ``path``, ``records`` and ``bytes``.

    Tasks write hidden temporary files, and only those from attempts that Spark commits are renamed, so failed or
    retried tasks never duplicate records. A null URL becomes ``about:blank``, and URL-unsafe characters are
    percent-encoded.
    """
    storage = Storage(records.sparkSession, folder)
    if storage.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    storage.make_folder(folder)
    folder = storage.qualified(folder)
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for chunk in iter_slices(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        members = (_serialize_record(row, date) for row in rows)
        for archive_index, first in enumerate(members):
            path = f"{folder}/pages-{TaskContext.get().partitionId():06}-{archive_index:04}{_SUFFIX}"
            yield {"path": [path]} | _write_temp_archive(
                f"{folder}/.draft-{uuid.uuid4().hex}", first, members, archive_bytes
            )

    temp_archives = materialize(
        map_batches(records, write_partition, f"draft string, {_ARCHIVE_SCHEMA}")
    )
    return materialize(map_batches(temp_archives, _commit_archives, _ARCHIVE_SCHEMA))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.gz`` file in a folder, without opening any files."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    return files.select("path")


def read_archives(
    archives: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read all records from the archives in the ``path`` column. Each archive is read sequentially by one task.

    Each row has the record's ``path``, ``offset``, ``length``, ``headers`` (the main ones also as columns) and
    ``payload`` with HTTP headers stripped. A record with invalid compression, length or digest, or one larger than
    ``max_record_bytes``, has only its position and an ``error``. An empty file produces no rows.
    """

    def to_columns(path: str, records: list[Record]) -> Columns:
        columns = {
            name: [getattr(record, name) for record in records]
            for name in Record._fields
        }
        return columns | {"path": [path] * len(records)}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, source = _resolve_filesystem(path)
            records, size = [], 0
            with BufferedReader(fs.open_input_file(source), _BATCH_BYTES) as stream:
                for record in read_records(stream, max_record_bytes):
                    records.append(record)
                    size += len(record.payload or b"")
                    if size >= _BATCH_BYTES or len(records) == _BATCH_RECORDS:
                        yield to_columns(path, records)
                        records, size = [], 0
            yield to_columns(path, records)

    paths = archives.select("path").dropna()
    schema = "path string, offset bigint, length bigint, headers map<string, string>, payload binary, error string"
    headers = col("headers")
    return map_batches(
        paths.repartition(max(paths.count(), 1)), read_partition, schema
    ).withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "refers_to": headers["warc-refers-to"],
            "url": headers["warc-target-uri"],
            "page_id": headers[_PAGE_ID_HEADER.lower()].try_cast("bigint"),
        }
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the record that each revisit refers to, or null otherwise.

    ``records`` is scanned more than once, so materialize it first to avoid decompressing the archives again.
    """
    originals = records.filter(col("record_type") != "revisit").select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    revisits = records.drop("original").filter(col("refers_to").isNotNull())
    referenced = originals.join(
        revisits.select("refers_to").distinct(), "refers_to"
    ).dropDuplicates(["refers_to"])
    non_revisits = records.drop("original").filter(isnull("refers_to"))
    resolved = salted_join(revisits, referenced, ["refers_to"], "left", FEW_SALTS)
    return non_revisits.unionByName(resolved, allowMissingColumns=True)
