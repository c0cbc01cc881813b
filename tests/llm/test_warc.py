"""Test WARC round trips and the reading of hand-built or corrupted archives."""

import gzip
import hashlib
import io
import random
from collections import Counter

import pytest

from gaugewell.llm import warc
from gaugewell.llm.warc_format import read_records
from tests.llm.texts import make_df, generate_text

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_gzipped_warc_record(
    block: bytes, *headers: str, length: int | None = None
) -> bytes:
    lines = [
        "WARC/1.0",
        "WARC-Type: resource",
        *headers,
        f"Content-Length: {len(block) if length is None else length}",
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


def test_round_trip_preserves_pages_and_deduplicates_large_payloads(spark, tmp_path):
    large, small = "é" * 500, "x" * 999
    payloads = [
        large,
        large,
        large,
        small,
        small,
        None,
        "",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(1, 700_000),
        "last",
    ]
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(payloads)
    ]
    rows += [
        rows[2],
        rows[0],
        (None, None, large),
        (20, "http://example.org/a b\r\nContent-Length: 0", "split"),
    ]
    archive_dir = str(tmp_path / "web archives")
    archives = warc.write_archives(
        warc.plan_records(make_df(spark, rows, PAGE_SCHEMA).coalesce(2)),
        archive_dir,
        archive_bytes=1000,
    )
    assert (
        sum(row.records for row in archives.collect()) == len(rows)
        and archives.count() > 2
    )

    records = warc.read_archives(warc.list_archives(spark, archive_dir))
    resolved = warc.resolve_revisits(records, "page_id", "payload").collect()
    assert not any(record.error for record in resolved)
    restored = Counter(
        (record.page_id, bytes((record.original or record).payload))
        for record in resolved
    )
    assert restored == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    )
    revisits = [record for record in resolved if record.record_type == "revisit"]
    assert Counter(
        (revisit.page_id, revisit.original.page_id, len(revisit.payload))
        for revisit in revisits
    ) == Counter([(0, 2, 0), (0, 2, 0), (1, 2, 0), (None, 2, 0)])
    for record in resolved:
        file_bytes = (
            tmp_path / "web archives" / record.path.rpartition("/")[2]
        ).read_bytes()
        assert record.record_id.encode() in gzip.decompress(
            file_bytes[record.offset : record.offset + record.length]
        )
    with pytest.raises(FileExistsError):
        warc.write_archives(
            warc.plan_records(make_df(spark, rows, PAGE_SCHEMA)), archive_dir
        )


def test_corrupt_records_are_reported_without_affecting_valid_records():
    # These gzip members are corrupted on purpose.
    random_payload = random.Random(0).randbytes(100_000)
    corrupted = bytearray(make_gzipped_warc_record(random_payload))
    corrupted[50_000] ^= 1
    members_by_error = {
        None: make_gzipped_warc_record(
            random_payload,
            f"WARC-Payload-Digest: sha256:{hashlib.sha256(random_payload).hexdigest()}",
            "X-Folded: a\r\n b",
        ),
        "warc-block-digest does not match": make_gzipped_warc_record(
            b"abc", "WARC-Block-Digest: sha1:" + "A" * 32
        ),
        "warc-payload-digest does not match": make_gzipped_warc_record(
            b"abc", "WARC-Payload-Digest: md5:00"
        ),
        "content-length does not frame the record": make_gzipped_warc_record(
            b"abc", length=2
        ),
        "not a WARC record": gzip.compress(b"hello"),
        "larger than 200000 bytes": make_gzipped_warc_record(bytes(5_000_000)),
        "broken gzip member": bytes(corrupted),
    }
    valid_member = make_gzipped_warc_record(b"fine")
    records = list(
        read_records(
            io.BytesIO(
                valid_member.join([*members_by_error.values(), valid_member[:-9]])
            ),
            max_record_bytes=200_000,
        )
    )
    assert [(record.error, record.length) for record in records[:-1:2]] == [
        (error, len(member)) for error, member in members_by_error.items()
    ]
    assert [record.payload for record in records[1::2]] == [b"fine"] * len(
        members_by_error
    )
    assert (records[0].payload, records[0].headers["x-folded"]) == (
        random_payload,
        "a b",
    )
    assert records[-1].error == "broken gzip member"


def test_failed_write_leaves_no_partial_archives(spark, tmp_path):
    url_expr = "if(id < 3, 'http://example.org/', raise_error('made-up outage')) AS url"
    pages = spark.range(4, numPartitions=4).selectExpr(
        "id AS page_id", url_expr, "'page' AS html"
    )
    with pytest.raises(Exception, match="made-up outage"):
        warc.write_archives(warc.plan_records(pages), str(tmp_path))
    assert warc.list_archives(spark, str(tmp_path)).isEmpty()


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives = warc.write_archives(
        warc.plan_records(make_df(spark, [], PAGE_SCHEMA)), str(tmp_path)
    )
    assert archives.isEmpty() and warc.read_archives(archives).isEmpty()
