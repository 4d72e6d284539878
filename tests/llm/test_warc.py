"""Tests for WARC archives. All pages and records, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
from collections import Counter
from datetime import datetime

import pytest

from starsift.llm import sql
from starsift.llm.queries import archived_pages
from starsift.llm.warc import (
    normalise_archives,
    read_archive_index,
    read_archives,
    write_archives,
)
from tests.llm.support import (
    query_corpus,
    random_text,
    table,
    count_rows_by,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SCHEMA = "page_id long, url string, html string"
RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def make_external_record(record_type, block, extra_headers=b""):
    header = b"WARC/1.0\r\nwarc-type: %s\r\n%scontent-length: %d\r\n\r\n" % (
        record_type,
        extra_headers,
        len(block),
    )
    return header + block + b"\r\n\r\n"


def round_trip(spark, pages_df, base_dir, **options):
    write_archives(pages_df, f"{base_dir}/whole", **options)
    index_df = normalise_archives(spark, f"{base_dir}/whole", f"{base_dir}/seekable")
    return read_archives(index_df, f"{base_dir}/seekable").collect()


def test_round_trip_stores_duplicate_payloads_as_revisit_records(
    spark, tmp_path, without_broadcasts
):
    long_text = random_text("long", 400_000)
    refers_to_by_page = {
        (1, "http://a.example/1", RECORD_LIKE_PAYLOAD): 9,
        (9, "http://a.example/\r\nWARC-Type: x", RECORD_LIKE_PAYLOAD): None,
        (None, None, RECORD_LIKE_PAYLOAD): None,
        (-2, None, None): 3,
        (3, "http://a.example/ü", ""): None,
        (4, "http://a.example/long", long_text): None,
    }
    rows = [*refers_to_by_page, next(iter(refers_to_by_page))]
    records = round_trip(
        spark, with_conflicting_columns(table(spark, rows, SCHEMA), "text"), tmp_path
    )

    expected = Counter()
    for row in rows:
        payload = (row[2] or "").encode()
        refers_to = refers_to_by_page[row]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        expected[row[0], len(payload), digest, refers_to, *type_and_payload] += 1
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
        "payload",
    )
    assert count_rows_by(records, *columns) == expected
    assert {row.url for row in records if row.page_id in (3, -2)} == {
        "http://a.example/ü",
        None,
    }


def test_small_payloads_are_not_deduplicated_and_archives_roll_over(spark, tmp_path):
    rows = [
        (1, "u", "tiny"),
        (2, "u", "tiny"),
        *((i, "u", random_text(i, 30_000)) for i in range(3, 20)),
    ]
    pages_df = table(spark, rows, SCHEMA)
    records = round_trip(
        spark, pages_df, tmp_path, min_revisit_bytes=5, file_bytes=1_000
    )
    assert count_rows_by(records, "record_type") == {("response",): len(rows)}
    assert len({row.file for row in records}) >= 17


def test_archives_do_not_depend_on_row_order_within_partitions(spark, tmp_path):
    num_partitions = spark.sparkContext.defaultParallelism
    rows = [(i // 2, "u", random_text(i, 5)) for i in range(10 * num_partitions)]
    pages_df = table(spark, rows, SCHEMA).repartition(num_partitions, "page_id")

    def build_archives(name, ascending):
        sorted_df = pages_df.sortWithinPartitions("html", ascending=ascending)
        write_archives(
            sorted_df, f"{tmp_path}/{name}", captured_at=datetime(2025, 1, 1)
        )
        return {
            file.name: file.read_bytes() for file in tmp_path.glob(f"{name}/*.warc.gz")
        }

    first_output = build_archives("first", True)
    assert first_output and first_output == build_archives("again", False)


def test_writes_each_record_unchanged_to_its_own_gzip_member(spark, tmp_path):
    records = [
        make_external_record(b"warcinfo", b"software: made up"),
        make_external_record(
            b"resource", bytes(range(256)) * 9_000, b"WARC-Target-URI: a\r\n  b\r\n"
        ),
        make_external_record(b"metadata", b""),
        make_external_record(b"resource", RECORD_LIKE_PAYLOAD.encode()),
    ]
    warc_bytes = b"".join(records)
    source_dir = tmp_path / "my 100% crawl"
    output_dir = tmp_path / "out"
    (source_dir / "again").mkdir(parents=True)
    (source_dir / "one.warc.gz").write_bytes(gzip.compress(warc_bytes))
    multi_member_gzip = gzip.compress(warc_bytes[:99]) + gzip.compress(warc_bytes[99:])
    (source_dir / "again/one.warc.gz").write_bytes(multi_member_gzip)
    (source_dir / "plain.warc").write_bytes(warc_bytes)
    (source_dir / "notes.txt").write_text("not an archive")
    index_df = normalise_archives(spark, str(source_dir), str(output_dir))

    archives = sorted(output_dir.glob("*.warc.gz"))
    assert len(archives) == 3
    for archive in archives:
        content = archive.read_bytes()
        sidecar_lines = (
            archive.with_name(f"{archive.name}.index.jsonl").read_text().splitlines()
        )
        byte_ranges = [
            (entry["offset"], entry["length"])
            for entry in map(json.loads, sidecar_lines)
        ]
        assert [
            gzip.decompress(content[offset : offset + size])
            for offset, size in byte_ranges
        ] == records
        assert gzip.decompress(content) == warc_bytes
    fetched_records = read_archives(
        index_df.filter("url = 'a b'"), str(output_dir)
    ).collect()
    assert [row.payload for row in fetched_records] == [bytes(range(256)) * 9_000] * 3
    with pytest.raises(FileExistsError):
        normalise_archives(spark, str(source_dir), str(output_dir))


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(make_external_record(b"resource", b"x" * 99))[:-20],
        gzip.compress(make_external_record(b"resource", b"x" * 99)[:-20]),
        gzip.compress(b"<html>"),
    ],
    ids=["stream cut off", "record cut off", "no record"],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(Exception, match="bad.warc.gz is damaged"):
        normalise_archives(spark, str(tmp_path / "bad.warc.gz"), f"{tmp_path}/out")
    with pytest.raises(FileNotFoundError):
        read_archive_index(spark, f"{tmp_path}/out")


def test_handles_empty_table(spark, tmp_path):
    assert round_trip(spark, table(spark, [], SCHEMA), tmp_path) == []


def test_query_matches_reference_sql(spark, data_dir):
    expected = query_corpus(data_dir, sql.load_sql("archived_pages"))
    assert_same_rows(archived_pages(spark, data_dir).toArrow(), expected)
