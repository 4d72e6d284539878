"""Tests for inbox ingestion, checked against a character-level reference parser."""

import re
from collections import Counter
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, spark_partition_id

from starsift import cli
from starsift.execution import session_settings
from starsift.jobs.inbox import restore_inbox
from starsift.plans.files import load_inbox_folder
from starsift.sources import storage
from starsift.sources.review_files import LINES_PER_PART
from starsift.sources.tables import read_table
from starsift.sources.versioned_table import VersionedTable
from tests.support import make_df, read_table_rows

MODIFIED_AT = datetime(2025, 4, 1, 12)


def fits(fields):
    if len(fields) != 15 or not re.fullmatch(
        r"(\d{4}-\d\d-\d\d)?", fields[14], re.ASCII
    ):
        return False
    try:
        date.fromisoformat(fields[14] or "2020-01-01")
    except ValueError:
        return False
    int_fields = filter(None, fields[7:10])
    return all(
        re.fullmatch("[+-]?[0-9]+", n) and -(2**31) <= int(n) < 2**31
        for n in int_fields
    )


def kept_records(lines):
    """Yield the review ID and line numbers of each valid record, skipping the header line."""
    fields = []
    field = ""
    state = "start"
    start_line = 2
    for line_no, line in enumerate(lines[1:], start=2):
        for char in line.removesuffix("\r") + "\n":
            if state == "quoted":
                state, field = (
                    ("after_quote", field) if char == '"' else (state, field + char)
                )
            elif char in "\t\n":
                fields = [*fields, field]
                field = ""
                state = "start"
            elif char == '"' and state != "plain":
                state, field = "quoted", field + ('"' if state == "after_quote" else "")
            else:
                state, field = (
                    "plain",
                    (f'"{field}"' if state == "after_quote" else field) + char,
                )
        if state != "quoted":
            if fits(fields):
                yield fields[2], range(start_line, line_no + 1)
            fields, start_line = [], line_no + 1


@pytest.fixture(scope="module")
def expected(odd_dir):
    """Return per-file statistics, the latest file for each review ID, and the rejected lines."""
    listing = read_table_rows(odd_dir, "inbox_files")
    listing.sort(key=lambda file: (file["modified_at"], file["file_path"]))
    files = [
        file for file in listing if re.fullmatch(r"[^_./][^/]*\.tsv", file["file_path"])
    ]
    all_lines = sorted(
        read_table_rows(odd_dir, "inbox_lines"), key=lambda line: line["line_no"]
    )
    file_stats = []
    latest_file_ids = {}
    rejected_lines = set()
    for file_id, file in enumerate(files, start=1):
        lines = [
            line["raw_text"]
            for line in all_lines
            if line["entry_id"] == file["entry_id"]
        ]
        valid_records = list(kept_records(lines))
        rejected_line_nos = set(range(2, len(lines) + 1)).difference(
            *(line_nos for _, line_nos in valid_records)
        )
        latest_file_ids |= {
            review_id: file_id for review_id, _ in valid_records if review_id
        }
        rejected_lines |= {
            (file_id, line_no, lines[line_no - 1].removesuffix("\r"))
            for line_no in rejected_line_nos
        }
        file_stats.append(
            (
                file_id,
                file["file_path"],
                len(lines[1:]),
                len(valid_records),
                len(rejected_line_nos),
            )
        )
    return file_stats, latest_file_ids, rejected_lines


def test_ingestion_reports_stats_for_every_file(spark, odd_dir, expected):
    file_stats, latest_file_ids, _ = expected
    existing_ids = {row["review_id"] for row in read_table_rows(odd_dir, "reviews")}
    upsert_counts = Counter(
        (file_id, review_id in existing_ids)
        for review_id, file_id in latest_file_ids.items()
    )
    expected_rows = [
        (*row, upsert_counts[row[0], True], upsert_counts[row[0], False])
        for row in file_stats
    ]
    assert (
        sorted(map(tuple, load_inbox_folder(spark, odd_dir).collect())) == expected_rows
    )


def test_intake_is_idempotent_for_table_and_quarantine(
    spark, odd_dir, expected, tmp_path
):
    _, latest_file_ids, rejected_lines = expected
    inbox, store, quarantine = (
        f"{tmp_path}/{name}" for name in ("inbox", "store", "quarantine")
    )
    files_df, lines_df = (
        read_table(spark, odd_dir, name) for name in ("inbox_files", "inbox_lines")
    )
    restore_inbox(files_df, lines_df, inbox)
    for _ in range(2):
        cli.main(["intake", inbox, store, quarantine])
    stored_df = VersionedTable(spark, store).read().select("review_id", "file_id")
    assert sorted(stored_df.collect()) == sorted(latest_file_ids.items())
    quarantined_df = spark.read.parquet(quarantine).select(
        "file_id", "line_no", "line_text"
    )
    assert sorted(quarantined_df.collect()) == sorted(rejected_lines)


def make_inbox_listing(spark, paths):
    rows = [
        {"entry_id": entry_id, "file_path": path, "modified_at": MODIFIED_AT}
        for entry_id, path in enumerate(paths)
    ]
    return make_df(spark, "inbox_files", rows)


def test_large_file_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    total_lines = 4 * LINES_PER_PART
    replacing = storage.replacing
    partition_sizes = []

    def spy_replacing(df, *args):
        partition_sizes.extend(
            n for _, n in df.groupBy(spark_partition_id()).count().collect()
        )
        return replacing(df, *args)

    monkeypatch.setattr(storage, "replacing", spy_replacing)
    lines_df = spark.range(total_lines).selectExpr(
        "0L AS entry_id", f"{total_lines} - id AS line_no"
    )
    lines_df = lines_df.withColumn("raw_text", col("line_no").cast("string"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        restore_inbox(make_inbox_listing(spark, ["large.tsv"]), lines_df, str(tmp_path))
    assert (
        sum(partition_sizes) == total_lines and max(partition_sizes) <= total_lines / 2
    )
    assert list(map(int, (tmp_path / "large.tsv").read_text().split())) == [
        *range(1, total_lines + 1)
    ]


def test_part_files_are_concatenated_byte_for_byte(spark, tmp_path):
    # Synthetic data with byte order marks, carriage returns and empty lines at part boundaries.
    edge_cases = ["\ufeffmarked", "", "windows\r", 'a\r"b\t😀']
    long_file_lines = [line for i in range(6) for line in (*edge_cases, str(i))]
    lines_by_path = {
        "old/Long (1).tsv": long_file_lines,
        "_short.tsv": ["one"],
        "empty.tsv": [],
        ".odd": edge_cases,
    }
    rows = [
        {"entry_id": entry_id, "line_no": line_no, "raw_text": text}
        for entry_id, lines in enumerate(lines_by_path.values())
        for line_no, text in enumerate(lines, start=1)
    ]
    lines_df = make_df(spark, "inbox_lines", rows[::-1])
    restore_inbox(
        make_inbox_listing(spark, lines_by_path),
        lines_df,
        str(tmp_path),
        lines_per_part=2,
    )
    for path, lines in lines_by_path.items():
        file = tmp_path / path
        assert file.read_bytes() == "".join(f"{text}\n" for text in lines).encode()
        assert (
            file.stat().st_mtime == MODIFIED_AT.replace(tzinfo=timezone.utc).timestamp()
        )


def test_folder_without_review_files_is_rejected(spark, empty_dir):
    with pytest.raises(FileNotFoundError, match="No review files"):
        load_inbox_folder(spark, empty_dir)
