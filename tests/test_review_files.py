"""Tests for reading review files. All file contents, including corrupt records, are synthetic."""

import gzip
import os
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import raise_error

from starsift import cli
from starsift.execution import session_settings
from starsift.jobs import ingest
from starsift.operators import deliveries
from starsift.sources import records, review_files
from starsift.sources.records import data_lines
from starsift.sources.review_files import (
    read_review_lines,
    read_reviews,
    read_reviews_unquoted,
    write_review_files,
)
from starsift.sources.storage import glob_paths
from starsift.sources.tables import REVIEW_SCHEMA, read_table
from starsift.sources.versioned_table import VersionedTable
from starsift.streaming.control import StreamTarget
from starsift.streaming.reviews import read_prepared_reviews, start_file_preparation
from tests.support import (
    HEADER,
    assert_same_rows,
    get_executed_plan,
    make_file_lines,
    make_df,
    review,
    tsv_line,
)


def parse_by_character(text):
    """Count (review ID, body) pairs of well-formed records, parsing one character at a time."""
    rows, fields, field, state = [], [], "", "start"
    for char in text:
        if state == "quoted":
            state, field = (
                ("after_quote", field) if char == '"' else (state, field + char)
            )
        elif char in "\t\n":
            fields = [*fields, field]
            field = ""
            state = "start"
            if char == "\n":
                rows, fields = [*rows, fields], []
        elif char == '"' and state != "plain":
            state, field = "quoted", field + ('"' if state == "after_quote" else "")
        else:
            state, field = (
                "plain",
                (f'"{field}"' if state == "after_quote" else field) + char,
            )
    return Counter(
        (row[2], row[13] or None)
        for row in rows
        if len(row) == 15
        and row[7:10] == ["5", "0", "0"]
        and row[14] in ("2020-01-31", "")
    )


def make_fuzzed_tsv(seed, num_records=120):
    rng = random.Random(seed)
    fragments = ['"', '"', '""', "\n", "\n\n", "\t", " ", "ab", "é", "\\"]

    def make_body():
        content = "".join(rng.choices(fragments, k=rng.randrange(5)))
        return rng.choice(
            [content, '"' + content, '"' + content.replace('"', '""') + '"']
        )

    return "".join(
        tsv_line(review(f"{seed}-{i}", body=make_body())) + "\n"
        for i in range(num_records)
    )


def count_id_body_pairs(reviews):
    return Counter(map(tuple, reviews.select("review_id", "review_body").collect()))


@pytest.mark.parametrize("broadcast_limit", [10_000, 0])
def test_quoted_parsing_is_independent_of_chunk_boundaries(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(records, "MAX_BROADCAST_CHUNKS", broadcast_limit)
    chunks, expected = [], Counter()
    for file_id in range(40):
        lines = make_fuzzed_tsv(file_id).splitlines(keepends=True)
        split_points = random.Random(file_id).sample(
            range(1, len(lines)), (len(lines) - 1) * file_id // 39
        )
        chunk_ranges = pairwise([0, *sorted(split_points), len(lines)])
        chunks += [
            (file_id, start, "".join(lines[start:end])) for start, end in chunk_ranges
        ]
        expected += parse_by_character("".join(lines))
    chunks_df = spark.createDataFrame(chunks, "file_id bigint, chunk int, text string")
    assert expected.total() > 2_000
    assert count_id_body_pairs(records.parse_quoted_reviews(chunks_df)) == expected


@pytest.mark.parametrize("chunk_bytes", [300, 2**20])
def test_batch_and_streaming_reads_agree_on_plain_and_gzip_files(
    spark, tmp_path, monkeypatch, chunk_bytes
):
    first_line = tsv_line(review("header by position"))
    text = make_fuzzed_tsv(0, 400)
    content = f"\ufeff{first_line}\n{text}".replace("\n", "\r\n").encode()
    source = tmp_path / "in box"
    target = StreamTarget(str(tmp_path / "stream"))
    (source / "old").mkdir(parents=True)
    (source / "packed.tsv.gz").write_bytes(gzip.compress(content))
    for name in (
        "a.tsv",
        "a.tsv.bak",
        "a.tsv.tmp",
        "a.TSV",
        "_a.tsv",
        "old/a.tsv",
        "part-0.txt",
    ):
        (source / name).write_bytes(content)
    expected = parse_by_character(text) + parse_by_character(text)

    monkeypatch.setattr(review_files, "CHUNK_BYTES", chunk_bytes)
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(10 * chunk_bytes)}
    ):
        assert count_id_body_pairs(read_reviews(spark, str(source))) == expected
        unquoted = count_id_body_pairs(read_reviews_unquoted(spark, str(source)))
        lines = read_review_lines(spark, str(source)).orderBy("file_name", "line_no")
        checkpoints = glob_paths(
            spark, f"{spark.sparkContext.getCheckpointDir()}/rdd-*"
        )
        start_file_preparation(spark, str(source), target).awaitTermination()
    assert checkpoints == glob_paths(
        spark, f"{spark.sparkContext.getCheckpointDir()}/rdd-*"
    )
    assert (
        set(unquoted.values()) == {2} and ("header by position", "fine") not in unquoted
    )
    numbered_lines = list(enumerate([first_line, *text.splitlines()], start=1))
    assert lines.select("line_no", "line_text").collect() == 2 * numbered_lines
    expected_with_body = {
        (review_id, body): count
        for (review_id, body), count in expected.items()
        if body
    }
    assert (
        count_id_body_pairs(read_prepared_reviews(spark, target)) == expected_with_body
    )


def test_reader_accepts_custom_file_patterns(spark, tmp_path):
    for name in ("a.tsv", "a.txt"):
        (tmp_path / name).write_text(f"{HEADER}\n{tsv_line(review(name))}\n")
    reviews = read_reviews_unquoted(spark, str(tmp_path), patterns=["*.txt"])
    assert count_id_body_pairs(reviews) == {("a.txt", "fine"): 1}


def test_oversized_record_is_dropped_if_malformed_and_raises_otherwise(
    spark, tmp_path, monkeypatch
):
    def write_and_read_ids(closing_row):
        rows = [
            review("opens", body='"stray'),
            *[review("inside")] * 300,
            closing_row,
            review("after"),
        ]
        (tmp_path / "a.tsv").write_text("\n".join([HEADER, *map(tsv_line, rows)]))
        return {row.review_id for row in read_reviews(spark, str(tmp_path)).collect()}

    monkeypatch.setattr(review_files, "CHUNK_BYTES", 500)
    assert write_and_read_ids(review(body='ends"')) == {"opens", "after"}
    monkeypatch.setattr(records, "MAX_RECORD_BYTES", 2_000)
    assert write_and_read_ids(review(product_title='5" wide')) == {"after"}
    with pytest.raises(Exception, match="File 1 has a record of"):
        write_and_read_ids(review(body='ends"'))


def test_merge_of_plain_files_keeps_latest_update(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for file_index, (name, mtime) in enumerate(zip("fbZadc", (1, 2, 3, 3, 4, 5))):
        rows = [review(f"R{i}", body=name) for i in range(file_index, 6)]
        (tmp_path / "in" / f"{name}.tsv").write_text(
            "\n".join([HEADER, *map(tsv_line, rows)])
        )
        os.utime(tmp_path / "in" / f"{name}.tsv", (mtime, mtime))
    cli.main(["merge", f"{tmp_path}/in", f"{tmp_path}/store"])
    stored = VersionedTable(spark, f"{tmp_path}/store").read().orderBy("review_id")
    assert stored.select("file_id", "review_body").collect() == list(
        enumerate("fbZadc", start=1)
    )


def test_merge_does_not_rewrite_unchanged_files(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path))
    stored = make_df(spark, "reviews", [review(f"R{i}") for i in range(50)])
    original_files = set(
        ingest.create_review_store(store, stored.repartition(5)).inputFiles()
    )
    update = make_df(
        spark, "review_lines", make_file_lines(1, [tsv_line(review("R7", body="new"))])
    )
    merged = ingest.merge_delivery(store, update)
    assert len(original_files & set(merged.inputFiles())) == 4
    assert Counter(row.review_body for row in merged.collect()) == {
        "fine": 49,
        "new": 1,
    }


def test_part_file_preserves_leading_byte_order_mark(spark, tmp_path):
    lines = make_file_lines(1, ["\ufeffa", "\ufeffb", "\ufeffc"], header="\ufeffheader")
    write_review_files(
        make_df(spark, "review_lines", lines), str(tmp_path), lines_per_part=2
    )
    restored = read_review_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [row.line_text for row in restored] == [line["line_text"] for line in lines]


def test_multipart_round_trip_preserves_file_contents(spark, tmp_path):
    text = make_fuzzed_tsv(seed=1)
    lines = make_file_lines(3, text.split("\n")[:-1])
    random.Random(0).shuffle(lines)
    write_review_files(
        make_df(spark, "review_lines", lines), str(tmp_path), lines_per_part=16
    )
    parts = sorted(
        tmp_path.glob("*/*/*.txt"), key=lambda part: int(part.parent.name.split("=")[1])
    )
    assert "".join(part.read_text() for part in parts) == f"{HEADER}\n{text}"
    assert len(parts) > 11
    assert count_id_body_pairs(
        read_reviews(spark, str(tmp_path))
    ) == parse_by_character(text)


def test_quoted_reader_matches_spark_csv_reader(spark, data_dir, tmp_path):
    write_review_files(read_table(spark, data_dir, "review_lines"), str(tmp_path))
    expected = spark.read.schema(REVIEW_SCHEMA).csv(
        f"{tmp_path}/*/file_part=1",
        sep="\t",
        escape='"',
        multiLine=True,
        mode="DROPMALFORMED",
    )
    actual = read_reviews(spark, str(tmp_path)).drop("file_id")
    assert_same_rows(actual.toArrow(), expected.toArrow())
    assert "Exchange" not in get_executed_plan(actual)


@pytest.mark.parametrize("read", [read_reviews, read_reviews_unquoted])
def test_malformed_records_are_dropped_regardless_of_column_pruning(
    spark, tmp_path, read
):
    valid_line = tsv_line(review("good"))
    malformed_lines = [
        tsv_line(review(stars="5.0")),
        tsv_line(review(review_date="no")),
        valid_line + "\t",
        valid_line[2:],
    ]
    (tmp_path / "a.tsv").write_text("\n".join([HEADER, *malformed_lines, valid_line]))
    reviews = read(spark, f"{tmp_path}/*.tsv")
    assert reviews.count() == 1
    assert reviews.select("review_id").collect() == [("good",)]


@pytest.mark.parametrize("read", [read_reviews, read_reviews_unquoted])
def test_reader_handles_crlf_line_endings(spark, tmp_path, read):
    (tmp_path / "a.tsv").write_bytes(f"{HEADER}\r\n{tsv_line(review())}\r\n".encode())
    assert count_id_body_pairs(read(spark, str(tmp_path))) == {("R1", "fine"): 1}


def test_every_data_line_is_either_valid_or_quarantined(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "review_lines")
    ingest.quarantine_lines(lines, str(tmp_path))
    key_columns = ["file_id", "line_no"]
    valid = records.parse_unquoted_reviews(data_lines(lines), *key_columns).select(
        key_columns
    )
    quarantined = ingest.quarantine_lines(lines, str(tmp_path)).select(key_columns)
    expected = data_lines(lines).select(key_columns)
    assert_same_rows(valid.union(quarantined).toArrow(), expected.toArrow())


def test_ingest_overwrites_table_unless_input_is_missing(spark, tmp_path):
    source = tmp_path / "in"
    table_path = str(tmp_path / "table")
    source.mkdir()
    for review_id in ("first", "second"):
        (source / "a.tsv").write_text(f"{HEADER}\n{tsv_line(review(review_id))}\n")
        ingest.ingest_reviews(spark, str(source), table_path)
    (tmp_path / "empty").mkdir()
    for missing_input in ("empty", "absent", "in/*.csv"):
        with pytest.raises(FileNotFoundError, match="No review files"):
            ingest.ingest_reviews(spark, f"{tmp_path}/{missing_input}", table_path)
    assert count_id_body_pairs(spark.read.parquet(table_path)) == {
        ("second", "fine"): 1
    }


@pytest.mark.parametrize("broadcast_limit", [10_000, 0])
def test_merge_recovers_from_failed_write_and_is_idempotent(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(deliveries, "MAX_BROADCAST_IDS", broadcast_limit)
    store = VersionedTable(spark, str(tmp_path))
    stored = [
        review("edited"),
        review("edited", 1),
        review("kept"),
        review("kept"),
        review(None),
    ]
    ingest.create_review_store(store, make_df(spark, "reviews", stored).coalesce(1))
    incoming_rows = [
        *make_file_lines(
            2, [tsv_line(review("edited", body=body)) for body in ("late", None)]
        ),
        *make_file_lines(
            1,
            [
                tsv_line(review(review_id, body="new"))
                for review_id in ("added", None, "edited")
            ],
        ),
    ]
    lines = make_df(spark, "review_lines", incoming_rows)

    with pytest.raises(Exception, match="stopped halfway"):
        store.replace(
            store.read().select(raise_error("stopped halfway").cast("string"))
        )
    assert store.read().count() == len(stored)

    for _ in range(4):
        assert count_id_body_pairs(ingest.merge_delivery(store, lines)) == {
            ("edited", None): 1,
            ("added", "new"): 1,
            ("kept", "fine"): 2,
            (None, "fine"): 1,
        }
    # Expect three rotating versions, plus the directory of rows unchanged by later merges.
    assert len(list(tmp_path.iterdir())) == 4


def test_cli_processes_plain_files(spark, tmp_path):
    for day, body in (("monday", "first"), ("tuesday", "edited")):
        file = tmp_path / f"{day}.tsv"
        file.write_text(f"{HEADER}\n{tsv_line(review(body=body))}\ntoo\tshort\n")
        for command in ("ingest", "profile", "quarantine", "merge"):
            cli.main([command, str(file), f"{tmp_path}/{command}"])
    store = VersionedTable(spark, f"{tmp_path}/merge")
    assert count_id_body_pairs(store.read()) == {("R1", "edited"): 1}
    (quarantined,) = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert quarantined.file_name.endswith("tuesday.tsv")
    assert (quarantined.line_no, quarantined.reason, quarantined.field_count) == (
        3,
        "field_count",
        2,
    )
    assert ("shape", "rows", 1) in spark.read.parquet(f"{tmp_path}/profile").collect()
