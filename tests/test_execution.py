"""Tests for query plan and storage behavior that matters on a cluster."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.execution import (
    broadcast_if_small,
    run_concurrently,
    session_settings,
    spread,
)
from starsift.operators.prepare import filter_usable_reviews
from starsift.plans import named_queries
from starsift.sources import storage, tables
from starsift.sources.versioned_table import VersionedTable
from tests.support import get_executed_plan

QUERIES = named_queries()


@pytest.mark.parametrize(
    "name",
    [
        "prepare_reviews",
        "sample_reviews",
        "class_weights",
        "read_reviews_unquoted",
        "read_manifest",
    ],
)
def test_row_level_queries_do_not_shuffle(spark, tiny_dir, name):
    assert "Exchange" not in get_executed_plan(QUERIES[name](spark, tiny_dir))


@pytest.mark.parametrize(
    "name",
    [
        "roc_auc",
        "roc_curve",
        "bigram_counts",
        "row_funnel",
        "binary_model_agreement",
        "tf_idf",
    ],
)
def test_queries_scan_once_and_stay_in_the_jvm(spark, tiny_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, tiny_dir))
    assert plan.count("FileScan") == 1
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    usable_df = filter_usable_reviews(tables.read_table(spark, tiny_dir, "reviews"))
    plan = get_executed_plan(usable_df.select("sentiment"))
    assert "PushedFilters: [IsNotNull(star_rating), IsNotNull(review_body)" in plan
    assert "ReadSchema: struct<star_rating:int,review_body:string>" in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, tiny_dir):
    plan = get_executed_plan(QUERIES["most_confident_errors"](spark, tiny_dir))
    assert plan.rindex("Partial") > plan.rindex("Exchange")


def test_spread_repartitions_only_inputs_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=2 * cores)
    assert spread(partitioned_df) is partitioned_df
    assert spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions() == cores


@pytest.mark.parametrize(("group_size", "is_spread"), [(100_000, True), (500, False)])
def test_spread_repartitions_file_with_too_few_row_groups(
    spark, tmp_path, group_size, is_spread
):
    file = tmp_path / "my numbers.parquet"
    pq.write_table(pa.table({"n": range(100_000)}), file, row_group_size=group_size)
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "0"}):
        df = spark.read.parquet(str(file))
        assert (spread(df) is not df) == is_spread


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    for path in (tmp_path, notes):
        with pytest.raises(FileExistsError, match="notes.txt"):
            storage.write_table(spark.range(1), str(path))
    assert notes.read_text() == "keep me"


@pytest.mark.parametrize(
    "names", [("_SUCCESS", "notes.txt"), ("_notes.md",), (".git",), ("a=b",)]
)
def test_marker_and_hidden_files_do_not_bypass_overwrite_check(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).touch()
    with pytest.raises(FileExistsError, match=names[-1]):
        storage.write_table(spark.range(1), str(tmp_path))


def test_retained_table_versions_remain_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), kept_versions=5)
    versions = [table.replace(spark.range(size, numPartitions=1)) for size in range(7)]
    assert [df.count() for df in versions[2:]] == [2, 3, 4, 5, 6]
    assert len(list(tmp_path.iterdir())) == 5


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_depends_on_row_count(spark, max_rows, is_broadcast):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(50).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 10


def test_concurrent_actions_preserve_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "reviews")
    try:
        results = run_concurrently(
            spark, spark.range(3).count, lambda: sc.getLocalProperty("team")
        )
    finally:
        sc.setLocalProperty("team", None)
    assert results == [3, "reviews"]


def test_scratch_tables_use_shared_dir_and_are_deleted_on_error(spark):
    with pytest.raises(RuntimeError), storage.scratch_tables(spark) as materialize:
        file = materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        raise RuntimeError
    shared_dir = Path(
        storage.new_work_folder(spark, "any").removeprefix("file:")
    ).parent
    assert Path(file).is_relative_to(shared_dir)
    assert shared_dir.exists() and not Path(file).exists()


def test_oversized_stop_word_list_is_rejected(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(tables, "MAX_STOP_WORDS", 100)
    with pytest.raises(ValueError, match="at most 100"):
        tables.read_stop_words(spark, tiny_dir)
