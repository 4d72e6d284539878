"""Check that streaming results match batch results across restarts and micro-batch replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starsift import cli
from starsift.catalog import BAYES, LOGISTIC
from starsift.execution import session_settings
from starsift.jobs.scoring import score_requests
from starsift.jobs.training import fit_and_save
from starsift.plans import sql, streams
from starsift.settings import WITHOUT_SAMPLING
from starsift.sources.run_folders import RunFolder
from starsift.sources.tables import read_stop_words, read_table
from starsift.sources.versioned_table import VersionedTable
from starsift.streaming.control import StreamTarget
from starsift.streaming.replay import deliver_files, replay_table
from starsift.streaming.requests import start_text_scoring
from starsift.streaming.reviews import read_prepared_reviews
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    query_duckdb,
    read_table_rows,
)


@pytest.fixture(scope="module")
def run(spark, odd_dir, tmp_path_factory):
    run_folder = RunFolder(str(tmp_path_factory.mktemp("run")))
    reviews = read_table(spark, odd_dir, "reviews")
    stop_words = read_stop_words(spark, odd_dir)
    fit_and_save([LOGISTIC, BAYES], reviews, stop_words, run_folder, WITHOUT_SAMPLING)
    return run_folder


@pytest.fixture
def target(tmp_path):
    return StreamTarget(str(tmp_path / "target"))


def delete_last_commit(target):
    """Delete the last checkpoint commit to simulate a crash between writing and committing."""
    commits_dir = Path(target.folder, "checkpoint", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink()


def run_stream_with_restart(data_dir, table_name, target, *command):
    """Stream a table in two interleaved halves, forcing a replay of the first batch on restart."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    input_dir = Path(target.folder).with_name("inbox")
    input_dir.mkdir()
    for half in (1, 0):
        pq.write_table(
            rows.take(list(range(half, len(rows), 2))), input_dir / f"{half}.parquet"
        )
        cli.main([*command, str(input_dir), target.folder])
        delete_last_commit(target)


def assert_table_matches_query(spark, target, data_dir, query_name):
    actual = VersionedTable(spark, target.table).read()
    assert_same_rows(actual.toArrow(), query_duckdb(data_dir, sql.load_sql(query_name)))


def test_requests_are_scored_exactly_once_and_match_batch(spark, odd_dir, run, target):
    run_stream_with_restart(
        odd_dir, "scoring_requests", target, "stream-requests", run.path
    )
    streamed = spark.read.parquet(target.table).drop("submitted_at")
    batch = score_requests(
        read_table(spark, odd_dir, "scoring_requests"), run.model(LOGISTIC)
    )
    assert_same_rows(streamed.toArrow(), batch.select(streamed.columns).toArrow())


def test_request_volume_is_unaffected_by_restarts_and_time_zone(spark, odd_dir, target):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        run_stream_with_restart(odd_dir, "scoring_requests", target, "stream-volume")
    assert_table_matches_query(spark, target, odd_dir, "stream_request_volume")
    assert "RocksDB" in Path(target.folder, "checkpoint", "offsets", "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_sentiment_counts_are_unaffected_by_restarts(spark, odd_dir, run, target):
    run_stream_with_restart(odd_dir, "reviews", target, "stream-reviews", run.path)
    assert_table_matches_query(spark, target, odd_dir, "stream_score_reviews")


def test_model_metrics_are_unaffected_by_restarts(spark, odd_dir, target):
    run_stream_with_restart(odd_dir, "saved_predictions", target, "stream-metrics")
    assert_table_matches_query(spark, target, odd_dir, "stream_model_metrics")


def test_metrics_are_recomputed_only_for_changed_models(
    spark, target, tmp_path, monkeypatch
):
    upserted_batches = []
    input_dir = tmp_path / "inbox"
    monkeypatch.setattr(
        StreamTarget, "upsert", lambda _, df, __: upserted_batches.append(df.collect())
    )
    input_dir.mkdir()
    for batch_id, predictions in enumerate(([(1, 0), (2, 0)], [(2, 1)])):
        rows = [
            dict(run_id=run_id, model_name="m", label=0, prediction=p)
            for run_id, p in predictions
        ]
        pq.write_table(
            make_arrow_table("saved_predictions", rows),
            input_dir / f"{batch_id}.parquet",
        )
        cli.main(["stream-metrics", str(input_dir), target.folder, "--partitions=2"])
    assert [
        (row.run_id, row.scored_rows, row.accuracy) for row in upserted_batches[1]
    ] == [(2, 2, 0.5)]
    assert len(list(Path(target.folder).glob("checkpoint/state/0/[0-9]*"))) == 2


def test_each_file_is_prepared_exactly_once(spark, odd_dir, target, tmp_path):
    lines = read_table(spark, odd_dir, "review_lines")
    input_dir = f"{tmp_path}/inbox"
    for _ in deliver_files(lines, f"{tmp_path}/staging", input_dir, deliveries=2):
        cli.main(["stream-files", input_dir, target.folder])
        delete_last_commit(target)
    expected = query_duckdb(odd_dir, sql.load_sql("stream_prepare_review_files"))
    prepared = read_prepared_reviews(spark, target).select(expected.column_names)
    assert_same_rows(prepared.toArrow(), expected)


@pytest.mark.parametrize("files", [1, 5])
def test_replay_emits_all_rows_across_multiple_batches(spark, target, tmp_path, files):
    words = spark.range(500).selectExpr("string(id) AS word").repartition(files)
    words.write.parquet(f"{tmp_path}/stop_words.parquet")
    stream = replay_table(spark, str(tmp_path), "stop_words", f"{tmp_path}/staging")
    query = target.start(
        spark, stream.writeStream.format("parquet").option("path", target.table)
    )
    query.awaitTermination()
    assert len(query.recentProgress) == max(files, 3)
    assert_same_rows(spark.read.parquet(target.table).toArrow(), words.toArrow())


def test_text_scoring_backfill_preserves_submission_time(spark, odd_dir):
    requests = [
        row
        for row in read_table_rows(odd_dir, "scoring_requests")
        if row["review_text"]
    ]
    scored = streams.stream_score_texts(spark, odd_dir).select(
        "request_id", "submitted_at"
    )
    expected = {(row["request_id"], row["submitted_at"]) for row in requests}
    assert sorted(map(tuple, scored.collect())) == sorted(expected)


def test_text_scoring_without_requests_writes_empty_table(
    spark, empty_dir, run, target, tmp_path
):
    requests = replay_table(spark, empty_dir, "scoring_requests", f"{tmp_path}/staging")
    start_text_scoring(requests, run.model(LOGISTIC), target).awaitTermination()
    assert spark.read.parquet(target.table).select("request_id", "sentiment").isEmpty()
