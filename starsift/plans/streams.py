"""Queries that backfill a streaming job from a stored table and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from starsift.catalog import BAYES, LOGISTIC
from starsift.models.features import NUMERIC_FEATURES
from starsift.plans._inputs import train_and_save_models
from starsift.sources.storage import new_work_folder
from starsift.sources.tables import read_table
from starsift.sources.versioned_table import VersionedTable
from starsift.streaming.control import StreamTarget
from starsift.streaming.metrics import start_model_metrics
from starsift.streaming.replay import deliver_files, replay_table
from starsift.streaming.requests import start_request_volume, start_text_scoring
from starsift.streaming.reviews import (
    read_prepared_reviews,
    start_file_preparation,
    start_sentiment_counts,
)


def stream_score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score submitted texts as they arrive, deduplicating redelivered requests."""
    model_path = train_and_save_models(spark, data_dir, LOGISTIC).model(LOGISTIC)
    requests, target = _prepare_replay(spark, data_dir, "scoring_requests")
    start_text_scoring(requests, model_path, target).awaitTermination()
    return spark.read.parquet(target.table)


def stream_score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming reviews and maintain monthly counts of predicted sentiment per category."""
    model_path = train_and_save_models(spark, data_dir, BAYES).model(BAYES)
    reviews, target = _prepare_replay(spark, data_dir, "reviews")
    start_sentiment_counts(reviews, model_path, target).awaitTermination()
    return VersionedTable(spark, target.table).read()


def stream_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of submitted, empty and late scoring requests."""
    requests, target = _prepare_replay(spark, data_dir, "scoring_requests")
    start_request_volume(requests, target).awaitTermination()
    return VersionedTable(spark, target.table).read()


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each classifier's accuracy and weighted F1 as labelled predictions arrive."""
    predictions, target = _prepare_replay(spark, data_dir, "saved_predictions")
    start_model_metrics(predictions, target).awaitTermination()
    return VersionedTable(spark, target.table).read()


def stream_prepare_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and append reviews from each new file, resuming the stream after every delivery."""
    target = StreamTarget(new_work_folder(spark, "stream"))
    inbox_dir = f"{target.folder}/inbox"
    staging_dir = f"{target.folder}/staging"
    for _ in deliver_files(
        read_table(spark, data_dir, "review_lines"), staging_dir, inbox_dir
    ):
        start_file_preparation(spark, inbox_dir, target).awaitTermination()
    prepared = read_prepared_reviews(spark, target)
    return prepared.select("file_id", "review_id", "sentiment", *NUMERIC_FEATURES)


def _prepare_replay(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, StreamTarget]:
    target = StreamTarget(new_work_folder(spark, "stream"))
    return replay_table(spark, data_dir, table, f"{target.folder}/staging"), target
