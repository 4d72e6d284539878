"""Streaming jobs for review file ingestion and sentiment aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, trunc
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.reviews import has_text
from starsift.models.scoring import score_three_class
from starsift.operators.outcomes import matches_rating
from starsift.operators.prepare import prepare_reviews
from starsift.sources.records import parse_quoted_reviews
from starsift.sources.review_files import (
    chunk_scanned_lines,
    list_plain_files,
    scan_lines,
)
from starsift.sources.saved_models import load_model
from starsift.sources.storage import glob_paths, scratch_tables, write_table
from starsift.sources.tables import REVIEW_SCHEMA
from starsift.streaming.control import StreamTarget, start_streaming_upsert


def start_file_preparation(
    spark: SparkSession, input_dir: str, target: StreamTarget
) -> StreamingQuery:
    """Append prepared reviews from each new file in ``input_dir`` to ``target.table``.

    Each micro-batch overwrites its own partition, so retries are idempotent. A micro-batch reads
    all new files, because a per-trigger limit could split a multipart file across batches.
    """

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        chunks = chunk_scanned_lines(
            lines, list_plain_files(spark, input_dir)
        ).persist()
        try:
            with scratch_tables(spark) as materialize:
                reviews = parse_quoted_reviews(
                    chunks.filter("NOT is_header"), materialize
                )
                write_table(
                    prepare_reviews(reviews, "file_id"),
                    f"{target.table}/batch={batch_id}",
                )
        finally:
            chunks.unpersist()

    line_stream = scan_lines(spark, spark.readStream, input_dir)
    return target.start(spark, line_stream.writeStream.foreachBatch(write_batch))


def read_prepared_reviews(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the rows written so far by ``start_file_preparation``, if any."""
    empty_df = spark.createDataFrame([], f"file_id bigint, {REVIEW_SCHEMA.toDDL()}")
    schema = prepare_reviews(empty_df, "file_id").schema
    return (
        spark.read.schema(schema)
        .parquet(*glob_paths(spark, target.table))
        .drop("batch")
    )


def start_sentiment_counts(
    reviews: DataFrame, model_path: str, target: StreamTarget
) -> StreamingQuery:
    """Continuously upsert counts by category, month and predicted sentiment into ``target.table``.

    There is no watermark, so late reviews are always counted in their original month. The state
    has one row per group, not per review.
    """
    model = load_model(reviews.sparkSession, model_path)
    keys = ["product_category", "review_month", "predicted_sentiment"]
    counts = (
        score_three_class(model, reviews.filter(has_text()))
        .withColumn("review_month", trunc("review_date", "month"))
        .groupBy(*keys)
        .agg(
            count("*").alias("review_count"),
            count("star_rating").alias("rated_reviews"),
            count_if(matches_rating()).alias("matching_reviews"),
        )
    )
    return start_streaming_upsert(counts, keys, target)
