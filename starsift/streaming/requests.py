"""Streaming jobs for scoring requests, which may be redelivered after an unbounded delay."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.reviews import has_text
from starsift.functions.text import review_length
from starsift.models.scoring import score_texts
from starsift.sources.saved_models import load_model
from starsift.streaming.control import StreamTarget, start_streaming_upsert

LATE_AFTER_SECONDS = 600


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``.

    Duplicates can arrive arbitrarily late, so no watermark is safe and the state store keeps every
    ID on disk. Streaming deduplication has no map-side step, so each Arrow batch is deduplicated
    before the shuffle; otherwise all duplicates of a hot key would go to a single task.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["request_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return requests.mapInArrow(
        deduplicate_within_batches, requests.schema
    ).dropDuplicates(["request_id"])


def start_text_scoring(
    requests: DataFrame, model_path: str, target: StreamTarget
) -> StreamingQuery:
    """Append one prediction per request with text to the Parquet table at ``target.table``."""
    spark = requests.sparkSession
    texts = requests.filter(has_text("review_text")).select(
        "request_id", "submitted_at", "review_text"
    )
    predictions = score_texts(
        load_model(spark, model_path), deduplicate_requests(texts)
    ).select(
        "request_id",
        "submitted_at",
        "review_length",
        "sentiment",
        "confidence",
        "prob_positive",
    )
    return target.start(
        spark, predictions.writeStream.format("parquet").option("path", target.table)
    )


def start_request_volume(requests: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Continuously upsert hourly counts of total, empty and late requests into ``target.table``.

    The event time is ``submitted_at``, falling back to ``received_at`` when it is null.
    """
    event_time = coalesce("submitted_at", "received_at")
    deadline = event_time + make_dt_interval(secs=lit(LATE_AFTER_SECONDS))
    events = requests.select(
        "request_id",
        event_time.alias("time"),
        (col("received_at") > deadline).alias("is_late"),
        review_length("review_text").alias("length"),
    )
    # Unlike date_trunc, window does not apply the session time zone to local timestamps.
    hourly_counts = (
        deduplicate_requests(events)
        .groupBy(window("time", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("request_count"),
            count_if(col("length") == 0).alias("empty_requests"),
            count_if("is_late").alias("late_requests"),
            F.sum("length").alias("total_length"),
        )
    )
    return start_streaming_upsert(hourly_counts, ["hour_start"], target)
