"""Validate and merge raw delivery lines, given as ``file_id``, ``line_no`` and ``line_text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, max_by, struct, when

from starsift.execution import broadcast_if_small
from starsift.functions.columns import LANES
from starsift.sources.records import (
    HEADER_LINE,
    LINES_PER_CHUNK,
    chunk_lines,
    data_lines,
    parse_quoted_reviews,
    parse_unquoted_reviews,
)
from starsift.sources.storage import checkpointed
from starsift.sources.tables import REVIEW_COLUMNS

MAX_BROADCAST_IDS = 1_000_000


def compare_dialects(lines: DataFrame) -> DataFrame:
    """Count, per file, the records parsed by each dialect and the review ids unique to each."""
    body_lines = data_lines(lines)
    chunks = checkpointed(
        chunk_lines(body_lines, floor(col("line_no") / LINES_PER_CHUNK))
    )

    def tag_source(df: DataFrame, review_id: Column, source: Column) -> DataFrame:
        return df.select(
            "file_id", review_id.alias("review_id"), source.alias("source")
        )

    review_id = col("review_id")
    source = col("source")
    line_source = when(col("line_no") != HEADER_LINE, "line")
    counts_by_id = (
        tag_source(parse_quoted_reviews(chunks), review_id, lit("quoted"))
        .unionByName(
            tag_source(
                parse_unquoted_reviews(body_lines, "file_id"),
                review_id,
                lit("unquoted"),
            )
        )
        .unionByName(tag_source(lines, lit(None), line_source))
        .groupBy("file_id", "review_id")
        .agg(
            *(
                count_if(source == name).alias(name)
                for name in ("line", "quoted", "unquoted")
            )
        )
    )
    return counts_by_id.groupBy("file_id").agg(
        F.sum("line").alias("data_lines"),
        F.sum("quoted").alias("quoted_records"),
        F.sum("unquoted").alias("unquoted_records"),
        count_if(review_id.isNotNull() & (col("unquoted") == 0)).alias(
            "ids_only_quoted"
        ),
        count_if(review_id.isNotNull() & (col("quoted") == 0)).alias(
            "ids_only_unquoted"
        ),
    )


def parse_latest_reviews(lines: DataFrame) -> DataFrame:
    """Parse lines and return the latest record per review id, with ``file_id`` as first column.

    Lines are parsed in the unquoted dialect. Recency is determined by file id, then line number.
    """
    return get_latest_records(
        parse_unquoted_reviews(data_lines(lines), "file_id", "line_no")
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Deduplicate parsed reviews by id, keeping the latest by ``file_id`` and ``line_no``."""
    latest = max_by(struct("file_id", *REVIEW_COLUMNS), struct("file_id", "line_no"))
    return (
        records.filter(col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(latest.alias("latest"))
        .select("latest.*")
    )


def find_files_with_updates(existing_df: DataFrame, incoming_df: DataFrame) -> set[str]:
    """Return the names of files in the ``existing_df`` scan with a review id in ``incoming_df``."""
    ids_by_file = existing_df.select("review_id", "_metadata.file_name").distinct()
    matched_files = (
        ids_by_file.join(incoming_df, "review_id", "left_semi")
        .select("file_name")
        .distinct()
    )
    return {name for (name,) in matched_files.collect()}


def exclude_updated_reviews(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the rows of the Parquet scan ``existing_df`` whose review id isn't in ``incoming_df``.

    Only the keys are matched first. There are usually few enough updates to broadcast, which avoids
    shuffling the existing rows. Otherwise, salting by row index reduces skew from duplicate or
    null ids.
    """
    join_keys = ["review_id", "salt"]
    salted_df = existing_df.withColumn("salt", col("_metadata.row_index") % LANES)
    updated_keys = (
        salted_df.select(join_keys)
        .distinct()
        .join(incoming_df, "review_id", "left_semi")
    )
    unchanged_df = salted_df.join(
        broadcast_if_small(updated_keys, MAX_BROADCAST_IDS), join_keys, "left_anti"
    )
    return unchanged_df.select(existing_df.columns)
