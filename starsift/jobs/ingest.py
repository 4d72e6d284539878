"""Load incoming review files into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starsift.operators.deliveries import (
    find_files_with_updates,
    parse_latest_reviews,
    exclude_updated_reviews,
)
from starsift.sources.records import data_lines, find_malformed_lines
from starsift.sources.review_files import read_reviews, require_review_files
from starsift.sources.storage import scratch_tables, write_table
from starsift.sources.tables import REVIEW_COLUMNS
from starsift.sources.versioned_table import VersionedTable


def ingest_reviews(spark: SparkSession, source_path: str, table_path: str) -> DataFrame:
    """Load review files, honouring quotes, then overwrite and return the table.

    Raises ``FileNotFoundError`` before modifying the table if there are no files.
    """
    require_review_files(spark, source_path)
    return write_table(read_reviews(spark, source_path), table_path)


def quarantine_lines(lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Overwrite the quarantine table with the lines the unquoted reader rejects and the reasons."""
    return write_table(find_malformed_lines(data_lines(lines)), quarantine_dir)


def create_review_store(store: VersionedTable, reviews: DataFrame) -> DataFrame:
    """Seed a target table for ``merge_delivery`` with reviews, setting ``file_id`` to null."""
    null_file_id = lit(None).cast("bigint").alias("file_id")
    return store.replace(reviews.select(null_file_id, *REVIEW_COLUMNS))


def merge_delivery(store: VersionedTable, lines: DataFrame) -> DataFrame:
    """Upsert the latest incoming record per review id, replacing all existing rows with that id.

    Other rows are unchanged. The job is idempotent.
    """
    with scratch_tables(store.spark) as materialize:
        return merge_reviews(store, materialize(parse_latest_reviews(lines)))


def merge_reviews(store: VersionedTable, updates: DataFrame) -> DataFrame:
    """Upsert one record per review id, rewriting only the data files that contain a matching id."""
    if not store.exists():
        return store.replace(updates)
    existing_reviews = store.read()
    affected_files = find_files_with_updates(existing_reviews, updates)
    affected_file_rows = existing_reviews.filter(
        col("_metadata.file_name").isin(affected_files)
    )
    unchanged_rows = exclude_updated_reviews(affected_file_rows, updates)
    return store.replace(unchanged_rows.unionByName(updates), affected_files)
