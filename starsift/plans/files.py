"""Queries that ingest, validate and merge incoming review files."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import inbox, ingest
from starsift.jobs.profile import profile_files
from starsift.operators.deliveries import compare_dialects
from starsift.plans._inputs import restore_review_files, review_store
from starsift.sources import review_files
from starsift.sources.storage import new_work_folder
from starsift.sources.tables import read_table


def ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review files into a typed table with quoting enabled, dropping malformed records."""
    source = restore_review_files(spark, data_dir)
    return ingest.ingest_reviews(spark, source, new_work_folder(spark, "reviews"))


def read_reviews_unquoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one review per line with quoting disabled, so unbalanced quotes cannot merge records."""
    return review_files.read_reviews_unquoted(
        spark, restore_review_files(spark, data_dir)
    )


def archive_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw review lines with the line numbers required for validation and merging."""
    lines = review_files.read_review_lines(spark, restore_review_files(spark, data_dir))
    return lines.drop("file_name")


def profile_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw review files in one report, including shape, nulls, lengths and votes."""
    return profile_files(
        spark, restore_review_files(spark, data_dir), new_work_folder(spark, "profile")
    )


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that the unquoted reader drops, each with its rejection reason."""
    lines = read_table(spark, data_dir, "review_lines")
    malformed_lines = ingest.quarantine_lines(
        lines, new_work_folder(spark, "quarantine")
    )
    return malformed_lines.select(
        "file_id", "line_no", "reason", "field_count", "line_text"
    )


def compare_tsv_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare data loss per file when parsing with quoting enabled and disabled."""
    return compare_dialects(read_table(spark, data_dir, "review_lines"))


def merge_review_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming files into the review store, so that retraining picks up the changes."""
    lines = read_table(spark, data_dir, "review_lines")
    return ingest.merge_delivery(review_store(spark, data_dir), lines)


def load_inbox_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest an inbox folder: upsert reviews, quarantine rejected lines and report on each file."""
    work_dir = new_work_folder(spark, "intake")
    files, lines = (
        read_table(spark, data_dir, name) for name in ("inbox_files", "inbox_lines")
    )
    inbox.restore_inbox(files, lines, f"{work_dir}/inbox")
    store = review_store(spark, data_dir)
    return inbox.load_inbox(f"{work_dir}/inbox", store, f"{work_dir}/quarantine")
