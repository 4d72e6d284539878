"""Shared query inputs derived from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starsift.catalog import ModelSpec
from starsift.execution import spread
from starsift.functions.predictions import is_binary_model
from starsift.functions.reviews import has_text
from starsift.jobs.ingest import create_review_store
from starsift.jobs.training import fit_and_save
from starsift.models.training import FittedModel, fit_models
from starsift.operators.audit import with_probabilities
from starsift.operators.prepare import (
    SplitReviews,
    split_reviews,
    filter_usable_reviews,
)
from starsift.settings import WITHOUT_SAMPLING
from starsift.sources.manifests import explode_manifest_models, parse_manifests
from starsift.sources.review_files import write_review_files
from starsift.sources.run_folders import RunFolder
from starsift.sources.storage import new_work_folder
from starsift.sources.tables import read_stop_words, read_table
from starsift.sources.versioned_table import VersionedTable


def usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews that have a rating and a body, and add their sentiment."""
    return filter_usable_reviews(read_table(spark, data_dir, "reviews"))


def read_reviews_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews with a body, rated or not, partitioned for expensive text processing."""
    return spread(read_table(spark, data_dir, "reviews").filter(has_text()))


def split(spark: SparkSession, data_dir: str) -> SplitReviews:
    """Split all usable reviews into training and test sets."""
    return split_reviews(read_table(spark, data_dir, "reviews"), WITHOUT_SAMPLING)


def fitted(
    spark: SparkSession, data_dir: str, *model_specs: ModelSpec
) -> list[FittedModel]:
    """Fit the given models on the full training set."""
    stop_words = read_stop_words(spark, data_dir)
    return fit_models(split(spark, data_dir), stop_words, WITHOUT_SAMPLING, model_specs)


def train_and_save_models(
    spark: SparkSession, data_dir: str, *model_specs: ModelSpec
) -> RunFolder:
    """Fit the given models on the full training set and save them to a new run folder."""
    run_folder = RunFolder(new_work_folder(spark, "run"))
    reviews = read_table(spark, data_dir, "reviews")
    fit_and_save(
        model_specs,
        reviews,
        read_stop_words(spark, data_dir),
        run_folder,
        WITHOUT_SAMPLING,
    )
    return run_folder


def restore_review_files(spark: SparkSession, data_dir: str) -> str:
    """Rebuild the review files from ``review_lines`` in a new directory and return its path."""
    output_dir = new_work_folder(spark, "review_files")
    write_review_files(read_table(spark, data_dir, "review_lines"), output_dir)
    return output_dir


def review_store(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Create a versioned table of all reviews as the merge target for incoming batches."""
    store = VersionedTable(spark, new_work_folder(spark, "review_store"))
    create_review_store(store, read_table(spark, data_dir, "reviews"))
    return store


def read_manifest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per model in each parseable run manifest."""
    return explode_manifest_models(
        parse_manifests(read_table(spark, data_dir, "run_manifests"))
    )


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test set predictions saved by training runs."""
    return read_table(spark, data_dir, "saved_predictions")


def read_binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary models' saved predictions, with probabilities as numeric columns."""
    return with_probabilities(predictions(spark, data_dir).filter(is_binary_model()))
