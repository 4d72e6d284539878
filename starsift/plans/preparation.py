"""Queries that label, sample and split raw reviews into modelling datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.functions.reviews import split_name
from starsift.functions.text import nonblank_word_count, review_length, word_count
from starsift.jobs import datasets
from starsift.operators import prepare
from starsift.plans._inputs import split, usable
from starsift.settings import SAMPLE_FRACTION, SEED, WITHOUT_SAMPLING, TrainingSettings
from starsift.sources.storage import new_work_folder
from starsift.sources.tables import read_table


def prepare_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invalid reviews, add sentiment labels and derive the four numeric features."""
    return prepare.prepare_reviews(read_table(spark, data_dir, "reviews"))


def review_text_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics per review and flag mismatched training and scoring word counts."""
    text_stats = read_table(spark, data_dir, "reviews").select(
        "review_id",
        review_length().alias("review_length"),
        word_count().alias("word_count"),
        nonblank_word_count().alias("nonblank_word_count"),
    )
    counts_differ = col("word_count") != col("nonblank_word_count")
    return text_stats.withColumn("counts_differ", counts_differ.eqNullSafe(True))


def sample_reviews(
    spark: SparkSession,
    data_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Draw a deterministic sample of the valid reviews to reduce training cost."""
    sample = prepare.sample_reviews(usable(spark, data_dir), fraction, seed)
    return sample.select("review_id", "product_category", "star_rating", "review_body")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split valid reviews into train and test sets with disjoint review IDs."""
    return usable(spark, data_dir).select(
        "review_id", "star_rating", split_name().alias("split_name")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each review in the binary training set by inverse class frequency."""
    train = prepare.build_binary_dataset(split(spark, data_dir).train)
    weight = prepare.class_weight(prepare.class_sizes(train))
    return train.select("review_id", "label", weight.alias("weight"))


def build_task_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled binary, three-class and rating datasets, each with a train/test split."""
    reviews = read_table(spark, data_dir, "reviews")
    output_dir = new_work_folder(spark, "datasets")
    task_datasets = datasets.build_task_datasets(reviews, output_dir, WITHOUT_SAMPLING)
    return task_datasets.select("task", "review_id", "sentiment", "label", "split_name")


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews remaining after each stage of a default training run."""
    return prepare.row_funnel(
        read_table(spark, data_dir, "reviews"), TrainingSettings()
    )
