"""Clean, label, sample and split raw reviews for modelling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from starsift.functions.columns import (
    ColumnOrName,
    lookup,
    explode_structs,
    percent,
    record,
)
from starsift.functions.reviews import (
    binary_label,
    helpfulness_ratio,
    in_sample,
    in_train_split,
    is_non_neutral,
    is_usable,
    sentiment_label,
    split_name,
    verified_flag,
)
from starsift.functions.text import review_length, word_count
from starsift.settings import SAMPLE_FRACTION, SEED, TRAIN_FRACTION, TrainingSettings


def filter_usable_reviews(reviews: DataFrame) -> DataFrame:
    """Keep rated reviews with a non-empty body and add ``sentiment``. Does not deduplicate."""
    return reviews.filter(is_usable()).withColumn("sentiment", sentiment_label())


def prepare_reviews(reviews: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build the modelling table: usable reviews with their sentiment and four numeric features.

    ``passthrough_cols`` are included as the leading columns.
    """
    return filter_usable_reviews(reviews).select(
        *passthrough_cols,
        "review_id",
        "review_body",
        "review_headline",
        "star_rating",
        "sentiment",
        "helpful_votes",
        "total_votes",
        "verified_purchase",
        review_length().alias("review_length"),
        word_count().alias("word_count"),
        helpfulness_ratio().alias("helpfulness_ratio"),
        verified_flag().alias("is_verified"),
    )


def sample_reviews(
    reviews: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample deterministically by review id. Raises ``ValueError`` for a fraction outside (0, 1]."""
    return reviews.filter(in_sample(fraction, seed))


def train_test_split(
    reviews: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split reviews deterministically into training and test sets with disjoint review ids."""
    is_train = in_train_split(train_fraction, seed)
    return reviews.filter(is_train), reviews.filter(~is_train)


@dataclass(frozen=True)
class SplitReviews:
    """A run's usable reviews and their training and test splits."""

    rows: DataFrame
    train: DataFrame
    test: DataFrame


def split_reviews(reviews: DataFrame, settings: TrainingSettings) -> SplitReviews:
    """Clean, sample and split raw reviews."""
    sampled_df = sample_reviews(
        filter_usable_reviews(reviews), settings.sample_fraction, settings.seed
    )
    return SplitReviews(
        sampled_df, *train_test_split(sampled_df, settings.train_share, settings.seed)
    )


def class_sizes(reviews: DataFrame) -> dict[str, int]:
    """Count the rows of each observed sentiment. Collects at most three rows to the driver."""
    return dict(reviews.groupBy(sentiment_label()).count().collect())


def get_class_order(class_counts: Mapping[str, int]) -> list[str]:
    """Return the sentiments in three-class label order: descending frequency, then alphabetical."""
    return sorted(
        class_counts, key=lambda sentiment: (-class_counts[sentiment], sentiment)
    )


def class_label(
    classes: Sequence[str], sentiment: ColumnOrName = "sentiment"
) -> Column:
    """Encode a sentiment as its index in ``classes``."""
    return lookup(sentiment, {name: i for i, name in enumerate(classes)}).cast("double")


def class_weight(class_counts: Mapping[str, int]) -> Column:
    """Return the balanced class weight ``N / (K * n)``, or null if n is 0.

    N is the total row count, K the number of classes and n the size of the row's class. Every class
    then has the same total weight, and the weights sum to N.
    """
    total = sum(class_counts.values())
    weights = {
        sentiment: total / (len(class_counts) * count)
        for sentiment, count in class_counts.items()
    }
    return lookup(sentiment_label(), weights).cast("double")


def rating_label() -> Column:
    """Cast the star rating to double for use as a regression label."""
    return col("star_rating").cast("double")


def build_binary_dataset(usable_reviews: DataFrame) -> DataFrame:
    """Drop neutral reviews and add ``label``: 1 for positive and 0 for negative."""
    return usable_reviews.filter(is_non_neutral()).withColumn("label", binary_label())


def build_multiclass_dataset(
    usable_reviews: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Add the index of each review's sentiment in ``classes`` as ``label``."""
    return usable_reviews.withColumn("label", class_label(classes))


def build_rating_dataset(usable_reviews: DataFrame) -> DataFrame:
    """Add each review's star rating as ``label``."""
    return usable_reviews.withColumn("label", rating_label())


def build_combined_dataset(
    usable_reviews: DataFrame,
    classes: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Build all three datasets in a single scan, tagging rows with ``task`` and ``split_name``."""
    labels = {
        "binary": when(is_non_neutral(), binary_label()),
        "multiclass": class_label(classes),
        "rating": rating_label(),
    }
    tasks = explode_structs(
        *(record(task=lit(task), label=label) for task, label in labels.items())
    )
    return (
        usable_reviews.withColumn("split_name", split_name(train_fraction, seed))
        .select("*", tasks)
        .filter(col("label").isNotNull())
    )


def row_funnel(reviews: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Return one row with the review counts after each preparation stage, using a single scan."""
    flags = reviews.select(
        is_usable().alias("usable"),
        in_sample(settings.sample_fraction, settings.seed).alias("drawn"),
        is_non_neutral().alias("polar"),
        in_train_split(settings.train_share, settings.seed).alias("trains"),
    )
    is_sampled = col("usable") & col("drawn")
    is_binary = is_sampled & col("polar")
    is_train = col("trains")
    counts = flags.agg(
        F.count("*").alias("raw_rows"),
        count_if("usable").alias("usable_rows"),
        count_if(is_sampled).alias("sampled_rows"),
        count_if(is_binary).alias("binary_rows"),
        count_if(is_binary & is_train).alias("binary_train"),
        count_if(is_binary & ~is_train).alias("binary_test"),
        count_if(is_sampled & is_train).alias("multiclass_train"),
        count_if(is_sampled & ~is_train).alias("multiclass_test"),
    )
    return counts.withColumns(
        {
            "retention_pct": percent("sampled_rows", "raw_rows"),
            "train_pct": percent("binary_train", "binary_rows"),
            "test_pct": percent("binary_test", "binary_rows"),
        }
    )
