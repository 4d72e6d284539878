"""Queries that analyse the review vocabulary."""

from pyspark.sql import DataFrame, SparkSession

from starsift.execution import spread
from starsift.operators import terms
from starsift.operators.runs import rank_feature_importances
from starsift.plans._inputs import usable, read_reviews_with_text
from starsift.sources.tables import read_stop_words, read_table


def bucket_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise hash collisions: distinct terms per bucket and the most frequent term's share."""
    return terms.summarize_bucket_collisions(_token_counts(spark, data_dir))


def explain_important_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the hash buckets in saved feature importance reports back to terms."""
    importances = rank_feature_importances(read_table(spark, data_dir, "run_reports"))
    return terms.explain_buckets(importances, _token_counts(spark, data_dir))


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams by sentiment; they capture negations that unigrams miss."""
    return terms.bigram_counts(spread(usable(spark, data_dir)))


def top_terms_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 50 most distinctive terms for each sentiment."""
    return terms.find_distinctive_terms(
        spread(usable(spark, data_dir)), read_stop_words(spark, data_dir)
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary size per category and overall, to help choose the hash bucket count."""
    return terms.estimate_vocabulary_size(
        read_reviews_with_text(spark, data_dir), read_stop_words(spark, data_dir)
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent terms for each sentiment, as candidates for additional stop words."""
    return terms.find_frequent_terms(
        spread(usable(spark, data_dir)), read_stop_words(spark, data_dir)
    )


def _token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.count_tokens(
        read_reviews_with_text(spark, data_dir), read_stop_words(spark, data_dir)
    )
