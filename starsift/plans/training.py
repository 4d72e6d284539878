"""Queries that train, evaluate and save models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, posexplode, size

from starsift.catalog import BAYES, FOREST, LOGISTIC, RATING, ModelSpec
from starsift.functions.text import words
from starsift.jobs import training
from starsift.jobs.retraining import retrain_logistic
from starsift.models.embeddings import learn_word_vectors, train_embedding_model
from starsift.operators.prepare import build_binary_dataset, class_weight
from starsift.plans._inputs import restore_review_files, review_store, split
from starsift.settings import NUM_BIGRAM_BUCKETS, WITHOUT_SAMPLING, TrainingSettings
from starsift.sources.run_folders import RunFolder
from starsift.sources.storage import new_work_folder
from starsift.sources.tables import read_stop_words, read_table

_BINARY_OUTPUT_COLUMNS = ("prob_positive", "prediction")


def train_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review files, then train, evaluate and save all four models."""
    source = restore_review_files(spark, data_dir)
    output_dir = new_work_folder(spark, "run")
    stop_words = read_stop_words(spark, data_dir)
    return training.train_all(spark, source, output_dir, WITHOUT_SAMPLING, stop_words)


def train_binary_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic model for binary sentiment; return its test predictions."""
    predictions = _train(spark, data_dir, LOGISTIC).predictions
    return predictions.select("review_id", "label", *_BINARY_OUTPUT_COLUMNS)


def train_balanced_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic model with class weights to balance the minority negative class."""
    trained = _train(spark, data_dir, LOGISTIC, replace(WITHOUT_SAMPLING, balance=True))
    weight = class_weight(trained.fitted.class_sizes).alias("class_weight")
    return trained.predictions.select(
        "review_id", "label", weight, *_BINARY_OUTPUT_COLUMNS
    )


def train_ngram_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic model on unigrams and bigrams, so that it can learn negations."""
    settings = replace(WITHOUT_SAMPLING, bigrams=True, buckets=NUM_BIGRAM_BUCKETS)
    bigram_count = greatest(size(words()) - 1, lit(0)).alias("bigram_count")
    predictions = _train(spark, data_dir, LOGISTIC, settings).predictions
    return predictions.select(
        "review_id", "label", bigram_count, *_BINARY_OUTPUT_COLUMNS
    )


def train_binary_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest for binary sentiment; return its test predictions."""
    predictions = _train(spark, data_dir, FOREST).predictions
    return predictions.select("review_id", "label", *_BINARY_OUTPUT_COLUMNS)


def train_three_class_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes for three-class sentiment; return its test predictions."""
    return _train(spark, data_dir, BAYES).predictions.select(
        "review_id", "sentiment", "label", "predicted_sentiment", "confidence"
    )


def train_rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear regression to predict the star rating; return its test predictions."""
    predictions = _train(spark, data_dir, RATING).predictions
    return predictions.select(
        "review_id", "label", col("prediction").alias("predicted_rating")
    )


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate logistic regularisation, then refit, evaluate and save the best model."""
    reviews = read_table(spark, data_dir, "reviews")
    run = RunFolder(new_work_folder(spark, "run"))
    return training.tune_logistic(
        reviews, read_stop_words(spark, data_dir), run, WITHOUT_SAMPLING
    )


def retrain_after_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming files, retrain, and publish the better of the old and new logistic models."""
    store = review_store(spark, data_dir)
    lines = read_table(spark, data_dir, "review_lines")
    stop_words = read_stop_words(spark, data_dir)
    run = RunFolder(new_work_folder(spark, "run"))
    return retrain_logistic(store, lines, stop_words, run, WITHOUT_SAMPLING).drop(
        "train_time_sec"
    )


def train_word_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save embeddings for frequent terms; return one row per term and dimension."""
    reviews = read_table(spark, data_dir, "reviews")
    output_dir = new_work_folder(spark, "word_vectors")
    vectors = learn_word_vectors(reviews, read_stop_words(spark, data_dir), output_dir)
    components = posexplode(col("vector").cast("array<double>")).alias(
        "dimension", "component"
    )
    return vectors.select("term", "occurrences", components)


def train_embedding_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment classifier on averaged word vectors; return its test predictions."""
    splits = split(spark, data_dir)
    output_dir = new_work_folder(spark, "embedding_run")
    stop_words = read_stop_words(spark, data_dir)
    model = train_embedding_model(
        build_binary_dataset(splits.train), stop_words, f"{output_dir}/model"
    )
    test = build_binary_dataset(splits.test).select("review_id", "label", "review_body")
    predictions = model.score(test, f"{output_dir}/test_predictions")
    return predictions.select(
        "review_id", "label", "known_terms", *_BINARY_OUTPUT_COLUMNS
    )


def _train(
    spark: SparkSession,
    data_dir: str,
    model_spec: ModelSpec,
    settings: TrainingSettings = WITHOUT_SAMPLING,
) -> training.TrainedModel:
    reviews = read_table(spark, data_dir, "reviews")
    run = RunFolder(new_work_folder(spark, "run"))
    return training.train_model(
        model_spec, reviews, read_stop_words(spark, data_dir), run, settings
    )
