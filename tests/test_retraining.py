"""Tests for retraining, cross-category transfer and model explanations, using synthetic reviews."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from starsift.catalog import BAYES, FOREST, LOGISTIC
from starsift.jobs.ingest import create_review_store
from starsift.jobs.retraining import retrain_logistic
from starsift.models import transfer
from starsift.models.inspection import feature_importance, training_rows
from starsift.models.scoring import score_three_class
from starsift.models.training import fit_models
from starsift.operators.prepare import split_reviews
from starsift.operators.terms import count_tokens
from starsift.plans import diagnostics
from starsift.settings import WITHOUT_SAMPLING
from starsift.sources import saved_models
from starsift.sources.run_folders import RunFolder
from starsift.sources.tables import read_table
from starsift.sources.versioned_table import VersionedTable
from tests.support import (
    make_file_lines,
    make_df,
    review,
    make_review_ids,
    tsv_line,
    write_tables,
)

FEW_BUCKETS_SETTINGS = replace(WITHOUT_SAMPLING, buckets=500)
TRAINING_IDS = make_review_ids(60, training=True)
TEST_IDS = make_review_ids(10, training=False)


def make_alternating_reviews(ids, positive_body, negative_body):
    return [
        review(review_id, (5, 1)[i % 2], (positive_body, negative_body)[i % 2])
        for i, review_id in enumerate(ids)
    ]


def test_retrained_model_is_published_only_if_it_is_better(
    spark, tmp_path, monkeypatch
):
    store = VersionedTable(spark, f"{tmp_path}/store")
    run = RunFolder(f"{tmp_path}/run")
    mislabeled = make_alternating_reviews(TRAINING_IDS[:10], "awful", "great")
    create_review_store(store, make_df(spark, "reviews", mislabeled))
    corrected = make_alternating_reviews(TRAINING_IDS + TEST_IDS, "great", "awful")
    lines = make_df(spark, "review_lines", make_file_lines(1, map(tsv_line, corrected)))

    rows = retrain_logistic(store, lines, [], run, FEW_BUCKETS_SETTINGS).collect()
    assert [row[:-1] for row in rows] == [
        ("current", 10, 10, 5, 0, 0, 0, 0, False),
        ("retrained", 60, 10, 5, 1, 10, 10, 1, True),
    ]
    assert all(row.train_time_sec > 0 for row in rows)
    tied_rows = retrain_logistic(store, lines, [], run, FEW_BUCKETS_SETTINGS).collect()
    assert [row[1:-1] for row in tied_rows] == [
        (60, 10, 5, 1, 10, 0, 1, is_selected) for is_selected in (True, False)
    ]

    model_path = run.model(LOGISTIC)
    worse_model = saved_models.load_model(spark, f"{model_path}/release-1")
    monkeypatch.setattr(saved_models, "mark_version", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        saved_models.publish_model(spark, worse_model, model_path)
    assert training_rows(saved_models.load_model(spark, model_path)) == 60


def test_transfer_matches_model_fitted_on_single_category(
    spark, tiny_dir, stop_words, monkeypatch
):
    monkeypatch.setattr(transfer, "CATEGORIES_PER_PASS", 10)
    single_review = make_df(
        spark, "reviews", [review(TRAINING_IDS[0], 1, product_category="Lone")]
    )
    reviews = read_table(spark, tiny_dir, "reviews").unionByName(single_review)
    split = split_reviews(reviews, FEW_BUCKETS_SETTINGS)
    pairs = transfer.evaluate_category_transfer(
        split, stop_words, FEW_BUCKETS_SETTINGS.buckets
    ).collect()

    largest_category = max(pairs, key=lambda pair: pair.train_rows).train_category
    category_split = split_reviews(
        reviews.filter(col("product_category") == largest_category),
        FEW_BUCKETS_SETTINGS,
    )
    (bayes,) = fit_models(category_split, stop_words, FEW_BUCKETS_SETTINGS, [BAYES])
    scored = score_three_class(
        bayes.model, split.test.dropna(subset="product_category")
    ).collect()
    test_counts = Counter(row.product_category for row in scored)
    for category, train_rows, is_correct in (
        (
            largest_category,
            bayes.train_rows,
            lambda row: row.sentiment == row.predicted_sentiment,
        ),
        ("Lone", 1, lambda row: row.sentiment == "negative"),
    ):
        correct_counts = Counter(
            row.product_category for row in scored if is_correct(row)
        )
        assert {
            pair[1]: pair[2:] for pair in pairs if pair.train_category == category
        } == {
            name: (train_rows, size, correct_counts[name], correct_counts[name] / size)
            for name, size in test_counts.items()
        }


def test_transfer_without_reviews_is_empty(spark, empty_dir):
    assert diagnostics.category_transfer(spark, empty_dir).isEmpty()


def test_predictive_tokens_have_the_strongest_effects(spark, tmp_path):
    rows = make_alternating_reviews(TRAINING_IDS, "great lid", "awful lid")
    input_dir = write_tables(
        tmp_path, reviews=[*rows, review(TEST_IDS[0], body="unseen")]
    )
    explanations = diagnostics.explain_logistic_coefficients(spark, input_dir)
    by_token = {row.first_token: row for row in explanations.collect()}
    counts = {token: row.occurrences for token, row in by_token.items()}
    assert counts == {"great": 30, "awful": 30, "lid": 60}
    assert (
        by_token["awful"].effect
        < by_token["lid"].effect
        == 0
        < by_token["great"].effect
    )
    assert by_token["great"].bucket == 750
    assert (by_token["lid"].strength_rank, by_token["lid"].second_token) == (3, None)


def test_predictive_token_has_highest_random_forest_importance(spark):
    rows = [
        review(review_id, (5, 1)[i % 2], f"{('planted', f'w{i:06}')[i % 2]} n{i % 7}")
        for i, review_id in enumerate(TRAINING_IDS)
    ]
    settings = replace(FEW_BUCKETS_SETTINGS, buckets=64)
    split = split_reviews(make_df(spark, "reviews", rows), settings)
    (forest,) = fit_models(split, [], settings, [FOREST])
    token_row = (
        count_tokens(split.train, [], settings.buckets)
        .filter("token = 'planted'")
        .first()
    )
    assert (
        feature_importance(spark, forest.model).first().feature
        == f"tfidf_hash_{token_row.bucket}"
    )
