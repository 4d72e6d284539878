"""Tests for ML query invariants and model quality on held-out reviews."""

from collections import Counter
from dataclasses import replace
from functools import cache

import numpy as np
import pandas as pd
import pytest

from starsift.catalog import LOGISTIC
from starsift.functions.reviews import is_non_neutral
from starsift.models import experiments
from starsift.models.features import counted_reviews
from starsift.models.inspection import fit_converged_coefficients
from starsift.models.scoring import score_binary
from starsift.models.training import fit_models
from starsift.operators.outcomes import error_slices
from starsift.operators.prepare import SplitReviews, split_reviews
from starsift.plans import named_queries
from starsift.settings import WITHOUT_SAMPLING
from starsift.sources.tables import read_table
from tests.support import (
    draw,
    make_df,
    pairwise_auc,
    review,
    make_review_ids,
    extract_terms,
    trains,
)

FEW_BUCKETS_SETTINGS = replace(WITHOUT_SAMPLING, buckets=200)


@pytest.fixture(scope="module")
def result(spark, data_dir):
    return cache(lambda name: named_queries()[name](spark, data_dir).toPandas())


@pytest.fixture(scope="module")
def usable(data_dir):
    reviews = pd.read_parquet(f"{data_dir}/reviews.parquet")
    reviews = reviews[reviews.star_rating.notna() & (reviews.review_body.str.len() > 0)]
    return reviews.assign(
        trains=reviews.review_id.map(trains), label=reviews.star_rating >= 4
    )


@pytest.fixture(scope="module")
def train(usable):
    return usable[usable.trains & (usable.star_rating != 3)]


@pytest.fixture(scope="module")
def held_out(usable):
    return usable[~usable.trains & (usable.star_rating != 3)]


def count_review_values(reviews, values):
    return Counter(zip(reviews.review_id, values))


def auc(predictions):
    return pairwise_auc(predictions.label, predictions.prob_positive)


@pytest.mark.parametrize(
    "name",
    [
        "train_binary_logistic",
        "train_balanced_logistic",
        "train_ngram_logistic",
        "train_binary_forest",
        "train_embedding_logistic",
    ],
)
def test_binary_model_ranks_held_out_reviews(result, held_out, name):
    predictions = result(name)
    assert count_review_values(predictions, predictions.label) == count_review_values(
        held_out, held_out.label
    )
    assert predictions.prob_positive.between(0, 1).all()
    assert (predictions.prediction == (predictions.prob_positive > 0.5)).all()
    assert auc(predictions) >= 0.7


def test_balanced_model_reports_training_class_weights(result, train):
    weights = result("train_balanced_logistic").groupby("label").class_weight.unique()
    for label, class_count in train.label.value_counts().items():
        assert list(weights[float(label)]) == [
            pytest.approx(len(train) / (2 * class_count))
        ]


def test_bigram_counts_of_test_reviews(result, held_out):
    predictions = result("train_ngram_logistic")
    expected = [max(len(extract_terms(body)) - 1, 0) for body in held_out.review_body]
    assert count_review_values(
        predictions, predictions.bigram_count
    ) == count_review_values(held_out, expected)


def test_learning_negation_requires_bigrams(spark):
    # Both synthetic reviews have the same unigrams, length and word count.
    bodies = {5: "not bad but good", 1: "not good but bad"}
    rows = [
        review(review_id, stars, bodies[stars])
        for review_id, stars in zip(make_review_ids(20, True), [5, 1] * 10)
    ]
    splits = split_reviews(make_df(spark, "reviews", rows), FEW_BUCKETS_SETTINGS)
    for bigrams, expected_auc in ((False, 0.5), (True, 1.0)):
        (fit,) = fit_models(
            splits,
            ["not", "but"],
            replace(FEW_BUCKETS_SETTINGS, bigrams=bigrams),
            [LOGISTIC],
        )
        predictions = score_binary(fit.model, splits.train).toPandas()
        assert (
            pairwise_auc(predictions.star_rating == 5, predictions.prob_positive)
            == expected_auc
        )


def test_predicted_ratings_track_star_ratings(result, usable):
    predictions = result("train_rating_regression")
    assert len(predictions) == (~usable.trains).sum()
    assert (predictions.predicted_rating - predictions.label).abs().median() <= 1.3
    positive = predictions[predictions.label >= 4]
    negative = predictions[predictions.label <= 2]
    assert (
        positive.predicted_rating.median() - negative.predicted_rating.median() >= 0.4
    )


def test_score_reviews_matches_training_query_probabilities(result):
    predictions = result("score_reviews").drop_duplicates("review_id", keep=False)
    for query, column in (
        ("binary_logistic", "logistic_prob"),
        ("binary_forest", "forest_prob"),
    ):
        joined = result(f"train_{query}").merge(predictions, on="review_id")
        assert len(joined) > 500
        np.testing.assert_allclose(joined[column], joined.prob_positive, atol=1e-6)


def test_submitted_text_predictions_include_both_classes(result):
    assert (
        result("score_submitted_texts").sentiment.value_counts(normalize=True).max()
        <= 0.95
    )


def test_train_all_models_reports_ingested_record_counts(result):
    summary = result("train_all_models")
    ingested = result("ingest_review_files")
    assert list(summary.raw_samples) == [len(ingested)] * 4
    assert set(summary.total_samples) == {
        len(ingested.dropna(subset=["star_rating", "review_body"]))
    }
    assert list(summary[summary.is_best].auc) == [summary.auc.max()]


def test_class_balancing_comparison_matches_trained_models(result, train):
    comparison = result("compare_class_balancing").set_index("variant")
    for variant, query in (("plain", "binary"), ("balanced", "balanced")):
        predictions = result(f"train_{query}_logistic")
        row = comparison.loc[variant]
        is_correct = predictions.label == predictions.prediction
        assert row.train_rows == len(train)
        assert row.true_negatives == is_correct[predictions.label == 0].sum()
        assert row.positive_recall == pytest.approx(
            is_correct[predictions.label == 1].mean()
        )
        assert (row.accuracy, row.auc) == pytest.approx(
            (is_correct.mean(), auc(predictions))
        )


def test_each_slice_dimension_sums_to_overall_totals(result):
    predictions = result("train_binary_logistic")
    slices = result("error_slices")
    count_columns = ["test_rows", "negatives", "false_positives", "false_negatives"]
    errors = predictions.prediction - predictions.label
    totals = [
        len(predictions),
        (predictions.label == 0).sum(),
        (errors > 0).sum(),
        (errors < 0).sum(),
    ]
    assert (
        slices.groupby("slice_name")[count_columns].sum().values.tolist()
        == [totals] * 4
    )


def test_error_slices_respect_bucket_boundaries(spark):
    rows = [review(body="é" * length) for length in (99, 100, 1_999, 2_000)]
    rows += [review(stars=1, body="", verified_purchase="y", product_category=None)]
    scored_df = make_df(spark, "reviews", rows).selectExpr(
        "*",
        "double(star_rating = 5) AS label",
        "double(length(review_body) < 1999) AS prediction",
    )
    assert {row[:2]: row[2:] for row in error_slices(scored_df).collect()} == {
        ("length", "short"): (2, 1, 1, 0, 0.5),
        ("length", "medium"): (2, 0, 0, 1, 0.5),
        ("length", "long"): (1, 0, 0, 1, 0),
        **dict.fromkeys(
            [("product_category", "x"), ("star_rating", "5"), ("verified", "yes")],
            (4, 0, 0, 2, 0.5),
        ),
        **dict.fromkeys(
            [("product_category", None), ("star_rating", "1"), ("verified", "no")],
            (1, 1, 1, 0, 0),
        ),
    }


def test_neutral_reviews_score_between_one_and_five_star_reviews(result, usable):
    scores = result("neutral_review_scores").set_index("star_rating")
    assert (
        scores.test_rows.to_dict()
        == usable[~usable.trains].star_rating.value_counts().to_dict()
    )
    assert (
        scores.mean_prob_positive[1]
        < scores.mean_prob_positive[3]
        < scores.mean_prob_positive[5]
    )


def test_learning_curve_ends_at_full_model_auc(result, train, held_out):
    curve = result("sample_fraction_curve").set_index("sample_pct")
    draws = train.review_id.map(lambda review_id: draw("sample", review_id))
    assert curve.train_rows.to_dict() == {
        pct: (draws < pct / 100).sum() for pct in (10, 30, 100)
    }
    assert set(curve.test_rows) == {len(held_out)}
    assert (
        curve.auc[10]
        < curve.auc[100]
        == pytest.approx(auc(result("train_binary_logistic")))
    )


def test_tuning_evaluates_only_best_candidate_on_test_set(result, train):
    candidates = result("tune_logistic")
    assert list(candidates.penalty) == [0.001, 0.01, 0.1]
    assert set(candidates.train_rows) == {len(train)}
    assert candidates.mean_auc.between(candidates.min_auc, candidates.max_auc).all()
    assert list(candidates.is_best) == list(
        candidates.mean_auc == candidates.mean_auc.max()
    )
    assert (
        list(candidates.is_best)
        == list(candidates.test_auc >= 0.7)
        == list(candidates.test_auc.notna())
    )


def test_cross_validation_matches_fitting_each_fold_separately(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(experiments, "fills_cluster", lambda _: True)
    train_df = split_reviews(
        read_table(spark, tiny_dir, "reviews"), FEW_BUCKETS_SETTINGS
    ).train.where(is_non_neutral())
    (candidate,) = experiments.cross_validate(
        train_df, [], FEW_BUCKETS_SETTINGS, penalties=[0.01], folds=2
    )
    folds = [[], []]
    for row in train_df.collect():
        folds[draw("fold", row.review_id) >= 0.5].append(row.asDict())
    fold0_df, fold1_df = (make_df(spark, "reviews", rows) for rows in folds)
    for fold_auc, (validation_df, fold_train_df) in zip(
        candidate.fold_aucs, [(fold0_df, fold1_df), (fold1_df, fold0_df)]
    ):
        (fit,) = fit_models(
            SplitReviews(train_df, fold_train_df, validation_df),
            [],
            FEW_BUCKETS_SETTINGS,
            [LOGISTIC],
        )
        predictions = score_binary(fit.model, validation_df).toPandas()
        assert fold_auc == pytest.approx(
            pairwise_auc(predictions.star_rating >= 4, predictions.prob_positive)
        )
    assert len(candidate.fold_aucs) == 2


def test_experiments_on_a_single_training_review(spark):
    splits = split_reviews(
        make_df(spark, "reviews", [review(*make_review_ids(1, True))]),
        FEW_BUCKETS_SETTINGS,
    )
    candidates = experiments.cross_validate(splits.train, [], FEW_BUCKETS_SETTINGS)
    assert [candidate.mean_auc for candidate in candidates] == [None] * 3
    assert experiments.select_best_candidate(candidates).penalty == 0.1
    curve = experiments.sample_fraction_curve(
        splits, [], FEW_BUCKETS_SETTINGS
    ).collect()
    assert [row[2:] for row in curve] == [(0, None, None)] * 3
    comparison = experiments.compare_class_balancing(
        splits, [], FEW_BUCKETS_SETTINGS
    ).collect()
    assert [row[1:] for row in comparison] == [
        (1, 0, 0, 0, 0, None, None, None, None)
    ] * 2


def test_relative_objective_decreases_monotonically_from_one(result):
    histories = result("training_convergence").groupby("model_name")
    assert histories.ngroups == 2
    for _, history in histories:
        assert (
            list(history.iteration) == list(range(len(history))) and len(history) <= 21
        )
        assert history.relative_objective.is_monotonic_decreasing
        assert (
            history.relative_objective.iloc[0] == 1
            and 0 <= history.relative_objective.iloc[-1] < 0.9
        )


def test_feature_importances_are_ranked_and_sum_to_at_most_one(result):
    ranking = result("feature_importance")
    assert (
        list(ranking.importance_rank) == list(range(1, 21)) and ranking.slot.is_unique
    )
    assert (
        ranking.importance.is_monotonic_decreasing and 0 < ranking.importance.sum() <= 1
    )


def test_every_feature_has_a_coefficient(result):
    coefficients = result("logistic_coefficients").set_index("slot")
    assert (
        list(coefficients.index) == list(range(-1, 10_004))
        and coefficients.coefficient.notna().all()
    )
    assert list(coefficients.feature[[-1, 750, 10_003]]) == [
        "intercept",
        "tfidf_hash_750",
        "is_verified",
    ]
    assert (coefficients[coefficients.feature_stddev == 0].coefficient == 0).all()


def test_coefficients_minimise_regularised_loss(spark, odd_dir):
    train_df = split_reviews(
        read_table(spark, odd_dir, "reviews"), FEW_BUCKETS_SETTINGS
    ).train
    with counted_reviews(train_df, [], FEW_BUCKETS_SETTINGS) as term_counts:
        training_set = term_counts.training_set(is_non_neutral())
        coefficients = fit_converged_coefficients(training_set).toPandas()
        rows = training_set.rows.collect()
    x = np.array([[1, *row.features.toArray()] for row in rows])
    y = np.array([row.star_rating >= 4 for row in rows])
    penalty = 0.01 * x.var(axis=0, ddof=1)

    def objective(w):
        return np.mean(np.logaddexp(0, x @ w) - y * (x @ w)) + penalty @ w**2 / 2

    w_opt = coefficients.coefficient.to_numpy()
    for _ in range(10):
        p = (1 + np.tanh(x @ w_opt / 2)) / 2
        hessian = (x.T * p * (1 - p)) @ x / len(y) + np.diag(penalty)
        w_opt = (
            w_opt
            - np.linalg.lstsq(hessian, x.T @ (p - y) / len(y) + penalty * w_opt)[0]
        )
    assert objective(coefficients.coefficient.to_numpy()) == pytest.approx(
        objective(w_opt), rel=1e-3
    )
    np.testing.assert_allclose(
        coefficients.feature_stddev[1:], x.std(axis=0, ddof=1)[1:]
    )
