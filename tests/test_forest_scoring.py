"""Tests for batch scoring with a saved random forest. All test data is synthetic."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from starsift.catalog import ALL_MODELS
from starsift.jobs.scoring import score_review_table
from starsift.jobs.training import fit_and_save
from starsift.models import forest_scoring
from starsift.models.scoring import score_reviews
from starsift.settings import TrainingSettings
from starsift.sources.run_folders import RunFolder
from starsift.sources.saved_models import load_forest_nodes, load_model, publish_model
from tests.support import make_df, review
from tests.test_forest import REVIEWS, make_labelled_df, predict_probabilities


def predict_batch_probabilities(forest, df, path):
    spark, path = df.sparkSession, str(path)
    publish_model(spark, PipelineModel([forest]), path)
    nodes = load_forest_nodes(spark, load_model(spark, path), path)
    return [
        row[0]
        for row in df.select(forest_scoring.positive_probability(nodes)).collect()
    ]


@pytest.mark.parametrize("depth", [0, 12])
def test_batch_probabilities_match_mllib_exactly(spark, tmp_path, monkeypatch, depth):
    monkeypatch.setattr(forest_scoring, "_MASK_BYTES", 50_000)
    rng = np.random.default_rng(3)
    train_values = rng.poisson(0.7, (4_000, 14)) * np.r_[np.ones(12), 0, 0]
    labels = rng.random(4_000) < 0.5
    params = {"numTrees": 3, "maxDepth": depth, "seed": 1}
    forest = RandomForestClassifier(**params).fit(
        make_labelled_df(spark, train_values, labels)
    )
    # Half-integers equal the split thresholds, and the last two features were zero in training.
    test_values = np.vstack([np.zeros(14), rng.poisson(0.9, (2_000, 14)) / 2])
    test_df = make_labelled_df(spark, test_values, labels)
    assert predict_batch_probabilities(
        forest, test_df, tmp_path
    ) == predict_probabilities(forest, test_df)


def test_forest_with_negative_thresholds_is_rejected(spark, tmp_path):
    df = make_labelled_df(spark, [[-2], [0]], [0, 1])
    forest = RandomForestClassifier(numTrees=1, bootstrap=False).fit(df)
    with pytest.raises(ValueError, match="non-negative"):
        predict_batch_probabilities(forest, df, tmp_path)


def test_score_review_table_uses_batch_forest_scoring(spark, tmp_path, monkeypatch):
    reviews_df = make_df(
        spark, "reviews", [*REVIEWS, review("unrated", None, "tone1-0 tone5-1")]
    )
    run = RunFolder(f"{tmp_path}/run")
    fit_and_save(
        ALL_MODELS,
        reviews_df,
        [],
        run,
        TrainingSettings(sample_fraction=1.0, buckets=64),
    )
    models = {kind: load_model(spark, run.model(kind)) for kind in ALL_MODELS}
    expected_df = score_reviews(models, reviews_df)
    monkeypatch.setattr(
        RandomForestClassificationModel,
        "transform",
        lambda *_: pytest.fail("row by row"),
    )
    scored_df = score_review_table(reviews_df, run, f"{tmp_path}/scored")
    actual_rows = sorted(scored_df.collect(), key=str)
    assert actual_rows == sorted(
        expected_df.select(scored_df.columns).collect(), key=str
    )
    assert len(actual_rows) == len(REVIEWS) + 1
