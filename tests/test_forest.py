"""Tests for random forest training on sparse features. All test data is synthetic."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import Vectors

from starsift.execution import session_settings
from starsift.models import estimators
from starsift.models.features import TrainingSet
from starsift.models.forest import grow_forest
from starsift.plans.diagnostics import feature_importance
from starsift.plans.scoring import score_reviews
from starsift.plans.training import train_binary_forest
from starsift.sources import storage
from starsift.sources.saved_models import load_model, save_model
from tests.support import pairwise_auc, review, trains, write_tables

# Each node samples 1% of the features, so many predictive tokens are needed to reach most trees.
TOKENS_BY_RATING = {stars: [f"tone{stars}-{i}" for i in range(40)] for stars in (1, 5)}
REVIEWS = [
    review(f"R{i}", stars, " ".join(TOKENS_BY_RATING[stars]))
    for i, stars in enumerate([1, 5] * 70)
]
REVIEWS += [*REVIEWS[:4], *(review(None, n, " ", total_votes=None) for n in (1, 5))]


def vector(values):
    nonzero_indices = np.flatnonzero(values)
    sparse = Vectors.sparse(len(values), nonzero_indices, values[nonzero_indices])
    return sparse if 2 * len(nonzero_indices) < len(values) else Vectors.dense(values)


def make_labelled_df(spark, values, labels):
    rows = [
        (float(label), vector(row))
        for label, row in zip(labels, np.array(values, float))
    ]
    return spark.createDataFrame(rows, ["label", "features"]).coalesce(2).cache()


def predict_probabilities(model, df):
    return [row.probability[1] for row in model.transform(df).collect()]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    values = rng.poisson(0.4, (3_000, 12)) * rng.uniform(0.5, 3, 12)
    margin = values[:, 3] - values[:, 7] + values[:, 0] / 2 + rng.normal(size=3_000)
    return make_labelled_df(spark, values, margin > 0)


@pytest.fixture
def many_reviews(tmp_path, monkeypatch):
    """Return a data directory with more reviews than MAX_DENSE_ROWS to force sparse training."""
    monkeypatch.setattr(estimators, "MAX_DENSE_ROWS", 50)
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("made dense")
    )
    return write_tables(tmp_path, reviews=REVIEWS)


def test_forest_matches_mllib_when_sampling_is_disabled(rows):
    forest = grow_forest(rows, trees=2, depth=4, seed=1, candidates=12, bootstrap=False)
    params = {
        "numTrees": 2,
        "maxDepth": 4,
        "featureSubsetStrategy": "all",
        "bootstrap": False,
    }
    mllib_forest = RandomForestClassifier(**params).fit(rows)
    assert forest.totalNumNodes == mllib_forest.totalNumNodes > 20
    np.testing.assert_allclose(
        predict_probabilities(forest, rows), predict_probabilities(mllib_forest, rows)
    )
    np.testing.assert_allclose(
        *(model.featureImportances.toArray() for model in (forest, mllib_forest))
    )


def test_large_input_uses_reproducible_sparse_training(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(estimators, "MAX_DENSE_ROWS", 1_000)
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("made dense")
    )
    train_df = rows.selectExpr("int(1 + 4 * label) AS star_rating", "features")

    def fit(df):
        return estimators.fit_forest(
            TrainingSet([], df, {"positive": 3_000}), trees=8, depth=2
        )

    model = fit(train_df)
    assert set(model.stages[0].featureImportances.toArray().argsort()[-3:]) >= {3, 7}
    save_model(spark, model, str(tmp_path))
    nodes_df = spark.read.parquet(f"{tmp_path}/stages/*/data").select("nodeData.*")
    sample_sizes = [root.rawCount for root in nodes_df.where("id = 0").collect()]
    assert (
        sample_sizes == pytest.approx([3_000] * 8, rel=0.1)
        and len(set(sample_sizes)) > 4
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "77"}
    ):
        refit_model = fit(train_df.repartition(5))
    assert predict_probabilities(refit_model, rows) == predict_probabilities(
        load_model(spark, str(tmp_path)), rows
    )


def test_deep_tree_leaf_probabilities_match_mean_labels(rows):
    forest = grow_forest(rows, trees=1, depth=5, seed=1, bootstrap=False).setLeafCol(
        "leaf"
    )
    leaves = (
        forest.transform(rows).groupBy("leaf", "probability").avg("label").collect()
    )
    assert len(leaves) > 8
    assert [leaf.probability[1] for leaf in leaves] == pytest.approx(
        [leaf[2] for leaf in leaves]
    )


def test_node_counts_are_aggregated_across_arrow_batches(spark, rows, monkeypatch):
    map_in_arrow = type(rows).mapInArrow
    output_counts = []

    def spy_map_in_arrow(df, func, schema):
        output_df = map_in_arrow(df, func, schema)
        if "node" in output_df.columns:
            output_counts.append(output_df.count())
        return output_df

    monkeypatch.setattr(type(rows), "mapInArrow", spy_map_in_arrow)
    for batch_size in ("10000", "20"):
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            grow_forest(rows, trees=3, depth=1, seed=1)
    assert output_counts[0] == output_counts[1] < 3_000


def test_wide_tree_leaf_probabilities_are_correct_with_uneven_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr("starsift.models.forest._BLOCK_ROWS", 333)
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2, (12_000, 12))
    df = make_labelled_df(spark, values, rng.random(12_000) < 0.5)
    params = {"trees": 1, "depth": 10, "seed": 1, "candidates": 10, "bootstrap": False}
    forest = grow_forest(df, **params).setLeafCol("leaf")
    leaves = forest.transform(df).groupBy("leaf", "probability").avg("label").collect()
    assert len(leaves) > 512
    assert [leaf.probability[1] for leaf in leaves] == pytest.approx(
        [leaf[2] for leaf in leaves]
    )


def test_high_cardinality_feature_is_binned_by_quantile(spark):
    values = np.arange(311)
    df = make_labelled_df(spark, values[:, None], values > 200)
    forest = grow_forest(df, trees=1, depth=3, seed=-1, bootstrap=False)
    assert (
        predict_probabilities(forest, df) == list(values > 200)
        and forest.totalNumNodes == 3
    )


def test_all_zero_features_predict_class_prior(spark):
    df = make_labelled_df(spark, np.zeros((4, 5)), [1, 1, 1, 0])
    forest = grow_forest(df, trees=2, depth=3, seed=1, bootstrap=False)
    assert predict_probabilities(forest, df) == [0.75] * 4


def test_sparse_forest_ranks_every_test_review(spark, many_reviews):
    predictions = train_binary_forest(spark, many_reviews).toPandas()
    assert len(predictions) == sum(not trains(row["review_id"]) for row in REVIEWS)
    non_null = predictions.dropna()
    assert pairwise_auc(non_null.label, non_null.prob_positive) == 1


def test_reloaded_sparse_forest_scores_every_review(spark, many_reviews):
    predictions = score_reviews(spark, many_reviews).toPandas()
    assert (
        len(predictions) == len(REVIEWS) and predictions.forest_prob.between(0, 1).all()
    )
    non_null = predictions.dropna()
    assert pairwise_auc(non_null.star_rating == 5, non_null.forest_prob) == 1


def test_scoring_materializes_forest_training_data_once(
    spark, many_reviews, monkeypatch
):
    write_table = storage.write_table
    written_columns = []

    def spy_write_table(df, path):
        written_columns.append(df.columns)
        return write_table(df, path)

    monkeypatch.setattr(storage, "write_table", spy_write_table)
    assert score_reviews(spark, many_reviews).count() == len(REVIEWS)
    assert [columns for columns in written_columns if "draws" in columns] == [
        ["label", "draws", "cells"]
    ]


def test_predictive_token_has_highest_sparse_forest_importance(spark, many_reviews):
    ranking = feature_importance(spark, many_reviews).toPandas()
    assert ranking.slot[0] in map(
        HashingTF(numFeatures=10_000).indexOf, TOKENS_BY_RATING[1] + TOKENS_BY_RATING[5]
    )
    assert len(ranking) == 20 and 0 < ranking.importance.sum() <= 1
    assert "is_verified" not in set(ranking.feature)


def test_feature_importance_sends_values_to_python_once(
    spark, rows, many_reviews, monkeypatch
):
    map_in_arrow = type(rows).mapInArrow
    input_columns = []

    def spy_map_in_arrow(df, func, schema):
        input_columns.extend(df.columns)
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(rows), "mapInArrow", spy_map_in_arrow)
    assert feature_importance(spark, many_reviews).count() == 20
    assert input_columns.count("values") == 1


def test_blocks_are_reused_across_tree_levels(rows, monkeypatch):
    map_in_arrow = type(rows).mapInArrow
    block_counts = []

    def spy_map_in_arrow(df, func, schema):
        if "draws" in df.columns:
            block_counts.append(df.count())
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(rows), "mapInArrow", spy_map_in_arrow)
    grow_forest(rows, trees=3, depth=2, seed=1)
    assert block_counts == [rows.rdd.getNumPartitions()] * 2


def test_forest_is_independent_of_block_size_and_mask_count(rows, monkeypatch):
    expected = predict_probabilities(grow_forest(rows, trees=4, depth=3, seed=1), rows)
    monkeypatch.setattr("starsift.models.forest._BLOCK_ROWS", 333)
    monkeypatch.setattr("starsift.models.forest._MASKS", 1)
    assert (
        predict_probabilities(grow_forest(rows, trees=4, depth=3, seed=1), rows)
        == expected
    )
