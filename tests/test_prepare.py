import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from starsift.functions.reviews import helpfulness_ratio, sentiment_label, verified_flag
from starsift.jobs.datasets import build_task_datasets
from starsift.models.features import (
    NUMERIC_FEATURES,
    build_term_count_stages,
    feature_column,
)
from starsift.operators import prepare, profile
from starsift.settings import WITHOUT_SAMPLING, TrainingSettings
from starsift.sources.reports import read_report
from tests.support import draw, make_df, review


def values(spark, rows, column):
    return [
        value for (value,) in make_df(spark, "reviews", rows).select(column).collect()
    ]


def test_sentiment_labels(spark):
    rows = [review(stars=stars) for stars in (0, 2, 3, 4, 7, None)]
    expected = ["negative", "negative", "neutral", "positive", "positive", "neutral"]
    assert values(spark, rows, sentiment_label()) == expected


def test_helpfulness_ratio_and_verified_flag(spark):
    votes = [(1, 4), (0, 0), (3, None), (5, 2), (None, 2)]
    rows = [
        review(helpful_votes=helpful, total_votes=total) for helpful, total in votes
    ]
    assert values(spark, rows, helpfulness_ratio()) == [0.25, 0, 0, 2.5, None]
    rows = [review(verified_purchase=flag) for flag in ("Y", "y", "N", None)]
    assert values(spark, rows, verified_flag()) == [1, 0, 0, 0]


def test_feature_pipeline_replaces_null_and_negative_values_with_zero(spark, odd_dir):
    prepared_df = prepare.prepare_reviews(
        spark.read.parquet(f"{odd_dir}/reviews.parquet")
    )
    for row in (
        PipelineModel(build_term_count_stages([])).transform(prepared_df).collect()
    ):
        for name in NUMERIC_FEATURES:
            assert row[feature_column(name)] == max(row[name] or 0, 0)


def test_samples_are_nested_and_independent_of_partitioning(spark):
    reviews_df = make_df(spark, "reviews", [review(f"R{i}") for i in range(300)])

    def sample_ids(df, *args):
        return {row.review_id for row in prepare.sample_reviews(df, *args).collect()}

    expected = {f"R{i}" for i in range(300) if draw("sample", f"R{i}") < 0.3}
    assert sample_ids(reviews_df) == sample_ids(reviews_df.repartition(7)) == expected
    assert sample_ids(reviews_df, 0.1) < expected != sample_ids(reviews_df, 0.3, 7)
    assert len(sample_ids(reviews_df, 1)) == 300


@pytest.mark.parametrize("fraction", [0, -0.1, 1.01, float("nan")])
def test_fraction_outside_the_unit_interval_is_rejected(spark, fraction):
    with pytest.raises(ValueError, match=r"\(0, 1\]"):
        prepare.sample_reviews(make_df(spark, "reviews", []), fraction)
    with pytest.raises(ValueError, match="sample_fraction"):
        TrainingSettings(sample_fraction=fraction)


def test_classes_are_indexed_by_frequency_then_name():
    class_counts = {"neutral": 1, "positive": 2, "negative": 1}
    assert prepare.get_class_order(class_counts) == ["positive", "negative", "neutral"]


def test_class_weights(spark):
    rows = [review(stars=stars) for stars in (5, 1, 3)]
    weights = values(spark, rows, prepare.class_weight({"positive": 3, "negative": 1}))
    assert weights == [2 / 3, 2, None]
    assert values(spark, rows, prepare.class_weight({"positive": 9})) == [1, None, None]


def test_task_datasets_overwrite_previous_output_and_write_label_mapping(
    spark, tmp_path
):
    for ratings in ([5, 5, 3], [1, 1, 3]):
        reviews_df = make_df(spark, "reviews", [review(stars=n) for n in ratings])
        stored_df = build_task_datasets(reviews_df, str(tmp_path), WITHOUT_SAMPLING)
    assert dict(stored_df.groupBy("task").agg(F.sum("label")).collect()) == {
        "binary": 0,
        "multiclass": 1,
        "rating": 5,
    }
    assert {"review_body", *NUMERIC_FEATURES} <= set(stored_df.columns)
    classes_df = read_report(
        spark, f"{tmp_path}/classes.csv", "label double, sentiment string"
    )
    assert dict(classes_df.collect()) == {0: "negative", 1: "neutral"}


def test_mean_votes_round_half_to_even(spark):
    rows = [review(helpful_votes=1, total_votes=3), *[review()] * 7]
    means = profile.compute_votes_by_sentiment(make_df(spark, "reviews", rows)).first()
    assert (means.mean_helpful_votes, means.mean_total_votes) == (0.12, 0.38)
