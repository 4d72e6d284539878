import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, when

from starsift.operators import audit, metrics, roc
from starsift.operators.confusion import confusion_counts, densify_confusion_matrices
from starsift.operators.ranking import top_n_per_group
from starsift.plans.metrics import roc_auc, roc_auc_binned
from tests.support import make_df, pairwise_auc

PREDICTION_SCHEMA = "label double, prediction double"


def scored(spark, pairs, schema=PREDICTION_SCHEMA):
    return spark.createDataFrame([tuple(map(float, pair)) for pair in pairs], schema)


@pytest.fixture(scope="module")
def awkward_scores():
    """Return edge-case scores: ties, near ties, extreme magnitudes and class imbalance."""
    rng = np.random.default_rng(1)
    labels = (rng.random(6_000) < 0.7).astype(float)
    signal = (rng.random(6_000) + 0.4 * labels) / 1.4
    models = {
        "spread": (labels, signal),
        "tied": (labels, np.floor(signal * 4) / 3),
        "crowded": (labels, 1 - (1 - signal) * 1e-12),
        "tiny": (labels, 10.0 ** (-330 * (1 - signal))),
        "rare_class": (np.arange(6_000) >= 3, signal),
        "few_rows": (labels[:7], signal[:7]),
        "one_class": (np.ones(5), signal[:5]),
    }
    return pd.concat(
        pd.DataFrame(
            {"model": name, "label": y_true.astype(float), "prob_positive": scores}
        )
        for name, (y_true, scores) in models.items()
    )


@pytest.mark.parametrize(
    ("area", "tolerance"), [(roc.roc_auc, 1e-12), (roc.binned_roc_auc, 0.0024)]
)
def test_auc_matches_pairwise_reference(spark, awkward_scores, area, tolerance):
    rows = area(spark.createDataFrame(awkward_scores), ["model"]).collect()
    assert {row.model: row[1:] for row in rows} == {
        name: (
            group.label.sum(),
            (1 - group.label).sum(),
            pytest.approx(
                pairwise_auc(group.label, group.prob_positive), abs=tolerance
            ),
        )
        for name, group in awkward_scores.groupby("model")
    }


def test_binned_auc_approximates_exact_auc_on_saved_predictions(spark, odd_dir):
    exact = {row[:4]: row.auc for row in roc_auc(spark, odd_dir).collect()}
    binned = {
        row[:4]: row.approx_auc for row in roc_auc_binned(spark, odd_dir).collect()
    }
    assert binned == pytest.approx(exact, abs=0.0024)


def test_metrics_match_hand_computed_values(spark):
    pairs = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1), (1, 0.3)]
    binary_df = scored(spark, pairs, "label double, prob_positive double")
    assert roc.roc_auc(binary_df).first().auc == 0.75
    multiclass_df = scored(spark, [(0, 0), (0, 1), (1, 1), (1, 1), (1, 0), (2, 1)])
    expected = pytest.approx((6, 0.5, 0.416667, 0.5, 0.452381), abs=1e-6)
    assert tuple(metrics.classification_metrics(multiclass_df).first()) == expected
    from_counts_df = metrics.classification_metrics(
        confusion_counts(multiclass_df), count="row_count"
    )
    assert tuple(from_counts_df.first()) == expected
    regression_df = metrics.regression_metrics(
        scored(spark, [(1, 2), (3, 3), (5, 5.5), (5, 4)])
    )
    assert tuple(regression_df.first()) == pytest.approx(
        (4, 0.75, 0.625, 0.795455), abs=1e-6
    )


def test_metrics_match_mllib_evaluators(spark):
    df = spark.range(500).select(
        pmod(F.hash("id"), lit(2)).cast("double").alias("label"),
        (col("id") % 3).cast("double").alias("prediction"),
        (col("id") % 41 / 41).alias("prob_positive"),
    )
    actual = {
        **roc.roc_auc(df).first().asDict(),
        **metrics.classification_metrics(df).first().asDict(),
        **metrics.regression_metrics(df).first().asDict(),
    }
    evaluators = {
        "auc": BinaryClassificationEvaluator(
            rawPredictionCol="prob_positive", numBins=0
        ),
        "accuracy": MulticlassClassificationEvaluator(metricName="accuracy"),
        "weighted_precision": MulticlassClassificationEvaluator(
            metricName="weightedPrecision"
        ),
        "weighted_recall": MulticlassClassificationEvaluator(
            metricName="weightedRecall"
        ),
        "weighted_f1": MulticlassClassificationEvaluator(metricName="f1"),
        **{
            name: RegressionEvaluator(metricName=name) for name in ("rmse", "mae", "r2")
        },
    }
    for name, evaluator in evaluators.items():
        assert actual[name] == pytest.approx(evaluator.evaluate(df)), name


def test_confusion_matrix_zero_fills_missing_class(spark):
    counts_df = confusion_counts(
        scored(spark, [(0, 0), (0, 1), (0, 1), (0, 1), (1, 1), (7, 1)])
    )
    matrix_df = densify_confusion_matrices(
        counts_df, spark.sql("SELECT 3 AS classes"), []
    )
    cells = matrix_df.orderBy("label", "prediction").collect()
    assert [cell.cell_count for cell in cells] == [1, 3, 0, 0, 1, 0, 0, 0, 0]
    assert [cell.row_percent for cell in cells] == [25, 75, 0, 0, 100, 0, 0, 0, 0]


def test_top_n_per_group_is_independent_of_partitioning(spark):
    df = spark.range(3_000).withColumn("group", when(col("id") < 2_998, "hot"))
    for num_partitions in (1, 13):
        top_df = top_n_per_group(
            df.repartition(num_partitions), ["group"], [desc("id")], 3, "place"
        )
        assert set(top_df.collect()) == {
            (2999, None, 1),
            (2998, None, 2),
            (2997, "hot", 1),
            (2996, "hot", 2),
            (2995, "hot", 3),
        }


@pytest.mark.parametrize("limit", [4, 101])
def test_browse_predictions_rejects_out_of_range_limit(spark, limit):
    with pytest.raises(ValueError, match="from 5 to 100"):
        audit.browse_predictions(make_df(spark, "saved_predictions", []), limit)
