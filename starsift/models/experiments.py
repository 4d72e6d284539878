"""Experiments that fit several variants of the logistic model on reviews that are hashed once."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor

from starsift.execution import fills_cluster, map_together
from starsift.functions.reviews import draw, in_sample, is_non_neutral
from starsift.models.estimators import fit_logistic
from starsift.models.evaluation import compare_binary_models
from starsift.models.features import EmptyTrainingSetError, counted_reviews
from starsift.operators.prepare import SplitReviews
from starsift.settings import TrainingSettings
from starsift.sources.tables import create_small_dataframe

SAMPLE_PERCENTAGES = (10, 30, 100)
PENALTIES = (0.001, 0.01, 0.1)
FOLDS = 3


def compare_class_balancing(
    reviews: SplitReviews, stop_words: Sequence[str], settings: TrainingSettings
) -> DataFrame:
    """Compare unweighted and class-weighted logistic models on the same features and test rows."""
    spark = reviews.rows.sparkSession
    variants = {"plain": False, "balanced": True}
    with counted_reviews(
        reviews.train.filter(is_non_neutral()), stop_words, settings
    ) as hashed:
        train = hashed.training_set(is_non_neutral())
        models = map_together(
            spark,
            lambda balance: fit_logistic(train, settings.penalty, balance),
            variants.values(),
        )
    rows = [
        {
            "variant": variant,
            "train_rows": train.size,
            "test_negatives": result.negatives,
            "test_positives": result.positives,
            "true_negatives": result.true_negatives,
            "true_positives": result.true_positives,
            "negative_recall": result.negative_recall,
            "positive_recall": result.positive_recall,
            "accuracy": result.accuracy,
            "auc": result.auc,
        }
        for variant, result in zip(
            variants, compare_binary_models(models, reviews.test)
        )
    ]
    schema = """
        variant string, train_rows bigint, test_negatives bigint, test_positives bigint,
        true_negatives bigint, true_positives bigint, negative_recall double,
        positive_recall double, accuracy double, auc double
    """
    return create_small_dataframe(spark, rows, schema)


def sample_fraction_curve(
    reviews: SplitReviews,
    stop_words: Sequence[str],
    settings: TrainingSettings,
    percentages: Sequence[int] = SAMPLE_PERCENTAGES,
) -> DataFrame:
    """Compute a learning curve by fitting IDF and the model on nested samples of the training rows.

    Test AUC and accuracy are null if the sample or the test rows lack a class.
    """
    spark = reviews.rows.sparkSession
    with counted_reviews(
        reviews.train.filter(is_non_neutral()), stop_words, settings
    ) as hashed:

        def fit_on_sample(percentage: int) -> tuple[int, PipelineModel | None]:
            try:
                train = hashed.training_set(in_sample(percentage / 100, settings.seed))
            except EmptyTrainingSetError:
                return 0, None
            has_both_classes = len(train.class_sizes) == 2
            return train.size, (
                fit_logistic(train, settings.penalty) if has_both_classes else None
            )

        fits = dict(zip(percentages, map_together(spark, fit_on_sample, percentages)))

    models = {percentage: model for percentage, (_, model) in fits.items() if model}
    results = compare_binary_models(list(models.values()), reviews.test)
    metrics = {
        percentage: {"auc": result.auc, "accuracy": result.accuracy}
        for percentage, result in zip(models, results)
        if result.auc is not None
    }
    test_rows = reviews.test.filter(is_non_neutral()).count()
    rows = [
        {"sample_pct": percentage, "train_rows": train_rows, "test_rows": test_rows}
        | metrics.get(percentage, {})
        for percentage, (train_rows, _) in fits.items()
    ]
    schema = "sample_pct int, train_rows bigint, test_rows bigint, auc double, accuracy double"
    return create_small_dataframe(spark, rows, schema)


@dataclass(frozen=True)
class PenaltyCandidate:
    """A regularization penalty and its per-fold AUCs, excluding folds where AUC is undefined."""

    penalty: float
    fold_aucs: list[float]

    @property
    def mean_auc(self) -> float | None:
        return fmean(self.fold_aucs) if self.fold_aucs else None


def cross_validate(
    train: DataFrame,
    stop_words: Sequence[str],
    settings: TrainingSettings,
    penalties: Sequence[float] = PENALTIES,
    folds: int = FOLDS,
) -> list[PenaltyCandidate]:
    """Run k-fold cross-validation for each penalty, fitting IDF and model on the training folds.

    Folds are assigned by review ID, so duplicates can't leak between training and validation. IDF
    is fitted once per fold and shared by all penalties; ``CrossValidator`` would refit it for each.
    """
    spark = train.sparkSession
    fold = floor(draw("fold", settings.seed) * folds)
    with counted_reviews(
        train.filter(is_non_neutral()), stop_words, settings
    ) as hashed:

        def evaluate_fold(validation_fold: int) -> list[float | None]:
            try:
                train_set = hashed.training_set(fold != validation_fold)
            except EmptyTrainingSetError:
                return [None] * len(penalties)
            models = map_together(
                spark,
                lambda penalty: fit_logistic(train_set, penalty, settings.balance),
                penalties,
            )
            results = compare_binary_models(
                models, train.filter(fold == validation_fold)
            )
            return [result.auc for result in results]

        # Each fit caches its own copy of the rows, so run folds concurrently only if cores would
        # otherwise be idle.
        map_fn = map if fills_cluster(hashed.rows) else partial(map_together, spark)
        aucs_by_fold = list(map_fn(evaluate_fold, range(folds)))
    return [
        PenaltyCandidate(penalty, [auc for auc in aucs if auc is not None])
        for penalty, *aucs in zip(penalties, *aucs_by_fold)
    ]


def select_best_candidate(candidates: Sequence[PenaltyCandidate]) -> PenaltyCandidate:
    """Return the candidate with the highest mean AUC, breaking ties by the larger penalty."""
    return max(
        candidates, key=lambda candidate: (candidate.mean_auc or 0.0, candidate.penalty)
    )
