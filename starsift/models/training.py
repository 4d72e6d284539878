"""Train multiple models on the same reviews with shared feature extraction."""

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit

from starsift.catalog import BAYES, FOREST, LOGISTIC, RATING, ModelSpec
from starsift.execution import map_together
from starsift.functions.reviews import is_non_neutral
from starsift.models.estimators import (
    fit_forest,
    fit_logistic,
    fit_naive_bayes,
    fit_rating,
)
from starsift.models.features import TrainingSet, counted_reviews
from starsift.operators.prepare import SplitReviews, get_class_order, class_sizes
from starsift.settings import TrainingSettings


@dataclass(frozen=True)
class FittedModel:
    """A fitted pipeline, including its feature stages, and its training metadata.

    Attributes:
        kind: The spec identifying which of the four models this is.
        model: The fitted pipeline, which scores raw reviews.
        class_sizes: The number of training rows per sentiment.
        classes: For the three-class model, the sentiments in label order.
        fit_seconds: Wall-clock time of the fit. Concurrent fits compete for cores.
        feature_seconds: Wall-clock time of feature extraction, shared by models trained together.
    """

    kind: ModelSpec
    model: PipelineModel
    class_sizes: dict[str, int]
    classes: list[str] | None
    fit_seconds: float
    feature_seconds: float

    @property
    def total_seconds(self) -> float:
        return self.feature_seconds + self.fit_seconds

    @property
    def train_rows(self) -> int:
        return sum(self.class_sizes.values())


@dataclass(frozen=True)
class Trainer:
    """Fits models on prepared training sets. Multiple fits may run concurrently."""

    settings: TrainingSettings
    training_sets: dict[ModelSpec, TrainingSet]
    classes: list[str]
    feature_seconds: float

    def fit(self, spec: ModelSpec) -> FittedModel:
        """Fit one of the models that the trainer was prepared for."""
        training_set = self.training_sets[spec]
        settings = self.settings
        fit_fn = {
            LOGISTIC: lambda: fit_logistic(
                training_set, settings.penalty, settings.balance
            ),
            FOREST: lambda: fit_forest(training_set, seed=settings.seed),
            BAYES: lambda: fit_naive_bayes(training_set, self.classes),
            RATING: lambda: fit_rating(training_set),
        }[spec]
        start_time = time.perf_counter()
        model = fit_fn()
        elapsed = time.perf_counter() - start_time
        classes = self.classes if spec == BAYES else None
        return FittedModel(
            spec,
            model,
            training_set.class_sizes,
            classes,
            elapsed,
            self.feature_seconds,
        )


@contextmanager
def prepared_trainer(
    reviews: SplitReviews,
    stop_words: Sequence[str],
    settings: TrainingSettings,
    specs: Sequence[ModelSpec],
) -> Iterator[Trainer]:
    """Yield a trainer with the training sets for ``specs``, or raise ``EmptyTrainingSetError``.

    The text is hashed once. IDF weights are fitted once for the binary models, which exclude
    neutral reviews, and once for the others.
    """
    row_filters = {
        spec.is_binary: is_non_neutral() if spec.is_binary else lit(True)
        for spec in specs
    }
    train_df = reviews.train.filter(reduce(or_, row_filters.values()))
    classes = get_class_order(class_sizes(reviews.rows)) if BAYES in specs else []
    start_time = time.perf_counter()
    with counted_reviews(train_df, stop_words, settings) as term_counts:
        training_sets = map_together(
            train_df.sparkSession, term_counts.training_set, row_filters.values()
        )
        sets_by_type = dict(zip(row_filters, training_sets, strict=True))
        elapsed = time.perf_counter() - start_time
        yield Trainer(
            settings,
            {spec: sets_by_type[spec.is_binary] for spec in specs},
            classes,
            elapsed,
        )


def fit_models(
    reviews: SplitReviews,
    stop_words: Sequence[str],
    settings: TrainingSettings,
    specs: Sequence[ModelSpec],
) -> list[FittedModel]:
    """Fit the models concurrently on the training reviews and return them in ``specs`` order."""
    with prepared_trainer(reviews, stop_words, settings, specs) as trainer:
        return map_together(reviews.train.sparkSession, trainer.fit, specs)
