"""Specs and artifact names for the four models in a training run."""

from dataclasses import dataclass

BINARY = "binary_classification"
MULTI_CLASS = "multi_class_classification"
REGRESSION = "regression"


@dataclass(frozen=True)
class ModelSpec:
    """A model's manifest key, type, output directory and confusion matrix file name."""

    name: str
    model_type: str
    folder: str
    confusion_file: str | None

    @property
    def is_binary(self) -> bool:
        return self.model_type == BINARY


# Manifest keys, directory names and file names used by saved training runs.
LOGISTIC = ModelSpec(
    "logistic_regression", BINARY, "sentiment_lr_model", "confusion_matrix.csv"
)
FOREST = ModelSpec(
    "random_forest", BINARY, "sentiment_rf_model", "confusion_matrix_rf.csv"
)
BAYES = ModelSpec(
    "naive_bayes", MULTI_CLASS, "sentiment_nb_model", "confusion_matrix_nb.csv"
)
RATING = ModelSpec("rating_prediction", REGRESSION, "rating_prediction_model", None)
MANIFEST_FILE = "model_metadata.json"
COMPARISON_FILE = "model_comparison.csv"
IMPORTANCE_FILE = "rf_feature_importance.csv"
PREDICTION_SAMPLE_FILE = "lr_predictions_sample.csv"

# Reports name hash bucket N as this prefix followed by N.
BUCKET_PREFIX = "tfidf_hash_"

# Composite key that identifies a model in tables spanning multiple runs.
MODEL_KEY = ["run_id", "model_name"]

ALL_MODELS = (LOGISTIC, FOREST, BAYES, RATING)
CLASSIFIERS = (LOGISTIC, FOREST, BAYES)
BINARY_MODEL_NAMES = (LOGISTIC.name, FOREST.name)
CONFUSION_FILES = tuple(spec.confusion_file for spec in CLASSIFIERS)
