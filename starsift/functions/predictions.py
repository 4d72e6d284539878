"""Column expressions for prediction tables."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from starsift.catalog import ALL_MODELS, BINARY_MODEL_NAMES, MULTI_CLASS, RATING
from starsift.functions.columns import ColumnOrName, is_finite, lookup
from starsift.functions.reviews import NEGATIVE, POSITIVE

# Display names of the binary classes, in label order.
BINARY_CLASS_NAMES = ("Negative", "Positive")


def is_binary_model() -> Column:
    """Return whether the row belongs to the logistic regression or random forest model."""
    return col("model_name").isin(*BINARY_MODEL_NAMES)


def is_classifier() -> Column:
    """Return whether the row belongs to any model other than the rating regressor."""
    return col("model_name") != RATING.name


def model_type() -> Column:
    """Return the model type used in manifests. Unknown models default to multi-class."""
    known_type = lookup(
        "model_name", {spec.name: spec.model_type for spec in ALL_MODELS}
    )
    return coalesce(known_type, lit(MULTI_CLASS))


def is_scored() -> Column:
    """Return whether both label and prediction are finite numbers."""
    return is_finite("label") & is_finite("prediction")


def binary_class_name(label: ColumnOrName) -> Column:
    """Map label 0 to ``Negative``, 1 to ``Positive`` and anything else to null."""
    return lookup(label, dict(enumerate(BINARY_CLASS_NAMES)))


def sentiment_class(sentiment: ColumnOrName = "sentiment") -> Column:
    """Encode ``negative`` as 0 and ``positive`` as 1; null if neither matches exactly."""
    return lookup(sentiment, {NEGATIVE: 0.0, POSITIVE: 1.0})


def is_correct() -> Column:
    """Return whether a binary prediction matches the sentiment; false for null or other values."""
    return (col("prediction") == sentiment_class()).eqNullSafe(True)


def confidence() -> Column:
    """Return the probability of the predicted binary class, or null for any other prediction."""
    return lookup("prediction", {0: col("prob_negative"), 1: col("prob_positive")})
