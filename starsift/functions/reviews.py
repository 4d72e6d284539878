"""Column expressions for review labels, numeric features and deterministic sampling."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    lit,
    md5,
    substring,
    try_divide,
    when,
)

from starsift.functions.columns import ColumnOrName, as_column
from starsift.settings import SAMPLE_FRACTION, SEED, TRAIN_FRACTION, check_fraction

POSITIVE, NEUTRAL, NEGATIVE = SENTIMENTS = ("positive", "neutral", "negative")


def sentiment_label(rating: ColumnOrName = "star_rating") -> Column:
    """Label ratings >= 4 as positive, <= 2 as negative and the rest, including null, as neutral."""
    rating = as_column(rating)
    return when(rating >= 4, POSITIVE).when(rating <= 2, NEGATIVE).otherwise(NEUTRAL)


def is_non_neutral(rating: ColumnOrName = "star_rating") -> Column:
    """Return whether a rating is positive or negative, in a form that allows predicate pushdown."""
    return as_column(rating) != 3


def binary_label(rating: ColumnOrName = "star_rating") -> Column:
    """Return 1 for a positive rating and 0 otherwise."""
    return (sentiment_label(rating) == POSITIVE).cast("double")


def has_text(text: ColumnOrName = "review_body") -> Column:
    """Return whether the text is neither null nor empty. Whitespace counts as text."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def is_usable() -> Column:
    """Return whether a review has the rating and body required for training."""
    return col("star_rating").isNotNull() & has_text()


def helpfulness_ratio(
    helpful_votes: ColumnOrName = "helpful_votes",
    total_votes: ColumnOrName = "total_votes",
) -> Column:
    """Return the unclamped ratio of helpful to total votes, or 0 unless the total is positive."""
    return when(
        as_column(total_votes) > 0, try_divide(helpful_votes, total_votes)
    ).otherwise(0.0)


def verified_flag(flag: ColumnOrName = "verified_purchase") -> Column:
    """Return 1 if the flag is exactly ``Y`` and 0 for anything else, including null."""
    return as_column(flag).eqNullSafe("Y").cast("double")


def draw(salt: str, seed: int = SEED, key: ColumnOrName = "review_id") -> Column:
    """Hash the salt, seed and row key to a deterministic number in [0, 1).

    Unlike ``DataFrame.sample`` and ``randomSplit``, the result is stable across repartitioning
    and task retries, and duplicate reviews always get the same value.
    """
    digest = md5(concat_ws("", lit(f"{salt}:{seed}:"), key))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32


def in_sample(fraction: float = SAMPLE_FRACTION, seed: int = SEED) -> Column:
    """Return whether a review is sampled. A smaller fraction selects a subset of a larger one."""
    check_fraction("fraction", fraction)
    return draw("sample", seed) < fraction if fraction < 1 else lit(True)


def in_train_split(share: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    """Return whether a review is in the training split. Independent of ``in_sample``."""
    check_fraction("share", share)
    return draw("split", seed) < share


def split_name(share: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    """Return the name of the review's split, ``train`` or ``test``."""
    return when(in_train_split(share, seed), "train").otherwise("test")
