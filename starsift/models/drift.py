"""Measure feature drift between training reviews and scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, explode, expr, lit, stddev_pop, try_divide, when

from starsift.functions.reviews import has_text
from starsift.models.features import NUMERIC_FEATURES
from starsift.models.scoring import text_features


def compute_feature_skew(reviews: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the training-serving skew of each numeric feature.

    ``mean_shift`` is the request mean minus the review mean, in standard deviations of the
    reviews. Redelivered requests are deduplicated.
    """
    feature_names = list(NUMERIC_FEATURES)
    review_features = reviews.select(
        *(expr(sql).alias(name) for name, sql in NUMERIC_FEATURES.items())
    )
    request_features = (
        requests.filter(has_text("review_text"))
        .select(
            "request_id",
            *(value.alias(name) for name, value in text_features().items())
        )
        .distinct()
    )
    # Seed with the feature names so each feature gets a row even when both inputs are empty.
    values_df = reviews.sparkSession.range(1).select(
        explode(lit(feature_names)).alias("feature")
    )
    for features_df, value_col in (
        (review_features, "review"),
        (request_features, "request"),
    ):
        unpivoted_df = features_df.unpivot([], feature_names, "feature", value_col)
        values_df = values_df.unionByName(unpivoted_df, allowMissingColumns=True)

    # Floating-point error can give a constant feature a nonzero stddev, so compare min and max.
    stddev = when(F.min("review") == F.max("review"), 0.0).otherwise(
        stddev_pop("review")
    )
    return values_df.groupBy("feature").agg(
        avg("review").alias("review_mean"),
        stddev.alias("review_stddev"),
        avg("request").alias("request_mean"),
        try_divide(avg("request") - avg("review"), stddev).alias("mean_shift"),
    )
