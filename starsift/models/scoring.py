"""Score reviews and standalone texts with fitted models.

All transformations are stateless and shuffle-free, so they work in both batch and streaming.
"""

from collections.abc import Mapping

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, lit

from starsift.catalog import BAYES, FOREST, LOGISTIC, RATING, ModelSpec
from starsift.functions.predictions import binary_class_name, confidence
from starsift.functions.reviews import has_text
from starsift.functions.text import nonblank_word_count, review_length
from starsift.models.features import MODEL_INPUTS, feature_column
from starsift.models.forest_scoring import positive_probability

# Default feature values for standalone texts, which have no vote or purchase data.
DEFAULT_HELPFULNESS = 0.5
DEFAULT_VERIFIED = 1.0


def class_probability(label: int) -> Column:
    """Extract the probability of class ``label`` from a classifier's output."""
    return vector_to_array(col("probability"))[label]


def score_binary(model: Transformer, reviews: DataFrame) -> DataFrame:
    """Add ``prob_negative``, ``prob_positive`` and ``prediction`` (1 if ``prob_positive`` > 0.5)."""
    scored = model.transform(reviews).select(
        *reviews.columns,
        class_probability(0).alias("prob_negative"),
        class_probability(1).alias("prob_positive"),
    )
    return scored.withColumn("prediction", (col("prob_positive") > 0.5).cast("double"))


def score_three_class(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add ``predicted_sentiment`` and its posterior probability as ``confidence``."""
    max_probability = array_max(vector_to_array(col("probability"))).alias("confidence")
    return model.transform(reviews).select(
        *reviews.columns, "predicted_sentiment", max_probability
    )


def score_rating(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add the predicted star rating as ``prediction``, without rounding or clamping."""
    return model.transform(reviews).select(*reviews.columns, "prediction")


def score_with_models(
    reviews: DataFrame, outputs: Mapping[str, tuple[PipelineModel, Column]]
) -> DataFrame:
    """Add one column per model in a single pass.

    ``outputs`` maps each new column to a model and an expression over that model's output.
    Models trained together share their leading stages, whose uids are preserved on save. Consecutive
    models in ``outputs`` reuse the output of those stages, so the text is tokenised and hashed once.
    """
    df = reviews
    applied_stages: list[tuple[str, set[str]]] = []
    for name, (model, output) in outputs.items():
        stage_uids = [stage.uid for stage in model.stages]
        while [uid for uid, _ in applied_stages] != stage_uids[: len(applied_stages)]:
            _, stale_columns = applied_stages.pop()
            df = df.drop(*stale_columns)
        for stage in model.stages[len(applied_stages) :]:
            input_columns = set(df.columns)
            df = stage.transform(df)
            applied_stages.append((stage.uid, set(df.columns) - input_columns))
        df = df.withColumn(name, output)
    return df.select(*reviews.columns, *outputs)


def score_reviews(
    models: Mapping[ModelSpec, PipelineModel],
    reviews: DataFrame,
    forest_nodes: DataFrame | None = None,
) -> DataFrame:
    """Score every review that has text, including unrated ones, with all four models.

    If the saved ``forest_nodes`` are provided, the forest uses batch scoring with the same results.
    """
    forest_output = (models[FOREST], class_probability(1))
    if forest_nodes is not None:
        forest_output = (
            PipelineModel(models[FOREST].stages[:-1]),
            positive_probability(forest_nodes),
        )
    outputs = {
        "logistic_prob": (models[LOGISTIC], class_probability(1)),
        "forest_prob": forest_output,
        "bayes_sentiment": (models[BAYES], col("predicted_sentiment")),
        "predicted_rating": (models[RATING], col("prediction")),
    }
    return score_with_models(reviews.filter(has_text()), outputs)


def text_features(
    helpfulness: float = DEFAULT_HELPFULNESS, verified: float = DEFAULT_VERIFIED
) -> dict[str, Column]:
    """Build numeric features for a standalone ``review_text``. The word count skips blank tokens."""
    return {
        "review_length": review_length("review_text"),
        "word_count": nonblank_word_count("review_text"),
        "helpfulness_ratio": lit(helpfulness),
        "is_verified": lit(verified),
    }


def score_texts(
    model: PipelineModel,
    texts: DataFrame,
    helpfulness: float = DEFAULT_HELPFULNESS,
    verified: float = DEFAULT_VERIFIED,
) -> DataFrame:
    """Score each non-empty ``review_text`` with a binary model, which never predicts neutral.

    The text is replaced by ``review_length``, ``word_count``, ``sentiment``, ``confidence``,
    ``prob_negative`` and ``prob_positive``.
    """
    # The model's first stage derives the numeric review features, which are overwritten below.
    first_stage, *remaining_stages = model.stages
    reviews = texts.filter(has_text("review_text")).withColumns(
        dict.fromkeys(MODEL_INPUTS, lit(None)) | {"review_body": col("review_text")}
    )
    numeric_features = text_features(helpfulness, verified)
    inputs = first_stage.transform(reviews).withColumns(
        {feature_column(name): value for name, value in numeric_features.items()}
    )
    return score_binary(PipelineModel(remaining_stages), inputs).select(
        *texts.drop("review_text").columns,
        *(
            col(feature_column(name)).alias(name)
            for name in ("review_length", "word_count")
        ),
        binary_class_name("prediction").alias("sentiment"),
        confidence().alias("confidence"),
        "prob_negative",
        "prob_positive",
    )
