"""Batch scoring with saved models, without refitting."""

from pyspark.sql import DataFrame

from starsift.catalog import ALL_MODELS, FOREST
from starsift.execution import map_together, spread
from starsift.models.scoring import score_reviews, score_texts
from starsift.sources.run_folders import RunFolder
from starsift.sources.saved_models import load_forest_nodes, load_model
from starsift.sources.storage import write_table


def score_requests(requests: DataFrame, model_path: str) -> DataFrame:
    """Deduplicate requests and score those with text using the binary model at ``model_path``.

    Raises ``FileNotFoundError`` if the model does not exist.
    """
    model = load_model(requests.sparkSession, model_path)
    return score_texts(model, requests.select("request_id", "review_text").distinct())


def score_review_table(
    reviews: DataFrame, run: RunFolder, output_table: str
) -> DataFrame:
    """Score reviews that have text with a run's four models; write and return the predictions."""
    spark = reviews.sparkSession
    loaded = map_together(
        spark, lambda kind: load_model(spark, run.model(kind)), ALL_MODELS
    )
    models = dict(zip(ALL_MODELS, loaded))
    forest_nodes = load_forest_nodes(spark, models[FOREST], run.model(FOREST))
    scored_df = score_reviews(models, spread(reviews), forest_nodes)
    prediction_cols = (
        "logistic_prob",
        "forest_prob",
        "bayes_sentiment",
        "predicted_rating",
    )
    return write_table(
        scored_df.select("review_id", "star_rating", *prediction_cols), output_table
    )
