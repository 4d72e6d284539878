"""Evaluate how well a three-class model trained on one product category transfers to the others.

Naive Bayes needs only feature sums, so a single aggregation fits the models for all categories.
Each model is a fixed-size weight matrix, so many can be applied in one pass over the test reviews.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    unwrap_udt,
)

from starsift.execution import spread
from starsift.functions.reviews import SENTIMENTS
from starsift.models.features import (
    NUMERIC_FEATURES,
    build_term_count_stages,
    feature_column,
)
from starsift.operators.prepare import SplitReviews, class_label
from starsift.settings import NUM_BUCKETS
from starsift.sources.storage import checkpointed
from starsift.sources.tables import create_small_dataframe

# Number of per-category models broadcast together: 8 MB at 10,000 buckets.
CATEGORIES_PER_PASS = 32

_SCORING_BATCH_SIZE = 256
_OUTCOME_SCHEMA = (
    "train_category string, test_category string, train_rows bigint, is_correct boolean"
)


def evaluate_category_transfer(
    reviews: SplitReviews, stop_words: Sequence[str], buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Fit a naive Bayes model per category and evaluate it on the test rows of every category.

    Each model has its own IDF weights, priors and likelihoods, and never predicts a sentiment
    absent from its training data. Ties are broken alphabetically. Reviews with a null category are
    excluded. Returns one row per category pair, with row counts, ``correct_rows`` and ``accuracy``.
    """
    train_df, test_df = (
        _build_sparse_features(df, stop_words, buckets)
        for df in (reviews.train, reviews.test)
    )
    feature_sums = checkpointed(
        train_df.select("category", "label", inline(arrays_zip("slots", "values")))
        .groupBy("category", "label", "slots")
        .agg(F.sum("values").alias("total"), count("*").alias("reviews"))
    )
    categories = [
        name for (name,) in feature_sums.select("category").distinct().collect()
    ]
    outcome_dfs = [create_small_dataframe(test_df.sparkSession, [], _OUTCOME_SCHEMA)]
    for start in range(0, len(categories), CATEGORIES_PER_PASS):
        batch = categories[start : start + CATEGORIES_PER_PASS]
        outcome_dfs.append(
            _score_test_rows(
                test_df, batch, *_compute_model_weights(feature_sums, batch, buckets)
            )
        )
    return (
        reduce(DataFrame.unionByName, outcome_dfs)
        .groupBy("train_category", "test_category", "train_rows")
        .agg(
            count("*").alias("test_rows"), count_if("is_correct").alias("correct_rows")
        )
        .withColumn("accuracy", col("correct_rows") / col("test_rows"))
    )


def _build_sparse_features(
    reviews: DataFrame, stop_words: Sequence[str], buckets: int
) -> DataFrame:
    """Build feature indices (``slots``) and unweighted ``values``, appending a 1 for the prior."""
    categorised = spread(reviews.filter(isnotnull("product_category")))
    features_df = PipelineModel(build_term_count_stages(stop_words, buckets)).transform(
        categorised
    )
    term_counts = unwrap_udt("term_counts")
    numeric_features = [
        *(col(feature_column(name)) for name in NUMERIC_FEATURES),
        lit(1.0),
    ]
    numeric_indices = lit(list(range(buckets, buckets + len(numeric_features))))
    return features_df.select(
        col("product_category").alias("category"),
        class_label(sorted(SENTIMENTS)).cast("int").alias("label"),
        concat(term_counts["indices"], numeric_indices).alias("slots"),
        concat(term_counts["values"], array(*numeric_features)).alias("values"),
    )


def _compute_model_weights(
    feature_sums: DataFrame, categories: list[str], buckets: int
) -> tuple[np.ndarray, list[int]]:
    """Return weights indexed by (feature, category, class) and training row counts per category."""
    category_index = array_position(lit(categories), col("category")) - 1
    sums_table = (
        feature_sums.withColumn("category", category_index)
        .filter(col("category") >= 0)
        .toArrow()
    )
    num_features = buckets + len(NUMERIC_FEATURES)
    totals, doc_counts = np.zeros(
        (2, num_features + 1, len(categories), len(SENTIMENTS))
    )
    indices = tuple(
        sums_table[name].to_numpy() for name in ("slots", "category", "label")
    )
    totals[indices], doc_counts[indices] = (
        sums_table["total"].to_numpy(),
        sums_table["reviews"].to_numpy(),
    )

    class_counts = doc_counts[num_features]
    train_counts = class_counts.sum(axis=1, keepdims=True)
    idf = np.log(
        (train_counts + 1) / (doc_counts[:num_features].sum(axis=2, keepdims=True) + 1)
    )
    idf[buckets:] = 1
    weighted_totals = totals[:num_features] * idf
    log_likelihoods = np.log(weighted_totals + 1) - np.log(
        weighted_totals.sum(axis=0) + num_features
    )
    has_class = class_counts > 0
    log_priors = np.log(
        (class_counts + 1) / (train_counts + has_class.sum(axis=1, keepdims=True))
    )
    weights = np.concatenate(
        [idf * log_likelihoods, [np.where(has_class, log_priors, -np.inf)]]
    )
    return weights, train_counts.ravel().astype(int).tolist()


def _score_test_rows(
    test_df: DataFrame,
    categories: list[str],
    weights: np.ndarray,
    train_counts: list[int],
) -> DataFrame:
    broadcast_weights = test_df.sparkSession.sparkContext.broadcast(weights)
    chunk_size = _SCORING_BATCH_SIZE
    num_models = len(categories)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            contributions = broadcast_weights.value[chunk["slots"].flatten().to_numpy()]
            contributions *= chunk["values"].flatten().to_numpy()[:, None, None]
            offsets = chunk["slots"].offsets.to_numpy()
            scores = np.add.reduceat(contributions, offsets[:-1] - offsets[0])
            is_correct = scores.argmax(axis=2) == chunk["label"].to_numpy()[:, None]
            outcomes = pa.ListArray.from_arrays(
                num_models * np.arange(len(chunk) + 1), is_correct.ravel()
            )
            yield pa.record_batch(
                {"test_category": chunk["category"], "hits": outcomes}
            )

    scored = test_df.mapInArrow(
        score_batches, "test_category string, hits array<boolean>"
    )
    return scored.select("*", posexplode("hits").alias("model", "is_correct")).select(
        get(lit(categories), "model").alias("train_category"),
        "test_category",
        get(lit(train_counts), "model").cast("bigint").alias("train_rows"),
        "is_correct",
    )
