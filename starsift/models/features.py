"""Pipeline stages that convert a raw review into a feature vector.

The vector has one TF-IDF value per hash bucket, followed by the four numeric features. Features
are not scaled. The *term count* stages are stateless, so their output can be shared by all models
in a run. The *TF-IDF* stages are fitted on each model's training rows.

All stages are built into ``pyspark.ml``, so a saved model loads without this library.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    SQLTransformer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starsift.catalog import BUCKET_PREFIX
from starsift.execution import spread
from starsift.functions.text import bigrams_sql, remove_stop_words_sql, tokens_sql
from starsift.operators.prepare import class_sizes
from starsift.settings import NUM_BUCKETS, TrainingSettings
from starsift.sources.storage import Materialize, scratch_tables
from starsift.sources.tables import REVIEW_SCHEMA, create_small_dataframe

# The review columns used as model inputs. Rating and headline are excluded.
MODEL_INPUTS = ("review_body", "helpful_votes", "total_votes", "verified_purchase")

# The numeric features in vector order. The ratio is never null or negative here, because the
# assembler rejects nulls and naive Bayes rejects negative values.
NUMERIC_FEATURES = {
    "review_length": "length(review_body)",
    "word_count": "octet_length(review_body) - octet_length(replace(review_body, ' ')) + 1",
    "helpfulness_ratio": "if(total_votes > 0, greatest(helpful_votes / total_votes, 0), 0)",
    "is_verified": "if(verified_purchase = 'Y', 1, 0)",
}


class EmptyTrainingSetError(ValueError):
    """Raised when the training set has no rows."""

    def __init__(self) -> None:
        super().__init__(
            "No training rows are left after cleaning, sampling and splitting"
        )


def feature_column(name: str) -> str:
    """Return the column name that the pipeline uses for a numeric feature."""
    return f"feature_{name}"


def feature_names(num_buckets: int = NUM_BUCKETS) -> list[str]:
    """Return the feature names in vector order."""
    return [f"{BUCKET_PREFIX}{bucket}" for bucket in range(num_buckets)] + list(
        NUMERIC_FEATURES
    )


def default_stop_words() -> list[str]:
    """Return Spark's English stop words, which include "not" and "no"."""
    return StopWordsRemover.loadDefaultStopWords("english")


def build_term_count_stages(
    stop_words: Sequence[str], num_buckets: int = NUM_BUCKETS, use_bigrams: bool = False
) -> list[Transformer]:
    """Build stages that add the numeric features and the sparse, hashed ``term_counts`` vector.

    Bigrams, if enabled, keep their stop words and share the hash buckets with unigrams.
    """
    terms_sql = remove_stop_words_sql("tokens", stop_words)
    subquery = f"(SELECT *, {tokens_sql('review_body')} AS tokens FROM __THIS__)"
    if use_bigrams:
        terms_sql = f"concat({terms_sql}, {bigrams_sql('words')})"
        subquery = f"(SELECT *, array_remove(tokens, '') AS words FROM {subquery})"
    numeric_exprs = [
        f"{sql} AS {feature_column(name)}" for name, sql in NUMERIC_FEATURES.items()
    ]
    select_list = ", ".join([*numeric_exprs, f"{terms_sql} AS hashed_tokens"])
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM {subquery}"),
        HashingTF(
            inputCol="hashed_tokens", outputCol="term_counts", numFeatures=num_buckets
        ),
    ]


def build_tfidf_stages() -> list[IDF | Transformer]:
    """Build stages that add ``tf_idf`` and assemble the ``features`` vector.

    TF-IDF is the term count multiplied by ``ln((m + 1) / (d + 1))``.
    """
    input_cols = ["tf_idf", *map(feature_column, NUMERIC_FEATURES)]
    return [
        IDF(inputCol="term_counts", outputCol="tf_idf"),
        VectorAssembler(inputCols=input_cols, outputCol="features"),
    ]


def build_feature_pipeline(
    stop_words: Sequence[str], num_buckets: int = NUM_BUCKETS
) -> Pipeline:
    """Build an unfitted pipeline of all feature stages."""
    return Pipeline(
        stages=[
            *build_term_count_stages(stop_words, num_buckets),
            *build_tfidf_stages(),
        ]
    )


def fit_features(
    train: DataFrame, stop_words: Sequence[str], num_buckets: int = NUM_BUCKETS
) -> PipelineModel:
    """Fit only the feature pipeline, in one pass. If ``train`` is empty, all IDF weights are 0."""
    pipeline = build_feature_pipeline(stop_words, num_buckets)
    if not train.isEmpty():
        return pipeline.fit(spread(train))
    # IDF fails on an empty DataFrame, but assigns weight 0 to buckets below minDocFreq.
    (idf,) = (stage for stage in pipeline.getStages() if isinstance(stage, IDF))
    blank_review = create_small_dataframe(
        train.sparkSession, [{}], REVIEW_SCHEMA.toDDL()
    )
    return pipeline.fit(blank_review, {idf.minDocFreq: 1})


@dataclass(frozen=True)
class TrainingSet:
    """Vectorized training rows and the fitted stages that produced them.

    Attributes:
        steps: The fitted feature stages, from raw review to ``features``.
        rows: A materialized DataFrame of ``star_rating`` and ``features``.
        class_sizes: The row count for each sentiment present in the data.
    """

    steps: list[Transformer]
    rows: DataFrame
    class_sizes: dict[str, int]

    @property
    def size(self) -> int:
        return sum(self.class_sizes.values())


@dataclass(frozen=True)
class HashedReviews:
    """Reviews that are tokenized and hashed once, for reuse across training sets."""

    steps: list[Transformer]
    rows: DataFrame
    slots: int
    materialize: Materialize

    def training_set(self, condition: Column) -> TrainingSet:
        """Fit IDF on only the rows that match ``condition``, and vectorize those rows.

        ``condition`` may reference ``review_id`` and ``star_rating``. Raises
        ``EmptyTrainingSetError`` if no rows match.
        """
        train = self.rows.filter(condition)
        class_counts = class_sizes(train)
        if not class_counts:
            raise EmptyTrainingSetError
        tfidf_model = Pipeline(stages=build_tfidf_stages()).fit(train)
        # The assembler writes per-feature column metadata, which every task in every iteration
        # would have to deserialize. Materialize with only the vector size to avoid that cost.
        features = col("features").alias(
            "features", metadata={"ml_attr": {"num_attrs": self.slots}}
        )
        vectors = self.materialize(
            tfidf_model.transform(train).select("star_rating", features)
        )
        return TrainingSet([*self.steps, *tfidf_model.stages], vectors, class_counts)


@contextmanager
def counted_reviews(
    train: DataFrame, stop_words: Sequence[str], settings: TrainingSettings
) -> Iterator[HashedReviews]:
    """Yield training reviews with materialized term counts.

    Models fitted inside the context remain valid after it exits.
    """
    stages = build_term_count_stages(stop_words, settings.buckets, settings.bigrams)
    columns = [
        "review_id",
        "star_rating",
        "term_counts",
        *map(feature_column, NUMERIC_FEATURES),
    ]
    term_counts = PipelineModel(stages).transform(spread(train)).select(*columns)
    num_features = settings.buckets + len(NUMERIC_FEATURES)
    with scratch_tables(train.sparkSession) as materialize:
        yield HashedReviews(stages, materialize(term_counts), num_features, materialize)
