"""Word embeddings learned from co-occurrence counts, and a classifier on mean-pooled vectors.

Each term is represented by its positive pointwise mutual information (PPMI) with groups of context
terms, and PCA reduces that representation to a dense vector. Skip-gram training factorises a
similar matrix (Levy and Goldberg, 2014). Spark's ``Word2Vec`` collects the whole vocabulary on the
driver and broadcasts it to every task; here it stays a distributed table, and the result doesn't
depend on partitioning.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import PCA, Normalizer, SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    ln,
    monotonically_increasing_id,
    octet_length,
    pmod,
    transform,
    try_divide,
    zip_with,
)

from starsift.execution import spread
from starsift.functions.columns import with_pushdown_barrier
from starsift.functions.text import remove_stop_words_sql, tokens_sql
from starsift.models.estimators import MAX_ITERATIONS, limit_training_partitions
from starsift.models.features import EmptyTrainingSetError
from starsift.models.scoring import score_binary
from starsift.settings import REG_PARAM
from starsift.sources.saved_models import load_model, save_model
from starsift.sources.storage import Materialize, scratch_tables, write_table

DIMENSIONS = 50
MIN_OCCURRENCES = 5
WINDOW = 3
CONTEXT_GROUPS = 256

# Size limits for the broadcast vectors: about 13 MB at the default number of dimensions.
BROADCAST_TERMS = 50_000
_BROADCAST_TERM_BYTES = 64
# An extra slot after the context groups that counts occurrences of the term itself.
_SELF_CONTEXT = CONTEXT_GROUPS
_NUM_CONTEXTS = CONTEXT_GROUPS + 1


@dataclass(frozen=True)
class EmbeddingModel:
    """Word vectors and a logistic regression model fitted on their per-review means.

    Attributes:
        tokenizer: Splits a review body into ``terms``.
        vectors: Word vectors in the schema returned by ``learn_word_vectors``.
        classifier: Scores a review's mean vector.
    """

    tokenizer: SQLTransformer
    vectors: DataFrame
    classifier: LogisticRegressionModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EmbeddingModel":
        """Load a model saved by ``train_embedding_model``."""
        tokenizer, classifier = load_model(spark, f"{path}/stages").stages
        return cls(tokenizer, spark.read.parquet(f"{path}/vectors"), classifier)

    def score(self, reviews: DataFrame, path: str) -> DataFrame:
        """Score the reviews, then write and return them with ``known_terms`` and predictions."""
        with scratch_tables(reviews.sparkSession) as materialize:
            tokenized_df = _tokenize_with_row_id(reviews, self.tokenizer, materialize)
            features_df = _with_mean_vectors(
                tokenized_df, self.vectors, self.classifier.numFeatures
            )
            return write_table(
                score_binary(self.classifier, features_df).drop("features"), path
            )


def learn_word_vectors(
    reviews: DataFrame,
    stop_words: Sequence[str],
    path: str,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Write and return ``term``, ``occurrences`` and ``vector`` for sufficiently frequent terms."""
    tokenized_df = _with_terms(
        reviews.select("review_body"), _build_tokenizer(stop_words)
    )
    with scratch_tables(reviews.sparkSession) as materialize:
        return write_table(
            _compute_word_vectors(tokenized_df, dimensions, materialize), path
        )


def train_embedding_model(
    train: DataFrame, stop_words: Sequence[str], path: str, dimensions: int = DIMENSIONS
) -> EmbeddingModel:
    """Train word vectors and then a classifier on labelled reviews, and save both to ``path``."""
    if train.isEmpty():
        raise EmptyTrainingSetError
    tokenizer = _build_tokenizer(stop_words)
    with scratch_tables(train.sparkSession) as materialize:
        tokenized_df = _tokenize_with_row_id(
            train.select("label", "review_body"), tokenizer, materialize
        )
        vectors = write_table(
            _compute_word_vectors(tokenized_df, dimensions, materialize),
            f"{path}/vectors",
        )
        features_df = materialize(_with_mean_vectors(tokenized_df, vectors, dimensions))
        estimator = LogisticRegression(maxIter=MAX_ITERATIONS, regParam=REG_PARAM)
        classifier = estimator.fit(
            limit_training_partitions(features_df, features_df.count())
        )
    save_model(
        train.sparkSession, PipelineModel([tokenizer, classifier]), f"{path}/stages"
    )
    return EmbeddingModel(tokenizer, vectors, classifier)


def _build_tokenizer(stop_words: Sequence[str]) -> SQLTransformer:
    terms_sql = remove_stop_words_sql(tokens_sql("review_body"), ["", *stop_words])
    return SQLTransformer(statement=f"SELECT *, {terms_sql} AS terms FROM __THIS__")


def _with_terms(reviews: DataFrame, tokenizer: SQLTransformer) -> DataFrame:
    """Replace ``review_body`` with the ``terms`` array."""
    return tokenizer.transform(spread(reviews)).drop("review_body")


def _tokenize_with_row_id(
    reviews: DataFrame, tokenizer: SQLTransformer, materialize: Materialize
) -> DataFrame:
    """Tokenize reviews and add a ``row_id``, materialized to keep it stable across task retries."""
    row_id = monotonically_increasing_id()
    return materialize(_with_terms(reviews, tokenizer).withColumn("row_id", row_id))


def _compute_word_vectors(
    tokenized_df: DataFrame, dimensions: int, materialize: Materialize
) -> DataFrame:
    counts_df = materialize(_context_counts(tokenized_df))
    if len(counts_df.select("term").take(2)) < 2:
        # With fewer than two terms there is no variance, so PCA has no components to find.
        zero_vector = array_repeat(lit(0).cast("float"), dimensions)
        return counts_df.select("term", "occurrences", zero_vector.alias("vector"))
    ppmi_df = materialize(_compute_ppmi(counts_df))
    stages = [
        Normalizer(inputCol="association", outputCol="direction"),
        PCA(k=dimensions, inputCol="direction", outputCol="components"),
    ]
    projected_df = Pipeline(stages=stages).fit(ppmi_df).transform(ppmi_df)
    vector = vector_to_array(col("components"), "float32").alias("vector")
    return projected_df.select("term", "occurrences", vector)


def _context_counts(tokenized_df: DataFrame) -> DataFrame:
    """Count each frequent term's co-occurrences with each context group within the window.

    Hashing the context terms into a fixed number of groups bounds the size of every term's row.
    """

    def select_frequent_terms(terms: pa.Array, totals: np.ndarray) -> pa.RecordBatch:
        frequent_idx = np.flatnonzero(totals[:, _SELF_CONTEXT] >= MIN_OCCURRENCES)
        offsets = CONTEXT_GROUPS * np.arange(len(frequent_idx) + 1)
        counts = pa.ListArray.from_arrays(
            offsets, totals[frequent_idx, :_SELF_CONTEXT].ravel()
        )
        columns = [
            terms.take(frequent_idx),
            totals[frequent_idx, _SELF_CONTEXT],
            counts,
        ]
        return pa.record_batch(columns, ["term", "occurrences", "counts"])

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Carry over each batch's last term, since its rows may continue in the next batch.
        last_term = last_totals = None
        for batch in batches:
            terms = batch["term"].dictionary_encode()
            term_idx = np.repeat(
                terms.indices.to_numpy(), batch["counts"].value_lengths().to_numpy()
            )
            flat_idx = (
                term_idx.astype(np.int64) * _NUM_CONTEXTS
                + batch["contexts"].flatten().to_numpy()
            )
            totals = np.zeros((len(terms.dictionary), _NUM_CONTEXTS), np.int64)
            np.add.at(
                totals.ravel(),
                flat_idx,
                batch["counts"].flatten().to_numpy().astype(np.int64),
            )
            if last_term is not None and last_term.equals(terms.dictionary[:1]):
                totals[:1] += last_totals
            elif last_term is not None:
                yield select_frequent_terms(last_term, last_totals)
            yield select_frequent_terms(terms.dictionary[:-1], totals[:-1])
            last_term = terms.dictionary[-1:]
            last_totals = totals[-1:]
        if last_term is not None:
            yield select_frequent_terms(last_term, last_totals)

    partial_counts = (
        _batch_context_counts(tokenized_df)
        .repartition("term")
        .sortWithinPartitions("term")
    )
    return partial_counts.mapInArrow(
        merge_counts, "term string, occurrences bigint, counts array<bigint>"
    )


def _batch_context_counts(tokenized_df: DataFrame) -> DataFrame:
    """Return one row per term per batch, with the observed ``contexts`` and their ``counts``.

    Pre-aggregating within each batch avoids emitting a Spark row for every co-occurring pair.
    """

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch["terms"].flatten().dictionary_encode()
            groups = batch["groups"].flatten().to_numpy()
            review_idx = batch["terms"].value_parent_indices().to_numpy()
            term_offsets = terms.indices.to_numpy().astype(np.int64) * _NUM_CONTEXTS
            pair_keys = [term_offsets + _SELF_CONTEXT]
            for distance in range(1, WINDOW + 1):
                same_review = review_idx[:-distance] == review_idx[distance:]
                pair_keys.append(
                    (term_offsets[:-distance] + groups[distance:])[same_review]
                )
                pair_keys.append(
                    (term_offsets[distance:] + groups[:-distance])[same_review]
                )
            unique_keys, counts = np.unique(
                np.concatenate(pair_keys), return_counts=True
            )
            offsets = unique_keys.searchsorted(
                _NUM_CONTEXTS * np.arange(len(terms.dictionary) + 1)
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (
                    (unique_keys % _NUM_CONTEXTS).astype(np.int16),
                    counts.astype(np.int32),
                )
            ]
            yield pa.record_batch(
                [terms.dictionary, *list_arrays], ["term", "contexts", "counts"]
            )

    groups = transform("terms", lambda term: pmod(F.hash(term), lit(CONTEXT_GROUPS)))
    schema = "term string, contexts array<smallint>, counts array<int>"
    return tokenized_df.select("terms", groups.alias("groups")).mapInArrow(
        count_contexts, schema
    )


def _compute_ppmi(counts_df: DataFrame) -> DataFrame:
    """Convert each term's co-occurrence counts to positive pointwise mutual information."""
    (totals,) = counts_df.select(Summarizer.sum(array_to_vector(col("counts")))).first()
    context_probs = lit(totals.toArray() / max(totals.norm(1), 1))

    def to_ppmi(count: Column, context_prob: Column) -> Column:
        return ln(
            greatest(try_divide(count, col("neighbours") * context_prob), lit(1.0))
        )

    neighbour_count = aggregate("counts", lit(0.0), lambda total, count: total + count)
    ppmi_vector = array_to_vector(zip_with("counts", context_probs, to_ppmi))
    # The barrier's generator prevents Spark from recomputing the sum for every array element.
    return counts_df.withColumn(
        "neighbours", with_pushdown_barrier(neighbour_count)
    ).select("term", "occurrences", ppmi_vector.alias("association"))


def _with_mean_vectors(
    tokenized_df: DataFrame, vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Replace ``terms`` with ``known_terms`` and ``features`` (the mean vector, or zero if none).

    Vectors for the most frequent terms are broadcast. Only the rarer terms need a shuffle join,
    and they are too infrequent to be hot keys.
    """
    short_terms_df = vectors.filter(octet_length("term") <= _BROADCAST_TERM_BYTES)
    common_df = short_terms_df.orderBy(desc("occurrences"), "term").limit(
        BROADCAST_TERMS
    )
    rare_df = (
        tokenized_df.select("row_id", explode("terms").alias("term"))
        .join(broadcast(common_df), "term", "left_anti")
        .join(vectors, "term")
        .repartition("row_id")
        .groupBy("row_id")
        .agg(collect_list("vector").alias("rare_vectors"))
    )
    mean_vector_udf = _make_mean_vector_fn(common_df.toArrow(), dimensions)
    features = array_to_vector(col("mean.vector"))
    return (
        tokenized_df.join(rare_df, "row_id", "left")
        .withColumn("mean", mean_vector_udf("terms", "rare_vectors"))
        .withColumns({"known_terms": col("mean.known"), "features": features})
        .drop("row_id", "terms", "rare_vectors", "mean")
    )


def _make_mean_vector_fn(
    common_table: pa.Table, dimensions: int
) -> Callable[[str, str], Column]:
    """Build a UDF mapping a review's terms and rare-term vectors to a vector count and mean."""
    common_terms = common_table["term"].combine_chunks()
    common_vectors = common_table["vector"].combine_chunks().flatten().to_numpy()
    common_components = common_vectors.reshape(-1, dimensions).T.copy()

    @arrow_udf("known int, vector array<double>")
    def average_vectors(terms: pa.Array, rare_vectors: pa.Array) -> pa.Array:
        vocab_idx = pc.index_in(terms.flatten(), common_terms)
        common_review_idx = (
            terms.value_parent_indices().filter(vocab_idx.is_valid()).to_numpy()
        )
        review_idx = np.r_[
            common_review_idx, rare_vectors.value_parent_indices().to_numpy()
        ]
        vocab_idx = vocab_idx.drop_null().to_numpy().astype(np.int64)
        rare_components = (
            rare_vectors.flatten().flatten().to_numpy().reshape(-1, dimensions).T
        )
        sums = [
            np.bincount(
                review_idx,
                np.concatenate([common.take(vocab_idx), rare], dtype=float),
                len(terms),
            )
            for common, rare in zip(common_components, rare_components)
        ]
        known_counts = np.bincount(review_idx, minlength=len(terms))
        means = np.column_stack(sums) / np.maximum(known_counts, 1)[:, None]
        vector = pa.ListArray.from_arrays(
            dimensions * np.arange(len(terms) + 1), means.ravel()
        )
        return pa.StructArray.from_arrays(
            [known_counts.astype(np.int32), vector], ["known", "vector"]
        )

    return average_vectors
