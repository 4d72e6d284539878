"""Word statistics for review bodies.

Word frequencies are highly skewed, so all operators here aggregate map-side before shuffling. A
*token* is an element of the tokenized body that the models use, and may be empty; a *term* is a
non-empty token that isn't a stop word.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from starsift.functions.columns import (
    with_pushdown_barrier,
    lane,
    explode_structs,
    record,
)
from starsift.functions.reviews import SENTIMENTS
from starsift.functions.text import bigrams, not_in_sql, tokens, words
from starsift.functions.vectors import first_index
from starsift.operators.ranking import top_n_per_group
from starsift.settings import NUM_BUCKETS

# A theta sketch of 2^14 hashes is exact up to that many terms, with 0.8% standard error beyond.
_SKETCH_BITS = 14
_TOP_TOKEN_COLUMNS = ("first_token", "second_token", "third_token")


def count_tokens(
    reviews: DataFrame, stop_words: Sequence[str], num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Return the occurrence count and hash bucket of each distinct token, excluding stop words."""
    token_counts = (
        reviews.select(explode(tokens()).alias("token"))
        .filter(not_in_sql("token", stop_words))
        .groupBy("token")
        .agg(count("*").alias("occurrences"))
    )
    # SQL's hash() pads its input differently, so only HashingTF reproduces the models' buckets.
    hashing_tf = HashingTF(
        inputCol="alone", outputCol="vector", numFeatures=num_buckets
    )
    hashed = hashing_tf.transform(token_counts.withColumn("alone", array("token")))
    bucket = with_pushdown_barrier(first_index("vector")).alias("bucket")
    return hashed.select(bucket, "token", "occurrences")


def summarize_bucket_collisions(token_counts: DataFrame) -> DataFrame:
    """Return each bucket's distinct token count and top token from ``count_tokens`` output."""
    top_entry = F.min(record(rarity=-col("occurrences"), token="token"))
    return token_counts.groupBy("bucket").agg(
        count("*").alias("distinct_tokens"),
        F.sum("occurrences").alias("occurrences"),
        top_entry["token"].alias("top_token"),
        (F.max("occurrences") / F.sum("occurrences")).alias("top_share"),
    )


def explain_buckets(importances: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Join each bucket in the importance reports to its top three tokens from ``count_tokens``."""
    bucket_importances = (
        importances.filter(col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(
            count_distinct("run_id").alias("run_count"),
            avg("importance").alias("mean_importance"),
        )
    )
    return bucket_importances.join(
        _top_tokens_by_bucket(token_counts), "bucket", "left"
    ).fillna({"occurrences": 0})


def explain_coefficients(coefficients: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Rank the buckets from ``count_tokens`` by absolute ``effect`` and list their top tokens.

    The effect is the change in log odds for one standard deviation of the bucket's feature. There
    is one row per bucket, so the unpartitioned window is bounded by the model's feature count.
    """
    bucket_coefficients = coefficients.join(
        _top_tokens_by_bucket(token_counts), col("slot") == col("bucket")
    )
    effect = col("coefficient") * col("feature_stddev")
    rank_window = Window.orderBy(F.abs(effect).desc(), "bucket")
    return bucket_coefficients.select(
        "bucket",
        row_number().over(rank_window).alias("strength_rank"),
        "coefficient",
        "feature_stddev",
        effect.alias("effect"),
        "occurrences",
        *_TOP_TOKEN_COLUMNS,
    )


def _top_tokens_by_bucket(token_counts: DataFrame) -> DataFrame:
    # Hashing distributes distinct tokens evenly, so partitioning by bucket doesn't cause skew.
    rank_window = Window.partitionBy("bucket").orderBy(desc("occurrences"), "token")
    ranked_cols = enumerate(_TOP_TOKEN_COLUMNS, start=1)
    return (
        token_counts.withColumn("place", row_number().over(rank_window))
        .groupBy("bucket")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            *(
                F.max(when(col("place") == i, col("token"))).alias(name)
                for i, name in ranked_cols
            ),
        )
    )


def bigram_counts(usable_reviews: DataFrame) -> DataFrame:
    """Count each bigram's total occurrences and the reviews containing it per sentiment.

    Stop words are kept to preserve negations such as "not good".
    """
    # Sorting makes duplicate bigrams in a review adjacent, so the first occurrence can be found
    # without a row ID or a shuffle. The outer explode stops Catalyst computing the array twice.
    exploded_bigrams = (
        usable_reviews.select("sentiment", words().alias("words"))
        .select("sentiment", sort_array(bigrams("words")).alias("pairs"))
        .select("*", posexplode_outer("pairs").alias("position", "bigram"))
        .filter(col("bigram").isNotNull())
    )
    is_duplicate = get("pairs", col("position") - 1).eqNullSafe(col("bigram"))
    occurrences = exploded_bigrams.select(
        "bigram", when(~is_duplicate, col("sentiment")).alias("sentiment")
    )
    return occurrences.groupBy("bigram").agg(
        count("*").alias("occurrences"),
        *(
            count_if(col("sentiment") == name).alias(f"{name}_reviews")
            for name in SENTIMENTS
        ),
    )


def find_distinctive_terms(
    usable_reviews: DataFrame,
    stop_words: Sequence[str],
    limit: int = 50,
    min_reviews: int = 20,
) -> DataFrame:
    """Return each sentiment's top terms, ranked by the share of their reviews with that sentiment.

    Terms in fewer than ``min_reviews`` reviews are excluded because their shares are unreliable.
    """
    review_counts = (
        _explode_terms(
            usable_reviews, array_distinct(tokens()), stop_words, "sentiment"
        )
        .groupBy("term")
        .agg(
            count("*").alias("all_reviews"),
            *(count_if(col("sentiment") == name).alias(name) for name in SENTIMENTS),
        )
    )
    candidates = (
        review_counts.filter(col("all_reviews") >= min_reviews)
        .unpivot(
            ["term", "all_reviews"], list(SENTIMENTS), "sentiment", "sentiment_reviews"
        )
        .filter(col("sentiment_reviews") > 0)
        .withColumn("sentiment_share", col("sentiment_reviews") / col("all_reviews"))
    )
    order_by = [desc("sentiment_share"), desc("sentiment_reviews"), "term"]
    return top_n_per_group(
        candidates, ["sentiment"], order_by, limit, "term_rank"
    ).select(
        "sentiment",
        "term_rank",
        "term",
        "sentiment_reviews",
        "all_reviews",
        "sentiment_share",
    )


def estimate_vocabulary_size(
    reviews: DataFrame, stop_words: Sequence[str], num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Estimate the distinct term count per category and overall, shuffling only sketches.

    A merged theta sketch keeps the smallest hashes of the set, so the estimate doesn't depend on
    row order, partitioning or duplicates.
    """
    sketches = (
        _explode_terms(reviews, tokens(), stop_words, "product_category")
        .groupBy("product_category", lane().alias("lane"))
        .agg(
            count("*").alias("occurrences"),
            theta_sketch_agg("term", _SKETCH_BITS).alias("sketch"),
        )
    )
    scopes = explode_structs(
        record(scope=lit("category"), product_category="product_category"),
        record(scope=lit("all"), product_category=lit(None)),
    )
    estimate = theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS))
    return (
        sketches.select(scopes, "occurrences", "sketch")
        .groupBy("scope", "product_category")
        .agg(F.sum("occurrences").alias("occurrences"), estimate.alias("approx_terms"))
        .withColumn("terms_per_bucket", col("approx_terms") / num_buckets)
    )


def find_frequent_terms(
    usable_reviews: DataFrame, stop_words: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find the terms that make up at least ``min_share`` of a sentiment's term occurrences.

    Counts come from a frequent-items sketch, so the vocabulary is never shuffled. The sketch never
    undercounts, and overcounts by less than ``min_share / 5`` of all occurrences. There are no
    false negatives, but a few terms just below the threshold may be included.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    sketch = call_function("approx_top_k_accumulate", "term", lit(max_items_tracked))
    merged_sketch = call_function(
        "approx_top_k_combine", "sketch", lit(max_items_tracked)
    )
    estimates = call_function("approx_top_k_estimate", "sketch", lit(top_k))
    return (
        _explode_terms(usable_reviews, tokens(), stop_words, "sentiment")
        .groupBy("sentiment", lane().alias("lane"))
        .agg(count("*").alias("occurrences"), sketch.alias("sketch"))
        .groupBy("sentiment")
        .agg(
            F.sum("occurrences").alias("total_occurrences"),
            merged_sketch.alias("sketch"),
        )
        .select("*", inline(estimates).alias("term", "approx_occurrences"))
        .filter(col("approx_occurrences") / col("total_occurrences") >= min_share)
        .select("sentiment", "term", "total_occurrences", "approx_occurrences")
    )


def _explode_terms(
    reviews: DataFrame, token_array: Column, stop_words: Sequence[str], group_col: str
) -> DataFrame:
    occurrences = reviews.select(group_col, explode(token_array).alias("term"))
    return occurrences.filter(not_in_sql("term", ["", *stop_words]))
