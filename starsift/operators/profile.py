"""Exploratory statistics for the reviews table.

Unless stated otherwise, statistics are computed on the raw rows: duplicates are included, a null
body has length 0, and a review without a rating is treated as neutral.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    posexplode,
    sort_array,
    try_divide,
    when,
)

from starsift.functions.columns import ColumnOrName, as_column, explode_structs, record
from starsift.functions.reviews import SENTIMENTS, sentiment_label
from starsift.functions.text import nonblank_word_count, review_length
from starsift.operators.prepare import prepare_reviews
from starsift.sources.tables import REVIEW_COLUMNS

LENGTH_BINS = 60
LENGTH_CAP = 2_000
PERCENTILES = (25, 50, 75, 90, 99)


def table_overview(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, plus the table dimensions."""
    fields = df.schema.fields
    counts = df.agg(
        array(*(count(field.name) for field in fields)).alias("filled"),
        count("*").alias("total_rows"),
    )
    position = col("position")
    return counts.select(
        "total_rows", posexplode("filled").alias("position", "filled")
    ).select(
        lit([field.name for field in fields])[position].alias("column_name"),
        (position + 1).alias("column_no"),
        lit([field.dataType.simpleString() for field in fields])[position].alias(
            "data_type"
        ),
        col("filled").alias("non_null_rows"),
        "total_rows",
        lit(len(fields)).alias("total_columns"),
    )


def count_missing_values(df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` columns with the most nulls, breaking ties by name."""
    null_counts = df.agg(
        *((count("*") - count(name)).alias(name) for name in df.columns)
    )
    ranked = _rank_columns(null_counts).toDF("missing_rank", "column_name", "null_rows")
    return ranked.filter(col("missing_rank") <= limit)


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews by star rating, excluding null ratings."""
    rated_reviews = reviews.filter(col("star_rating").isNotNull())
    return rated_reviews.groupBy("star_rating").agg(_review_count())


def compute_sentiment_distribution(reviews: DataFrame) -> DataFrame:
    """Return each sentiment's review count, share (rounded to 3 decimals) and rank by count."""
    counts = reviews.agg(
        count("*").alias("total"),
        *(count_if(sentiment_label() == name).alias(name) for name in SENTIMENTS),
    )
    review_count = col("count")
    return (
        _rank_columns(counts, "total")
        .filter(review_count > 0)
        .select(
            col("name").alias("sentiment"),
            review_count.alias("review_count"),
            bround(review_count / col("total"), 3).alias("review_share"),
            col("rank").alias("share_rank"),
        )
    )


def compute_length_histogram(
    reviews: DataFrame, bins: int = LENGTH_BINS, cap: int = LENGTH_CAP
) -> DataFrame:
    """Count reviews shorter than ``cap`` by sentiment and length bin, with each bin's bounds."""

    def bin_lower_bound(bin_index: Column) -> Column:
        return ceil(bin_index.cast("bigint") * cap / bins).cast("int")

    bin_index = col("length_bin")
    counts = _group_by_sentiment(reviews, _length_bin(bins, cap)).agg(_review_count())
    return counts.filter(bin_index < bins).select(
        "sentiment",
        bin_index,
        bin_lower_bound(bin_index).alias("min_length"),
        (bin_lower_bound(bin_index + 1) - 1).alias("max_length"),
        "review_count",
    )


def compute_length_by_sentiment(reviews: DataFrame) -> DataFrame:
    """Compute the mean length and word count per sentiment, rounded to 1 decimal."""
    return _group_by_sentiment(reviews).agg(
        _review_count(),
        bround(avg(review_length()), 1).alias("mean_length"),
        bround(avg(nonblank_word_count()), 1).alias("mean_words"),
    )


def compute_length_quantiles(
    reviews: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute review length percentiles per category and sentiment.

    Review length has low cardinality regardless of row count, so a frequency table takes no more
    memory than a quantile sketch and gives exact percentiles.
    """
    counts = _group_by_sentiment(
        reviews, "product_category", review_length().alias("length")
    ).count()
    group_window = Window.partitionBy("product_category", "sentiment")
    return (
        counts.withColumns(
            {
                "review_count": F.sum("count").over(group_window),
                "up_to_here": F.sum("count").over(group_window.orderBy("length")),
            }
        )
        .withColumn("quantile_pct", explode(lit(list(percentiles))))
        .filter(col("up_to_here") * 100 >= col("review_count") * col("quantile_pct"))
        .groupBy("product_category", "sentiment", "quantile_pct", "review_count")
        .agg(F.min("length").alias("approx_length"))
    )


def compute_verified_distribution(reviews: DataFrame) -> DataFrame:
    """Count each raw ``verified_purchase`` value and compute its share of the non-null rows."""
    non_null_reviews = reviews.filter(col("verified_purchase").isNotNull())
    counts = non_null_reviews.groupBy("verified_purchase").agg(_review_count())
    total = counts.select(F.sum("review_count")).scalar()
    return counts.withColumn("review_share", bround(col("review_count") / total, 3))


def compute_votes_by_sentiment(reviews: DataFrame) -> DataFrame:
    """Average helpful and total votes per sentiment to 2 decimals, ignoring nulls per column."""
    return _group_by_sentiment(reviews).agg(
        _review_count(),
        bround(avg("helpful_votes"), 2).alias("mean_helpful_votes"),
        bround(avg("total_votes"), 2).alias("mean_total_votes"),
    )


def profile_categories(reviews: DataFrame) -> DataFrame:
    """Compute counts and numeric feature means of usable reviews by category and sentiment."""
    prepared = prepare_reviews(reviews, "product_category")
    category_total = F.sum(count("*")).over(Window.partitionBy("product_category"))
    return prepared.groupBy("product_category", "sentiment").agg(
        _review_count(),
        (count("*") / category_total).alias("category_share"),
        avg("review_length").alias("mean_length"),
        avg("word_count").alias("mean_word_count"),
        avg("helpfulness_ratio").alias("mean_helpfulness"),
        avg("is_verified").alias("verified_share"),
    )


def build_profile_report(reviews: DataFrame) -> DataFrame:
    """Build the full profile in long format: ``section``, ``item`` and an unrounded ``figure``.

    A single scan pre-aggregates the reviews by rating, verified flag and length bin. Each partial
    aggregate then contributes to the numerator and denominator of every metric that depends on it.
    """
    partial_aggs = reviews.groupBy(
        "star_rating", "verified_purchase", _length_bin()
    ).agg(
        count("*").alias("rows"),
        F.sum(review_length()).alias("length"),
        F.sum(nonblank_word_count()).alias("words"),
        F.sum("helpful_votes").alias("helpful_votes"),
        F.sum("total_votes").alias("total_votes"),
        *(count(name).alias(f"filled_{name}") for name in REVIEW_COLUMNS),
    )
    contributions = partial_aggs.select(_report_terms()).filter(col("item").isNotNull())
    fixed_items = reviews.sparkSession.range(1, numPartitions=1).select(
        _fixed_report_items()
    )
    totals = (
        contributions.unionByName(fixed_items)
        .groupBy("section", "item")
        .agg(F.sum("amount").alias("amount"), F.sum("divisor").alias("divisor"))
    )
    section_total = F.sum("amount").over(Window.partitionBy("section"))
    divisor = when(col("section").endswith("_share"), section_total).otherwise(
        coalesce("divisor", lit(1))
    )
    return totals.select(
        "section", "item", try_divide("amount", divisor).alias("figure")
    )


def _report_terms() -> Column:
    sentiment = sentiment_label()
    row_count = col("rows")
    bin_index = col("length_bin")
    bin_name = when(
        bin_index < LENGTH_BINS, concat_ws(":", sentiment, bin_index.cast("string"))
    )
    return explode_structs(
        _term("shape", lit("rows"), row_count),
        *(
            _term("missing", lit(name), row_count - col(f"filled_{name}"))
            for name in REVIEW_COLUMNS
        ),
        _term("rating", col("star_rating").cast("string"), row_count),
        _term("verified_share", "verified_purchase", row_count),
        _term("length_bin", bin_name, row_count),
        _term("sentiment_share", sentiment, row_count),
        _term("mean_length", sentiment, "length", row_count),
        _term("mean_words", sentiment, "words", row_count),
        _term("mean_helpful_votes", sentiment, "helpful_votes", "filled_helpful_votes"),
        _term("mean_total_votes", sentiment, "total_votes", "filled_total_votes"),
    )


def _fixed_report_items() -> Column:
    """Return the report items that are always present, even for an empty table."""
    zero = lit(0)
    return explode_structs(
        _term("shape", lit("rows"), zero),
        _term("shape", lit("columns"), lit(len(REVIEW_COLUMNS))),
        *(_term("missing", lit(name), zero) for name in REVIEW_COLUMNS),
    )


def _term(
    section: str,
    item: ColumnOrName,
    amount: ColumnOrName,
    divisor: ColumnOrName | None = None,
) -> Column:
    divisor = lit(None) if divisor is None else as_column(divisor)
    return record(section=lit(section), item=item, amount=amount, divisor=divisor)


def _rank_columns(counts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot one row to ``rank``, ``name`` and ``count``, by descending count and then name."""
    count_cols = counts.drop(*passthrough_cols).columns
    entries = array(
        *(record(negated=-col(name), name=lit(name)) for name in count_cols)
    )
    return counts.select(*passthrough_cols, posexplode(sort_array(entries))).select(
        *passthrough_cols,
        (col("pos") + 1).alias("rank"),
        "col.name",
        (-col("col.negated")).alias("count"),
    )


def _length_bin(bins: int = LENGTH_BINS, cap: int = LENGTH_CAP) -> Column:
    """Return the body's zero-based length bin, or ``bins`` for lengths of ``cap`` or more."""
    capped_length = least(review_length(), lit(cap)).cast("bigint")
    return floor(capped_length * bins / cap).cast("int").alias("length_bin")


def _group_by_sentiment(reviews: DataFrame, *extra_keys: ColumnOrName) -> GroupedData:
    return reviews.groupBy(sentiment_label().alias("sentiment"), *extra_keys)


def _review_count() -> Column:
    return count("*").alias("review_count")
