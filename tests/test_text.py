from collections import Counter

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, concat, lit

from starsift.functions import text
from starsift.functions.vectors import explode_vector
from starsift.models.features import default_stop_words
from starsift.operators import terms
from starsift.operators.prepare import filter_usable_reviews
from starsift.plans import vocabulary
from tests.support import make_df, review, read_table_rows, extract_terms


def evaluate(spark, body, *columns):
    return tuple(
        make_df(spark, "reviews", [review(body=body)]).select(*columns).first()
    )


@pytest.mark.parametrize(
    ("body", "length", "spaced", "nonblank", "tokens"),
    [
        ("Not  GOOD! ", 11, 4, 2, ["not", "", "good!"]),
        (" a\tb\nc", 6, 2, 3, ["", "a", "b", "c"]),
        ("   ", 3, 4, 0, []),
        ("a\u00a0b", 3, 1, 2, ["a\u00a0b"]),
        ("😀 ok", 4, 2, 2, ["😀", "ok"]),
        ("", 0, 1, 0, []),
        (None, 0, None, 0, []),
    ],
)
def test_length_word_counts_and_tokens(spark, body, length, spaced, nonblank, tokens):
    columns = (
        text.review_length(),
        text.word_count(),
        text.nonblank_word_count(),
        text.tokens(),
    )
    assert evaluate(spark, body, *columns) == (length, spaced, nonblank, tokens)


def test_tokens_match_spark_ml_tokenizer(spark, odd_dir):
    reviews = spark.read.parquet(f"{odd_dir}/reviews.parquet").filter(
        "review_body <> ''"
    )
    tokenized = Tokenizer(inputCol="review_body", outputCol="stock").transform(reviews)
    assert tokenized.filter(col("stock") != text.tokens()).isEmpty()


def test_case_conversion_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr"))
    try:
        columns = text.tokens(), text.capitalised(lit("iÉI"))
        assert evaluate(spark, "LID ΟΔΟΣ", *columns) == (["lid", "οδος"], "Iéi")
    finally:
        locale.setDefault(original_locale)


def test_stop_words_match_only_whole_tokens(spark):
    (filtered_tokens,) = evaluate(
        spark, "Not  good, NOT, not good", text.tokenize_without_stop_words(["not"])
    )
    assert filtered_tokens == ["", "good,", "not,", "good"]


def test_stop_words_support_special_characters(spark):
    special_words = [
        "it's",
        "')",
        "back\\",
        "\\n",
        "${env:home}",
        '"',
        "%_",
        "--",
        "/*",
        "?",
        ":x",
        "é😀",
    ]
    body = " ".join([*special_words, "stays"])
    assert evaluate(spark, body, text.tokenize_without_stop_words(special_words)) == (
        ["stays"],
    )


def test_default_stop_words_match_standard_english_list(spark, stop_words):
    assert set(default_stop_words()) == set(stop_words)


def test_tokens_hash_to_expected_buckets(spark):
    counts = terms.count_tokens(
        make_df(spark, "reviews", [review(body="Great  good ÉTÉ")]), []
    )
    buckets = {row.token: row.bucket for row in counts.collect()}
    assert buckets == {"great": 750, "good": 6168, "": 3372, "été": 3461}


def test_explode_vector_handles_sparse_and_dense_vectors(spark):
    vectors = [
        (Vectors.sparse(9, {7: 2.0}),),
        (Vectors.dense(0.0, 3.0),),
        (Vectors.sparse(9, {}),),
    ]
    entries = (
        spark.createDataFrame(vectors, ["v"]).select(explode_vector("v")).collect()
    )
    assert sorted(map(tuple, entries)) == [(0, 0.0), (1, 3.0), (7, 2.0)]


def test_vocabulary_size_is_exact_for_small_vocabularies(spark, odd_dir, stop_words):
    counts_by_group = {}
    for row in read_table_rows(odd_dir, "reviews"):
        for term in extract_terms(row["review_body"], {*stop_words, "meh"}):
            for key in (("all", None), ("category", row["product_category"])):
                counts_by_group.setdefault(key, Counter())[term] += 1
    rows = vocabulary.approx_vocabulary_size(spark, odd_dir).collect()
    assert {row[:2]: row[2:] for row in rows} == {
        key: (counts.total(), len(counts), len(counts) / 10_000)
        for key, counts in counts_by_group.items()
    }


def test_large_vocabulary_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    reviews = spark.range(150_000).select(
        concat(lit("w"), "id").alias("review_body"), lit("c").alias("product_category")
    )
    estimates = {
        row.approx_terms
        for df in (reviews.coalesce(1), reviews.union(reviews).repartition(7))
        for row in terms.estimate_vocabulary_size(df, []).collect()
    }
    assert list(estimates) == [pytest.approx(150_000, rel=0.03)]


def assert_frequent_terms(rows, exact_counts):
    total = exact_counts.total()
    approx_counts = {row.term: row.approx_occurrences for row in rows}
    assert {row.total_occurrences for row in rows} == {total}
    assert {term for term, n in exact_counts.items() if n >= 0.002 * total} <= set(
        approx_counts
    )
    for term, estimate in approx_counts.items():
        assert (
            0.001 * total
            <= exact_counts[term]
            <= estimate
            <= exact_counts[term] + 0.0004 * total
        )


def test_frequent_terms_per_sentiment(spark, odd_dir, stop_words):
    reviews = filter_usable_reviews(
        spark.read.parquet(f"{odd_dir}/reviews.parquet")
    ).collect()
    rows = vocabulary.approx_frequent_terms(spark, odd_dir).collect()
    for sentiment in ("positive", "neutral", "negative"):
        bodies = " ".join(
            row.review_body for row in reviews if row.sentiment == sentiment
        )
        counts = Counter(extract_terms(bodies, {*stop_words, "meh"}))
        assert_frequent_terms(
            [row for row in rows if row.sentiment == sentiment], counts
        )


def test_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    bodies = [f"rare{i} rarer{i} common{int(i**0.5) // 2}" for i in range(60_000)]
    reviews = make_df(
        spark, "reviews", [review(body=body) for body in bodies]
    ).repartition(3)
    rows = terms.find_frequent_terms(filter_usable_reviews(reviews), []).collect()
    assert_frequent_terms(rows, Counter(" ".join(bodies).split()))
