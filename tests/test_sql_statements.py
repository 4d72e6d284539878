"""Check that every query expressible in plain SQL matches the DuckDB result."""

import pytest

from starsift.models.features import EmptyTrainingSetError
from starsift.plans import named_queries, sql
from tests.support import (
    assert_same_rows,
    query_duckdb,
    review,
    make_review_ids,
    write_tables,
)

NAMED_QUERIES = named_queries()
EMPTY_INPUT_ERRORS = {
    "ingest_review_files": FileNotFoundError,
    "naive_bayes_parameters": EmptyTrainingSetError,
    "product_sentiment": EmptyTrainingSetError,
    "stream_score_reviews": EmptyTrainingSetError,
    "train_three_class_bayes": EmptyTrainingSetError,
}


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_query_matches_duckdb(spark, odd_dir, name):
    expected = query_duckdb(odd_dir, sql.load_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(NAMED_QUERIES[name](spark, odd_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "name", sorted(set(sql.list_sql_queries()) - set(EMPTY_INPUT_ERRORS))
)
def test_query_matches_duckdb_on_empty_tables(spark, empty_dir, name):
    expected = query_duckdb(empty_dir, sql.load_sql(name))
    assert_same_rows(NAMED_QUERIES[name](spark, empty_dir).toArrow(), expected)


@pytest.mark.parametrize("name", EMPTY_INPUT_ERRORS)
def test_query_raises_when_required_input_is_empty(spark, empty_dir, name):
    with pytest.raises(EMPTY_INPUT_ERRORS[name]):
        NAMED_QUERIES[name](spark, empty_dir)


@pytest.mark.parametrize("training_rows", [0, 2])
@pytest.mark.parametrize("name", ["tf_idf", "assemble_features", "class_weights"])
def test_query_matches_duckdb_with_zero_weight_terms(
    spark, tmp_path, name, training_rows
):
    ids = make_review_ids(training_rows, training=True) + make_review_ids(
        2, training=False
    )
    input_dir = write_tables(
        tmp_path, reviews=[review(review_id, body="same lid") for review_id in ids]
    )
    expected = query_duckdb(input_dir, sql.load_sql(name))
    assert_same_rows(NAMED_QUERIES[name](spark, input_dir).toArrow(), expected)
