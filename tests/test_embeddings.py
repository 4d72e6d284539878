"""Tests for word embeddings. Inline reviews are synthetic."""

from collections import Counter

import numpy as np
import pytest

from starsift.execution import session_settings
from starsift.models import embeddings
from starsift.models.embeddings import (
    EmbeddingModel,
    learn_word_vectors,
    train_embedding_model,
)
from starsift.operators.prepare import build_binary_dataset, filter_usable_reviews
from starsift.plans.training import train_word_embeddings
from starsift.sources.tables import read_table
from tests.support import (
    get_executed_plan,
    make_df,
    review,
    read_table_rows,
    extract_terms,
)


def test_words_in_similar_contexts_have_similar_vectors(spark, data_dir, stop_words):
    embeddings_pdf = train_word_embeddings(spark, data_dir).toPandas()
    corpus_text = " ".join(
        row["review_body"] or "" for row in read_table_rows(data_dir, "reviews")
    )
    expected_counts = {
        term: n
        for term, n in Counter(extract_terms(corpus_text, set(stop_words))).items()
        if n >= 5
    }
    assert dict(zip(embeddings_pdf.term, embeddings_pdf.occurrences)) == expected_counts

    vectors = embeddings_pdf.pivot(
        index="term", columns="dimension", values="component"
    )
    vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    similar_pairs = [["great", "excellent"], ["flimsy", "awful"], ["lid", "handle"]]
    candidate_vectors = vectors.loc[sum(similar_pairs, [])]
    for term, expected_nearest in similar_pairs:
        assert (
            candidate_vectors.drop(term) @ vectors.loc[term]
        ).idxmax() == expected_nearest


def test_vectors_do_not_depend_on_partitioning(spark, odd_dir, tmp_path):
    reviews_df = read_table(spark, odd_dir, "reviews")
    similarities = []
    for num_partitions in (1, 13):
        vectors_df = learn_word_vectors(
            reviews_df.repartition(num_partitions), [], str(tmp_path)
        )
        matrix = np.array([row.vector for row in vectors_df.orderBy("term").collect()])
        similarities.append(matrix @ matrix.T)
    np.testing.assert_allclose(*similarities, atol=1e-5)


@pytest.mark.parametrize("batch_rows", ["1", "7", "10000"])
def test_cooccurrence_counts_are_exact_without_exploding_pairs(spark, batch_rows):
    rng = np.random.default_rng(1)
    tokenized_texts = [
        [f"é{n}" for n in rng.zipf(1.5, size % 12)] for size in range(60)
    ]
    terms_df = spark.createDataFrame(
        [(terms,) for terms in tokenized_texts], "terms array<string>"
    )
    exploded_df = terms_df.selectExpr("explode(terms) AS term")
    bucket_by_term = dict(
        exploded_df.selectExpr("term", "pmod(hash(term), 256)").collect()
    )
    term_counts = Counter(term for terms in tokenized_texts for term in terms)
    expected = {term: (n, [0] * 256) for term, n in term_counts.items() if n >= 5}
    for terms in tokenized_texts:
        for i, term in enumerate(terms):
            if term in expected:
                for context_term in terms[max(i - 3, 0) : i] + terms[i + 1 : i + 4]:
                    expected[term][1][bucket_by_term[context_term]] += 1

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        counts_df = embeddings._context_counts(terms_df)
        assert sorted((row.term, row[1:]) for row in counts_df.collect()) == sorted(
            expected.items()
        )
        plan = get_executed_plan(counts_df)
    assert "Generate" not in plan and plan.count("Exchange") == 1


def test_reloaded_model_scores_mean_embedding_of_common_and_rare_terms(
    spark, odd_dir, stop_words, tmp_path, monkeypatch
):
    monkeypatch.setattr(embeddings, "BROADCAST_TERMS", 20)
    reviews_df = build_binary_dataset(
        filter_usable_reviews(read_table(spark, odd_dir, "reviews"))
    )
    train_embedding_model(reviews_df, stop_words, f"{tmp_path}/model", dimensions=8)
    model = EmbeddingModel.load(spark, f"{tmp_path}/model")
    vectors = {row.term: row.vector for row in model.vectors.collect()}
    classifier = model.classifier

    texts_df = reviews_df.selectExpr("review_body", "review_body AS text")
    predictions = model.score(texts_df, f"{tmp_path}/scored").collect()
    assert len(predictions) == reviews_df.count()
    for row in predictions:
        known_vectors = [
            vectors[term] for term in extract_terms(row.text) if term in vectors
        ]
        mean_vector = np.mean(known_vectors, axis=0) if known_vectors else np.zeros(8)
        margin = classifier.coefficients.dot(mean_vector) + classifier.intercept
        assert row.known_terms == len(known_vectors)
        assert row.prob_positive == pytest.approx(1 / (1 + np.exp(-margin)))


@pytest.mark.parametrize("bodies", [("a", "b", "c", " "), ("a",) * 8, ("a", "b") * 6])
def test_predicts_class_prior_with_empty_or_tiny_vocabulary(spark, tmp_path, bodies):
    rows = [review(stars=5 if i % 4 else 1, body=body) for i, body in enumerate(bodies)]
    reviews_df = build_binary_dataset(make_df(spark, "reviews", rows))
    model = train_embedding_model(reviews_df, [], f"{tmp_path}/model", dimensions=4)
    predictions = model.score(reviews_df, f"{tmp_path}/scored").collect()
    assert [row.prob_positive for row in predictions] == pytest.approx(
        [0.75] * len(rows)
    )
