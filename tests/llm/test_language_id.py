"""Tests for language identification. The languages and texts defined here are synthetic."""

import re
from collections import Counter
from zlib import crc32

import pytest

from starsift.llm import language_id, queries
from starsift.llm.language_id import (
    identify_languages,
    filter_by_language,
    learn_profiles,
)
from tests.llm.support import (
    assert_passed_through,
    query_corpus,
    random_text,
    table,
    count_rows_by,
    with_conflicting_columns,
    write_corpus,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"aa": "aaabcdeé", "bb": "abbbfghß", "cc": "αβγδε漢字"}
ROWS = [
    (10 * lang_idx + doc_idx, random_text(doc_idx, 80, alphabet), language)
    for lang_idx, (language, alphabet) in enumerate(ALPHABETS.items())
    for doc_idx in range(5)
]


def reference_profile(texts, size):
    words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    ngrams = (
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    counts = Counter(ngram for ngram in ngrams if ngram != " ")
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def reference_profiles(size):
    return {
        language: reference_profile(
            [text for _, text, lang in ROWS if lang == language], size
        )
        for language in ALPHABETS
    }


def test_profiles_contain_most_frequent_ngrams_of_labelled_rows(spark):
    rows = [*ROWS, (90, "zzz " * 999, None), (91, None, "aa"), (92, "123", "digits")]
    assert learn_profiles(
        table(spark, rows, LABELLED_SCHEMA), 60
    ) == reference_profiles(60)


def test_predictions_minimize_out_of_place_distance(spark):
    profiles = reference_profiles(60)
    texts = [random_text(size, size, "aAbcfgαβ漢, 1É") for size in range(2, 40)]
    texts += [
        f"{random_text(0, 300, ALPHABETS['aa'])} {random_text(0, 100_000, ALPHABETS['cc'])}"
    ]
    predictions = identify_languages(
        table(spark, list(enumerate(texts))), profiles
    ).collect()
    for row in predictions:
        doc_profile = reference_profile([row.text], 60)
        distance, language = min(
            (
                sum(
                    abs(ngrams.index(g) - i) if g in ngrams else 60
                    for i, g in enumerate(doc_profile)
                ),
                name,
            )
            for name, ngrams in profiles.items()
        )
        assert (row.lang_pred, row.score) == (
            language,
            pytest.approx(1 - distance / 60 / len(doc_profile)),
        )
    assert max(predictions).lang_pred == "cc"


def test_edge_cases_ties_and_conflicting_columns(spark):
    tied_profiles = dict.fromkeys(["second", "first"], reference_profile(["abc"], 60))
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (None, "ABC"),
        (None, "ABC"),
        (4, "xyz"),
    ]
    docs = with_conflicting_columns(table(spark, rows), "score", "lang_pred")
    predictions = identify_languages(docs, tied_profiles).collect()
    assert_passed_through(predictions)
    assert count_rows_by(predictions, "doc_id", "lang_pred", "score") == {
        **{(doc_id, "und", 0): 1 for doc_id in (1, 2, 3)},
        (None, "first", 1): 2,
        (4, "first", 0): 1,
    }
    assert (
        filter_by_language(docs, tied_profiles).collect()
        == docs.filter("text = 'ABC'").collect()
    )
    assert filter_by_language(docs, tied_profiles, languages=["second"]).isEmpty()


def test_empty_tables(spark):
    docs = table(spark, ROWS, LABELLED_SCHEMA)
    assert learn_profiles(docs.limit(0)) == {}
    assert identify_languages(docs.limit(0), reference_profiles(60)).isEmpty()
    assert set(
        count_rows_by(identify_languages(docs, {}).collect(), "lang_pred", "score")
    ) == {("und", 0)}


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_PROFILE_ENTRIES", 100)
    with pytest.raises(ValueError, match="Too many languages"):
        learn_profiles(table(spark, ROWS, LABELLED_SCHEMA), 60)


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    def mask_held_out_label(doc_id, lang):
        return lang if crc32(str(doc_id).encode()) % 5 else "secret"

    rows = [
        (doc_id, text, mask_held_out_label(doc_id, lang), "web", 0)
        for doc_id, text, lang in ROWS
    ]
    predictions = queries.document_languages(
        spark, write_corpus(spark, tmp_path, documents=rows)
    )
    assert (
        predictions.filter("held_out").count()
        == sum(row[2] == "secret" for row in rows)
        > 0
    )
    assert dict(predictions.select("doc_id", "lang_pred").collect()) == {
        row[0]: row[2] for row in ROWS
    }


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    docs = query_corpus(data_dir, "FROM documents").to_pydict()
    labels = dict(zip(docs["doc_id"], docs["lang"]))
    rows = queries.document_languages(spark, data_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert sum(is_correct) >= 0.95 * len(is_correct) > 100
