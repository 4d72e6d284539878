"""Tests for text quality metrics and boilerplate removal. All documents are synthetic."""

import random

import pytest

from starsift.llm import queries, sql
from starsift.llm.quality import (
    QUALITY_METRICS,
    QualityRules,
    apply_quality_rules,
    add_quality_metrics,
)
from tests.llm.support import (
    assert_passed_through,
    query_corpus,
    random_text,
    table,
    count_rows_by,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
STRICT_RULES = QualityRules(max_line_docs=2)


def reference_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    starts_by_ngram = {}
    for start in range(len(words) - 4):
        starts_by_ngram.setdefault(tuple(words[start : start + 5]), []).append(start)
    repeated_starts = [
        start
        for starts in starts_by_ngram.values()
        if len(starts) > 1
        for start in starts
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeated_starts for offset in range(5)}),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "\n", "\r\n", *"\t\x0b 😀#", "<>", "\0"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(4, 14)], k=size))
        for size in range(200)
    ]
    texts += [
        None,
        " \n ",
        f"{random_text(1, 9)} {random_text(2, 150_000)} {random_text(1, 9)}",
    ]
    metrics_df = add_quality_metrics(table(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    assert metrics_df.select(*QUALITY_METRICS).collect() == [
        reference_quality_metrics(text) for text in texts
    ]


def test_line_frequency_counts_distinct_documents_per_host(spark):
    footers = ["Page 1 of our SITE", "page 22 of  our site", " PAGE 303 of our site\r"]
    rows = [
        (doc_id, f"{random_text(doc_id, 30)}\n\n{line}", "a")
        for doc_id, line in enumerate(footers)
    ]
    rows += [(3, f"{random_text(3, 30)}\n{footers[0]}", "b")]
    rows += [(4, "\n".join([random_text(4, 30), *["said often here"] * 3]), "a")]
    results = (
        apply_quality_rules(table(spark, rows, DOCUMENT_SCHEMA), STRICT_RULES)
        .orderBy("doc_id")
        .collect()
    )
    removed = [(row.removed_lines, row.removed_words) for row in results]
    assert removed == [([2], 5)] * 3 + [([], 0)] * 2
    assert [row.clean_text for row in results[:3]] == [
        f"{random_text(n, 30)}\n" for n in range(3)
    ]
    assert all(row.clean_text == row.text for row in results[3:])


@pytest.mark.parametrize("unrelated", [0, 7000])
def test_removes_boilerplate_regardless_of_host_document_count(spark, unrelated):
    shared_lines = [random_text("footer", 60)] * 6 + [random_text("quotation", 60)] * 5
    texts = [f"{random_text(i, 12)}\n{line}" for i, line in enumerate(shared_lines)]
    texts += [random_text(f"other {i}", 12) for i in range(unrelated)]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    result_df = apply_quality_rules(table(spark, rows, DOCUMENT_SCHEMA)).orderBy(
        "doc_id"
    )
    results = result_df.select("removed_lines", "removed_words", "kept").collect()
    assert results[:6] == [([1], 60, False)] * 6
    assert results[6:] == [([], 0, True)] * (5 + unrelated)


def test_boilerplate_threshold_is_a_document_fraction_for_large_hosts(spark):
    rows = [
        (n, f"{random_text(n, 20)}\n{'rare' if n < 4 else 'common'} line", "a")
        for n in range(40)
    ]
    rules = QualityRules(max_line_docs=2, max_line_share=0.1)
    results = apply_quality_rules(table(spark, rows, DOCUMENT_SCHEMA), rules).collect()
    assert {row.doc_id for row in results if not row.removed_lines} == {0, 1, 2, 3}


def test_rejects_boilerplate_heavy_short_and_repetitive_documents(spark):
    menu = random_text("menu", 60)
    texts = [
        f"{menu}\n{random_text(word_count, word_count)}" for word_count in (9, 19, 20)
    ]
    texts += [
        random_text("short", 9),
        random_text("enough", 10),
        f"{random_text(0, 5)} {random_text(1, 39)} {random_text(0, 5)}",
    ]
    texts += [f"{random_text(2, 5)} {random_text(3, 40)} {random_text(2, 5)}"]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    results = apply_quality_rules(
        table(spark, rows, DOCUMENT_SCHEMA), STRICT_RULES
    ).collect()
    assert {row.doc_id for row in results if row.depleted} == {0, 1}
    assert {row.doc_id for row in results if row.base_failed} == {3, 5}
    assert {row.doc_id for row in results if row.kept} == {2, 4, 6}


@pytest.mark.usefixtures("without_broadcasts")
def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(1, None, "a"), (2, "", None), *[(3, random_text(3, 12), "a")] * 4]
    rows += [(None, f"{random_text(seed, 12)}\nhome", None) for seed in range(3)]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "kept", "host", "hash", "removed_lines"
    )
    results = apply_quality_rules(docs_df, STRICT_RULES).collect()
    assert_passed_through(results)
    assert count_rows_by(results, "doc_id", "removed_words", "kept") == {
        (1, 0, False): 1,
        (2, 0, False): 1,
        (3, 0, True): 4,
        (None, 1, True): 3,
    }
    assert {row.clean_text for row in results if not row.kept} == {None, ""}
    assert apply_quality_rules(docs_df.limit(0)).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    actual = queries.quality_verdicts(spark, data_dir).toArrow()
    expected = query_corpus(data_dir, sql.load_sql("text_measures"))
    assert_same_rows(actual.select(expected.column_names), expected)
    outcome_counts = count_rows_by(actual.to_pylist(), "base_failed", "kept")
    assert outcome_counts[True, True] == 0 and outcome_counts[False, True] > 0.75 * len(
        actual
    )
