"""Tests for line deduplication against a brute-force reference. All texts are synthetic."""

import random

import pytest

from starsift.llm import queries
from starsift.llm.line_dedup import dedup_lines, find_duplicate_lines
from tests.llm.support import (
    assert_passed_through,
    assert_no_python_udfs_or_cross_joins,
    query_corpus,
    edited,
    random_text,
    table,
    count_rows_by,
    with_conflicting_columns,
    words_of,
)


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_word in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_word != right_word),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def reference_duplicates(rows, max_edits, min_words):
    seen, duplicates = [], []
    for doc_id, text in sorted(rows):
        for line_no, words in enumerate(map(words_of, text.split("\n"))):
            matches = [
                (edits > 0, *position, edits)
                for position, seen_words in seen
                if (edits := edit_distance(words, seen_words))
                <= (max_edits if min(len(words), len(seen_words)) >= min_words else 0)
            ]
            if words:
                duplicates += [(doc_id, line_no, *min(matches)[1:])] if matches else []
                seen.append(((doc_id, line_no), words))
    return duplicates


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_duplicates_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)

    def random_line():
        return rng.choice([" ", " ", "\t", "  "]).join(
            rng.choices("abc", k=rng.randrange(10))
        )

    rows = [
        (doc_id, "\n".join(random_line() for _ in range(6)))
        for doc_id in range(50, 0, -1)
    ]
    expected = reference_duplicates(rows, max_edits, min_words=3)
    actual = find_duplicate_lines(table(spark, rows), max_edits, min_words=3).collect()
    assert {row.edits for row in actual} == set(range(max_edits + 1))
    assert sorted(map(tuple, actual)) == expected


@pytest.mark.usefixtures("without_broadcasts")
def test_deduplicates_large_cluster_and_very_long_lines(spark):
    long_line = random_text("long", 30_000)
    rows = [
        (doc_id, f"You are visitor number {doc_id} today") for doc_id in range(20_000)
    ]
    rows += [
        (-3, long_line),
        (-2, edited(long_line, 0, 1)),
        (-1, edited(long_line, 1, 3)),
    ]
    cleaned = dedup_lines(table(spark, rows)).filter("clean_text != ''")
    assert {row.doc_id for row in cleaned.collect()} == {-3, -1, 0}


def test_edge_cases_and_conflicting_columns(spark):
    line = "one two three four five"
    rows = [
        (1, None),
        (2, ""),
        (None, f"hello\n{line}"),
        *[(3, "twice\n\n \ntwice\nend")] * 2,
    ]
    rows += [(4, f"{line} six\r\nown\nhello\r"), (4, "hello")]
    docs = with_conflicting_columns(
        table(spark, rows), "clean_text", "place", "line_no", "digest"
    )
    cleaned = dedup_lines(docs).collect()
    assert_passed_through(cleaned)
    assert count_rows_by(cleaned, "doc_id", "clean_text", "n_near_lines") == {
        (1, None, 0): 1,
        (2, "", 0): 1,
        (None, f"hello\n{line}", 0): 1,
        (3, "twice\n\n \nend", 0): 2,
        (4, "own", 1): 1,
        (4, "", 0): 1,
    }
    assert dedup_lines(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="max_edits"):
        dedup_lines(docs, max_edits=5)


def test_query_removes_duplicate_lines_and_keeps_first_occurrences(spark, tiny_dir):
    result = queries.deduplicated_lines(spark, tiny_dir)
    assert_no_python_udfs_or_cross_joins(result)
    rows = result.collect()
    texts = query_corpus(tiny_dir, "FROM documents")["text"].to_pylist()

    def tokenize_lines(all_texts):
        lines = (
            tuple(words_of(line))
            for text in all_texts
            for line in (text or "").split("\n")
        )
        return list(filter(None, lines))

    before = tokenize_lines(texts)
    after = tokenize_lines(row.clean_text for row in rows)
    assert len(rows) == len(texts)
    assert len(before) - len(after) == sum(row.n_removed_lines for row in rows) > 0
    assert (
        len(set(after))
        == len(after)
        == len(set(before)) - sum(row.n_near_lines for row in rows)
    )
