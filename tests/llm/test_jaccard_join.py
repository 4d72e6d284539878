"""Tests for the Jaccard similarity join against a brute-force, all-pairs reference."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from starsift.llm import jaccard_join as joining
from starsift.llm.components import find_connected_components
from starsift.llm.jaccard_join import drop_near_duplicates, jaccard_join
from starsift.llm.minhash import JaccardSettings, sign
from starsift.llm.queries import near_duplicate_classes
from starsift.sources.storage import scratch_tables
from tests.llm.support import (
    assert_passed_through,
    edited,
    random_text,
    table,
    count_rows_by,
    with_conflicting_columns,
    words_of,
)
from tests.support import read_table_rows

RESULT_COLUMNS = ("doc_id", "class_id", "n_links", "is_duplicate")
SMALL_BLOCK_SETTINGS = JaccardSettings(block_docs=8, recall=0.999999)


def shingles(text):
    words = words_of((text or "").casefold())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_jaccard_join(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    neighbors = {
        a: [
            b
            for b, y in shingle_sets.items()
            if a != b and x and 5 * len(x & y) >= 4 * len(x | y)
        ]
        for a, x in shingle_sets.items()
    }
    class_ids = {}
    for root in sorted(shingle_sets):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in class_ids:
                class_ids[node] = root
                stack += neighbors[node]
    return Counter(
        (i, class_ids[i], len(neighbors[i]), class_ids[i] != i) for i, _ in rows
    )


@pytest.fixture(scope="module")
def rows():
    dense_base = random_text("tight", 300)
    sparse_base = random_text("loose", 120)
    window_words = random_text("drift", 400).split()
    boundary_words = random_text("edge", 14).split()
    texts = [
        *[dense_base] * 3,
        *(edited(dense_base, i, 1 + i % 5) for i in range(40)),
        *(edited(sparse_base, i, 1 + i % 2) for i in range(30)),
        *(" ".join(window_words[i : i + 100]) for i in range(0, 300, 8)),
        *(" ".join(boundary_words[:length]) for length in (14, 12, 11)),
        *(f"{random_text('shared', 60)} {random_text(i, 25)}" for i in range(12)),
        *(edited(random_text("long", 30_000), i, 20) for i in range(2)),
        *(
            None,
            None,
            "",
            " \n",
            "one",
            "ONE\n",
            "one two",
            "two one",
            "a a a a a a",
            "a a a a a",
        ),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), (3, texts[3])]


def test_links_and_classes_match_brute_force(spark, rows):
    actual = jaccard_join(
        with_conflicting_columns(table(spark, rows), *RESULT_COLUMNS[1:])
    ).collect()
    assert count_rows_by(actual, *RESULT_COLUMNS) == brute_force_jaccard_join(rows)
    assert_passed_through(actual)


def test_small_blocks_without_broadcasts_match_brute_force(
    spark, rows, without_broadcasts
):
    actual = jaccard_join(table(spark, rows), SMALL_BLOCK_SETTINGS).collect()
    assert count_rows_by(actual, *RESULT_COLUMNS) == brute_force_jaccard_join(rows)


def test_keeps_first_document_per_class(spark, rows):
    docs = with_conflicting_columns(table(spark, rows), "is_duplicate")
    deduplicated = drop_near_duplicates(docs, SMALL_BLOCK_SETTINGS)
    assert deduplicated.columns == docs.columns
    expected = Counter(
        (i,)
        for i, _, _, is_duplicate in brute_force_jaccard_join(rows).elements()
        if not is_duplicate
    )
    assert count_rows_by(deduplicated.collect(), "doc_id") == expected


def test_dense_cluster_has_no_tiles_to_verify(spark, monkeypatch):
    tile_counts, original_verify = [], joining._verify

    def verify_spy(tiles, settings):
        tile_counts.append(tiles.count())
        return original_verify(tiles, settings)

    monkeypatch.setattr(joining, "_verify", verify_spy)
    cluster_rows = [(i, edited(random_text("crowd", 400), i, 1)) for i in range(600)]
    actual = jaccard_join(table(spark, cluster_rows), SMALL_BLOCK_SETTINGS).collect()
    assert count_rows_by(actual, "class_id", "n_links") == {(0, 599): 600}
    assert tile_counts == [0]


def test_null_and_duplicate_ids_are_treated_as_separate_documents(spark):
    first = random_text(1, 50)
    second = random_text(2, 50)
    rows = [
        (None, first),
        ("b", first),
        ("b", second),
        ("c", second),
        (None, random_text(3, 50)),
    ]
    actual = jaccard_join(table(spark, rows, "doc_id string, text string")).collect()
    assert count_rows_by(actual, *RESULT_COLUMNS) == Counter(
        [
            (None, None, 1, False),
            ("b", None, 1, True),
            ("b", "b", 1, False),
            ("c", "b", 1, True),
            (None, None, 0, False),
        ]
    )


def test_empty_table(spark):
    assert jaccard_join(table(spark, [])).select(*RESULT_COLUMNS).collect() == []


def test_query_on_stored_documents(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")
    ]
    assert count_rows_by(
        near_duplicate_classes(spark, tiny_dir).collect(), *RESULT_COLUMNS
    ) == brute_force_jaccard_join(rows)


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_lsh_banding_meets_target_recall_at_threshold(recall):
    texts = [random_text(i, length) for i in range(3000) for length in (54, 44)]
    batch = pa.record_batch({"key": range(len(texts)), "text": texts})
    signatures = pa.Table.from_batches(sign(JaccardSettings(recall=recall), [batch]))
    buckets = signatures["buckets"].to_pylist()
    false_negatives = sum(
        set(a).isdisjoint(b) for a, b in zip(buckets[::2], buckets[1::2])
    )
    assert false_negatives <= 3000 * (1 - recall) * 1.15 + 4


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="can't reach"):
        JaccardSettings(threshold=0.1, max_hashes=4).banding


def test_connected_components_converge_quickly_on_long_chains(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges = [*zip(nodes, nodes[1:]), *((i, i + 1) for i in range(1000, 1300))]
    with scratch_tables(spark) as materialize:
        calls = []
        roots = find_connected_components(
            table(spark, edges, "key long, root long"),
            lambda df: calls.append(1) or materialize(df),
        )
        assert count_rows_by(roots.collect(), "root") == {(0,): 299, (1000,): 300}
    assert len(calls) <= 2 * 16
