"""Tests for benchmark decontamination. All benchmark items and documents are synthetic."""

import math
import random
import re
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from starsift.llm import queries
from starsift.llm.decontamination import (
    DecontaminationSettings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from starsift.llm.simhash import HammingIndex, window_fingerprints
from starsift.sources.storage import write_table
from tests.llm.support import (
    assert_passed_through,
    query_corpus,
    edited,
    random_text,
    table,
    count_rows_by,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

BENCHMARK_ITEMS = [
    (i, random_text(f"item {i}", size)) for i, size in enumerate((5, 12, 33, 60, 150))
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, "item_id long, text string")


def brute_force_max_similarity(item, text):
    """Return the maximum Jaccard similarity between the item and any span of the text."""
    item_shingles, text_shingles = (
        list(zip(*(words.split()[i:] for i in range(5)))) for words in (item, text)
    )
    item_shingles = set(item_shingles)
    hits = [
        position
        for position, shingle in enumerate(text_shingles)
        if shingle in item_shingles
    ]
    spans = (
        set(text_shingles[first : last + 1])
        for first in hits
        for last in hits
        if first <= last
    )
    return max(
        (len(item_shingles & span) / len(item_shingles | span) for span in spans),
        default=0,
    )


@pytest.mark.parametrize("size", [1, 4, 31, 300])
def test_fingerprints_match_bitwise_majority_per_window(size):
    features = np.random.default_rng(size).integers(
        1 << 64, size=4_500, dtype=np.uint64
    )
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    bit_counts = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(
        axis=2
    )
    expected = np.packbits(2 * bit_counts > size).view(np.uint64)
    np.testing.assert_array_equal(
        window_fingerprints(features, [3, size])[size], expected
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(1 << 64, size=400, dtype=np.uint64).repeat(2)
    flips = rng.random((len(fingerprints), 64)) < rng.random((len(fingerprints), 1)) / 4
    probes = fingerprints ^ np.packbits(flips).view(np.uint64)
    distances = np.bitwise_count(probes[:, None] ^ fingerprints)
    probe_idx, match_idx, actual_distances = HammingIndex(fingerprints, radius).search(
        probes
    )
    assert radius in actual_distances
    np.testing.assert_array_equal(
        (probe_idx, match_idx), np.nonzero(distances <= radius)
    )
    np.testing.assert_array_equal(actual_distances, distances[probe_idx, match_idx])


def test_large_index_search_uses_bounded_memory():
    fingerprints, probes = np.random.default_rng(0).integers(
        1 << 64, size=(2, 200_000), dtype=np.uint64
    )
    probes[::1000] = fingerprints[::1000]
    index = HammingIndex(fingerprints, 7)
    tracemalloc.start()
    probe_idx, match_idx, distances = index.search(probes)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 32 << 20
    expected_idx = list(range(0, len(probes), 1000))
    assert (
        probe_idx[distances == 0].tolist()
        == match_idx[distances == 0].tolist()
        == expected_idx
    )


@pytest.mark.parametrize("index_words", [1_000_000, 100])
def test_finds_items_at_any_offset(spark, index_words):
    padding_lengths = [(0, 0), (0, 40), (40, 0), (17, 23), (90_000, 3)]
    rows, expected = [], set()
    for item_id, item in BENCHMARK_ITEMS:
        for before, after in padding_lengths:
            expected.add((len(rows), item_id, before, len(item.split()), 0, 1.0))
            rows.append(
                (
                    len(rows),
                    f"{random_text(before, before)} {item} {random_text(-after, after)}",
                )
            )
    rows += [(-i, random_text(f"clean {i}", 200)) for i in range(1, 200)]
    settings = DecontaminationSettings(index_words=index_words)
    leaks = find_leaks(table(spark, rows), benchmark(spark), settings).collect()
    assert sorted(map(tuple, leaks)) == sorted(expected)


def test_finds_near_duplicates_and_ignores_low_similarity_text(spark):
    _, item = BENCHMARK_ITEMS[4]
    words = item.split()
    rows = [
        (1, ",\n".join(words).upper()),
        (2, " ".join([*words[:70], "changed", *words[71:]])),
        (3, " ".join(sorted(words))),
        (4, " ".join(words[:60])),
        (5, edited(item, seed=0, edits=25)),
    ]
    leaks = find_leaks(table(spark, rows), benchmark(spark)).collect()
    assert {row.doc_id: row.similarity for row in leaks} == {
        1: 1,
        2: pytest.approx(141 / 151),
    }


def test_finds_all_embedded_excerpts_that_meet_threshold(spark):
    items = [(size, random_text(f"quoted {size}", size)) for size in range(14, 60, 3)]
    rows, expected = [], set()
    for size, item in items:
        min_length = math.ceil(0.8 * (size - 4)) + 4
        for length in (min_length - 1, min_length):
            for offset in range(size - length + 1):
                if length == min_length:
                    expected.add((len(rows), size, 30, length, 0))
                excerpt = " ".join(item.split()[offset : offset + length])
                rows.append(
                    (
                        len(rows),
                        f"{random_text('before', 30)} {excerpt} {random_text('after', 30)}",
                    )
                )
    leaks = find_leaks(table(spark, rows), benchmark(spark, items)).drop("similarity")
    assert set(map(tuple, leaks.collect())) == expected


def test_edited_items_report_best_span_similarity(spark):
    rng, items, rows = random.Random(0), [], []
    for i in range(150):
        words = random_text(f"edited {i}", rng.randint(35, 80)).split()
        items.append((i, " ".join(words)))
        position = rng.randrange(len(words))
        words[position : position + 1] = (["new"], [], ["new", words[position]])[i % 3]
        rows.append(
            (i, " ".join([random_text("before", 20), *words, random_text("after", 20)]))
        )
    exact_similarities = {
        i: brute_force_max_similarity(item, rows[i][1]) for i, item in items
    }
    expected_ids = {
        i for i, similarity in exact_similarities.items() if similarity >= 0.8
    }
    leaks = find_leaks(table(spark, rows), benchmark(spark, items)).collect()
    actual = {row.doc_id: row.similarity for row in leaks}
    assert actual == pytest.approx(
        {i: exact_similarities[i] for i in expected_ids & actual.keys()}
    )
    assert len(actual) >= 0.95 * len(expected_ids) > 100


def test_finds_repetitive_item_in_repetitive_text(spark):
    item = "tick tock " * 10 + "boom"
    docs = table(spark, [(1, "tick tock " * 500 + "boom " + "tick tock " * 20)])
    (leak,) = find_leaks(docs, benchmark(spark, [(1, item)])).collect()
    assert (leak.first_word, leak.n_words, leak.similarity) == (980, 21, 1)


def test_downweights_shingles_shared_by_many_items(spark):
    instruction = random_text("instruction", 14)
    items = [
        (item_id, f"{instruction} {random_text(item_id, 100)}") for item_id in range(20)
    ]
    docs = table(spark, [(1, "Reworded " + items[3][1].partition(" ")[2])])
    shared_weight = 1 / (1 + math.log(20))
    expected = (9 * shared_weight + 100) / (10 * shared_weight + 100)
    settings = DecontaminationSettings()
    for variant in (settings, replace(settings, index_words=1_200)):
        (leak,) = find_leaks(docs, benchmark(spark, items), variant).collect()
        assert (leak.item_id, leak.similarity) == (3, pytest.approx(expected))


@pytest.mark.usefixtures("without_broadcasts")
def test_large_corpus_is_scanned_once_without_shuffle(spark, tmp_path):
    rows = [
        (i, BENCHMARK_ITEMS[2][1] if i % 3 == 0 else random_text(i, 40))
        for i in range(600)
    ]
    num_files = 2 * spark.sparkContext.defaultParallelism
    docs = write_table(table(spark, rows).repartition(num_files), str(tmp_path))
    clean_docs = drop_contaminated(docs, benchmark(spark))
    assert re.findall("FileScan|Exchange|Join", get_executed_plan(clean_docs)) == [
        "FileScan"
    ]
    assert sorted(map(tuple, clean_docs.collect())) == [
        row for row in rows if row[0] % 3
    ]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("index_words", [1_000_000, 150])
def test_edge_cases_and_conflicting_columns(spark, index_words):
    settings = DecontaminationSettings(index_words=index_words)
    first = BENCHMARK_ITEMS[1][1]
    second = BENCHMARK_ITEMS[2][1]
    items = benchmark(
        spark,
        [
            *BENCHMARK_ITEMS,
            *BENCHMARK_ITEMS,
            (None, second),
            (7, None),
            (8, ""),
            (9, "too short"),
        ],
    )
    rows = [(1, None), (2, ""), (3, "too short"), (4, "clean"), (4, first), (4, first)]
    rows += [(None, f"{first} {first} {second}"), (None, None)]
    docs = with_conflicting_columns(
        table(spark, rows), "contaminated", "item", "item_id"
    )
    flagged = flag_contaminated(docs, items, settings).collect()
    assert_passed_through(flagged)
    assert count_rows_by(
        flagged, "doc_id", "contaminated", "n_leaks", "similarity"
    ) == {
        **{(doc_id, False, 0, 0): 1 for doc_id in (1, 2, 3, 4, None)},
        (4, True, 1, 1): 2,
        (None, True, 3, 1): 1,
    }
    clean_docs = drop_contaminated(docs, items, settings)
    assert clean_docs.dtypes == docs.dtypes and clean_docs.count() == 5


def test_empty_tables(spark):
    docs = table(spark, [(1, BENCHMARK_ITEMS[1][1])])
    assert find_leaks(docs.limit(0), benchmark(spark)).isEmpty()
    assert drop_contaminated(docs.limit(0), benchmark(spark)).isEmpty()
    assert drop_contaminated(docs, benchmark(spark, [])).collect() == docs.collect()


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    exact_match_sql = (
        "SELECT doc_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    )
    expected = set(query_corpus(data_dir, exact_match_sql)["doc_id"].to_pylist())
    rows = queries.benchmark_contamination(spark, data_dir).collect()
    flagged = {row.doc_id for row in rows if row.contaminated}
    assert len(rows) == query_corpus(data_dir, "FROM documents").num_rows
    assert expected and expected <= flagged and len(flagged) <= 1.2 * len(expected)
