"""Tests for mixing sources to target weights. All documents are synthetic."""

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from starsift.llm import mixing, queries
from starsift.llm.mixing import (
    MixSettings,
    mix_sources,
    plan_mix,
    shard_quotas,
    source_targets,
)
from tests.llm.support import (
    assert_passed_through,
    query_corpus,
    random_text,
    table,
    count_rows_by,
    with_conflicting_columns,
    words_of,
    write_corpus,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"web": 1, "books": 2, "rare": 3, None: 1}
SOURCES = ["web"] * 1_200 + ["books"] * 500 + ["rare"] * 40 + [None] * 260
ROWS = [
    (doc_id, random_text(doc_id, 1 + doc_id % 20), source)
    for doc_id, source in enumerate(SOURCES)
]
SMALL_BLOCK_SETTINGS = MixSettings(block_words=16, min_shards=7)


def test_targets_are_capped_at_max_epochs_and_excess_is_redistributed():
    sizes = {"a": 10, "b": 110, "c": 880, "unwanted": 5, "empty": 0}
    weights = {"a": 3, "b": 1, "c": 1, "empty": 1, "absent": 9}
    expected = {"a": 30, "b": 330, "c": 640, "unwanted": 0, "empty": 0}
    assert source_targets(sizes, weights, 1_000, 3) == expected
    assert sum(source_targets(sizes, weights, 9_000, 3).values()) == 3_000
    with pytest.raises(ValueError, match="negative"):
        source_targets(sizes, {"a": -1}, 1_000, 3)


@pytest.mark.parametrize("shards", [1, 2, 13, 2_000])
def test_quotas_are_allocated_exactly_across_balanced_shards(shards):
    quotas = np.array([0, 1, 17, 400, 999])
    allocated = np.zeros(5, np.int64)
    for shard in range(shards):
        offsets, shard_counts = shard_quotas(quotas, shards, shard, seed=1)
        np.testing.assert_array_equal(offsets, allocated)
        assert abs(shard_counts.sum() - quotas.sum() / shards) < 1
        allocated += shard_counts
    np.testing.assert_array_equal(allocated, quotas)


def test_shard_quotas_match_hypergeometric_mean_and_variance():
    draws = [
        shard_quotas(np.array([300, 700]), 5, 3, seed)[1][0] for seed in range(3_000)
    ]
    assert np.mean(draws) == pytest.approx(60, abs=0.4)
    assert np.var(draws) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_mix_meets_targets_with_proportional_shuffled_shards(spark):
    docs = table(spark, ROWS, DOCUMENT_SCHEMA)
    mixed = plan_mix(docs, WEIGHTS, SMALL_BLOCK_SETTINGS).apply(docs)
    rows = mixed.withColumn("partition", spark_partition_id()).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    shards = defaultdict(Counter)
    for _, text, source in ROWS:
        sizes[source] += len(words_of(text))
    for row in rows:
        sampled_sizes[row.source] += len(words_of(row.text))
        shards[row.shard][row.source] += len(words_of(row.text))

    doc_counts = Counter(row.doc_id for row in rows)
    for source, target in source_targets(sizes, WEIGHTS, sizes.total(), 3).items():
        assert abs(sampled_sizes[source] - target) <= 10
        epoch_counts = {
            doc_counts[doc_id] for doc_id, _, name in ROWS if name == source
        }
        assert max(epoch_counts) <= 3 and max(epoch_counts) - min(epoch_counts) <= 1
        for shard in shards.values():
            assert shard[source] / shard.total() == pytest.approx(
                target / sizes.total(), abs=0.12
            )
    assert set(count_rows_by(rows, "doc_id", "epoch").values()) == {1}
    assert set(count_rows_by(rows, "shard", "partition")) == {
        (shard, shard) for shard in range(7)
    }
    first_shard = [row.doc_id for row in rows if row.shard == 0]
    assert abs(np.corrcoef(first_shard, range(len(first_shard)))[0, 1]) < 0.25


@pytest.mark.usefixtures("without_broadcasts")
def test_mix_depends_on_seed_not_partitioning_or_row_order(spark):
    def collect_mixed_ids(docs, settings):
        return [row.doc_id for row in mix_sources(docs, WEIGHTS, settings).collect()]

    docs = table(spark, ROWS, DOCUMENT_SCHEMA)
    expected = collect_mixed_ids(docs.coalesce(1), SMALL_BLOCK_SETTINGS)
    assert (
        collect_mixed_ids(
            table(spark, ROWS[::-1], DOCUMENT_SCHEMA).repartition(11),
            SMALL_BLOCK_SETTINGS,
        )
        == expected
    )
    assert Counter(
        collect_mixed_ids(docs, replace(SMALL_BLOCK_SETTINGS, seed=7))
    ) != Counter(expected)


def test_edge_cases_and_conflicting_columns(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "a"),
        (3, "a b", "a"),
        (3, "a b", "a"),
        (3, "c d", "a"),
    ]
    rows += [(None, random_text(0, 100_000), None), (4, "no weight", "b")]
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "shard", "epoch", "target", "number"
    )
    mixed = mix_sources(docs, {"a": 1, None: 1}, MixSettings(total_words=10**6))
    assert mixed.dtypes == docs.dtypes
    sampled_rows = mixed.collect()
    assert_passed_through(sampled_rows)
    assert count_rows_by(sampled_rows, "doc_id") == {(3,): 9, (None,): 3}
    assert mix_sources(docs.limit(0), {}).isEmpty()


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="at most 3 sources"):
        mixing.list_sources(table(spark, ROWS, DOCUMENT_SCHEMA))


def test_query_reports_duplicate_rows_separately(spark, tmp_path):
    rows = [*[(1, "a b", None, "a", None)] * 2, (2, None, None, "a", None)]
    rows += [(None, random_text(0, 96), None, None, None)]
    actual = queries.source_mix(
        spark, write_corpus(spark, tmp_path, documents=rows)
    ).collect()
    assert count_rows_by(
        actual, "doc_id", "size", "source_size", "target", "taken"
    ) == {
        (1, 2, 4, 12, 6): 2,
        (2, 0, 4, 12, 0): 1,
        (None, 96, 96, 88, 96): 1,
    }


def test_query_accounts_for_every_document(spark, data_dir):
    docs = {
        row["doc_id"]: row
        for row in query_corpus(data_dir, "FROM documents").to_pylist()
    }
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, data_dir).collect():
        assert row.size == len(words_of(docs[row.doc_id]["text"]))
        assert row.taken in {epochs * row.size for epochs in range(4)}
        by_source[docs.pop(row.doc_id)["source"]].append(row)
    assert not docs
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    weights = dict(zip(sorted(sizes), cycle((1, 2, 3))))
    for source, target in source_targets(
        sizes, weights, sum(sizes.values()), 3
    ).items():
        rows = by_source[source]
        assert {(row.source_size, row.target) for row in rows} == {
            (sizes[source], float(target))
        }
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
