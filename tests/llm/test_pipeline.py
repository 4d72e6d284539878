"""Tests for the corpus pipeline, from documents to token records. Inline texts are synthetic."""

from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from starsift.llm.queries import read_corpus_table
from starsift.sources.storage import write_table
from tests.llm.support import (
    assert_passed_through,
    edited,
    random_text,
    with_conflicting_columns,
    write_corpus,
)


def make_text(seed, length=120):
    return random_text(seed, length, "aaeeinrst")


BENCHMARK_ITEM = make_text("item", 30)
CLEAN_DOCS = {doc_id: make_text(doc_id) for doc_id in range(40)} | {
    40: make_text(40, 60_000)
}
UNREADABLE_DOCS = {100: None, 101: "", 102: "12 34 !", 103: random_text(0, 50, "ЖЩЮЯ")}
DUPLICATE_DOCS = {
    200: CLEAN_DOCS[0],
    201: edited(CLEAN_DOCS[1], 0, edits=1),
    202: CLEAN_DOCS[1].upper(),
}
CONTAMINATED_DOCS = {300: f"{make_text(300)} {BENCHMARK_ITEM} {make_text(301)}"}
DOCUMENTS = [
    *(
        (
            doc_id,
            text,
            "xx" if doc_id < 30 else None,
            ("a", "b", None)[doc_id % 3],
            None,
        )
        for doc_id, text in (
            CLEAN_DOCS | UNREADABLE_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
        ).items()
    ),
    *[(None, make_text("nameless"), None, "a", None)] * 2,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    benchmark_rows = [(1, BENCHMARK_ITEM), (None, None)]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("in"),
        documents=DOCUMENTS,
        benchmark=benchmark_rows,
    )


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, folder, tmp_path
):
    docs_df = read_corpus_table(spark, folder, "documents")
    docs_df = with_conflicting_columns(
        docs_df, "score", "is_duplicate", "contaminated", "shard", "start"
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = write_table(stage(spark, docs_df, folder), f"{tmp_path}/{name}")
        stage_outputs.append(docs_df.collect())
    readable, deduplicated, decontaminated, mixed, tokenized = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )
    assert readable == Counter(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, None, None]
    )
    assert deduplicated == Counter([*CLEAN_DOCS, *CONTAMINATED_DOCS, None, None])
    assert decontaminated == Counter([*CLEAN_DOCS, None, None])
    assert mixed != decontaminated and all(
        count <= 3 * decontaminated[doc_id] for doc_id, count in mixed.items()
    )
    assert tokenized == mixed
    assert_passed_through(stage_outputs[3])


def test_output_token_offsets_are_contiguous(spark, tiny_dir):
    rows = corpus_pipeline.run(spark, tiny_dir).orderBy("start").collect()
    assert len(rows) > 100
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]


def test_empty_corpus_produces_no_records(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()
