"""Tests for joining operator results to documents, below and above the broadcast threshold."""

import re

import pytest
from pyspark.sql.functions import lit

from starsift.llm.frames import (
    join_by_key,
    document_key,
    prepare_join_side,
    estimate_key_bytes,
)
from starsift.sources.storage import write_table
from tests.llm.support import random_text, table


@pytest.fixture
def marked(spark, tmp_path):
    """Return a factory that builds documents with ``mark`` set on the first three."""

    def build_marked_docs():
        docs = write_table(
            table(spark, [(i, random_text(i, 20)) for i in range(10)]), str(tmp_path)
        )
        join_key = document_key("doc_id", "text")
        marks = docs.filter("doc_id < 3").select(
            join_key.alias("key"), lit(True).alias("mark")
        )
        return join_by_key(
            docs, join_key, prepare_join_side(marks, estimate_key_bytes("key"))
        )

    return build_marked_docs


def get_shuffled_columns(df, capsys):
    df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_small_join_side_avoids_shuffle(marked, capsys):
    assert not get_shuffled_columns(marked(), capsys)


@pytest.mark.usefixtures("without_broadcasts")
def test_text_column_is_shuffled_only_when_selected(marked, capsys):
    docs = marked()
    marks = docs.select("doc_id", "mark")
    assert "text" in get_shuffled_columns(docs, capsys)
    assert "text" not in get_shuffled_columns(marks, capsys)
    assert dict(marks.collect()) == {i: i < 3 or None for i in range(10)}
