"""Quality filtering: per-document text metrics and per-host boilerplate line removal."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    greatest,
    isnull,
    lit,
    regexp_replace,
    size,
    sort_array,
    xxhash64,
)

from starsift.execution import spread
from starsift.functions.columns import with_pushdown_barrier, record
from starsift.functions.text import lower_case
from starsift.llm.batches import segment_sums
from starsift.llm.frames import (
    join_by_key,
    count_words,
    document_key,
    prepare_join_side,
    apply_text_udf,
    estimate_key_bytes,
    explode_lines,
    sanitize_text,
    remove_lines,
)
from starsift.llm.words import Words, non_spaces, rolling_hashes
from starsift.sources.storage import scratch_tables

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds.

    Attributes:
        max_line_docs: Number of documents per host a line may appear in, regardless of host size.
        max_line_share: If set, a line may also appear in up to this fraction of a host's
            documents. Disabled by default because it retains more boilerplate on larger hosts.
        min_words: Minimum document word count, both before and after line removal.
        min_kept_share: Minimum fraction of its words that a document must retain.
        max_repeat_percent: Maximum percentage of words in repeated n-grams.
    """

    max_line_docs: int = 5
    max_line_share: float = 0.0
    min_words: int = 10
    min_kept_share: float = 0.25
    max_repeat_percent: int = 20


def add_quality_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add five full-text metrics (all 0 for null text), replacing columns with the same names.

    - ``n_words``: words delimited by ASCII whitespace.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: occurrences of characters in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    """
    return apply_text_udf(
        docs,
        text_col,
        _compute_metrics,
        ", ".join(f"{name} long" for name in QUALITY_METRICS),
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Remove each host's boilerplate lines and add quality flags, without dropping any rows.

    Lines are compared after lowercasing, removing whitespace and normalising numbers. A line that
    appears in more of a host's documents than the rules allow is removed from all of them. Adds
    the columns from ``add_quality_metrics``, plus:

    - ``base_failed``: the original text is too short or too repetitive.
    - ``removed_lines`` (zero-based line numbers), ``removed_words`` and ``clean_text``.
    - ``depleted``: too few words remain after line removal.
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    Null or empty text fails and is left unchanged. Blank lines are never removed. Rows with a null
    host are grouped as one host. Duplicate rows count as one document, while different texts with
    the same or a null id count separately. Existing columns with the output names are replaced.
    """
    docs = spread(docs)
    key = document_key(id_col, text_col, host_col)
    boilerplate_df = _find_boilerplate_lines(docs, key, rules, text_col, host_col)
    metrics_df = join_by_key(add_quality_metrics(docs, text_col), key, boilerplate_df)

    n_words = col("n_words")
    n_removed = coalesce("removed_words", lit(0))
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    min_remaining = greatest(lit(rules.min_words), rules.min_kept_share * n_words)
    too_few_remaining = (n_removed > 0) & (n_words - n_removed < min_remaining)
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "removed_lines": coalesce("removed_lines", array()),
            "removed_words": n_removed,
            "clean_text": remove_lines(text_col, "removed_lines"),
            "depleted": too_few_remaining,
            "kept": ~base_failed & ~too_few_remaining,
        }
    )


def _find_boilerplate_lines(
    docs: DataFrame, key: Column, rules: QualityRules, text_col: str, host_col: str
) -> DataFrame:
    """Return ``removed_lines`` and ``removed_words`` by ``key`` for documents with boilerplate."""
    keyed_df = docs.select(
        key.alias("key"),
        xxhash64(isnull(host_col), host_col).alias("host"),
        sanitize_text(text_col).alias("text"),
    )
    line_features = record(
        hash=xxhash64(_normalise_line("line")), words=count_words("line")
    )
    with scratch_tables(docs.sparkSession) as materialize:
        lines_df = materialize(
            keyed_df.select("key", "host", explode_lines("text"))
            .select(
                "key",
                "host",
                "line_no",
                with_pushdown_barrier(line_features).alias("line"),
            )
            .select("key", "host", "line_no", "line.*")
            .filter(col("words") > 0)
        )
        doc_count = count_distinct("key")
        frequent_lines_df = (
            lines_df.groupBy("host", "hash")
            .agg(doc_count.alias("docs"))
            .filter(col("docs") > rules.max_line_docs)
        )
        if rules.max_line_share:
            host_counts_df = lines_df.groupBy("host").agg(doc_count.alias("host_docs"))
            frequent_lines_df = (
                materialize(frequent_lines_df)
                .join(prepare_join_side(host_counts_df, 24, materialize), "host")
                .filter(col("docs") > rules.max_line_share * col("host_docs"))
            )
        boilerplate_df = prepare_join_side(
            frequent_lines_df.select("host", "hash"), 24, materialize
        )
        removals_df = (
            lines_df.join(boilerplate_df, ["host", "hash"], "semi")
            .distinct()
            .groupBy("key")
            .agg(
                sort_array(collect_list("line_no")).alias("removed_lines"),
                F.sum("words").alias("removed_words"),
            )
        )
        return prepare_join_side(
            removals_df, estimate_key_bytes("key") + 32 + 4 * size("removed_lines")
        )


def _normalise_line(line_col: str) -> Column:
    masked_line = regexp_replace(lower_case(line_col), "[0-9]+", "0")
    return regexp_replace(masked_line, r"\s+", "")


def _compute_metrics(texts: Sequence[str]) -> pa.StructArray:
    words = Words.of(texts, non_spaces())
    metrics = (
        words.counts,
        segment_sums(words.lengths, words.bounds),
        [sum(map(text.count, SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        segment_sums(_in_repeated_window(words), words.bounds),
    )
    return pa.StructArray.from_arrays(
        [pa.array(metric, pa.int64()) for metric in metrics], QUALITY_METRICS
    )


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: Words) -> np.ndarray:
    doc_idx = words.owners
    hashes = rolling_hashes(words.hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(doc_idx[: len(hashes)] == doc_idx[REPEAT_WINDOW - 1 :])
    window_keys = hashes[starts] + doc_idx[starts].astype(np.uint64)
    order = np.argsort(window_keys)
    duplicate_idx = np.flatnonzero(np.diff(window_keys[order]) == 0)
    repeat_starts = starts[order[np.concatenate((duplicate_idx, duplicate_idx + 1))]]
    repeat_mask = np.zeros(len(doc_idx), bool)
    repeat_mask[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return repeat_mask
