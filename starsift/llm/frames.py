"""Shared DataFrame helpers for corpus operators: document keys, line handling and joins.

Operators work on narrow tables of hashes and positions and join their results back to the
documents as the last step, to shuffle as little text as possible.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starsift.functions.columns import ColumnOrName, as_column, record
from starsift.llm.batches import configure_arrow_batches, split_by_bytes
from starsift.sources.storage import Materialize, checkpointed

BROADCAST_BYTES = 32 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def count_words(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def document_key(id_col: str, *content: str) -> Column:
    """Build a sortable composite key from the document ID and a content hash.

    The hash distinguishes rows with a null or non-unique ID, while exact duplicates share a key.
    """
    return record(id=id_col, content=xxhash64(*content))


def explode_lines(text: ColumnOrName) -> Column:
    """Split text on line feeds and explode it into ``line_no`` (zero-based) and ``line``."""
    return posexplode(split(text, "\n")).alias("line_no", "line")


def remove_lines(text: ColumnOrName, line_numbers: ColumnOrName) -> Column:
    """Remove the given lines from the text, or return it unchanged if ``line_numbers`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(positions, lambda position: lines[position]), "\n")

    # Bind the split to a lambda argument so it is evaluated once instead of once per line.
    filtered_text = transform(array(split(text, "\n")), join_remaining_lines)[0]
    return when(isnull(line_numbers), as_column(text)).otherwise(filtered_text)


def prepare_join_side(
    df: DataFrame, row_bytes: Column | int, store: Materialize = checkpointed
) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough.

    A larger side is shuffled. Materializing reduces it to a plain scan, which lets adaptive query
    execution (AQE) split skewed keys on the other side. AQE can't do that next to an aggregation.
    """
    materialized_df = store(df)
    total_bytes = materialized_df.agg(F.sum(lit(row_bytes))).first()[0]
    if total_bytes is None:
        return materialized_df.limit(0)
    return (
        broadcast(materialized_df)
        if total_bytes <= BROADCAST_BYTES
        else materialized_df
    )


def estimate_key_bytes(key: ColumnOrName) -> Column:
    """Return an upper bound on a document key's size in memory, for any ID type."""
    return 40 + coalesce(octet_length(as_column(key)["id"].cast("string")), lit(0))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def apply_text_udf(
    df: DataFrame,
    text_col: str,
    func: Callable[[list[str]], pa.StructArray],
    added_schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of text and add the columns defined by ``added_schema``.

    Existing columns with the same names are replaced. Only the text column is sent to Python
    workers, with nulls converted to empty strings.
    """
    configure_arrow_batches(df.sparkSession)
    schema = StructType.fromDDL(added_schema)

    @arrow_udf(schema)
    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[part].to_pylist()) for part in split_by_bytes(texts)]
        )

    result_col = unique_column_name(df, "found")
    # Mark the UDF nondeterministic, or Catalyst would evaluate it again for a filter on its result.
    result_df = df.withColumn(
        result_col, process_texts.asNondeterministic()(sanitize_text(text_col))
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def join_by_key(
    df: DataFrame, key: Column, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``results_df``, matching the ``key`` expression to its ``key`` column.

    Result columns replace columns with the same names, and all others pass through. If the join
    needs a shuffle, text columns are shuffled only if they are used downstream.
    """
    key_col = unique_column_name(df, "own")
    result_col = unique_column_name(df, "found")
    # Precompute the join key; inline in the condition, it would rehash on every sort comparison.
    keyed_df = df.withColumn(key_col, key)
    nested_df = results_df.select(struct("*").alias(result_col))
    joined_df = keyed_df.join(nested_df, col(key_col) == col(result_col)["key"], how)
    added_cols = {
        name: col(result_col)[name] for name in results_df.columns if name != "key"
    }
    return joined_df.withColumns(added_cols).drop(key_col, result_col)


def with_exclusive_cumsum(
    df: DataFrame,
    name: str,
    value: str,
    group: str,
    bucket: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, excluding the current row.

    Rows are ordered by ``bucket`` and then by ``order_cols``. Each window partition holds either
    one bucket or a group's per-bucket totals, so groups can be arbitrarily large. The ``group``
    and ``bucket`` columns must not contain nulls.
    """

    def sum_preceding(*columns: str, partition_by: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*columns)
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(value)

    totals = df.groupBy(group, bucket).agg(F.sum(value).alias(value))
    offsets = totals.select(
        group, bucket, sum_preceding(bucket, partition_by=[group]).alias(name)
    )
    joined_df = df.join(offsets, [group, bucket])
    return joined_df.withColumn(
        name, col(name) + sum_preceding(*order_cols, partition_by=[group, bucket])
    )
