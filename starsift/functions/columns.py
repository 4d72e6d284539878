"""General column helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

ColumnOrName = Column | str

LANES = 512


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up ``key`` in a small mapping to literals or columns; null if there is no match."""
    key = as_column(key)
    case_expr = when(lit(False), None)
    for map_key, value in mapping.items():
        case_expr = case_expr.when(key == map_key, value)
    return case_expr


def is_finite(column: ColumnOrName) -> Column:
    """Return whether a number is not null, NaN or infinite. The result is never null."""
    return (F.abs(column) < float("inf")).eqNullSafe(True)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is 0."""
    return try_divide(100.0 * as_column(numerator), denominator)


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap a ``select`` expression to block predicate pushdown from downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expression wherever the
    filter references it, which can evaluate an expensive parse many times. It does not push
    through a generator, so the value is exploded from a single-element array.
    """
    return explode(array(column))


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def explode_structs(*structs: Column) -> Column:
    """Explode each input row into one row per struct."""
    return inline(array(*structs))


def lane() -> Column:
    """Return a salt, derived from the partition id, for splitting skewed keys.

    Each input partition maps to one salt value, so map-side aggregation reduces the data as much
    as it would unsalted, and no single task receives all the partial results.
    """
    return spark_partition_id() % LANES
