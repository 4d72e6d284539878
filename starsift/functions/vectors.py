"""Helpers for reading ``pyspark.ml`` vectors without converting sparse vectors to dense."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    inline,
    lit,
    sequence,
    size,
    unwrap_udt,
)

from starsift.functions.columns import ColumnOrName


def explode_vector(vector: ColumnOrName, *aligned_vectors: ColumnOrName) -> Column:
    """Explode a vector into one (index, value) row per active entry.

    Active entries are the non-zero entries of a sparse vector or all entries of a dense one. Each
    of ``aligned_vectors`` must have the same active indices, and adds its value to the row.
    """
    values = (unwrap_udt(column)["values"] for column in (vector, *aligned_vectors))
    return inline(arrays_zip(active_indices(vector), *values))


def active_indices(vector: ColumnOrName) -> Column:
    """Return the indices of a vector's active entries."""
    unwrapped = unwrap_udt(vector)
    return coalesce(
        unwrapped["indices"], sequence(lit(0), size(unwrapped["values"]) - 1)
    )


def first_index(sparse_vector: ColumnOrName) -> Column:
    """Return the lowest active index of a sparse vector."""
    return unwrap_udt(sparse_vector)["indices"][0]
