"""Utilities for running NumPy code over size-bounded Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.sources.storage import is_local

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Process text in slices of about this size so intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

Batches = Iterator[pa.RecordBatch]


def configure_arrow_batches(spark: SparkSession) -> None:
    """Configure a session for sending documents to Python workers.

    Lowers the Arrow batch size unless the session already sets it. Spark's default is 64 MB, and
    each task holds several off-heap copies of a batch. In local mode, also adds this package to
    the workers' ``PYTHONPATH``; on a cluster it must be installed or shipped with ``--py-files``.
    """
    spark.conf.set(
        BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    )
    if is_local(spark):
        environment = spark.sparkContext.environment
        paths = [
            *environment.get("PYTHONPATH", "").split(os.pathsep),
            Path(__file__).parents[2],
        ]
        environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys(map(str, filter(None, paths)))
        )


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    added_schema: str,
    passed: Iterable[str] = (),
) -> DataFrame:
    """Run ``mapInArrow``, returning the ``passed`` input columns plus those in ``added_schema``."""
    configure_arrow_batches(df.sparkSession)
    fields = [*(df.schema[name] for name in passed), *StructType.fromDDL(added_schema)]
    return df.mapInArrow(func, StructType(fields))


def split_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    return split_by_total_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 256, max_bytes
    )


def split_by_total_size(sizes: np.ndarray, max_total: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_total``. An oversized item gets its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        limit = max_total + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield slice(start, stop)
        start = stop


def iter_text_slices(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split each batch into slices bounded by the byte size of the ``text`` column."""
    for batch in batches:
        for row_slice in split_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[starts[i], starts[i] + lengths[i])`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. Empty segments sum to 0."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
