"""Executor-side I/O for binary record files, using a byte offset index."""

import hashlib
import math
import re
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from starsift.llm.batches import Batches
from starsift.sources.storage import glob_paths, qualify_path

_BUFFER_BYTES = 1 << 20
_READ_BYTES = 4 << 20
_TASK_BYTES = 128 << 20


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop-style URI to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(\w+):(?://([^/]*))?(/.*)", uri
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    scheme = "s3" if scheme == "s3a" else scheme
    file_system, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return file_system, root.rstrip("/") + path


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the qualified output path. The folder must be new or empty to avoid overwrites."""
    if glob_paths(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    return qualify_path(spark, folder)


class StagedFile:
    """A file written to a temporary path and renamed once complete.

    A failed task leaves at most a hidden temporary file, and a task that runs twice replaces one
    complete file with another.
    """

    def __init__(self, folder: str):
        self._file_system, self._folder = resolve_file_system(folder)
        self._file_system.create_dir(self._folder)
        self._hidden = f"{self._folder}/.{uuid4().hex}.tmp"
        self._stream = self._file_system.open_output_stream(
            self._hidden, compression=None, buffer_size=_BUFFER_BYTES
        )
        self._hash = hashlib.sha1()
        self.size = 0

    def __enter__(self) -> "StagedFile":
        return self

    def __exit__(self, *_) -> None:
        if not self._stream.closed:
            self._stream.close()
            self._file_system.delete_file(self._hidden)

    def write(self, content: bytes) -> None:
        self._stream.write(content)
        self._hash.update(content)
        self.size += len(content)

    @property
    def content_id(self) -> str:
        """Content hash that prevents name collisions between task attempts with different rows."""
        return self._hash.hexdigest()[:12]

    def publish(self, file_name: str) -> str:
        self._stream.close()
        self._file_system.move(self._hidden, f"{self._folder}/{file_name}")
        return file_name


def partition_index_by_bytes(index: DataFrame) -> DataFrame:
    """Repartition an index (file, offset, length) by record bytes, co-locating adjacent records."""
    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(total_bytes / _TASK_BYTES))
    partitioned_df = index.repartition(
        n_partitions, "file", floor(col("offset") / _READ_BYTES)
    )
    return partitioned_df.sortWithinPartitions("file", "offset")


def read_indexed_records(
    folder: str, index: Batches
) -> Iterator[tuple[pa.RecordBatch, list[memoryview]]]:
    """Yield index slices with their records, coalescing adjacent records into bounded reads."""
    file_system, path = resolve_file_system(folder)
    for batch in filter(len, index):
        file_ids = batch["file"].dictionary_encode().indices.to_numpy()
        starts = batch["offset"].to_numpy()
        ends = starts + batch["length"].to_numpy()
        non_contiguous = (np.diff(file_ids) != 0) | (starts[1:] != ends[:-1])
        split_points = (
            np.flatnonzero(non_contiguous | (np.diff(starts // _READ_BYTES) != 0)) + 1
        )
        for first, stop in zip([0, *split_points], [*split_points, len(batch)]):
            base_offset = starts[first]
            with file_system.open_input_file(
                f"{path}/{batch['file'][first]}"
            ) as input_file:
                content = memoryview(
                    input_file.read_at(ends[stop - 1] - base_offset, base_offset)
                )
            spans = zip(
                starts[first:stop] - base_offset, ends[first:stop] - base_offset
            )
            yield batch[first:stop], [content[start:end] for start, end in spans]
