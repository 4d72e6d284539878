"""Path and Parquet table utilities for any file system that Spark supports."""

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import datetime
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

Materialize = Callable[[DataFrame], DataFrame]

_COPY_BUFFER_BYTES = 2**20
_VERSION_MARKER = "_version-"
# An output folder may contain part files, markers and their checksums, plus subfolders for
# partitions, model components, and staging data left by an interrupted write.
_OUTPUT_FILE_PATTERN = re.compile(
    rf"part-\d.*|_SUCCESS|_pending|{_VERSION_MARKER}\d+|\..+\.crc"
)
_OUTPUT_FOLDER_PATTERN = re.compile(
    r"\w+=.*|metadata|stages|release-\d+|_temporary|\.spark-staging-.*"
)


class FileEntry(NamedTuple):
    """A file or folder. Entries sort by modification time and then by path."""

    modified_millis: int
    path: str
    is_file: bool

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than previous output.

    Overwriting deletes a folder's contents, so this prevents data loss from a mistyped path.
    """
    fs, target = _hadoop_path(spark, path)
    if not fs.exists(target):
        return
    for status in fs.listStatus(target):
        name = status.getPath().getName()
        if not (
            _OUTPUT_FILE_PATTERN if status.isFile() else _OUTPUT_FOLDER_PATTERN
        ).fullmatch(name):
            raise FileExistsError(
                f"Not replacing {path}, as {name} is not earlier output"
            )


def replacing(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return an overwrite-mode writer, after checking ``path`` contains only previous output."""
    require_safe_to_overwrite(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by).option("path", path)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and return a DataFrame that reads it."""
    replacing(rows, path, partition_by).save(format="parquet")
    quoted_columns = ("`" + name.replace("`", "``") + "`" for name in rows.columns)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*quoted_columns)
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a path or glob."""
    fs, path = _hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def list_entries(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the entries that match a path or glob. Their paths omit the URI scheme and authority."""
    fs, path = _hadoop_path(spark, pattern)
    return [
        FileEntry(
            status.getModificationTime(),
            status.getPath().toUri().getPath(),
            status.isFile(),
        )
        for status in fs.globStatus(path) or ()
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, which resolves identically on every node."""
    fs, target = _hadoop_path(spark, path)
    return fs.makeQualified(target).toString()


def count_row_groups(spark: SparkSession, parquet_uri: str) -> int:
    """Count the row groups in a Parquet file, which limit its read parallelism."""
    fs, path = _hadoop_path(spark, unquote(parquet_uri))
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    return reader.readFooter(fs.getConf(), path).getBlocks().size()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, marker_path = _hadoop_path(spark, path)
    fs.createNewFile(marker_path)


def touch(spark: SparkSession, path: str, modified_at: datetime) -> None:
    """Set a file's modification time, creating an empty file if it doesn't exist."""
    fs, file_path = _hadoop_path(spark, path)
    fs.createNewFile(file_path)
    fs.setTimes(file_path, round(1000 * modified_at.timestamp()), -1)


def mark_version(
    spark: SparkSession, folder: str, version: int, content: str = ""
) -> str:
    """Commit a folder by atomically writing a version marker, and return the marker's path."""
    pending_path = f"{folder}/_pending"
    marker_path = f"{folder}/{_VERSION_MARKER}{version}"
    fs, file_path = _hadoop_path(spark, pending_path)
    with closing(fs.create(file_path)) as stream:
        stream.write(content.encode())
    move(spark, pending_path, marker_path)
    return marker_path


def list_version_markers(spark: SparkSession, folder: str) -> dict[int, str]:
    """Return the paths of ``mark_version`` markers in a folder's subfolders, keyed by version."""
    markers = glob_paths(spark, f"{folder}/*/{_VERSION_MARKER}*")
    return {int(marker.rpartition("-")[2]): marker for marker in markers}


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, file_path = _hadoop_path(spark, path)
    with closing(fs.open(file_path)) as stream:
        return stream.readAllBytes().decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that doesn't exist yet."""
    fs, target_path = _hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def concatenate_files(spark: SparkSession, sources: Sequence[str], target: str) -> None:
    """Stream the source files, in the given order, into a target file that doesn't exist yet."""
    target_fs, target_path = _hadoop_path(spark, target)
    copy_bytes = spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
    with closing(target_fs.create(target_path, False)) as output_stream:
        for source in sources:
            source_fs, source_path = _hadoop_path(spark, source)
            with closing(source_fs.open(source_path)) as input_stream:
                copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES, False)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared folder."""
    return f"{_get_shared_folder(spark)}/starsift/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder in shared storage, yield its path and delete it on exit."""
    folder = new_work_folder(spark, "scratch")
    fs, folder_path = _hadoop_path(spark, folder)
    fs.mkdirs(folder_path)
    try:
        yield folder
    finally:
        fs.delete(folder_path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materialize]:
    """Yield a function that materializes a DataFrame in shared storage and reads it back.

    This truncates the lineage, and the data survives executor loss. The tables are stored in a
    temporary folder that is deleted on exit, so DataFrames that read them are invalid afterwards.
    """
    with scratch_folder(spark) as folder:
        yield lambda rows: write_table(rows, f"{folder}/{uuid4().hex}")


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder for the rest of the session."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starsift-"))
    return sc.getCheckpointDir()


def _hadoop_path(spark: SparkSession, text: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``text``, since PySpark has no file API."""
    path = spark._jvm.org.apache.hadoop.fs.Path(text)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
