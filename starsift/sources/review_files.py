"""Read and write folders of tab-separated review files.

Two input layouts are supported:

* Plain files directly under the folder whose names match one of the ``patterns`` and don't start
  with ``_`` or ``.``. They are numbered from 1 in arrival order: by modification time, then by
  path. A leading byte order mark (BOM) and a carriage return at the end of a line are stripped.
* Files written by ``write_review_files``, at any depth. Each is a ``file_id=N`` partition of
  consecutive parts, so that multiple tasks can write one large file in parallel.

The first line of a file is always treated as its header. Files of all sizes use the same code path:
each scan task concatenates its own lines into chunks, so no text is shuffled for parsing.
"""

from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    replace,
    split,
    substring_index,
    url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from starsift.execution import broadcast_if_small
from starsift.functions.columns import record
from starsift.sources.records import (
    HEADER_LINE,
    MAX_BROADCAST_CHUNKS,
    parse_quoted_reviews,
    parse_unquoted_reviews,
)
from starsift.sources.storage import checkpointed, list_entries, glob_paths, replacing
from starsift.sources.tables import create_small_dataframe

FILE_PATTERNS = ("*.tsv", "*.tsv.gz", "*.tsv.bz2")
LINES_PER_PART = 50_000
CHUNK_BYTES = 2**20

_BYTE_ORDER_MARK = "\ufeff"


def write_review_files(
    lines: DataFrame,
    folder: str,
    subfolders: Sequence[str] = (),
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Reconstruct files verbatim from a DataFrame of their lines, overwriting ``folder``.

    ``subfolders`` lists partition columns that group whole files, for example by delivery.
    """
    partition_columns = [*subfolders, "file_id", "file_part"]
    line_index = col("line_no") - HEADER_LINE
    text = col("line_text")
    # The reader strips a part's leading BOM, so add an extra one if its first line starts with one.
    starts_part = (line_index == 0) | ((line_index - 1) % lines_per_part == 0)
    extra_bom = when(starts_part & text.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK)
    parts = (
        lines.withColumn("file_part", ceil(line_index / lines_per_part))
        .repartition("file_id", "file_part")
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, concat_ws("", extra_bom, text).alias("line_text"))
    )
    replacing(parts, folder, partition_columns).save(format="text", maxRecordsPerFile=0)


def require_review_files(
    spark: SparkSession, path: str, patterns: Sequence[str] = FILE_PATTERNS
) -> None:
    """Raise ``FileNotFoundError`` unless the input has at least one line. A header counts."""
    if (
        not glob_paths(spark, path)
        or scan_lines(spark, spark.read, path, patterns).isEmpty()
    ):
        raise FileNotFoundError(f"No review files at {path}")


def list_plain_files(
    spark: SparkSession, path: str, patterns: Sequence[str] = FILE_PATTERNS
) -> list[dict]:
    """List the ``file_id``, ``file_name`` and ``path`` of each plain review file, even if empty."""
    sorted_files = sorted(
        entry
        for entry in (*list_entries(spark, path), *list_entries(spark, f"{path}/*"))
        if entry.is_file
        and not entry.name.startswith(("_", "."))
        and any(fnmatchcase(entry.name, pattern) for pattern in patterns)
    )
    return [
        {"file_id": file_id, "file_name": entry.name, "path": entry.path}
        for file_id, entry in enumerate(sorted_files, start=1)
    ]


def read_reviews(
    spark: SparkSession, path: str, patterns: Sequence[str] = FILE_PATTERNS
) -> DataFrame:
    """Read a file, folder or glob with the review schema, using the quoted dialect.

    Malformed records are dropped regardless of which columns are selected downstream.
    """
    # Checkpoint the chunks, since input splits can change when executors are added or removed.
    return parse_quoted_reviews(
        checkpointed(_read_chunks(spark, path, patterns).filter("NOT is_header"))
    )


def read_reviews_unquoted(
    spark: SparkSession, path: str, patterns: Sequence[str] = FILE_PATTERNS
) -> DataFrame:
    """Read one record per line, so a stray quote cannot consume later lines. Needs no shuffle."""
    chunks = _read_chunks(spark, path, patterns).filter("NOT is_header")
    lines = chunks.select("file_id", explode(split("text", "\n")).alias("line_text"))
    return parse_unquoted_reviews(lines, "file_id")


def read_review_lines(
    spark: SparkSession, path: str, patterns: Sequence[str] = FILE_PATTERNS
) -> DataFrame:
    """Read numbered lines with their file ID and name. The inverse of ``write_review_files``."""
    return explode_chunks(read_numbered_chunks(spark, path, patterns))


def read_numbered_chunks(
    spark: SparkSession, path: str, patterns: Sequence[str] = FILE_PATTERNS
) -> DataFrame:
    """Read whole files as chunks of ``size`` lines, where ``chunk`` is the starting line number."""
    chunks = checkpointed(_read_chunks(spark, path, patterns))
    line_offset = F.sum("size").over(
        Window.partitionBy("file_id").orderBy("chunk")
    ) - col("size")
    offsets = chunks.select("file_id", "chunk", line_offset.alias("earlier"))
    chunks_with_offsets = chunks.join(
        broadcast_if_small(offsets, MAX_BROADCAST_CHUNKS), ["file_id", "chunk"]
    )
    first_line_no = (col("earlier") + 1).alias("chunk")
    return chunks_with_offsets.select(
        "file_id", "file_name", first_line_no, "size", "text"
    )


def explode_chunks(numbered_chunks: DataFrame) -> DataFrame:
    """Explode the output of ``read_numbered_chunks`` into one row per line."""
    exploded_lines = posexplode(split("text", "\n")).alias("position", "line_text")
    line_no = (col("chunk") + col("position")).alias("line_no")
    lines = numbered_chunks.select("*", exploded_lines).filter(
        col("position") < col("size")
    )
    return lines.select("file_id", line_no, "file_name", "line_text")


def scan_lines(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    patterns: Sequence[str] = FILE_PATTERNS,
) -> DataFrame:
    """Scan review file lines in batch or streaming mode, as input for ``chunk_scanned_lines``."""
    glob_filter = f"{{{','.join([*patterns, 'part-*.txt'])}}}"
    raw_lines = reader.text(
        path, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=glob_filter
    )
    uri = col("_metadata.file_path")
    roots = [entry.path for entry in list_entries(spark, path)]
    folder = regexp_replace(_uri_to_path(uri), r"(?<=.)/[^/]*\z|(?<=\A/)[^/]*\z", "")
    review_lines = raw_lines.filter(
        _is_part_file(uri) | _uri_to_path(uri).isin(roots) | folder.isin(roots)
    )
    return review_lines.select(uri, "_metadata.file_block_start", "value").toDF(
        "uri", "offset", "line"
    )


def chunk_scanned_lines(lines: DataFrame, files: Sequence[dict]) -> DataFrame:
    """Group scanned lines into chunks for ``parse_quoted_reviews``.

    ``lines`` must be in scan order, and ``files`` is the output of ``list_plain_files``.
    Each file's header is a separate chunk, flagged by ``is_header``.
    """
    uri, text = col("uri"), col("text")
    file_lookup = create_small_dataframe(
        lines.sparkSession, files, "file_id bigint, file_name string, path string"
    )
    if len(files) <= MAX_BROADCAST_CHUNKS:
        file_lookup = broadcast(file_lookup) if files else file_lookup.limit(0)
    part = zeroifnull(_extract_partition_value(uri, "file_part"))
    may_have_crlf = ~_is_part_file(uri) & text.contains("\r")
    normalized_text = when(
        may_have_crlf, replace(text, lit("\r\n"), lit("\n"))
    ).otherwise(text)
    chunks = _concat_lines_into_chunks(lines, CHUNK_BYTES).join(
        file_lookup, _uri_to_path(uri) == col("path"), "left"
    )
    return chunks.select(
        coalesce(_extract_partition_value(uri, "file_id"), "file_id").alias("file_id"),
        coalesce("file_name", substring_index(uri, "/file_part=", 1)).alias(
            "file_name"
        ),
        record(part=part, offset="offset", number="number").alias("chunk"),
        (greatest(part, "offset", "number") == 0).alias("is_header"),
        "size",
        normalized_text.alias("text"),
    ).filter(isnotnull("file_id"))


def _read_chunks(spark: SparkSession, path: str, patterns: Sequence[str]) -> DataFrame:
    lines = scan_lines(spark, spark.read, path, patterns)
    return chunk_scanned_lines(lines, list_plain_files(spark, path, patterns))


def _concat_lines_into_chunks(lines: DataFrame, chunk_bytes: int) -> DataFrame:
    """Concatenate the lines of each input split into chunks of about ``chunk_bytes``.

    A split's first line is a separate chunk, and ``number`` is a chunk's line offset within the
    split. Uses ``mapInArrow`` because an aggregation would shuffle already co-located lines.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_counts: dict[tuple[str, int], int] = {}
        for batch in filter(len, batches):
            encoded_keys = (pc.run_end_encode(batch[key]) for key in ("uri", "offset"))
            split_ends = np.union1d(*(encoded.run_ends for encoded in encoded_keys))
            for start, end in zip([0, *split_ends], split_ends):
                split_key = batch["uri"][start].as_py(), batch["offset"][start].as_py()
                terminated_lines = pc.binary_join_element_wise(
                    batch["line"][start:end], "", "\n"
                )
                chunk_ids = (
                    np.cumsum(pc.binary_length(terminated_lines).to_numpy())
                    // chunk_bytes
                )
                bounds = np.unique(
                    [
                        0,
                        1,
                        *np.flatnonzero(np.diff(chunk_ids)) + 1,
                        len(terminated_lines),
                    ]
                )
                texts = pc.binary_join(
                    pa.ListArray.from_arrays(bounds, terminated_lines), ""
                )
                line_offsets = line_counts.get(split_key, 0) + bounds
                line_counts[split_key] = line_offsets[-1]
                key_columns = [pa.repeat(value, len(texts)) for value in split_key]
                yield pa.record_batch(
                    [*key_columns, line_offsets[:-1], np.diff(bounds), texts],
                    ["uri", "offset", "number", "size", "text"],
                )

    return lines.mapInArrow(
        chunk_batches, "uri string, offset long, number long, size long, text string"
    )


def _uri_to_path(uri: Column) -> Column:
    """Convert a file URI to the path format that ``list_entries`` returns."""
    encoded_path = regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?", "")
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def _is_part_file(uri: Column) -> Column:
    return uri.contains("/file_part=")


def _extract_partition_value(uri: Column, name: str) -> Column:
    """Extract the integer value of partition column ``name``, or null for a plain file."""
    raw_value = substring_index(substring_index(uri, f"/{name}=", -1), "/", 1)
    return when(_is_part_file(uri), raw_value.try_cast("bigint"))
