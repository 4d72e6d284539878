"""Ingest plain-text files from a landing directory into the review table, reconciling every line."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import timezone
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    lit,
    sequence,
)

from starsift.execution import broadcast_if_small
from starsift.jobs.ingest import merge_reviews
from starsift.operators.deliveries import MAX_BROADCAST_IDS, get_latest_records
from starsift.sources import storage
from starsift.sources.records import (
    HEADER_LINE,
    data_lines,
    parse_reviews_with_line_numbers,
)
from starsift.sources.review_files import (
    FILE_PATTERNS,
    LINES_PER_PART,
    explode_chunks,
    list_plain_files,
    read_numbered_chunks,
)
from starsift.sources.tables import create_small_dataframe
from starsift.sources.versioned_table import VersionedTable


def load_inbox(
    inbox_dir: str,
    store: VersionedTable,
    quarantine_dir: str,
    patterns: Sequence[str] = FILE_PATTERNS,
) -> DataFrame:
    """Upsert a directory's plain-text review files, honouring quotes, and quarantine rejected lines.

    Records are deduplicated by review id, keeping the latest record from the most recently
    delivered file. Lines that are not part of a valid record overwrite ``quarantine_dir``. The
    table and quarantine writes are idempotent, even after an interrupted run.

    Returns one row per file with its ``data_lines``, ``kept_records`` and ``lost_lines`` counts.
    Records that remain after deduplication count as ``updated_reviews`` if their id was already
    in the table, and as ``inserted_reviews`` otherwise.

    Raises:
        FileNotFoundError: The directory contains no review files.
    """
    spark = store.spark
    join_keys = ["file_id", "line_no"]
    files = list_plain_files(spark, inbox_dir, patterns)
    if not files:
        raise FileNotFoundError(f"No review files at {inbox_dir}")
    chunks = read_numbered_chunks(spark, inbox_dir, patterns).filter(
        col("chunk") != HEADER_LINE
    )
    with storage.scratch_tables(spark) as materialize:
        valid_records = materialize(
            parse_reviews_with_line_numbers(chunks, materialize)
        )
        latest_records = materialize(get_latest_records(valid_records))

        # Anti-join only the line keys to avoid shuffling the text of valid lines.
        lines = data_lines(explode_chunks(chunks))
        parsed_lines = valid_records.withColumn(
            "line_no", explode(sequence("line_no", "last_line_no"))
        )
        unmatched_keys = lines.select(join_keys).join(parsed_lines, join_keys, "anti")
        rejected_lines = lines.join(
            broadcast_if_small(unmatched_keys, MAX_BROADCAST_IDS, materialize),
            join_keys,
            "semi",
        )
        rejected_lines = storage.write_table(rejected_lines, quarantine_dir)

        existing_reviews = store.read() if store.exists() else latest_records.limit(0)
        existing_ids = existing_reviews.select(
            "review_id", lit(True).alias("known")
        ).distinct()
        summary = create_small_dataframe(
            spark, files, "file_id bigint, file_name string"
        )
        for counts in (
            chunks.groupBy("file_id").agg(F.sum("size").alias("data_lines")),
            valid_records.groupBy("file_id").agg(count("*").alias("kept_records")),
            rejected_lines.groupBy("file_id").agg(count("*").alias("lost_lines")),
            latest_records.join(existing_ids, "review_id", "left")
            .groupBy("file_id")
            .agg(
                count("known").alias("updated_reviews"),
                count_if(isnull("known")).alias("inserted_reviews"),
            ),
        ):
            summary = summary.join(counts, "file_id", "left")
        summary = storage.checkpointed(summary.fillna(0))
        merge_reviews(store, latest_records)
    return summary


def restore_inbox(
    files: DataFrame,
    lines: DataFrame,
    output_dir: str,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Restore an archived inbox to a new directory, preserving paths and modification times.

    ``files`` and ``lines`` follow the ``inbox_files`` and ``inbox_lines`` table schemas. Tasks
    sort and write parts of ``lines_per_part`` lines, so large files are written in parallel. The
    parts are then concatenated, several files at a time. A single part is just renamed.
    """
    spark = files.sparkSession
    part_number = ceil(col("line_no") / lines_per_part)
    # Use a single partition column. With two, Catalyst would prune a constant entry id from the
    # sort, and the writer would then replace that sort with its own, losing the line order.
    sorted_lines = (
        lines.withColumn("part", concat_ws("_", "entry_id", part_number))
        .repartition("part")
        .sortWithinPartitions("part", "line_no")
        .select("part", "raw_text")
    )
    with storage.scratch_folder(spark) as staging_dir:
        storage.replacing(sorted_lines, staging_dir, ["part"]).save(
            format="text", maxRecordsPerFile=0
        )
        parts_by_entry = _list_parts_by_entry(spark, staging_dir)

        def restore_file(file: Row) -> None:
            if ".." in file.file_path.split("/"):
                raise ValueError(f"{file.file_path} would lie outside the folder")
            part_paths = parts_by_entry.get(file.entry_id, [])
            target_path = f"{output_dir}/{file.file_path}"
            if len(part_paths) > 1:
                merged_path = f"{staging_dir}/joined-{file.entry_id}"
                storage.concatenate_files(spark, part_paths, merged_path)
                storage.move(spark, merged_path, target_path)
            elif part_paths:
                storage.move(spark, part_paths[0], target_path)
            storage.touch(
                spark, target_path, file.modified_at.replace(tzinfo=timezone.utc)
            )

        with ThreadPoolExecutor() as pool:
            list(pool.map(restore_file, files.toLocalIterator()))


def _list_parts_by_entry(spark: SparkSession, staging_dir: str) -> dict[int, list[str]]:
    """Return the part file paths for each entry id, in line order."""

    def parse_part_key(path: str) -> list[int]:
        return [
            int(number)
            for number in path.split("/")[-2].removeprefix("part=").split("_")
        ]

    paths = sorted(
        storage.glob_paths(spark, f"{staging_dir}/part=*/part-*"), key=parse_part_key
    )
    return {
        entry_id: list(part_paths)
        for entry_id, part_paths in groupby(paths, lambda path: parse_part_key(path)[0])
    }
