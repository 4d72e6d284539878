"""Backfill streaming jobs by replaying stored data, unchanged, in multiple micro-batches."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from starsift.sources.review_files import write_review_files
from starsift.sources.storage import glob_paths, move, write_table
from starsift.sources.tables import read_table, table_path

REPLAY_BATCHES = 3


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    staging: str,
    min_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream all rows of a stored table in at least ``min_batches`` micro-batches.

    Micro-batches read whole files, so a table with too few files is first repartitioned and
    written to ``staging``.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    num_files = len(df.inputFiles())
    if num_files < min_batches:
        num_files = min_batches * max(
            df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
        )
        write_table(df.repartition(num_files), staging)
        path = staging
    reader = spark.readStream.schema(df.schema)
    return reader.option("maxFilesPerTrigger", num_files // min_batches).parquet(path)


def deliver_files(
    lines: DataFrame, staging: str, input_dir: str, deliveries: int = REPLAY_BATCHES
) -> Iterator[str]:
    """Rebuild all review files in ``staging``, then move them to ``input_dir`` in batches.

    Yields each batch's destination directory once its move is complete.
    """
    batched_lines = lines.withColumn("delivery", pmod("file_id", lit(deliveries)))
    write_review_files(batched_lines, staging, subfolders=["delivery"])
    for source_dir in glob_paths(lines.sparkSession, f"{staging}/delivery=*"):
        dest_dir = f"{input_dir}/{source_dir.rpartition('/')[2]}"
        move(lines.sparkSession, source_dir, dest_dir)
        yield dest_dir
