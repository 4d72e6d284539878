"""A versioned Parquet table that supports full and file-level rewrites from its own data."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by, struct

from starsift.sources.storage import (
    mark_version,
    read_text,
    list_version_markers,
    write_table,
)

RETAINED_VERSIONS = 3


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table with snapshot isolation for readers.

    Spark cannot overwrite a folder that it is reading, and an interrupted overwrite would lose the
    table. Each version is therefore written to a subfolder that no recent version uses, and becomes
    visible only once it is committed with a marker listing its files.

    Attributes:
        kept_versions: A DataFrame from ``read`` stays valid until this many newer versions have
            been started. A stream writes one per micro-batch, so size this for the slowest reader.
    """

    spark: SparkSession
    path: str
    kept_versions: int = RETAINED_VERSIONS

    def __post_init__(self) -> None:
        if self.kept_versions < 2:
            raise ValueError(
                f"kept_versions must be at least 2, got {self.kept_versions}"
            )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(list_version_markers(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        markers = list_version_markers(self.spark, self.path)
        if not markers:
            raise FileNotFoundError(f"No table at {self.path}")
        return self.spark.read.parquet(*self._paths(markers[max(markers)]))

    def replace(
        self, df: DataFrame, file_names: Collection[str] | None = None
    ) -> DataFrame:
        """Replace the named files (all by default) with ``df`` and return the full table."""
        markers = list_version_markers(self.spark, self.path)
        retained_versions = sorted(markers, reverse=True)[: self.kept_versions - 1]
        manifests = [
            read_text(self.spark, markers[version]).split()
            for version in retained_versions
        ]
        used_slots = {file.partition("/")[0] for files in manifests for file in files}
        slot = next(
            name for index in count() if (name := f"slot-{index}") not in used_slots
        )

        written_uris = write_table(df, f"{self.path}/{slot}").inputFiles()
        files = [f"{slot}/{uri.rpartition('/')[2]}" for uri in written_uris]
        if manifests and file_names is not None:
            files += [
                file
                for file in manifests[0]
                if file.partition("/")[2] not in file_names
            ]
        version = max(markers, default=0) + 1
        marker_path = mark_version(
            self.spark, f"{self.path}/{slot}", version, "\n".join(files)
        )
        return self.spark.read.schema(df.schema).parquet(*self._paths(marker_path))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``df`` into a table with one row per key and return the updated table.

        Key matching is null-safe, and the operation is idempotent.
        """
        markers = list_version_markers(self.spark, self.path)
        if not markers:
            return self.replace(df)
        snapshot = self.spark.read.schema(df.schema).parquet(
            *self._paths(markers[max(markers)])
        )
        existing = snapshot.withColumn("age", lit(1))
        updates = df.withColumn("age", lit(0))
        latest_row = min_by(struct(*df.columns), "age").alias("row")
        return self.replace(
            existing.unionByName(updates).groupBy(*keys).agg(latest_row).select("row.*")
        )

    def _paths(self, marker_path: str) -> list[str]:
        return [
            f"{self.path}/{file}" for file in read_text(self.spark, marker_path).split()
        ]
