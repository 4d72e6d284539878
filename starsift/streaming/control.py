"""Start streaming queries and upsert their results into output tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starsift.execution import session_settings
from starsift.sources.versioned_table import RETAINED_VERSIONS, VersionedTable

# RocksDB allows state larger than the JVM heap. Explicit session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamTarget:
    """Output location, checkpoint location and runtime settings for a streaming job.

    Attributes:
        folder: Shared storage dedicated to this job. Restarting with the same folder resumes from
            the checkpoint.
        interval: Trigger interval, such as ``1 minute``. If unset, the job processes all
            available data and stops.
        partitions: Number of state partitions, fixed on the first run. Every micro-batch commits
            each one, so the default is one per core rather than the batch shuffle partition count.
            Set it explicitly when using dynamic allocation.
        kept_versions: Number of micro-batches for which an output table snapshot stays readable.
    """

    folder: str
    interval: str | None = None
    partitions: int | None = None
    kept_versions: int = RETAINED_VERSIONS

    @property
    def table(self) -> str:
        return f"{self.folder}/table"

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start or resume a query, which runs with a copy of the session configuration."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        num_partitions = self.partitions or spark.sparkContext.defaultParallelism
        with session_settings(
            spark, {**settings, "spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def upsert(self, totals: DataFrame, keys: Sequence[str]) -> None:
        """Upsert a micro-batch into the ``VersionedTable`` at ``table``.

        The rows are totals, not increments, so replaying a batch after a restart is idempotent.
        """
        VersionedTable(totals.sparkSession, self.table, self.kept_versions).upsert(
            totals, keys
        )


def start_streaming_upsert(
    totals: DataFrame, keys: Sequence[str], target: StreamTarget
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregate's updated rows into the target table."""
    writer = totals.writeStream.foreachBatch(
        lambda batch_df, _: target.upsert(batch_df, keys)
    )
    return target.start(totals.sparkSession, writer.outputMode("update"))
