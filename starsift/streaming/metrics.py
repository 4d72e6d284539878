"""Classifier metrics over a stream of labelled predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from starsift.catalog import MODEL_KEY
from starsift.functions.predictions import is_classifier, is_scored
from starsift.operators.metrics import classification_metrics
from starsift.sources.versioned_table import VersionedTable
from starsift.streaming.control import StreamTarget


def start_model_metrics(predictions: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Continuously upsert each classifier's accuracy and weighted F1 into ``target.table``.

    F1 is not additive across micro-batches, so the streaming state holds confusion matrix counts,
    a few rows per model. Each micro-batch upserts the changed counts and recomputes metrics only
    for the affected models.
    """
    # Unscorable rows are counted as "skipped" in cell (0, 0) and don't affect its "scored" count.
    confusion_cols = [
        when(is_scored(), col(name)).otherwise(0).alias(name)
        for name in ("label", "prediction")
    ]
    counts = (
        predictions.filter(is_classifier())
        .groupBy(*MODEL_KEY, *confusion_cols)
        .agg(
            count_if(is_scored()).alias("scored"),
            count_if(~is_scored()).alias("skipped"),
        )
    )

    def upsert_metrics(batch_df: DataFrame, batch_id: int) -> None:
        table = VersionedTable(batch_df.sparkSession, f"{target.folder}/cells")
        all_counts = table.upsert(
            batch_df.withColumn("batch", lit(batch_id).cast("bigint")),
            [*MODEL_KEY, "label", "prediction"],
        )
        latest_batch = F.max("batch").over(Window.partitionBy(MODEL_KEY))
        affected_df = all_counts.withColumn("batch", latest_batch).filter(
            col("batch") == batch_id
        )
        target.upsert(_metrics(affected_df), MODEL_KEY)

    writer = counts.writeStream.foreachBatch(upsert_metrics)
    return target.start(predictions.sparkSession, writer.outputMode("update"))


def _metrics(counts: DataFrame) -> DataFrame:
    counts = counts.withColumn(
        "skipped_rows", F.sum("skipped").over(Window.partitionBy(MODEL_KEY))
    )
    return classification_metrics(
        counts, [*MODEL_KEY, "skipped_rows"], count="scored"
    ).select(*MODEL_KEY, "scored_rows", "skipped_rows", "accuracy", "weighted_f1")
