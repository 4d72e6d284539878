"""Write the labelled datasets for the three ML tasks."""

from pyspark.sql import DataFrame

from starsift.execution import session_settings, spread
from starsift.operators.prepare import (
    get_class_order,
    class_sizes,
    prepare_reviews,
    sample_reviews,
    build_combined_dataset,
)
from starsift.settings import TrainingSettings
from starsift.sources.reports import write_report
from starsift.sources.storage import write_table
from starsift.sources.tables import create_small_dataframe


def build_task_datasets(
    reviews: DataFrame, output_dir: str, settings: TrainingSettings
) -> DataFrame:
    """Overwrite and return the binary, three-class and rating datasets.

    The ``rows`` table is partitioned by task and split. ``classes.csv`` maps the three-class
    labels to sentiments, since the label order depends on the data.
    """
    spark = reviews.sparkSession
    prepared = sample_reviews(
        prepare_reviews(reviews), settings.sample_fraction, settings.seed
    )
    classes = get_class_order(class_sizes(prepared))
    label_rows = [
        {"label": float(label), "sentiment": name} for label, name in enumerate(classes)
    ]
    label_mapping = create_small_dataframe(
        spark, label_rows, "label double, sentiment string"
    )
    write_report(label_mapping, f"{output_dir}/classes.csv")
    datasets = build_combined_dataset(
        spread(prepared), classes, settings.train_share, settings.seed
    )
    # Keeping a writer open for each of the six partitions avoids sorting the review bodies first.
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "7"}):
        return write_table(datasets, f"{output_dir}/rows", ["task", "split_name"])
