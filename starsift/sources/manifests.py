"""Read and write run manifests, the JSON documents written as the last step of a training run.

A manifest contains run metadata and a ``models`` object that maps each model's name to its
type, metrics and path. The tabular form has one row per model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    from_json,
    lit,
    map_contains_key,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    transform_values,
)

from starsift.functions.columns import with_pushdown_barrier
from starsift.sources.storage import glob_paths, replacing

# Maps each JSON key of a model entry to its (data type, column name).
_MODEL_KEYS = {
    "type": ("string", "model_type"),
    "path": ("string", "model_path"),
    "train_rows": ("bigint", "train_rows"),
    "test_rows": ("bigint", "test_rows"),
    "train_time_sec": ("double", "train_time_sec"),
    "feature_time_sec": ("double", "feature_time_sec"),
    "auc": ("double", "auc"),
    "accuracy": ("double", "accuracy"),
    "precision": ("double", "weighted_precision"),
    "recall": ("double", "weighted_recall"),
    "f1": ("double", "weighted_f1"),
    "rmse": ("double", "rmse"),
    "mae": ("double", "mae"),
    "r2": ("double", "r2"),
    "labels": ("array<string>", "labels"),
}
_MODEL_ENTRY_SCHEMA = ", ".join(
    f"`{key}` {data_type}" for key, (data_type, _) in _MODEL_KEYS.items()
)

# Model entries are parsed separately: one non-object entry would null out a whole map of structs.
_MANIFEST_SCHEMA = """
    training_date string, user string, mode string, master_url string, data_source string,
    data_path string, models_path string, output_path string, total_samples bigint,
    raw_samples bigint, sample_fraction double, models map<string, string>
"""


def get_column_for_key(key: str) -> str:
    """Return the column name for a JSON key of a model entry."""
    return _MODEL_KEYS[key][1]


def is_complete_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object.

    ``from_json`` returns partial results for truncated input and ignores trailing content. To
    detect both, wrap the text in a document whose final sentinel key is parsed only if the text is
    well-formed, once as an object member and once as an array element. No trailing content is
    valid in both contexts.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit('{"text":' + prefix), text, lit(suffix + ',"reached":true}')
        )
        parsed = from_json(wrapped, "reached boolean", {"allowSingleQuotes": "false"})
        return parsed["reached"].isNotNull()

    return (
        text.rlike(r"\A\s*\{")
        & parses_when_wrapped("", "")
        & parses_when_wrapped("[", "]")
    )


def has_model_entry(manifest_json: Column, model_name: str) -> Column:
    """Check whether the manifest JSON has an entry for ``model_name``."""
    return map_contains_key(
        from_json(manifest_json, _MANIFEST_SCHEMA)["models"], model_name
    )


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Return ``run_id`` and the parsed fields of each well-formed ``manifest_json``.

    Missing fields are null, as are all fields of a model entry that isn't a JSON object.
    """
    manifest_json = col("manifest_json")
    entries = transform_values(
        "models", lambda _, entry: from_json(entry, _MODEL_ENTRY_SCHEMA)
    )
    return (
        manifests.filter(is_complete_json_object(manifest_json))
        .select(
            "run_id",
            with_pushdown_barrier(from_json(manifest_json, _MANIFEST_SCHEMA)).alias(
                "manifest"
            ),
        )
        .select("run_id", "manifest.*")
        .withColumn("models", with_pushdown_barrier(entries))
    )


def explode_manifest_models(runs: DataFrame) -> DataFrame:
    """Explode parsed manifests into one row per model, keeping the run metadata."""
    entries = runs.select("*", explode("models").alias("model_name", "entry"))
    columns = {column: col("entry")[key] for key, (_, column) in _MODEL_KEYS.items()}
    return entries.withColumns(columns).drop("models", "entry")


def write_manifests(
    models: DataFrame,
    run_columns: Sequence[str],
    path: str,
    folder_per: str | None = None,
) -> None:
    """Aggregate model rows and write one manifest per run, overwriting existing manifests.

    Args:
        models: Rows with ``model_name``, the run columns and any of the model columns produced by
            ``explode_manifest_models``. Null values are omitted from the JSON.
        run_columns: Run metadata columns, which become the manifest's top-level keys.
        path: Output directory.
        folder_per: Run column to partition the output by. Required for multiple runs.
    """
    entry = struct(
        *(
            col(column).alias(key)
            for key, (_, column) in _MODEL_KEYS.items()
            if column in models.columns
        )
    )
    entries = sort_array(collect_list(struct("model_name", entry)))
    runs = models.groupBy(*run_columns).agg(map_from_entries(entries).alias("models"))
    options = {"pretty": "true", "ignoreNullFields": "true"}
    manifest_json = to_json(struct(*run_columns, "models"), options).alias(
        "manifest_json"
    )
    if folder_per is None:
        replacing(runs.select(manifest_json), path).save(format="text")
    else:
        # File creation dominates the write cost, so repartition to parallelise it across all cores.
        num_partitions = models.sparkSession.sparkContext.defaultParallelism
        manifests = runs.select(
            manifest_json, col(folder_per).alias("run")
        ).repartition(num_partitions)
        replacing(manifests, path, ["run"]).save(format="text")


def invalidate_manifest(spark: SparkSession, path: str) -> None:
    """Clear the manifest, if it exists, so the run's artifacts are no longer treated as valid."""
    if glob_paths(spark, path):
        replacing(spark.range(1, numPartitions=1).select(lit("")), path).save(
            format="text"
        )


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Read manifest files that contain a ``run_id`` and parse them with ``parse_manifests``."""
    raw_manifests = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    run_id = from_json("value", "run_id bigint")["run_id"]
    return parse_manifests(
        raw_manifests.select(run_id, "value").toDF("run_id", "manifest_json")
    )
