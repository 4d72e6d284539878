"""Save, publish and load fitted models together with their feature stages."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from starsift.sources.storage import (
    mark_version,
    glob_paths,
    require_safe_to_overwrite,
    list_version_markers,
)

_RETAINED_RELEASES = 3


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model, overwriting any existing one. It has only built-in ``pyspark.ml`` stages."""
    require_safe_to_overwrite(spark, path)
    model.write().overwrite().save(path)


def publish_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Atomically publish a model as the release that ``load_model`` returns.

    It is saved alongside the current release and becomes active once its version marker is written.
    """
    version = max(list_version_markers(spark, path), default=0) + 1
    release_path = f"{path}/release-{version % _RETAINED_RELEASES}"
    save_model(spark, model, release_path)
    mark_version(spark, release_path, version)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the model last saved or published at a path, or raise ``FileNotFoundError``."""
    return PipelineModel.load(_get_current_release_path(spark, path))


def load_forest_nodes(
    spark: SparkSession, model: PipelineModel, path: str
) -> DataFrame:
    """Read the saved forest nodes of the final stage of a ``model`` loaded from ``path``."""
    stages_path = f"{_get_current_release_path(spark, path)}/stages"
    (nodes_path,) = glob_paths(spark, f"{stages_path}/*_{model.stages[-1].uid}/data")
    return spark.read.parquet(nodes_path)


def _get_current_release_path(spark: SparkSession, path: str) -> str:
    if markers := list_version_markers(spark, path):
        path = markers[max(markers)].rpartition("/")[0]
    if not glob_paths(spark, f"{path}/metadata"):
        raise FileNotFoundError(f"No saved model at {path}; train one first")
    return path
