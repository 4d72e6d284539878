"""Binary decision trees and their conversion to a standard ``pyspark.ml`` random forest model."""

import json
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from starsift.sources.storage import scratch_folder
from starsift.sources.tables import create_small_dataframe

_PACKAGE = "org.apache.spark.ml.classification"
_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
        gain double, leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>
    >
"""


@dataclass(slots=True)
class Node:
    """A tree node with class counts. Rows go right if feature ``slot`` exceeds ``threshold``."""

    negatives: int = 0
    positives: int = 0
    slot: int = -1
    threshold: float = 0.0
    gain: float = -1.0
    children: tuple["Node", ...] = ()

    @property
    def size(self) -> int:
        return self.negatives + self.positives

    @property
    def impurity(self) -> float:
        return 2 * self.negatives * self.positives / max(self.size, 1) ** 2

    @property
    def prediction(self) -> float:
        return float(self.positives > self.negatives)

    def prune(self) -> None:
        """Merge sibling leaves that predict the same class, as Spark's trainer does."""
        for child in self.children:
            child.prune()
        if all(
            not node.children and node.prediction == self.prediction
            for node in self.children
        ):
            self.slot, self.gain, self.children = -1, -1.0, ()


def build_spark_forest_model(
    spark: SparkSession, roots: Sequence[Node], slots: int, **params: object
) -> RandomForestClassificationModel:
    """Convert trees to a model that scores, saves and loads like one Spark fitted with ``params``.

    The model class has no public constructor, so the trees are written in Spark's ML persistence
    format and loaded back.
    """
    uid = RandomForestClassifier().uid
    params = {"impurity": "gini", **params}

    def build_metadata(class_name: str, param_map: dict, **extra_fields: int) -> str:
        header = {
            "class": f"{_PACKAGE}.{class_name}",
            "uid": uid,
            "timestamp": round(1000 * time.time()),
        }
        body = {
            "sparkVersion": spark.version,
            "paramMap": param_map,
            "defaultParamMap": {},
        }
        return json.dumps(header | body | extra_fields)

    dimensions = {"numFeatures": slots, "numClasses": 2, "numTrees": len(roots)}
    forest_rows = [
        {
            "value": build_metadata(
                "RandomForestClassificationModel", params, **dimensions
            )
        }
    ]
    tree_fields = {
        "metadata": build_metadata("DecisionTreeClassificationModel", {}),
        "weights": 1.0,
    }
    tree_rows = [{"treeID": tree_id, **tree_fields} for tree_id in range(len(roots))]
    node_rows = [
        {"treeID": tree_id, "nodeData": record}
        for tree_id, root in enumerate(roots)
        for record in _iter_node_records(root)
    ]
    with scratch_folder(spark) as temp_dir:
        create_small_dataframe(spark, forest_rows, "value string").write.text(
            f"{temp_dir}/metadata"
        )
        create_small_dataframe(spark, tree_rows, _TREE_SCHEMA).write.parquet(
            f"{temp_dir}/treesMetadata"
        )
        create_small_dataframe(spark, node_rows, _NODE_SCHEMA).write.parquet(
            f"{temp_dir}/data"
        )
        return RandomForestClassificationModel.load(temp_dir)


def _iter_node_records(root: Node) -> Iterator[dict]:
    """Yield one record per tree node, assigning ids in breadth-first order."""
    queue = [root]
    for node_id, node in enumerate(queue):
        left_id, right_id = (len(queue), len(queue) + 1) if node.children else (-1, -1)
        queue.extend(node.children)
        yield {
            "id": node_id,
            "prediction": node.prediction,
            "impurity": node.impurity,
            "impurityStats": [float(node.negatives), float(node.positives)],
            "rawCount": node.size,
            "gain": node.gain,
            "leftChild": left_id,
            "rightChild": right_id,
            "split": {
                "featureIndex": node.slot,
                "leftCategoriesOrThreshold": [node.threshold] if node.children else [],
                "numCategories": -1,
            },
        }
