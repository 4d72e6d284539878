"""Vectorized batch scoring of sparse rows with a saved binary random forest.

Spark's model searches a row's nonzero features at every node the row visits: 500 times for 50 trees
of depth 10. Here each nonzero feature is compared only with that feature's thresholds. Row sets are
bitmasks, so each split is applied to all rows of its node at once. Votes are summed in the model's
tree order, so the probabilities match Spark's exactly.

Functions that run on executors are nested, so that workers don't need this package installed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, unwrap_udt

from starsift.functions.vectors import active_indices

# Memory limit for the bitmasks of one chunk of rows.
_MASK_BYTES = 2**25


def positive_probability(saved_nodes: DataFrame) -> Column:
    """Return a column with the saved forest's class 1 probability for ``features``.

    Raises ``ValueError`` unless the forest was fitted on non-negative numbers and two classes.
    """
    nodes = _collect_node_arrays(saved_nodes)
    is_split = nodes["left"] >= 0
    # A cut point is a (feature, threshold) pair. Nodes with the same cut point share a bitmask.
    cuts = np.zeros((0, 2))
    node_cut_ids = np.zeros(len(is_split), np.intp)
    if is_split.any():
        pairs = np.column_stack([nodes["slot"], nodes["threshold"]])[is_split]
        cuts, inverse = np.unique(pairs, axis=0, return_inverse=True)
        node_cut_ids[is_split] = inverse.ravel()
    cut_slots = cuts[:, 0].astype(np.intp)
    thresholds = cuts[:, 1].copy()
    offsets = cut_slots.searchsorted(np.arange(cut_slots.max(initial=0) + 2))
    trees = []
    for tree_id in np.unique(nodes["tree"]):
        in_tree = nodes["tree"] == tree_id
        left, right, *counts = (
            nodes[key][in_tree] for key in ("left", "right", "size0", "size1")
        )
        trees.append(
            _traverse_tree(left, right, node_cut_ids[in_tree], np.column_stack(counts))
        )
    max_rows = 8 * (
        _MASK_BYTES // (len(cuts) + max(num_nodes for num_nodes, *_ in trees)) + 1
    )

    def build_split_masks(slots: pa.Array, values: pa.Array) -> np.ndarray:
        right_masks = np.zeros((len(thresholds), (len(slots) + 7) // 8), np.uint8)
        entry_rows = np.arange(len(slots), dtype=np.int32).repeat(
            slots.value_lengths().to_numpy()
        )
        slot = slots.flatten().to_numpy()
        value = values.flatten().to_numpy()
        next_cut = offsets.take(slot, mode="clip")
        end = offsets[1:].take(slot, mode="clip")
        pending = np.flatnonzero(next_cut < end)
        while len(
            pending := pending[~(value[pending] <= thresholds[next_cut[pending]])]
        ):
            rows = entry_rows[pending]
            cut_ids = next_cut[pending]
            bits = (128 >> (rows & 7)).astype(np.uint8)
            np.add.at(
                right_masks.ravel(), cut_ids * right_masks.shape[1] + (rows >> 3), bits
            )
            next_cut[pending] = cut_ids + 1
            pending = pending[cut_ids + 1 < end[pending]]
        return right_masks

    def accumulate_votes(right_masks: np.ndarray, votes: np.ndarray) -> None:
        for num_nodes, levels, leaves_by_bit, leaf_probs in trees:
            masks = np.empty((num_nodes, right_masks.shape[1]), np.uint8)
            masks[0] = 255
            for parents, cut_ids, left, right in levels:
                parent_masks = masks[parents]
                masks[right] = goes_right = parent_masks & right_masks[cut_ids]
                masks[left] = parent_masks ^ goes_right
            leaf = np.zeros(len(votes), np.min_scalar_type(len(leaf_probs)))
            for leaves in leaves_by_bit:
                leaf += leaf + np.unpackbits(
                    np.bitwise_or.reduce(masks[leaves]), count=len(votes)
                )
            votes += leaf_probs.take(leaf, axis=0)

    def predict_probability(slots: pa.Array, values: pa.Array) -> pa.Array:
        votes = np.zeros((len(slots), 2))
        for start in range(0, len(slots), max_rows):
            chunk = slice(start, start + max_rows)
            accumulate_votes(
                build_split_masks(slots[chunk], values[chunk]), votes[chunk]
            )
        return pa.array(votes[:, 1] / votes.sum(axis=1))

    values = unwrap_udt("features")["values"]
    return arrow_udf(predict_probability, "double")(active_indices("features"), values)


def _collect_node_arrays(saved_nodes: DataFrame) -> dict[str, np.ndarray]:
    """Collect node fields as arrays sorted by tree and node ID. The model size bounds the data."""
    table = saved_nodes.selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS slot",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "nodeData.split.numCategories AS categories",
        "size(nodeData.impurityStats) AS classes",
        "get(nodeData.impurityStats, 0) AS size0",
        "get(nodeData.impurityStats, 1) AS size1",
    ).toArrow()
    table = table.sort_by([("tree", "ascending"), ("id", "ascending")])
    nodes = {name: table[name].to_numpy() for name in table.column_names}
    if (
        (nodes["threshold"] < 0) | (nodes["categories"] >= 0) | (nodes["classes"] != 2)
    ).any():
        raise ValueError(
            "Expected a forest of two classes that splits on non-negative numbers"
        )
    return nodes


def _traverse_tree(
    left: np.ndarray, right: np.ndarray, cut_ids: np.ndarray, counts: np.ndarray
) -> tuple:
    """Return the node count, splits by level, leaves by index bit, and leaf class probabilities."""
    levels, nodes = [], np.array([0])
    while len(nodes := nodes[left[nodes] >= 0]):
        levels.append((nodes, cut_ids[nodes], left[nodes], right[nodes]))
        nodes = np.concatenate([left[nodes], right[nodes]])
    leaves = np.flatnonzero(left < 0)
    leaf_idx = np.arange(len(leaves))
    totals = counts[leaves].sum(axis=1, keepdims=True)
    leaves_by_bit = [
        leaves[leaf_idx >> b & 1 == 1] for b in range((len(leaves) - 1).bit_length())
    ]
    return (
        len(left),
        levels,
        leaves_by_bit[::-1],
        counts[leaves] / np.where(totals > 0, totals, 1),
    )
