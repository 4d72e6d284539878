"""A binary random forest trainer whose cost scales with nonzero entries, not vector size.

Spark's trainer stores a bin index for every feature of every row, although a review has only a few
dozen nonzero features out of 10,004. Here rows stay sparse and are materialized once, in blocks
with both CSR and CSC layouts. All trees grow one level per pass: tasks build class histograms over
the nonzero bins of each node's candidate features, and Spark aggregates them and selects the best
splits. Counts for the zero bin are derived by subtraction from the node total. Only thresholds and
splits are collected, and the result is a standard Spark ML model. A ``slot`` is a feature index.

Functions that run on executors are nested, so that workers don't need this package installed.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    try_divide,
    unwrap_udt,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.execution import session_settings
from starsift.functions.vectors import active_indices, explode_vector
from starsift.models.trees import Node, build_spark_forest_model
from starsift.sources.storage import scratch_tables

# Bin 0 holds the rows in which a feature is zero.
BINS = 32

# Sentinel feature index for a node's total class counts, emitted alongside its candidate features.
_WHOLE_NODE = -1
# Tasks process one block at a time. These limit its rows (indexed in 16 bits) and its bytes.
_BLOCK_ROWS = 24_000
_BLOCK_BYTES = 2**24
# Trees are traversed in groups of about this many splits, as each needs a bit per row of the block.
_MASKS = 2**13
# Each block is already a batch, so Spark need not buffer several into one Arrow batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
_MIN_TASKS_PER_CORE = 2
_FILES_PER_TASK = 16


def grow_forest(
    train: DataFrame,
    trees: int,
    depth: int,
    seed: int,
    candidates: int | None = None,
    bootstrap: bool = True,
    thresholds: np.ndarray | None = None,
) -> RandomForestClassificationModel:
    """Fit trees by Gini impurity on rows with a ``label`` of 0 or 1 and non-negative ``features``.

    Each node chooses among ``candidates`` random slots, by default the square root of their number.
    Bootstrap samples are drawn by position, so they follow the partitions and order of ``rows``.
    Given their ``bin_thresholds``, which depend on neither, the rows are read only once. The blocks
    of a partition are stored together, so it should fit into a task's memory.
    """
    spark, entropy = train.sparkSession, seed % 2**64
    rng = np.random.default_rng(entropy)
    nodes = [Node() for _ in range(trees)]
    # Per node: its split feature, the last bin that goes left, and its left child. A leaf routes
    # all rows to itself.
    routes = [(0, BINS - 1, root) for root in range(trees)]
    # Maps each active node (one that may still split) to its tree.
    active_nodes = {root: root for root in range(trees)}
    thresholds = compute_bin_thresholds(train) if thresholds is None else thresholds
    num_features = len(thresholds)
    candidates = candidates or math.ceil(math.sqrt(num_features))
    with scratch_tables(spark) as materialize:
        binned = materialize(_bin_rows(train, thresholds, trees, entropy, bootstrap))
        # Each task pre-aggregates the counts of its blocks, so fewer tasks mean a smaller shuffle.
        min_tasks = _MIN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        binned = binned.coalesce(
            max(len(binned.inputFiles()) // _FILES_PER_TASK, min_tasks)
        )
        for level in range(depth):
            if not active_nodes:
                break
            feature_subsets = [{} for _ in range(trees)]
            for node_id, tree in active_nodes.items():
                feature_subsets[tree][node_id] = rng.choice(
                    num_features, candidates, replace=False
                )
            state_bc = spark.sparkContext.broadcast(
                (np.array(routes), _as_arrays(feature_subsets))
            )
            try:
                with session_settings(spark, _SMALL_BATCH_CONF):
                    splits = _find_best_splits(
                        _class_counts(binned, state_bc, level, num_features)
                    ).collect()
            finally:
                state_bc.destroy()
            parent_nodes, active_nodes = active_nodes, {}
            for node_id, slot, last_bin, gain, left, right in sorted(splits):
                node = nodes[node_id]
                node.negatives, node.positives = map(sum, zip(left, right))
                if not gain:
                    continue
                node.slot, node.threshold, node.gain = (
                    slot,
                    float(thresholds[slot, last_bin]),
                    gain,
                )
                node.children = (Node(*left), Node(*right))
                routes[node_id] = (slot, last_bin, len(nodes))
                for child in node.children:
                    if child.impurity:
                        active_nodes[len(nodes)] = parent_nodes[node_id]
                    routes.append((0, BINS - 1, len(nodes)))
                    nodes.append(child)
    for root in nodes[:trees]:
        root.prune()
    params = {
        "numTrees": trees,
        "maxDepth": depth,
        "seed": seed,
        "bootstrap": bootstrap,
    }
    params |= {"maxBins": BINS, "featureSubsetStrategy": str(candidates)}
    return build_spark_forest_model(spark, nodes[:trees], num_features, **params)


def _as_arrays(feature_subsets: Sequence[dict[int, np.ndarray]]) -> list[tuple]:
    """Return (tree index, active node IDs, candidate features) for each tree with active nodes."""
    return [
        (
            tree,
            np.array(list(node_subsets)),
            np.array(list(node_subsets.values()), np.int32),
        )
        for tree, node_subsets in enumerate(feature_subsets)
        if node_subsets
    ]


def compute_bin_thresholds(vectors: DataFrame) -> np.ndarray:
    """Compute the upper bin bounds for each feature in ``features``, padded with infinity.

    Each bound is the midpoint of two adjacent values. Every distinct value gets its own bin if
    there are enough bins; otherwise the nonzero values are split into roughly equal-frequency bins.
    """
    num_features = vectors.select("features").first().features.size
    by_slot = Window.partitionBy("slot")
    by_value = by_slot.orderBy("value")
    freq = col("count")
    value = col("value")
    quantile = floor(
        (BINS - 1) * (F.sum(freq).over(by_value) - freq) / F.sum(freq).over(by_slot)
    )
    bin_id = when(
        F.count("*").over(by_slot) < BINS, row_number().over(by_value)
    ).otherwise(quantile)
    midpoint = (lag(value, default=0.0).over(by_value) + value) / 2
    bounds_table = (
        vectors.select(explode_vector("features").alias("slot", "value"))
        .filter(value > 0)
        .groupBy("slot", "value")
        .count()
        .select("slot", bin_id.alias("group"), midpoint.alias("bound"))
        .groupBy("slot", "group")
        .agg(F.min("bound").alias("bound"))
        .select("slot", row_number().over(by_slot.orderBy("bound")) - 1, "bound")
        .toArrow()
    )
    slots, bins, bounds = (column.to_numpy() for column in bounds_table.columns)
    thresholds = np.full((num_features, BINS), np.inf)
    thresholds[slots, bins] = bounds
    return thresholds


def _bin_rows(
    train: DataFrame, thresholds: np.ndarray, trees: int, entropy: int, bootstrap: bool
) -> DataFrame:
    """Bin the features and return one row per block of packed ``label``, ``draws`` and ``cells``.

    ``draws`` holds the bootstrap weights, one byte per tree and row. ``cells`` holds the nonzero
    entries twice: in CSR layout (row offsets, feature indices, bins) and in CSC layout (feature
    offsets, row indices, bins).
    """
    num_features = len(thresholds)
    max_rows = _BLOCK_ROWS

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, num_rows, nbytes = [], 0, 0
        for batch in batches:
            for start in range(0, len(batch), max_rows):
                chunk = batch.slice(start, max_rows)
                if buffer and (
                    num_rows + len(chunk) > max_rows
                    or nbytes + chunk.nbytes > _BLOCK_BYTES
                ):
                    yield pa.Table.from_batches(buffer)
                    buffer, num_rows, nbytes = [], 0, 0
                buffer.append(chunk)
                num_rows = num_rows + len(chunk)
                nbytes = nbytes + chunk.nbytes
        if buffer:
            yield pa.Table.from_batches(buffer)

    def to_offsets(indices: np.ndarray, length: int) -> np.ndarray:
        return np.r_[0, np.bincount(indices, minlength=length)].cumsum(dtype=np.int64)

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_seed = np.random.SeedSequence(
            entropy, spawn_key=[TaskContext.get().partitionId()]
        )
        rng = np.random.default_rng(task_seed)
        bounds = thresholds.ravel()
        for block in iter_blocks(batches):
            num_rows = len(block)
            indices = block["slots"].combine_chunks()
            shape = (num_rows, trees)
            weights = (rng.poisson(size=shape) if bootstrap else np.ones(shape)).astype(
                np.uint8
            )
            values = block["values"].combine_chunks().flatten().to_numpy()
            flat_bins = indices.flatten().to_numpy() * BINS
            pending = np.arange(len(flat_bins))
            while len(pending := pending[values[pending] > bounds[flat_bins[pending]]]):
                flat_bins[pending] += 1
            is_nonzero = flat_bins % BINS > 0
            rows = np.arange(num_rows, dtype=np.uint16).repeat(
                indices.value_lengths().to_numpy()
            )
            rows, (slots, bins) = rows[is_nonzero], np.divmod(
                flat_bins[is_nonzero], BINS
            )
            slots = slots.astype(np.min_scalar_type(num_features))
            bins = bins.astype(np.uint8)
            by_slot = slots.argsort(kind="stable")
            arrays = [
                to_offsets(rows, num_rows),
                slots,
                bins,
                to_offsets(slots, num_features),
                rows[by_slot],
                bins[by_slot],
            ]
            packed = {
                "label": block["label"].to_numpy().tobytes(),
                "draws": weights.T.tobytes(),
                "cells": [array.tobytes() for array in arrays],
            }
            yield pa.RecordBatch.from_pylist([packed])

    sparse_df = train.select(
        col("label").cast("tinyint"),
        active_indices("features").alias("slots"),
        unwrap_udt("features")["values"].alias("values"),
    )
    return sparse_df.mapInArrow(
        bin_partition, "label binary, draws binary, cells array<binary>"
    )


def _class_counts(
    binned: DataFrame, state_bc: Broadcast, level: int, num_features: int
) -> DataFrame:
    """Count sampled ``negatives`` and ``positives`` per active node, candidate feature and bin."""
    schema = "node int, slot int, bin int, negatives int, positives int"
    return (
        binned.mapInArrow(_make_class_counter(state_bc, level, num_features), schema)
        .groupBy("node", "slot", "bin")
        .agg(
            F.sum("negatives").alias("negatives"), F.sum("positives").alias("positives")
        )
    )


def _make_class_counter(state_bc: Broadcast, level: int, num_features: int) -> Callable:
    """Build the task function for ``_class_counts``, which yields one batch of counts per block.

    Large nodes scan the entries of their candidate features (CSC) and small nodes scan the entries
    of their rows (CSR), whichever is the smaller fraction of the block.
    """
    prepare_router = _make_node_router(level, num_features)
    slot_dtype = np.min_scalar_type(num_features)

    def pack(data: pa.Buffer, offsets: np.ndarray, dtype: type) -> pa.Array:
        buffers = [None, pa.py_buffer(np.dtype(dtype).itemsize * offsets), data]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def unpack(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
        _, offset_buffer, data = column.buffers()
        byte_offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1)
        values = np.frombuffer(data[: byte_offsets[-1]], dtype)
        return values, byte_offsets // values.itemsize

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        routes, subsets = state_bc.value
        split_slots, route_rows = prepare_router(routes, subsets)
        # Flattened lookup table indexed by (position among a tree's active nodes, feature).
        is_candidate = np.zeros(
            (1 + max(len(nodes) for _, nodes, _ in subsets)) * num_features, bool
        )
        for labels, weights, buffers in (
            block for batch in batches for block in zip(*batch.columns)
        ):
            labels = np.frombuffer(labels.as_buffer(), np.uint8)
            num_rows, buffers = len(labels), [scalar.as_buffer() for scalar in buffers]
            weights = np.frombuffer(weights.as_buffer(), np.uint8).reshape(-1, num_rows)
            csr_offsets, csc_offsets = (
                np.frombuffer(buf, np.int64).copy() for buf in buffers[::3]
            )
            csr_bins, csc_bins = (np.frombuffer(buf, np.uint8) for buf in buffers[2::3])
            csr_slots = pack(buffers[1], csr_offsets, slot_dtype)
            csc_rows = pack(buffers[4], csc_offsets, np.uint16)

            rows, offsets = unpack(csc_rows.take(split_slots), np.uint16)
            bins, _ = unpack(
                pack(buffers[5], csc_offsets, np.uint8).take(split_slots), np.uint8
            )
            positions = route_rows(
                rows, (BINS * split_slots).repeat(np.diff(offsets)) + bins, weights
            )
            histograms, node_totals = [], []
            for (tree, nodes, candidates), node_pos in zip(subsets, positions):
                totals = np.bincount(
                    2 * node_pos + labels, weights[tree], 2 * len(nodes) + 2
                )[2:]
                totals = totals.reshape(-1, 2)
                is_large = (
                    totals.sum(axis=1) * num_features >= num_rows * candidates.shape[1]
                )
                large = np.flatnonzero(is_large)
                small = np.flatnonzero(~is_large)

                scan_ids = candidates[large].ravel()
                rows, offsets = unpack(csc_rows.take(scan_ids), np.uint16)
                target_pos = (
                    (large + 1)
                    .astype(node_pos.dtype)
                    .repeat(np.diff(offsets[:: candidates.shape[1]]))
                )
                matches = np.flatnonzero(node_pos.take(rows) == target_pos)
                num_matches = np.diff(matches.searchsorted(offsets))
                bins = csc_bins[
                    matches + (csc_offsets[scan_ids] - offsets[:-1]).repeat(num_matches)
                ]
                rows = rows[matches].astype(np.intp)
                flat_bins = (BINS * scan_ids).repeat(num_matches) + bins

                if len(small):
                    scan_ids = np.flatnonzero(
                        np.append(False, ~is_large).take(node_pos)
                    )
                    slots, offsets = unpack(csr_slots.take(scan_ids), slot_dtype)
                    base_idx = (
                        num_features * node_pos.take(scan_ids).astype(np.int64)
                    ).repeat(np.diff(offsets))
                    candidate_idx = (
                        num_features * (small[:, None] + 1) + candidates[small]
                    )
                    is_candidate[candidate_idx] = True
                    matches = np.flatnonzero(is_candidate.take(base_idx + slots))
                    is_candidate[candidate_idx] = False
                    row_idx = offsets.searchsorted(matches, "right") - 1
                    bins = csr_bins[
                        matches + csr_offsets[scan_ids[row_idx]] - offsets[row_idx]
                    ]
                    rows = np.append(rows, scan_ids[row_idx])
                    flat_bins = np.append(
                        flat_bins, BINS * slots[matches].astype(np.int32) + bins
                    )

                keys = 2 * (
                    (num_features * BINS * nodes).take(node_pos.take(rows) - 1)
                    + flat_bins
                )
                keys = (keys + labels.take(rows)).repeat(weights[tree].take(rows))
                histograms.append(np.unique(keys, return_counts=True))
                node_totals.append(
                    [nodes, np.full_like(nodes, _WHOLE_NODE), 0 * nodes, *totals.T]
                )
            keys, counts = map(np.concatenate, zip(*histograms))
            keys, positives = keys >> 1, counts * (keys & 1)
            key_columns = [
                keys // (num_features * BINS),
                keys // BINS % num_features,
                keys % BINS,
            ]
            chunks = [[*key_columns, counts - positives, positives], *node_totals]
            columns = [np.concatenate(parts).astype(np.int32) for parts in zip(*chunks)]
            yield pa.record_batch(
                columns, ["node", "slot", "bin", "negatives", "positives"]
            )

    return count_classes


def _make_node_router(level: int, num_features: int) -> Callable:
    """Build the function that a task uses to route rows to tree nodes.

    Given the routes and feature subsets, it returns the split features and a function that takes a
    block's entries for those features. For each tree with active nodes, that function yields each
    row's 1-based position among those nodes, or 0 if the row is out of bag or ends in a leaf. Row
    sets are bitmasks, so each split is applied to all rows of its node at once.
    """
    max_masks = _MASKS

    def prepare_router(
        routes: np.ndarray, subsets: list[tuple]
    ) -> tuple[np.ndarray, Callable]:
        # A cut point is the flattened (feature, bin) index of the last bin that goes left. Nodes
        # with the same cut point share a bitmask.
        node_cuts = routes[:, 0] * BINS + routes[:, 1]
        left_child = routes[:, 2]
        max_active_nodes = max(len(nodes) for _, nodes, _ in subsets)
        positions = np.zeros(len(routes), np.min_scalar_type(2 * max_active_nodes + 1))
        groups = [(set(), [])]
        for tree, active_nodes, _ in subsets:
            positions[active_nodes] = np.arange(1, len(active_nodes) + 1)
            if len(groups[-1][0]) >= max_masks:
                groups.append((set(), []))
            (cuts, traversals), nodes, levels = groups[-1], np.array([tree]), []
            for _ in range(level):
                splits = np.flatnonzero(left_child[nodes] != nodes)
                level_cuts, left = node_cuts[nodes[splits]], left_child[nodes[splits]]
                nodes = np.concatenate([left, left + 1])
                cuts.update(level_cuts.tolist())
                levels.append((splits, level_cuts))
            bits = reversed(range(len(active_nodes).bit_length()))
            traversals.append(
                (
                    tree,
                    levels,
                    [np.flatnonzero(positions[nodes] >> b & 1) for b in bits],
                )
            )
        groups = [
            (np.array(sorted(cuts), np.int64), traversals)
            for cuts, traversals in groups
        ]
        for cuts, traversals in groups:
            for _, levels, _ in traversals:
                levels[:] = [
                    (splits, cuts.searchsorted(level_cuts))
                    for splits, level_cuts in levels
                ]

        def build_split_masks(
            cuts: np.ndarray, rows: np.ndarray, flat_bins: np.ndarray, mask_bytes: int
        ) -> np.ndarray:
            right_masks = np.zeros((len(cuts), mask_bytes), np.uint8)
            preceding_cut = np.full((num_features, BINS), -1, np.int32)
            slots, last_bins = np.divmod(cuts, BINS)
            for last_bin in np.unique(last_bins):
                matching_cuts = np.flatnonzero(last_bins == last_bin)
                preceding_cut[slots[matching_cuts], last_bin + 1 :] = matching_cuts[
                    :, None
                ]
            cut_ids = preceding_cut.take(flat_bins)
            above_cut = np.flatnonzero(cut_ids >= 0)
            rows = rows[above_cut]
            cut_ids = cut_ids[above_cut]
            bits = (128 >> (rows & 7)).astype(np.uint8)
            np.add.at(right_masks.ravel(), cut_ids * mask_bytes + (rows >> 3), bits)
            for i in np.flatnonzero(np.diff(slots) == 0)[::-1]:
                right_masks[i] |= right_masks[i + 1]
            return right_masks

        def route_rows(
            rows: np.ndarray, flat_bins: np.ndarray, weights: np.ndarray
        ) -> Iterator[np.ndarray]:
            num_rows = weights.shape[1]
            in_bag = np.packbits(weights > 0, axis=1)
            for cuts, traversals in groups:
                right_masks = build_split_masks(cuts, rows, flat_bins, in_bag.shape[1])
                for tree, levels, nodes_by_bit in traversals:
                    masks = in_bag[tree, None]
                    for splits, cut_ids in levels:
                        masks = masks.take(splits, axis=0)
                        right = masks & right_masks.take(cut_ids, axis=0)
                        masks = np.concatenate([masks ^ right, right])
                    node_pos = np.zeros(num_rows, positions.dtype)
                    for node_idx in nodes_by_bit:
                        node_pos += node_pos + np.unpackbits(
                            np.bitwise_or.reduce(masks[node_idx]), count=num_rows
                        )
                    yield node_pos

        return (
            np.unique(np.concatenate([cuts // BINS for cuts, _ in groups])),
            route_rows,
        )

    return prepare_router


def _find_best_splits(counts: DataFrame) -> DataFrame:
    """Return each node's best split and the class counts on both sides.

    The gain is 0 if no split reduces impurity. Ties are broken by a hash of node and feature, so
    that feature importance is not biased towards low indices.
    """
    by_node = Window.partitionBy("node")
    by_bin_desc = Window.partitionBy("node", "slot").orderBy(desc("bin"))
    classes = ("negatives", "positives")
    is_total = col("slot") == _WHOLE_NODE
    right_counts = [F.sum(name).over(by_bin_desc) for name in classes]
    node_totals = [F.max(when(is_total, col(name))).over(by_node) for name in classes]
    splits = counts.withColumn("whole", F.array(*node_totals)).select(
        "node",
        "slot",
        lead("bin", default=0).over(by_bin_desc).alias("last_bin"),
        F.array(
            *(col("whole")[i] - count for i, count in enumerate(right_counts))
        ).alias("left"),
        F.array(*right_counts).alias("right"),
    )
    sort_key = struct("gain", xxhash64("node", "slot"), -col("last_bin"))
    best_split = max_by(struct("slot", "last_bin", "gain", "left", "right"), sort_key)
    return (
        splits.withColumn("gain", _gini_decrease(col("left"), col("right")))
        .groupBy("node")
        .agg(best_split.alias("best"))
        .select("node", "best.*")
    )


def _gini_decrease(left: Column, right: Column) -> Column:
    """Compute the Gini impurity decrease from each side's class counts; 0 if a side is empty."""
    left_size = left[0] + left[1]
    right_size = right[0] + right[1]
    positive_rate_diff = try_divide(left[1], left_size) - try_divide(
        right[1], right_size
    )
    total_size = left_size + right_size
    balance = try_divide(left_size, total_size) * try_divide(right_size, total_size)
    return zeroifnull(2 * balance * positive_rate_diff * positive_rate_diff)
