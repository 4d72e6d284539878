"""Per-batch steps of the Jaccard join: computing MinHash signatures and verifying candidates."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.batches import (
    Batches,
    to_list_array,
    segment_sums,
    split_by_bytes,
    iter_text_slices,
)
from starsift.llm.words import Words, non_spaces, mix64

SIGNATURE_SCHEMA = "digest binary, shingles long, buckets array<long>"

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity criteria and tuning parameters for the Jaccard join.

    Attributes:
        threshold: Minimum Jaccard similarity for two documents to be linked.
        shingle_words: Number of words per n-gram.
        recall: Minimum probability that a pair exactly at the threshold becomes a candidate.
            The probability rises steeply for more similar pairs.
        max_hashes: Maximum number of MinHash values per document.
        block_docs: Approximate number of documents per block, for short documents.
        block_shingles: Approximate number of n-grams per block, for long documents.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    max_hashes: int = 160
    block_docs: int = 1000
    block_shingles: int = 1_000_000
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH ``(bands, rows)`` that meet the target recall with the fewest false positives."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes can't reach a recall of {self.recall}"
        )


def sign(settings: JaccardSettings, batches: Batches) -> Batches:
    """Compute the n-gram digest, n-gram count and LSH band hashes of each non-blank text."""
    bands, rows = settings.banding
    multipliers = (
        np.random.default_rng(settings.seed).integers(1 << 32, size=(bands, rows)) | 1
    )
    for batch in iter_text_slices(batches):
        shingles, offsets = _shingles(batch["text"], settings)
        non_empty_idx = np.flatnonzero(np.diff(offsets))
        offsets = np.append(offsets[non_empty_idx], len(shingles))
        shingles32 = shingles.astype(np.uint32)
        buckets = np.empty((len(non_empty_idx), bands), np.uint64)
        for band in range(bands):
            bucket = mix64(np.full(len(non_empty_idx), band + 1, np.uint64))
            for multiplier in multipliers[band].astype(np.uint32):
                bucket = mix64(
                    bucket + np.minimum.reduceat(shingles32 * multiplier, offsets[:-1])
                )
            buckets[:, band] = bucket
        digests = np.stack(
            [segment_sums(shingles, offsets), segment_sums(mix64(shingles), offsets)], 1
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(non_empty_idx),
                "digest": pa.array(
                    [digest.tobytes() for digest in digests], pa.binary()
                ),
                "shingles": np.diff(offsets),
                "buckets": to_list_array(
                    buckets.ravel().view(np.int64), np.arange(len(offsets)) * bands
                ),
            }
        )


def paired_similarities(
    left: pa.Array, right: pa.Array, settings: JaccardSettings
) -> pa.Array:
    """Compute the exact element-wise Jaccard similarity of two text arrays."""
    encoded_right = right.dictionary_encode()
    right_sets = _shingle_sets(encoded_right.dictionary, settings)
    similarities = []
    for left_set, right_idx in zip(
        _shingle_sets(left, settings), encoded_right.indices.to_pylist()
    ):
        right_set = right_sets[right_idx]
        n_common = len(np.intersect1d(left_set, right_set, assume_unique=True))
        similarities.append(n_common / (len(left_set) + len(right_set) - n_common))
    return pa.array(similarities, pa.float64())


def verify_tile(table: pa.Table, settings: JaccardSettings) -> pa.Table:
    """Verify the candidate pairs between a tile's two blocks, or within its single block.

    For each matched document, return ``links`` (its match count, including copies of each match)
    and ``root`` (the minimum key in its connected component within the tile). Pairs in the same
    hub cluster are excluded.
    """
    keys = pa.Table.from_struct_array(table["key"])
    sort_keys = [(name, "ascending") for name in keys.column_names]
    table = table.take(pc.sort_indices(keys, sort_keys, null_placement="at_start"))
    (tile,) = table.combine_chunks().to_batches()
    left_block, right_block = tile["tile"][0].as_py()
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)

    clusters = tile["circle"].to_numpy()
    is_match = _is_first_shared_bucket(tile, left, right) & (
        clusters[left, None] != clusters[right]
    )
    if left_block == right_block:
        is_match = np.triu(is_match, 1)
    if is_match.any():
        shingle_sets = _shingle_sets(tile["text"], settings)
        is_match &= (
            _jaccard_similarities(shingle_sets, left, right) >= settings.threshold
        )
    src, dst = np.nonzero(is_match)
    src, dst = left[src], right[dst]

    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    roots = tile["key"].take(_label_components(len(tile), src, dst))
    return pa.table({"key": tile["key"], "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _shingles(
    texts: pa.Array, settings: JaccardSettings
) -> tuple[np.ndarray, np.ndarray]:
    casefolded = [text.casefold() for text in texts.to_pylist()]
    return Words.of(casefolded, non_spaces()).shingles(settings.shingle_words)


def _shingle_sets(texts: pa.Array, settings: JaccardSettings) -> list[np.ndarray]:
    shingle_sets = []
    for row_slice in split_by_bytes(texts):
        shingles, offsets = _shingles(texts[row_slice], settings)
        for hashes in map(np.sort, np.split(shingles, offsets[1:-1])):
            shingle_sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
    return shingle_sets


def _is_first_shared_bucket(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag pairs whose first shared bucket belongs to this anchor, so each is verified once."""
    buckets = tile["buckets"].flatten().to_numpy().reshape(len(tile), -1)
    is_anchor_band = np.zeros(buckets.shape, bool)
    is_anchor_band[tile["bands"].value_parent_indices(), tile["bands"].flatten()] = True
    band_matches = buckets[left, None] == buckets[None, right]
    return (
        band_matches.any(axis=2)
        & is_anchor_band[left[:, None], band_matches.argmax(axis=2)]
    )


def _jaccard_similarities(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of every left-right pair using matrix products."""
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order]
    is_repeat = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = is_repeat | np.append(is_repeat[1:], False)
    doc_indices = doc_indices[is_shared]
    columns = np.cumsum(~is_repeat[is_shared]) - 1

    intersection_sizes = np.zeros((len(left), len(right)))
    n_columns = columns.max(initial=0) + 1
    chunk_width = min(n_columns, math.ceil(_MATRIX_CELLS / len(shingle_sets)))
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence_matrix = np.zeros((len(shingle_sets), chunk_width), np.float32)
        incidence_matrix[doc_indices[chunk], columns[chunk] - start] = 1
        intersection_sizes += incidence_matrix[left] @ incidence_matrix[right].T
    return intersection_sizes / (
        sizes[left, None] + sizes[None, right] - intersection_sizes
    )


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node index in its connected component."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return roots
