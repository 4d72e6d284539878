"""Sliding-window SimHash fingerprints and Hamming distance search."""

from collections.abc import Collection

import numpy as np

from starsift.llm.batches import split_by_total_size, lengths_to_offsets, concat_ranges

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_WINDOW_BATCH_SIZE = 4096
_PAIR_BATCH_SIZE = 1 << 16


def window_fingerprints(
    features: np.ndarray, sizes: Collection[int]
) -> dict[int, np.ndarray]:
    """Compute the 64-bit SimHash of every sliding window of feature hashes, for each window size.

    A bit is set if a majority of the window's features have it set. Votes are counted with prefix
    sums, so the cost per window is independent of its size. Several counters are packed into one
    machine word; carries between them cancel out when two prefix sums are subtracted.
    """
    max_size = max(sizes)
    counter_dtype = np.min_scalar_type(max_size)
    result = {
        size: np.empty(max(len(features) - size + 1, 0), np.uint64) for size in sizes
    }
    for start in range(0, len(features), _WINDOW_BATCH_SIZE):
        batch = features[start : start + _WINDOW_BATCH_SIZE + max_size - 1]
        votes = np.unpackbits(np.append(np.uint64(0), batch).view(np.uint8))
        packed = (
            votes.astype(counter_dtype, copy=False)
            .view(np.uint64)
            .reshape(len(batch) + 1, -1)
        )
        prefix_sums = np.cumsum(packed, axis=0)
        for size, fingerprints in result.items():
            end_sums = prefix_sums[size : size + _WINDOW_BATCH_SIZE]
            majority = (end_sums - prefix_sums[: len(end_sums)]).view(
                counter_dtype
            ) > size // 2
            fingerprints[start : start + len(end_sums)] = np.packbits(majority).view(
                np.uint64
            )
    return result


class HammingIndex:
    """Index for Hamming radius search using multi-index hashing (Norouzi et al., 2012).

    Two fingerprints that differ in at most ``radius`` bits differ in at most ``radius // 4`` bits
    in at least one of their four 16-bit blocks. Each block's table indexes a fingerprint under
    every value within that distance, so a search takes four lookups and has no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self.tables = []
        for block in _split_into_blocks(fingerprints):
            neighbours = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(neighbours, minlength=_BLOCK_VALUES)
            postings = (
                np.argsort(neighbours, kind="stable") // len(flip_masks)
            ).astype(np.int32)
            self.tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), postings)
            )

    def search(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probe index, stored index and distance of each pair within the radius.

        Candidate pairs from the block lookups are verified in bounded batches.
        """
        pairs = [np.empty(0, np.int64)]
        for block, (occupied, offsets, postings) in zip(
            _split_into_blocks(probes), self.tables
        ):
            hits = np.flatnonzero(occupied.take(block))
            values = block[hits].astype(np.intp)
            starts = offsets[values]
            counts = offsets[values + 1] - starts
            for batch in split_by_total_size(counts, _PAIR_BATCH_SIZE):
                probe_idx = np.repeat(hits[batch], counts[batch])
                stored_idx = postings[concat_ranges(starts[batch], counts[batch])]
                matches = np.flatnonzero(
                    self._distances(probes[probe_idx], stored_idx) <= self.radius
                )
                pairs.append(
                    probe_idx[matches] * len(self.fingerprints) + stored_idx[matches]
                )
        probe_idx, stored_idx = np.divmod(
            np.unique(np.concatenate(pairs)), len(self.fingerprints)
        )
        return probe_idx, stored_idx, self._distances(probes[probe_idx], stored_idx)

    def _distances(self, probes: np.ndarray, stored_idx: np.ndarray) -> np.ndarray:
        return np.bitwise_count(probes ^ self.fingerprints.take(stored_idx))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
