"""Detect benchmark contamination in training documents.

Each document is scanned word by word with sliding windows about as long as a benchmark item. A
window is a candidate if its SimHash is within a Hamming radius of one of the item's windows. Spans
around each candidate are then verified against the full item by weighted Jaccard similarity of
shingles.

Text is tokenized into case-folded runs of letters and digits, so matching ignores case,
punctuation and line breaks.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from starsift.execution import spread
from starsift.llm.batches import Batches, map_batches, concat_ranges, iter_text_slices
from starsift.llm.frames import (
    join_by_key,
    document_key,
    prepare_join_side,
    apply_text_udf,
    estimate_key_bytes,
    sanitize_text,
)
from starsift.llm.simhash import HammingIndex, window_fingerprints
from starsift.llm.words import Words, letters_and_digits, rolling_hashes
from starsift.sources.storage import Materialize, checkpointed, scratch_tables

_SHORT_WORD = 3
# Round similarities so results do not depend on floating-point summation order.
_DIGITS = 10
_ITEM_SCHEMA = "window int, fingerprints array<long>, shingles array<long>"
_MATCH_SCHEMA = (
    "item long, first_word long, n_words long, distance long, similarity double"
)
_FLAGS_SCHEMA = "contaminated boolean, n_leaks long, similarity double"


@dataclass(frozen=True)
class DecontaminationSettings:
    """Match criteria and search parameters for leak detection.

    Attributes:
        threshold: Minimum weighted Jaccard similarity for a leak. An item's shingle has weight
            ``1 / (1 + ln n)`` if it occurs in ``n`` distinct items, which downweights shared
            instructions. All other shingles have weight 1.
        shingle_words: Number of words per shingle, at least 2.
        radius: Maximum Hamming distance between 64-bit fingerprints for a candidate match.
        window_share: Items of similar length share a window size, which is at least this fraction
            of each item's ideal size. Each distinct size requires another scan of the words.
        index_words: Approximate number of benchmark words to index and broadcast at once.
            A larger benchmark takes several passes over the documents, with the same result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 7
    window_share: float = 0.8
    index_words: int = 1_000_000

    def __post_init__(self):
        if self.shingle_words < 2:
            raise ValueError("shingle_words must be at least 2")
        if not (0 < self.threshold <= 1 and 0 < self.window_share <= 1):
            raise ValueError("threshold and window_share must lie in (0, 1]")

    def window_words(self, item_words: int) -> int:
        """Return a window size that fits in the item's shortest excerpt that counts as a leak."""
        overlap = self.shingle_words - 1
        min_leak_words = math.ceil(self.threshold * (item_words - overlap)) + overlap
        size = self.shingle_words
        while (next_size := math.floor(size / self.window_share) + 1) <= min_leak_words:
            size = next_size
        return size


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and matching item of ``benchmark`` (item_id, text).

    Each row has the document ID, ``item_id``, and the best-matching span's ``first_word``
    (zero-based), ``n_words``, Hamming ``distance`` and ``similarity``. Ties in similarity are
    broken by smallest distance, then by earliest position.

    A contiguous verbatim excerpt covering the threshold fraction of an item is always detected,
    regardless of its position or the document's length. An edited copy is detected if one of its
    fingerprints stays within the radius.

    Items and documents that are null or shorter than one shingle never match. Duplicate rows
    count once, and rows with a null or non-unique ID are matched normally.
    """
    with scratch_tables(docs.sparkSession) as store:
        leaks = _compute_leaks(
            docs, _Benchmark(benchmark, settings, store), id_col, text_col, store
        )
    return leaks.select(col("key.id").alias(id_col), *leaks.columns[1:])


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``n_leaks`` and the maximum ``similarity`` from ``find_leaks``.

    Clean rows get false, 0 and 0. Columns with these names are replaced and others pass through.

    If the benchmark fits in one index, rows are flagged during the scan with no join, however
    many are contaminated. Otherwise, matches from all indexes are aggregated and joined back.
    """
    with scratch_tables(docs.sparkSession) as store:
        prepared = _Benchmark(benchmark, settings, store)
        if prepared.parts == 1:
            return apply_text_udf(
                spread(docs),
                text_col,
                partial(_compute_contamination_flags, prepared.index(0)),
                _FLAGS_SCHEMA,
            )
        leaks = _compute_leaks(docs, prepared, id_col, text_col, store)
    summary_df = leaks.groupBy("key").agg(
        lit(True).alias("contaminated"),
        count("*").alias("n_leaks"),
        F.max("similarity").alias("similarity"),
    )
    flagged_df = join_by_key(
        docs,
        document_key(id_col, text_col),
        prepare_join_side(summary_df, estimate_key_bytes("key") + 24),
    )
    return flagged_df.fillna({"contaminated": False, "n_leaks": 0, "similarity": 0.0})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that contain a benchmark item and return the rest unchanged."""
    nested_df = docs.select(struct("*").alias("row"))
    flagged_df = flag_contaminated(
        nested_df, benchmark, settings, f"row.{id_col}", f"row.{text_col}"
    )
    return flagged_df.filter(~col("contaminated")).select("row.*")


class _Benchmark:
    """A materialized table of fingerprinted ``items``, indexed in ``parts`` size-bounded shards."""

    def __init__(
        self, df: DataFrame, settings: DecontaminationSettings, store: Materialize
    ):
        distinct_df = df.select(
            "item_id", sanitize_text("text").alias("text")
        ).distinct()
        fingerprinted_df = map_batches(
            distinct_df,
            partial(_fingerprint_items, settings),
            _ITEM_SCHEMA,
            passed=["item_id"],
        )
        self.items = store(
            fingerprinted_df.withColumn("item", monotonically_increasing_id())
        )
        n_words = self.items.agg(
            F.sum(F.size("shingles") + settings.shingle_words - 1)
        ).first()[0]
        self.parts = math.ceil((n_words or 1) / settings.index_words)
        self.settings = settings

    def index(self, shard: int) -> Broadcast:
        """Broadcast one shard's ``_ItemIndex``, with shingle weights computed across all shards."""
        shingle = explode(array_distinct("shingles")).alias("shingle")
        counts = (
            self.items.select("shingles")
            .distinct()
            .select(shingle)
            .groupBy("shingle")
            .count()
        )
        shard_df = self.items.filter(pmod(xxhash64("item"), self.parts) == shard)
        shared_df = counts.filter(col("count") > 1).join(
            shard_df.select(shingle), "shingle", "semi"
        )
        weights = shared_df.select("shingle", 1 / (1 + log("count")))
        index = _ItemIndex(
            shard_df.drop("item_id").toArrow(), dict(weights.collect()), self.settings
        )
        return self.items.sparkSession.sparkContext.broadcast(index)


def _compute_leaks(
    docs: DataFrame,
    benchmark: _Benchmark,
    id_col: str,
    text_col: str,
    store: Materialize,
) -> DataFrame:
    texts = spread(
        docs.select(
            document_key(id_col, text_col).alias("key"),
            sanitize_text(text_col).alias("text"),
        )
    )
    matches = []
    for index in map(benchmark.index, range(benchmark.parts)):
        matches.append(
            store(
                map_batches(
                    texts,
                    partial(_scan_for_matches, index),
                    _MATCH_SCHEMA,
                    passed=["key"],
                )
            )
        )
        index.destroy()
    leaks = reduce(DataFrame.union, matches).distinct().join(benchmark.items, "item")
    return checkpointed(
        leaks.select(
            "key", "item_id", "first_word", "n_words", "distance", "similarity"
        )
    )


def _words(texts: list[str]) -> Words:
    return Words.of([text.casefold() for text in texts], letters_and_digits())


def _compute_feature_hashes(words: Words) -> np.ndarray:
    """Return a SimHash feature hash for every word except the last.

    Words are hashed as unigrams so that an edit changes few features. Short words are common
    enough to make all windows look similar, so they are hashed as bigrams with the next word.
    """
    bigram_hashes = rolling_hashes(words.hashes, 2)
    return np.where(words.lengths[:-1] > _SHORT_WORD, words.hashes[:-1], bigram_hashes)


def _fingerprint_items(settings: DecontaminationSettings, batches: Batches) -> Batches:
    """Compute the window size, fingerprints and shingles of each item with at least one shingle."""
    hash_list_type = pa.list_(pa.int64())
    for batch in iter_text_slices(batches):
        words = _words(batch["text"].to_pylist())
        features = _compute_feature_hashes(words)
        shingles = rolling_hashes(words.hashes, settings.shingle_words)
        valid_rows = np.flatnonzero(words.counts >= settings.shingle_words)
        window_sizes = []
        fingerprints = []
        item_shingles = []
        for start, stop in zip(words.bounds[valid_rows], words.bounds[valid_rows + 1]):
            window_sizes.append(settings.window_words(stop - start))
            (simhashes,) = window_fingerprints(
                features[start : stop - 1], [window_sizes[-1] - 1]
            ).values()
            fingerprints.append(simhashes.view(np.int64))
            item_shingles.append(
                shingles[start : stop - settings.shingle_words + 1].view(np.int64)
            )
        yield pa.record_batch(
            {
                "item_id": batch["item_id"].take(valid_rows),
                "window": pa.array(window_sizes, pa.int32()),
                "fingerprints": pa.array(fingerprints, hash_list_type),
                "shingles": pa.array(item_shingles, hash_list_type),
            }
        )


def _compute_contamination_flags(index: Broadcast, texts: list[str]) -> pa.StructArray:
    leak_counts = np.zeros(len(texts), np.int64)
    max_similarity = np.zeros(len(texts))
    for match in index.value.matches(_words(texts)):
        leak_counts[match["text"]] += 1
        max_similarity[match["text"]] = max(
            max_similarity[match["text"]], match["similarity"]
        )
    names = ["contaminated", "n_leaks", "similarity"]
    return pa.StructArray.from_arrays(
        [leak_counts > 0, leak_counts, max_similarity], names
    )


def _scan_for_matches(index: Broadcast, batches: Batches) -> Batches:
    for batch in iter_text_slices(batches):
        matches = index.value.matches(_words(batch["text"].to_pylist()))
        if matches:
            match_batch = pa.RecordBatch.from_pylist(matches)
            yield match_batch.set_column(
                0, "key", batch["key"].take(match_batch["text"])
            )


class _ItemIndex:
    """A search index over the fingerprints and shingles of benchmark items."""

    def __init__(
        self,
        items: pa.Table,
        weights: dict[int, float],
        settings: DecontaminationSettings,
    ):
        self.items = items.select(["item", "shingles"]).combine_chunks()
        self.weights, self.settings = weights, settings
        self.by_window = {}
        window_sizes = items["window"].to_numpy()
        for size in np.unique(window_sizes).tolist():
            rows = np.flatnonzero(window_sizes == size)
            fingerprints = items["fingerprints"].take(rows)
            counts = pc.list_value_length(fingerprints).to_numpy()
            index = HammingIndex(
                pc.list_flatten(fingerprints).to_numpy().view(np.uint64),
                settings.radius,
            )
            self.by_window[size] = (
                index,
                np.repeat(rows, counts),
                concat_ranges(0 * counts, counts),
            )

    def matches(self, words: Words) -> list[dict]:
        """Return the best span for each (text, item) pair that meets the similarity threshold."""
        shingle_size = self.settings.shingle_words
        shingles = rolling_hashes(words.hashes, shingle_size).view(np.int64)
        best_matches: dict[tuple[int, int], dict] = {}
        visited = set()
        candidates = sorted(
            (dist, *location) for location, dist in self._candidates(words).items()
        )
        for distance, text_idx, item_idx, start in candidates:
            item_shingles = self.items["shingles"][item_idx].values
            # Edits shift a leak's boundaries by less than this margin. Candidate starts are
            # bucketed by the margin so that nearby candidates share one search region.
            margin = (
                math.ceil(len(item_shingles) / self.settings.threshold)
                - len(item_shingles)
                + 1
            )
            start -= (start - int(words.bounds[text_idx])) % margin
            best_similarity = best_matches.get((text_idx, item_idx), {}).get(
                "similarity", 0
            )
            if best_similarity == 1 or (text_idx, item_idx, start) in visited:
                continue
            visited.add((text_idx, item_idx, start))
            text_start, text_end = words.bounds[text_idx : text_idx + 2].tolist()
            low = max(start - margin, text_start)
            high = min(
                start + len(item_shingles) + 2 * margin, text_end - shingle_size + 1
            )
            similarity, span = self._best_stretch(
                item_shingles.tolist(), shingles[low:high].tolist()
            )
            if similarity >= self.settings.threshold and similarity > best_similarity:
                best_matches[text_idx, item_idx] = {
                    "text": text_idx,
                    "item": self.items["item"][item_idx].as_py(),
                    "first_word": low + span.start - text_start,
                    "n_words": len(span) + shingle_size - 1,
                    "distance": distance,
                    "similarity": similarity,
                }
        return list(best_matches.values())

    def _candidates(self, words: Words) -> dict[tuple[int, int, int], int]:
        """Map each candidate (text, item, implied start word) to its minimum Hamming distance."""
        min_distances = {}
        for size, fingerprints, text_indices, starts in self._windows(words):
            index, rows, offsets = self.by_window[size]
            queries, hits, distances = index.search(fingerprints)
            locations = np.stack(
                [text_indices[queries], rows[hits], starts[queries] - offsets[hits]], 1
            )
            for location, distance in zip(
                map(tuple, locations.tolist()), distances.tolist()
            ):
                min_distances[location] = min(
                    distance, min_distances.get(location, distance)
                )
        return min_distances

    def _windows(
        self, words: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (window size, fingerprints, text indices, start offsets) for all windows.

        A text shorter than the window size is treated as a single window.
        """
        if not self.by_window:
            return
        features = _compute_feature_hashes(words)
        word_to_text = words.owners
        counts = words.counts
        remaining_words = words.bounds[1:][word_to_text] - np.arange(len(word_to_text))
        fingerprints = window_fingerprints(
            features, [size - 1 for size in self.by_window]
        )
        short_indices = np.flatnonzero(
            (counts >= self.settings.shingle_words) & (counts < max(self.by_window))
        )
        text_fingerprints = np.zeros(len(counts), np.uint64)
        for text_idx in short_indices:
            hashes = features[words.bounds[text_idx] : words.bounds[text_idx + 1] - 1]
            (text_fingerprints[text_idx],) = window_fingerprints(hashes, [len(hashes)])[
                len(hashes)
            ]
        for size in self.by_window:
            starts = np.flatnonzero(remaining_words >= size)
            yield size, fingerprints[size - 1][starts], word_to_text[starts], starts
            text_indices = short_indices[counts[short_indices] < size]
            yield size, text_fingerprints[text_indices], text_indices, words.bounds[
                text_indices
            ]

    def _best_stretch(
        self, item_shingles: list[int], region: list[int]
    ) -> tuple[float, range]:
        """Return the similarity and range of the span in ``region`` that best matches the item.

        A span starts at the item's first shingle, or at any of its shingles that is not directly
        preceded by another of them.
        """
        weights = {shingle: self.weights.get(shingle, 1.0) for shingle in item_shingles}
        item_weight = sum(weights[shingle] for shingle in item_shingles)
        best_similarity, best_span = 0.0, range(0)
        for start, (previous, current) in enumerate(pairwise([None, *region])):
            if current not in weights or (
                previous in weights and current != item_shingles[0]
            ):
                continue
            unmatched = Counter(item_shingles)
            shared_weight = 0.0
            extra_weight = 0.0
            for stop, shingle in enumerate(region[start:], start + 1):
                if not unmatched[shingle]:
                    extra_weight += weights.get(shingle, 1.0)
                    continue
                unmatched[shingle] -= 1
                shared_weight += weights[shingle]
                if (
                    similarity := round(
                        shared_weight / (item_weight + extra_weight), _DIGITS
                    )
                ) > best_similarity:
                    best_similarity = similarity
                    best_span = range(start, stop)
            # Safe to stop early: a span that starts later cannot overlap the item more.
            if best_similarity == 1 or round(
                shared_weight / item_weight, _DIGITS
            ) < max(best_similarity, self.settings.threshold):
                break
        return best_similarity, best_span
