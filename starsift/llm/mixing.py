"""Mix sources to target weights, producing shards that are each a representative sample.

Each source's documents are shuffled with a seed and repeated as needed to form a word stream that
ends at the source's target. The stream is split into blocks, and a document belongs to the block
in which it starts. Blocks are assigned to shards through a binary tree: each node splits its
per-source quotas between its children using a multivariate hypergeometric sample. This matches the
distribution of a global block shuffle while keeping the quota totals exact. Sampling depends only
on the seed and the node, so each shard computes its blocks independently.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from starsift.execution import spread
from starsift.llm.batches import Batches, map_batches, concat_ranges
from starsift.llm.frames import (
    join_by_key,
    count_words,
    document_key,
    prepare_join_side,
    estimate_key_bytes,
    with_exclusive_cumsum,
)
from starsift.sources.storage import checkpointed
from starsift.sources.tables import create_small_dataframe

MAX_SOURCES = 100_000

# NumPy's hypergeometric sampler requires a population of less than one billion.
_MAX_BLOCKS = 900_000_000
_WORDS_PER_BUCKET = 1 << 13
_MAX_BUCKET_BITS = 16

Source = str | None


@dataclass(frozen=True)
class MixSettings:
    """Size and sharding settings for a mix.

    Attributes:
        total_words: Target word count of the mix. Defaults to the total input word count.
        max_epochs: Maximum number of times a document can be sampled.
        block_words: Words per block. Increased if the mix would exceed 900 million blocks.
        shard_words: Approximate maximum number of words per shard.
        min_shards: Minimum number of shards.
    """

    total_words: int | None = None
    max_epochs: int = 3
    block_words: int = 2048
    shard_words: int = 20_000_000
    min_shards: int = 32
    seed: int = 42


@dataclass(frozen=True)
class MixPlan:
    """The documents sampled for a mix and their shard assignments.

    Attributes:
        documents: The ``key``, ``size``, ``source_size`` and source ``target`` of each input row.
        draws: The ``key``, ``shard`` and ``epoch`` of each sampled occurrence of a document.
    """

    key: Column
    documents: DataFrame
    draws: DataFrame
    shards: int
    seed: int

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return sampled rows with ``shard`` and ``epoch``, in one shuffled partition per shard."""
        sampled_df = join_by_key(docs, self.key, self.draws, "inner")
        shuffle_key = xxhash64(self.key, "epoch", "shard", lit(self.seed))
        return sampled_df.repartitionById(self.shards, "shard").sortWithinPartitions(
            shuffle_key
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    settings: MixSettings = MixSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Upsample and downsample whole documents so per-source word counts match ``weights``.

    Each source ends up within half a document of its target (see ``source_targets``), and the
    sample counts of its documents differ by at most one. The result is deterministic regardless
    of input partitioning. It has the columns of ``docs`` and one shuffled partition per shard.

    Null is treated as a regular source. Sources without a weight and texts with no words are
    dropped. Duplicate rows all count towards the size and are sampled or dropped together.
    """
    packed_df = docs.select(struct("*").alias("row"))
    columns = (f"row.{name}" for name in (id_col, text_col, source_col))
    return (
        plan_mix(packed_df, weights, settings, *columns)
        .apply(packed_df)
        .select("row.*")
    )


def list_sources(docs: DataFrame, source_col: str = "source") -> list[Source]:
    """List distinct sources in code point order, null last. Raise if over ``MAX_SOURCES``."""
    rows = docs.select(col(source_col).cast("string")).distinct().take(MAX_SOURCES + 1)
    _validate_source_count(len(rows))
    return sorted(
        (source for (source,) in rows), key=lambda source: (source is None, source)
    )


def source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total_words: int,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``total_words`` by weight, capping each source at ``max_epochs`` times its size.

    A capped source's shortfall is redistributed to the others by weight. If every source is
    capped, the targets sum to less than ``total_words``.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights can't be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_words = Fraction(total_words)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        uncapped_target = remaining_words * active_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_epochs * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float],
    settings: MixSettings = MixSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Build the sampling plan for ``mix_sources`` from word counts, without shuffling text."""
    spark = docs.sparkSession
    key = document_key(id_col, text_col, source_col)
    doc_sizes_df = spread(docs).select(
        key.alias("key"),
        col(source_col).cast("string").alias("source"),
        count_words(text_col).alias("size"),
    )
    checkpointed_df = checkpointed(doc_sizes_df)
    source_sizes_df = checkpointed_df.groupBy("source").sum("size").orderBy("source")
    sizes = dict(source_sizes_df.take(MAX_SOURCES + 1))
    _validate_source_count(len(sizes))

    requested_words = (
        sum(sizes.values()) if settings.total_words is None else settings.total_words
    )
    targets = source_targets(sizes, weights, requested_words, settings.max_epochs)
    total_words = sum(targets.values())
    shards = max(settings.min_shards, math.ceil(total_words / settings.shard_words))
    block_words = max(settings.block_words, math.ceil(total_words / _MAX_BLOCKS))
    quotas = np.array(
        [math.ceil(targets[source] / block_words) for source in sizes], np.int64
    )

    sources_df = create_small_dataframe(
        spark,
        [
            dict(
                name=source,
                number=source_idx,
                source_size=size,
                target=float(targets[source]),
            )
            for source_idx, (source, size) in enumerate(sizes.items())
        ],
        "name string, number long, source_size long, target double",
    )
    documents = checkpointed_df.join(
        broadcast(sources_df), col("source").eqNullSafe(col("name"))
    )
    shard_blocks_df = map_batches(
        spark.range(shards),
        partial(_assign_blocks_to_shards, quotas, shards, settings.seed),
        "shard int, number long, block long",
    )
    doc_blocks_df = _assign_epochs_and_blocks(
        documents, max(sizes.values(), default=0), block_words, settings
    )
    draws_df = doc_blocks_df.join(shard_blocks_df, ["number", "block"]).select(
        "key", "shard", "epoch"
    )
    return MixPlan(
        key,
        documents.select("key", "size", "source_size", "target"),
        prepare_join_side(draws_df, estimate_key_bytes("key") + 16),
        shards,
        settings.seed,
    )


def shard_quotas(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to all preceding shards and to ``shard``."""
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, shards
    while high - low > 1 and quotas.any():
        mid = (low + high) // 2
        n_left = total_blocks * mid // shards - total_blocks * low // shards
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            quotas, n_left
        )
        if shard < mid:
            high, quotas = mid, left
        else:
            low = mid
            quotas = quotas - left
            offsets = offsets + left
    return offsets, quotas


def _assign_epochs_and_blocks(
    documents: DataFrame, max_source_size: int, block_words: int, settings: MixSettings
) -> DataFrame:
    """Assign ``epoch`` and ``block`` to documents whose midpoint is within the source target."""
    bits = min(
        max((max_source_size // _WORDS_PER_BUCKET).bit_length(), 1), _MAX_BUCKET_BITS
    )
    bucketed_df = (
        documents.filter(col("size") > 0)
        .groupBy("key", "number", "source_size", "target")
        .agg(F.sum("size").alias("words"))
        .withColumn("draw", xxhash64("key", lit(settings.seed)))
        .withColumn("bucket", shiftright("draw", 64 - bits))
    )
    offsets_df = with_exclusive_cumsum(
        bucketed_df, "before", "words", "number", "bucket", ["draw", "key"]
    )
    return (
        offsets_df.withColumn(
            "epoch", explode(sequence(lit(0), lit(settings.max_epochs - 1)))
        )
        .withColumn("start", col("epoch") * col("source_size") + col("before"))
        .filter(col("start") + col("words") / 2 <= col("target"))
        .withColumn("block", expr(f"start div {block_words}"))
    )


def _assign_blocks_to_shards(
    quotas: np.ndarray, shards: int, seed: int, batches: Batches
) -> Batches:
    """Assign each shard a disjoint slice of a permutation of each source's blocks."""
    rng = np.random.default_rng(seed)
    strides, shifts = rng.integers(np.maximum(quotas, 1), size=(2, len(quotas)))
    while (not_coprime := np.gcd(strides, quotas) != 1).any():
        strides += not_coprime
    for batch in batches:
        for shard in batch["id"].to_pylist():
            offsets, counts = shard_quotas(quotas, shards, shard, seed)
            source_idx = np.repeat(np.arange(len(quotas)), counts)
            blocks = (
                concat_ranges(offsets, counts) * strides[source_idx]
                + shifts[source_idx]
            ) % quotas[source_idx]
            yield pa.record_batch(
                {
                    "shard": np.full(len(source_idx), shard, np.int32),
                    "number": source_idx,
                    "block": blocks,
                }
            )


def _validate_source_count(count: int) -> None:
    if count > MAX_SOURCES:
        raise ValueError(
            f"A mix can have at most {MAX_SOURCES:,} sources; group them first"
        )
