"""Self-join documents on the Jaccard similarity of their word n-gram sets.

MinHash LSH generates candidate pairs, which are verified against the full n-gram sets. A bucket's
pairs are never materialised as rows, and no task has to hold an entire bucket:

- Documents with identical n-grams are deduplicated to the first document and a copy count.
- Each bucket is identified by its first document, the *anchor*. Buckets that share an anchor are
  verified together, so a text is shuffled once per anchor rather than once per band.
- Large anchor groups are split into blocks. Each task verifies one *tile* (a pair of blocks) and
  returns one row per matched document.
- Documents in a large group are first compared with its most central document, the *hub*. Jaccard
  distance satisfies the triangle inequality, so all documents within half the maximum distance of
  the hub match each other. Links within this *hub cluster* are counted without pairwise checks.

Only large groups that are neither tightly clustered nor sparse take quadratic time, and that work
is distributed across tiles.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starsift.execution import spread
from starsift.llm.batches import map_batches
from starsift.llm.components import find_connected_components
from starsift.llm.frames import (
    join_by_key,
    document_key,
    prepare_join_side,
    estimate_key_bytes,
    sanitize_text,
)
from starsift.llm.minhash import (
    SIGNATURE_SCHEMA,
    JaccardSettings,
    paired_similarities,
    sign,
    verify_tile,
)
from starsift.sources.storage import Materialize, scratch_tables


def jaccard_join(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``class_id``, ``n_links`` and ``is_duplicate`` to every row.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact
    copies. Each connected component of linked documents is a class, identified by its minimum id.
    All but the first document in a class are duplicates. Text is case-folded and split on ASCII
    whitespace. A text shorter than one n-gram yields a single n-gram of all its words, and long
    texts are never truncated.

    Null or blank texts have no links. Repeated rows count as one document and get the same result.
    Different texts with the same id or a null id are separate documents; null ids sort first.
    Existing columns with the output names are overwritten and all others pass through.
    """
    hub_threshold = (1 + settings.threshold) / 2
    linked_docs = _find_linked_documents(
        docs, settings, hub_threshold, id_col, text_col
    )
    return join_by_key(docs, document_key(id_col, text_col), linked_docs).withColumns(
        {
            "class_id": when(isnull("n_links"), col(id_col)).otherwise(col("class_id")),
            "n_links": coalesce("n_links", lit(0)),
            "is_duplicate": coalesce("is_duplicate", lit(False)),
        }
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the original rows of the first document in each ``jaccard_join`` class.

    Link counts are not needed here, so any document that matches a hub can join its cluster.
    """
    linked_docs = _find_linked_documents(
        docs, settings, settings.threshold, id_col, text_col
    )
    keyed = docs.select(
        struct("*").alias("row"), document_key(id_col, text_col).alias("key")
    )
    return keyed.join(linked_docs.filter("is_duplicate"), "key", "anti").select("row.*")


def _find_linked_documents(
    docs: DataFrame,
    settings: JaccardSettings,
    hub_threshold: float,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return the join results by ``key`` for documents with at least one link."""
    texts = spread(
        docs.select(
            document_key(id_col, text_col).alias("key"),
            sanitize_text(text_col).alias("text"),
        )
    )
    with scratch_tables(docs.sparkSession) as store:
        signatures = store(
            map_batches(
                texts, partial(sign, settings), SIGNATURE_SCHEMA, passed=["key"]
            )
        )
        unique_docs = store(
            signatures.groupBy("digest", "shingles", "buckets").agg(
                F.min("key").alias("key"), count_distinct("key").alias("copies")
            )
        )
        assignments = store(_assign_anchors(unique_docs, settings, store))
        candidate_keys = prepare_join_side(
            assignments.select("key").distinct(), estimate_key_bytes("key"), store
        )
        candidates = store(
            texts.join(candidate_keys, "key", "semi")
            .dropDuplicates(["key"])
            .join(unique_docs.select("key", "copies", "buckets"), "key")
        )
        clusters = _build_hub_clusters(
            candidates, assignments, settings, hub_threshold, store
        )
        tiles = _build_tiles(
            candidates, assignments.join(clusters, "key", "left"), settings, store
        )
        edges = store(
            _verify(tiles, settings).unionByName(_build_cluster_links(clusters))
        )

        link_counts = edges.groupBy("key").agg(F.sum("links").alias("links"))
        classes = (
            unique_docs.join(link_counts, "key", "left")
            .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
            .filter(col("n_links") > 0)
            .join(find_connected_components(edges, store), "key", "left")
            .select("digest", coalesce("root", "key").alias("root"), "n_links")
        )
        members = signatures.join(
            prepare_join_side(classes, estimate_key_bytes("root") + 32, store), "digest"
        ).select(
            "key",
            col("root.id").alias("class_id"),
            "n_links",
            (col("key") != col("root")).alias("is_duplicate"),
        )
        return prepare_join_side(members.distinct(), 2 * estimate_key_bytes("key"))


def _assign_anchors(
    unique_docs: DataFrame, settings: JaccardSettings, store: Materialize
) -> DataFrame:
    """Return one row per document and anchor, with the ``bands`` that map to that anchor.

    ``load`` is the block capacity the document uses, and ``reach`` is the total size of its
    shared buckets.
    """
    load = greatest("shingles", lit(settings.block_shingles // settings.block_docs))
    bucket_entries = unique_docs.select(
        "key", load.alias("load"), posexplode("buckets").alias("band", "bucket")
    )
    buckets = bucket_entries.groupBy("bucket").agg(
        F.min("key").alias("anchor"), count("*").alias("size")
    )
    shared_buckets = prepare_join_side(
        buckets.filter(col("size") > 1), estimate_key_bytes("anchor") + 16, store
    )
    return (
        bucket_entries.join(shared_buckets, "bucket")
        .repartition("key")
        .groupBy("key", "load", "anchor")
        .agg(collect_list("band").alias("bands"), F.sum("size").alias("reach"))
        .withColumn("reach", F.sum("reach").over(Window.partitionBy("key")))
    )


def _build_hub_clusters(
    candidates: DataFrame,
    assignments: DataFrame,
    settings: JaccardSettings,
    hub_threshold: float,
    store: Materialize,
) -> DataFrame:
    """Return ``hub`` and ``weight`` (copy count) for documents near the hub of a large group."""
    large_groups = assignments.groupBy("anchor").agg(
        F.max(struct("reach", "key")).alias("hub"), F.sum("load").alias("load")
    )
    large_groups = large_groups.filter(col("load") > settings.block_shingles).drop(
        "load"
    )
    doc_hubs = (
        assignments.join(
            prepare_join_side(large_groups, 2 * estimate_key_bytes("anchor"), store),
            "anchor",
        )
        .groupBy("key")
        .agg(F.max("hub")["key"].alias("hub"))
    )

    @arrow_udf("double")
    def similarity_udf(texts: pa.Array, hub_texts: pa.Array) -> pa.Array:
        return paired_similarities(texts, hub_texts, settings)

    hubs = candidates.select(col("key").alias("hub"), col("text").alias("hub_text"))
    cluster_members = (
        doc_hubs.join(hubs, "hub")
        .join(candidates, "key")
        .withColumn(
            "similarity", similarity_udf.asNondeterministic()("text", "hub_text")
        )
        .filter(col("similarity") >= hub_threshold)
        .select("key", "hub", col("copies").alias("weight"))
    )
    return prepare_join_side(cluster_members, 2 * estimate_key_bytes("key"), store)


def _build_cluster_links(clusters: DataFrame) -> DataFrame:
    cluster_sizes = clusters.groupBy("hub").agg(F.sum("weight").alias("size"))
    link_count = (col("size") - col("weight")).alias("links")
    return clusters.join(cluster_sizes, "hub").select(
        "key", col("hub").alias("root"), link_count
    )


def _build_tiles(
    candidates: DataFrame,
    assignments: DataFrame,
    settings: JaccardSettings,
    store: Materialize,
) -> DataFrame:
    """Replicate each assigned document to every ``tile`` that includes its ``block``.

    Each anchor's largest hub cluster gets dedicated (inner) blocks, which are never compared with
    each other.
    """
    load = col("load")
    largest_cluster = F.max(when(isnotnull("hub"), struct(load, "hub")))
    inner_load = coalesce(largest_cluster["load"], lit(0))
    block_layouts = (
        assignments.groupBy("anchor", "hub")
        .agg(F.sum(load).alias("load"))
        .groupBy("anchor")
        .agg(
            largest_cluster["hub"].alias("inner_hub"),
            ceil(inner_load / settings.block_shingles).alias("inner"),
            ceil((F.sum(load) - inner_load) / settings.block_shingles).alias("outer"),
        )
        .filter((col("inner") > 0) | (col("outer") > 1))
    )
    block_layouts = prepare_join_side(
        block_layouts, 2 * estimate_key_bytes("anchor") + 16, store
    )

    n_outer = col("outer")
    n_blocks = col("outer") + col("inner")
    is_inner = col("hub") == col("inner_hub")
    key_hash = xxhash64("key")
    block = when(is_inner, n_outer + pmod(key_hash, "inner")).otherwise(
        pmod(key_hash, n_outer)
    )
    paired_blocks = sequence(lit(0), when(is_inner, n_outer).otherwise(n_blocks) - 1)
    return (
        assignments.join(block_layouts, "anchor", "left")
        .fillna({"inner": 0, "outer": 1})
        .filter(n_outer > 0)
        .join(candidates, "key")
        .select(
            *candidates.columns,
            "anchor",
            "bands",
            xxhash64(isnull("hub"), coalesce("hub", "key")).alias("circle"),
            block.alias("block"),
            explode(paired_blocks).alias("faced"),
        )
        .withColumn("tile", sort_array(array("block", "faced")))
    )


def _verify(tiles: DataFrame, settings: JaccardSettings) -> DataFrame:
    key_type = tiles.schema["key"].dataType.toNullable()
    schema = (
        StructType().add("key", key_type).add("root", key_type).add("links", "long")
    )
    grouped = tiles.withColumn("key", col("key").cast(key_type)).groupBy(
        "anchor", "tile"
    )
    return grouped.applyInArrow(lambda table: verify_tile(table, settings), schema)
