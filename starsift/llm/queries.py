"""Queries that run the corpus operators with default settings on the tables in a data folder."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    crc32,
    expr,
    lit,
    size,
    to_json,
)

from starsift.llm.decontamination import flag_contaminated
from starsift.llm.jaccard_join import jaccard_join
from starsift.llm.language_id import identify_languages, learn_profiles
from starsift.llm.line_dedup import dedup_lines
from starsift.llm.mixing import Source, list_sources, plan_mix
from starsift.llm.perspectives import rotate_perspectives
from starsift.llm.quality import QUALITY_METRICS, apply_quality_rules
from starsift.llm.token_records import read_token_records, write_token_records
from starsift.llm.warc import normalise_archives, read_archives, write_archives
from starsift.sources.storage import new_work_folder
from starsift.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from language profile training."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def rotating_weights(docs: DataFrame) -> dict[Source, int]:
    """Assign cyclic weights 1, 2, 3, 1, 2, ... to the sources in code point order, null last."""
    return dict(zip(list_sources(docs), cycle((1, 2, 3))))


def tokenize_and_verify(
    docs: DataFrame, keep_order: bool = False, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token records to a new work folder, read them back, and summarise each record.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    folder = new_work_folder(docs.sparkSession, "tokens")
    index = write_token_records(docs, folder, tokenizer_path, END_ID, keep_order)
    return read_token_records(index, folder, as_bytes=True).select(
        "doc_id",
        "start",
        expr("octet_length(token_ids) div 4").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count and similarity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    flagged_df = flag_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return flagged_df.select("doc_id", "contaminated", "n_leaks", "similarity")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter flags and boilerplate removal counts."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "removed_words",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix with rotating weights and return sampled words (``taken``) per row, duplicates included."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, rotating_weights(docs))
    epoch_count = count_distinct("epoch").alias("times")
    epoch_counts_df = plan.apply(docs).groupBy(plan.key.alias("key")).agg(epoch_count)
    return plan.documents.join(epoch_counts_df, "key", "left").select(
        col("key.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (col("size") * coalesce("times", lit(0))).alias("taken"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    clustered_df = jaccard_join(read_corpus_table(spark, data_dir, "documents"))
    return clustered_df.select("doc_id", "class_id", "n_links", "is_duplicate")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and read back the record metadata."""
    folder = new_work_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), f"{folder}/whole")
    index = normalise_archives(spark, f"{folder}/whole", f"{folder}/seekable")
    records_df = read_archives(index.drop("url"), f"{folder}/seekable")
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained without the held-out documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions_df = identify_languages(docs, learn_profiles(docs.filter(~held_out())))
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that differ from an earlier line by at most one word."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_near_lines",
        "clean_text",
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token offset in the record files, token count and checksum."""
    return tokenize_and_verify(read_corpus_table(spark, data_dir, "documents"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant role, with loss spans as JSON."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    examples_df = rotate_perspectives(turns, speaker_col="role")
    return examples_df.withColumn("loss_spans", to_json("loss_spans"))
