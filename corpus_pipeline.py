"""Pipeline that converts raw documents into token records for training.

Each stage consumes the previous stage's output. That output is written as Parquet under
``spark.checkpoint.dir`` and read back, so losing an executor only reruns that executor's tasks.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.llm.decontamination import drop_contaminated
from starsift.llm.jaccard_join import drop_near_duplicates
from starsift.llm.language_id import filter_by_language, learn_profiles
from starsift.llm.mixing import mix_sources
from starsift.llm.queries import (
    read_corpus_table,
    rotating_weights,
    tokenize_and_verify,
)
from starsift.sources.storage import new_work_folder, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match a language profile learned from the labelled documents.

    Null texts and texts without letters are dropped. Unlabelled documents can pass the filter,
    but the result is empty if no document is labelled.
    """
    return filter_by_language(docs, learn_profiles(docs))


def keep_first_of_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Null and blank texts never count as duplicates. Identical rows are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by rotating weights into shuffled shards with the same total word count.

    Each document appears zero to three times. Texts with no words are dropped, and documents
    without a source are treated as a separate source.
    """
    return mix_sources(docs, rotating_weights(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write one token record per row in the shuffled order, and summarise the records read back.

    A null or empty text produces a record containing only the end token id.
    """
    return tokenize_and_verify(docs, keep_order=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_first_of_copies),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
