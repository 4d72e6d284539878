"""Schemas and readers for the Parquet tables in a data folder."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.functions.text import lower_case

# The columns of a review file, in file order.
REVIEW_SCHEMA = (
    StructType()
    .add("marketplace", "string")
    .add("customer_id", "string")
    .add("review_id", "string")
    .add("product_id", "string")
    .add("product_parent", "string")
    .add("product_title", "string")
    .add("product_category", "string")
    .add("star_rating", "integer")
    .add("helpful_votes", "integer")
    .add("total_votes", "integer")
    .add("vine", "string")
    .add("verified_purchase", "string")
    .add("review_headline", "string")
    .add("review_body", "string")
    .add("review_date", "date")
)
REVIEW_COLUMNS = tuple(REVIEW_SCHEMA.names)

TABLE_SCHEMAS: dict[str, StructType | str] = {
    "reviews": REVIEW_SCHEMA,
    "review_lines": "file_id bigint, line_no bigint, file_name string, line_text string",
    "scoring_requests": (
        "request_id bigint, submitted_at timestamp_ntz, received_at timestamp_ntz,"
        " review_text string"
    ),
    "saved_predictions": (
        "prediction_id bigint, run_id bigint, model_name string, review_id string,"
        " review_body string, sentiment string, label double, prediction double,"
        " probability string"
    ),
    "run_manifests": "run_id bigint, manifest_json string",
    "run_reports": "run_id bigint, file_name string, csv_text string",
    "stop_words": "word string",
    "inbox_files": "entry_id bigint, file_path string, modified_at timestamp_ntz",
    "inbox_lines": "entry_id bigint, line_no bigint, raw_text string",
}

MAX_STOP_WORDS = 100_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Read the stop words in lowercase, enforcing a size limit because models embed the list."""
    stop_words = read_table(spark, data_dir, "stop_words")
    rows = stop_words.select(lower_case("word")).take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"A stop word list may hold at most {MAX_STOP_WORDS:,} words")
    return sorted({word for (word,) in rows})


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from small results, such as coefficients. Missing keys become null."""
    struct_type = StructType.fromDDL(schema)
    columns = {name: [row.get(name) for row in rows] for name in struct_type.names}
    return spark.createDataFrame(pa.table(columns), struct_type).coalesce(1)
