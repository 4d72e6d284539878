"""Helpers for testing the corpus operators with synthetic documents and edge cases."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.llm.queries import CORPUS_SCHEMAS

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = "key own found row line count size block words odd.name".split()


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words. Different seeds produce texts with almost no overlap."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def edited(text: str, seed: object, edits: int) -> str:
    """Return ``text`` with ``edits`` randomly chosen words replaced by new ones."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for position in rng.sample(range(len(words)), edits):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def write_corpus(spark: SparkSession, data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all corpus tables to ``data_dir``. Omitted tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        table(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with internal columns and the given output columns."""
    return df.withColumns(
        dict.fromkeys((*INTERNAL_COLUMN_NAMES, *output_cols), lit("mine"))
    )


def assert_passed_through(rows: Iterable) -> None:
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}


def count_rows_by(rows: Iterable, *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)


def assert_no_python_udfs_or_cross_joins(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def query_corpus(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
