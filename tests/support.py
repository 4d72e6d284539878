"""Test data builders, brute-force reference implementations and assertion helpers."""

import hashlib
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import count, islice
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.sources.tables import REVIEW_COLUMNS, TABLE_SCHEMAS

HEADER = "\t".join(REVIEW_COLUMNS)


def review(
    review_id: str | None = "R1",
    stars: object = 5,
    body: str | None = "fine",
    **overrides,
):
    """Build a synthetic review row, using valid defaults for unspecified columns."""
    return {
        **dict.fromkeys(REVIEW_COLUMNS, "x"),
        "review_id": review_id,
        "star_rating": stars,
        "review_body": body,
        "helpful_votes": 0,
        "total_votes": 0,
        "verified_purchase": "Y",
        "review_date": date(2020, 1, 31),
        **overrides,
    }


def tsv_line(row: Mapping) -> str:
    return "\t".join(
        "" if row[column] is None else str(row[column]) for column in REVIEW_COLUMNS
    )


def make_file_lines(
    file_id: int, lines: Iterable[str], header: str = HEADER
) -> list[dict]:
    """Build the ``review_lines`` rows for one file."""
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "file_name": f"{file_id}.tsv",
            "line_text": text,
        }
        for line_no, text in enumerate([header, *lines], start=1)
    ]


def draw(salt: str, review_id: str | None) -> float:
    return (
        int(hashlib.md5(f"{salt}:42:{review_id or ''}".encode()).hexdigest()[:8], 16)
        / 2**32
    )


def trains(review_id: str | None) -> bool:
    return draw("split", review_id) < 0.8


def make_review_ids(num_ids: int, training: bool) -> list[str]:
    """Generate review IDs from only the training set or only the test set of the default split."""
    candidates = (f"R{i}" for i in count())
    return list(
        islice(
            (review_id for review_id in candidates if trains(review_id) == training),
            num_ids,
        )
    )


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    schema = TABLE_SCHEMAS[table_name]
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every table to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def extract_terms(body: str | None, stop_words: Iterable[str] = ()) -> list[str]:
    tokens = re.split("[ \t-\r]", (body or "").lower())
    return [token for token in tokens if token and token not in stop_words]


def pairwise_auc(labels: Iterable[float], scores: Iterable[float]) -> float | None:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match within float tolerance, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not left.equals(right):
            pairs = zip(left.to_pylist(), right.to_pylist())
            raise AssertionError(
                f"{field.name}: {[(a, b) for a, b in pairs if a != b][:5]}"
            )
