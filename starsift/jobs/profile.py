"""Profile review files and tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.profile import build_profile_report, table_overview
from starsift.sources.reports import write_report
from starsift.sources.review_files import read_reviews_unquoted
from starsift.sources.storage import write_table
from starsift.sources.tables import create_small_dataframe

PREVIEW_ROWS = 5


def profile_files(spark: SparkSession, source_path: str, report_path: str) -> DataFrame:
    """Write and return a profile of review files, treating quotes as literal characters."""
    return write_table(
        build_profile_report(read_reviews_unquoted(spark, source_path)), report_path
    )


def describe_table(df: DataFrame, preview_path: str) -> DataFrame:
    """Write five arbitrary rows as CSV to ``preview_path`` and return a full-table overview."""
    # Writing the result of limit() would open every file in the table, whereas take() stops early.
    rows = [row.asDict() for row in df.take(PREVIEW_ROWS)]
    write_report(
        create_small_dataframe(df.sparkSession, rows, df.schema.toDDL()), preview_path
    )
    return table_overview(df)
