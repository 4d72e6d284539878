"""Write, read and parse CSV reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, posexplode, split
from pyspark.sql.types import StructType

from starsift.functions.columns import with_pushdown_barrier
from starsift.functions.fields import get_validation_error, cast_fields
from starsift.sources.storage import replacing

# Quotes are doubled as in RFC 4180. The last two options keep NUL and carriage returns intact.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}


def write_report(
    report: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write CSV with a header, overwriting any existing report. Whitespace is not trimmed."""
    replacing(report, path, partition_by).save(
        format="csv",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS
    )


def read_report(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read a saved report. All values round-trip, except that empty strings become null."""
    return spark.read.schema(schema).csv(path, multiLine=True, **_CSV_OPTIONS)


def parse_report_rows(reports: DataFrame, schema: StructType, *keep: str) -> DataFrame:
    """Parse the lines of ``csv_text`` into rows of ``schema``, with the ``keep`` columns first.

    The header and lines with a missing, empty, extra or wrongly typed field are skipped.
    """
    lines = reports.select(
        *keep, posexplode(split("csv_text", r"\r?\n")).alias("no", "line")
    )
    return (
        lines.filter(col("no") > 0)
        .select(*keep, with_pushdown_barrier(split("line", ",")).alias("fields"))
        .filter(
            get_validation_error(col("fields"), schema).isNull()
            & ~array_contains("fields", "")
        )
        .select(*keep, *cast_fields(col("fields"), schema))
    )
