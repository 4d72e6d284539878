"""Top-N selection per group that scales to large or skewed groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.functions.columns import ColumnOrName, lane


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based rank in ``rank_col``.

    Groups are salted and ranked in two stages, so only the top rows for each salt value are
    shuffled to a single task. ``order_by`` must define a total order within each group for the
    result to be deterministic.
    """

    def select_top_n(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            col(rank_col) <= limit
        )

    partial_top_n = select_top_n(df.withColumn("_lane", lane()), [*group_cols, "_lane"])
    return select_top_n(partial_top_n.drop("_lane", rank_col), group_cols)
