"""Top-k row selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, xxhash64


def top_k_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col`` if given.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per group
    regardless of group size. The leading hash lets both sorts distinguish groups without comparing long keys.
    """
    row_number_col = rank_col or "_rank"
    window = Window.partitionBy("_hash", *group_keys).orderBy(*order_by)
    ranked = df.withColumn("_hash", xxhash64(*group_keys)).withColumn(
        row_number_col, row_number().over(window)
    )
    return ranked.filter(col(row_number_col) <= k).drop("_hash", "_rank")
