"""Assign consecutive 1-based row numbers without moving all rows to a single partition.

Both functions count the rows in each file or partition, then add the cumulative offset to each row's
local position. Only those counts, one per file or partition, are collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import LongType, StructField, StructType

from chalkline.operators.lineage import materialize

# Broadcast the offsets table up to this size, including file paths. Larger tables use a shuffle join.
MAX_BROADCAST_BYTES = 64 * 2**20

# Number of low bits in which monotonically_increasing_id() stores a row's position within its partition.
_POSITION_BITS = 33


def add_row_index(table: DataFrame, index_col: str) -> DataFrame:
    """Prepend a consecutive row index column to an unfiltered Parquet table without shuffling it.

    The index is derived from each row's file and position in that file, so it is stable across task retries.
    """
    return _add_offsets(
        table.selectExpr(
            "*", "_metadata.file_path AS _part", "_metadata.row_index AS _position"
        ),
        index_col,
    )


def add_ordered_row_index(
    rows: DataFrame, order: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Prepend a consecutive row index column that follows the given sort order."""
    position = monotonically_increasing_id().bitwiseAND(2**_POSITION_BITS - 1)
    sorted_rows = rows.orderBy(*order).withColumns(
        {"_part": spark_partition_id(), "_position": position}
    )
    return _add_offsets(materialize(sorted_rows), index_col)


def _add_offsets(rows: DataFrame, index_col: str) -> DataFrame:
    partition_stats_df = rows.groupBy("_part").agg(
        count("*").alias("size"), (F.max("_position") + 1).alias("end")
    )
    partition_stats = partition_stats_df.toArrow().sort_by("_part")
    if not partition_stats["size"].equals(partition_stats["end"]):
        raise ValueError(
            "Rows of a file have been filtered out or repeated; store the rows before numbering them."
        )

    start_indices = list(accumulate(partition_stats["size"].to_pylist(), initial=1))[
        :-1
    ]
    offsets = rows.sparkSession.createDataFrame(
        pa.table(
            {
                "_part": partition_stats["_part"],
                "_first": pa.array(start_indices, pa.int64()),
            }
        ),
        StructType([rows.schema["_part"], StructField("_first", LongType())]),
    )
    joined = rows.join(
        (
            broadcast(offsets)
            if partition_stats.nbytes <= MAX_BROADCAST_BYTES
            else offsets
        ),
        "_part",
    )
    return joined.selectExpr(
        f"_first + _position AS {index_col}", "* EXCEPT (_part, _position, _first)"
    )
