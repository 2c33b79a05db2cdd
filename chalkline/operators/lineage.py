"""Helpers to avoid recomputing reused results, iteration state and expensive columns."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from chalkline.sources.folders import Folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage as Parquet and read it back.

    The result survives executor loss. Unlike a checkpoint, it also gives the optimizer accurate
    size statistics, so Spark's own threshold decides whether it is broadcast.
    """
    path = f"{Folder.temporary(rows.sparkSession, 'rows').uri}/data"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the DataFrame for reuse across actions and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def pushdown_barrier(**columns: Column) -> Column:
    """Wrap named columns for a ``select`` to block predicate pushdown from downstream filters.

    Spark pushes a filter below a projection by inlining the column's entire expression, which repeats
    expensive parsing many times. It cannot push such a filter below a generator.
    """
    return inline(
        array(struct([column.alias(name) for name, column in columns.items()]))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
