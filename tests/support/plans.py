"""Helpers that inspect Spark query plans and override session configuration."""

from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame, SparkSession

# Config overrides that make small inputs use the same execution paths as large ones.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After ``collect``, this is the final adaptive (AQE) plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
