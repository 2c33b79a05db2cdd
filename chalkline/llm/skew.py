"""Mitigate data skew by splitting the rows of hot keys into slices before shuffling by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)

from chalkline.llm.tasks import materialize_and_clean_shuffle
from chalkline.operators.joins import skew_safe_join

# Broadcast threshold for lookup tables. With a few numeric columns, this is tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

SAMPLES_PER_SLICE = 32

# Target number of slices per task, subject to a minimum slice size that limits per-slice overhead.
SLICES_PER_TASK = 2
MIN_SLICE_ROWS = 256


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a narrow, materialized lookup table. Broadcast it if small enough, otherwise use a skew-safe join."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(keys), how)
    return skew_safe_join(df, lookup_df, keys, how)


def with_slice_counts(
    df: DataFrame,
    id_columns: Sequence[str],
    expand: Callable[[DataFrame], DataFrame],
    key: str,
    max_rows: int,
) -> DataFrame:
    """Return ``expand(df)`` with the number of ``slices`` needed per key for about ``slice_rows`` rows per slice.

    ``slice_rows`` is capped at ``max_rows`` to bound task memory, and is reduced when there are so many
    shuffle partitions that a full slice would cause a straggler. Hot keys are detected by expanding
    a sample of ``df``. The sample determines how work is distributed and must never affect the result.
    """

    def estimate_hot_keys(threshold: int) -> DataFrame:
        """Return the keys whose estimated ``rows`` exceed ``threshold``. The null key holds the rollup total."""
        sample_modulus = max(threshold // SAMPLES_PER_SLICE, 1)
        sample = expand(
            df.filter(pmod(xxhash64(*id_columns), lit(sample_modulus)) == 0)
        )
        return materialize_and_clean_shuffle(
            sample.rollup(key)
            .agg((count("*") * sample_modulus).alias("rows"))
            .filter(col("rows") > threshold)
        )

    hot_keys = estimate_hot_keys(max_rows)
    total_rows = hot_keys.agg(F.max("rows")).first()[0] or max_rows
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_rows = min(
        max(total_rows // (SLICES_PER_TASK * num_partitions), MIN_SLICE_ROWS), max_rows
    )
    if slice_rows < max_rows:
        hot_keys = estimate_hot_keys(slice_rows)
    slice_counts = hot_keys.dropna().select(
        key, ceil(col("rows") / slice_rows).cast("int").alias("slices")
    )
    return join_lookup(expand(df), slice_counts, [key], "left").withColumns(
        {"slices": coalesce("slices", lit(1)), "slice_rows": lit(slice_rows)}
    )
