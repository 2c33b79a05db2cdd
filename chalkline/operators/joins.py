"""Skew-tolerant joins between a large DataFrame and a lookup table.

Neither join uses a broadcast hint: Spark automatically broadcasts a lookup below the session's threshold.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# A key is hot if it accounts for this fraction of the rows. Its rows are then spread across the salt buckets.
HOT_KEY_FRACTION = 0.01
NUM_SALT_BUCKETS = 256

_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on shared key columns in a way that lets adaptive query execution (AQE) split the hot keys of ``df``.

    Spark only splits a skewed partition when both sides of the join come directly from a shuffle.
    A lookup that was just grouped by the join key is already partitioned by it and is not reshuffled, so
    in a plain join all rows of a hot key end up in one task. A null-safe comparison partitions by
    different expressions, which forces a shuffle on each side.
    """
    if not nulls_match:
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
        lookup = lookup.filter(keys_not_null)
        df = df.filter(keys_not_null) if how in ("inner", "semi") else df
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    keys_in: DataFrame | None = None,
) -> DataFrame:
    """Run ``skew_safe_join``, first detecting and salting hot keys unless the lookup will be broadcast.

    AQE detects skew from compressed sizes, so it misses hot keys whose rows compress well.
    Detecting hot keys takes an extra scan of the key columns, so use this when ``df`` is cheap
    to rescan, or pass a cheaper DataFrame as ``keys_in`` to count the keys there.
    """
    if _is_broadcastable(lookup):
        return skew_safe_join(df, lookup, join_keys, how)

    key_hash = xxhash64(*join_keys)
    hashed_keys = (df if keys_in is None else keys_in).select(key_hash.alias("key"))
    (hot_keys,) = hashed_keys.freqItems(["key"], HOT_KEY_FRACTION).first()
    num_salts = when(key_hash.isin(hot_keys), NUM_SALT_BUCKETS).otherwise(1)
    # Use a deterministic salt so that a retried task sends every row to the same partition.
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *df.columns), num_salts)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return skew_safe_join(
        salted_df, replicated_lookup, [*join_keys, "_salt"], how
    ).drop("_salt")


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold, or False if there is no estimate."""
    spark = df.sparkSession
    # Spark creates a temporary view and then drops it. Without the no-op filter, that would also uncache the DataFrame.
    (plan,) = spark.sql(
        "EXPLAIN COST SELECT * FROM {rows}", rows=df.filter("true")
    ).first()
    size_match = re.search(r"Statistics\(sizeInBytes=([^,)]+)", plan)
    return bool(size_match) and _parse_size_bytes(size_match[1]) <= _parse_size_bytes(
        spark.conf.get(_BROADCAST_THRESHOLD_CONF)
    )


def _parse_size_bytes(size: str) -> float:
    """Parse a plan or config size, such as ``1.5 KiB``, ``8.00E+21 B``, ``10m`` or ``-1``, into bytes."""
    number, unit = re.fullmatch(
        r"(.*\d) ?([kmgtpe]?)i?b?", size.strip().lower()
    ).groups()
    return float(number) * 1024 ** " kmgtpe".index(unit)
