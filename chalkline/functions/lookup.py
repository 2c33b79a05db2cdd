"""Small lookup tables as constant expressions, for use inside array expressions where a join is not possible."""

import json
from collections.abc import Callable, Mapping
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, get, lit, try_element_at

Lookup = Callable[[Column], Column]


def build_constant_lookup(mapping: Mapping[str, int]) -> Lookup:
    """Build a function that maps a string column to its integer value, or null for an unknown key.

    Spark map lookups are linear scans, so the entries are hash-bucketed into many small maps.
    """
    buckets = [{} for _ in range(len(mapping) + 1)]
    for key, value in mapping.items():
        buckets[crc32(key.encode()) % len(buckets)][key] = value
    buckets_col = from_json(lit(json.dumps(buckets)), "array<map<string, int>>")
    return lambda key: try_element_at(
        get(buckets_col, (F.crc32(key) % len(buckets)).cast("int")), key
    )
