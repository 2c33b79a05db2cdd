"""Hash key expressions. Schools have no source ID, so name and address form the natural key."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    md5,
    octet_length,
    sha2,
    struct,
    unhex,
)

from chalkline.functions.text import normalize_text

SCHOOL = ["school_name", "address"]

# Defined as a SQL string because the warehouse views embed it.
SCHOOL_ID_SQL = "md5(school_name || '-' || address)"


def school_id() -> Column:
    """Return the school's hash key, or null if its name or address is null."""
    return expr(f"{SCHOOL_ID_SQL} AS school_id")


def normalized_school_key() -> Column:
    """Return a struct of the school name and address with case and whitespace normalized."""
    return struct([normalize_text(column).alias(column) for column in SCHOOL]).alias(
        "spelling"
    )


def normalized_key_sql(*columns: str) -> str:
    """Return SQL for a hash key of the trimmed, lowercased columns. The key is null if any column is null."""
    return "md5(" + " || ".join(f"lower(trim({column}))" for column in columns) + ")"


def surrogate_key(*values: Column | str) -> Column:
    """Return a 32-character MD5 hex key of the values, encoding nulls and separators unambiguously."""
    return md5(_encode_composite_key(values))


def fingerprint(*values: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest of the values, so long strings can be compared without shuffling them."""
    return unhex(sha2(_encode_composite_key(values), 256))


def _encode_composite_key(values: tuple[Column | str, ...]) -> Column:
    """Encode each value as ``length:text`` and null as ``-``, so the concatenated key is unambiguous."""
    str_cols = [
        (F.col(value) if isinstance(value, str) else value).cast("string")
        for value in values
    ]
    return concat(
        *[
            coalesce(concat(octet_length(col), lit(":"), col), lit("-"))
            for col in str_cols
        ]
    )
