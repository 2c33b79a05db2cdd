"""Text cleaning and tokenization. Whitespace means ASCII whitespace throughout."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
)


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` only removes spaces."""
    return btrim(text, lit(string.whitespace))


def normalize_text(text: Column | str) -> Column:
    """Normalize a name or address for comparison: lowercase, collapse whitespace and trim."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters, preserving order."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def split_sentences(text: Column | str) -> Column:
    """Split text on ``.``, ``!``, ``?`` and line feeds into non-empty, untrimmed sentences."""
    return regexp_extract_all(text, lit(r"[^.!?\n]+"), 0)


def sql_literal(text: str) -> str:
    """Quote and escape a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_array(values: Iterable[str]) -> str:
    """Format strings as a Spark SQL array literal."""
    return f"array({', '.join(map(sql_literal, values))})"
