"""Shared document model. All operators require the ``doc_id`` and ``text`` columns and follow these rules:

- Null text is treated as empty, and text is never truncated.
- Documents are ordered by ``doc_id``, nulls last. Different texts with the same ID are distinct
  documents, ordered by text hash.
- Rows with the same ID and text count as one document, not as duplicates of each other. Reports
  give each such row the same result, and deduplication functions keep one of them.
- Other columns are ignored regardless of name. Functions that return documents pass them through.
- Empty input produces an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    desc,
    greatest,
    isnull,
    length,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    struct,
    try_element_at,
    xxhash64,
)

from chalkline.sources.tables import read_unvalidated, repartition_if_needed

# Composite key of two non-null integers that identifies a document and defines the corpus sort order.
DOCUMENT_KEY = ["place", "variant"]

_MAX_SORT_POSITION = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus in ``<data_dir>/documents.parquet``, spread over the cores if it is too small to fill them."""
    return repartition_if_needed(
        read_unvalidated(spark, data_dir, "documents"), data_dir, "documents"
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes."""
    return text_or_empty().cast("binary").alias("text")


def key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, derived from ``doc_id`` and ``text``."""
    sort_position = coalesce(col("doc_id").cast("long"), lit(_MAX_SORT_POSITION))
    return [sort_position.alias("place"), xxhash64(text_or_empty()).alias("variant")]


def pack_metadata_columns(docs: DataFrame) -> Column:
    """Pack all columns except ``text`` into a ``row`` struct to avoid name collisions with operator columns."""
    return struct([_quoted_col(name) for name in docs.columns if name != "text"]).alias(
        "row"
    )


def restore_document_columns(
    packed_df: DataFrame, docs: DataFrame, text: Column, *, edited: bool = False
) -> DataFrame:
    """Restore the columns of ``docs`` from the ``row`` struct and ``text``. Recompute ``n_chars`` if ``edited``."""
    overrides = {"text": text}
    if edited and "n_chars" in docs.columns:
        overrides["n_chars"] = coalesce(
            length(text).cast(docs.schema["n_chars"].dataType), col("row.n_chars")
        )
    return packed_df.select(
        [overrides.get(name, col("row")[name]).alias(name) for name in docs.columns]
    )


def filter_documents_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each document whose ``DOCUMENT_KEY`` is in ``keys_df``."""
    matched_df = docs.select(*key_columns(), pack_metadata_columns(docs), "text").join(
        keys_df.select(DOCUMENT_KEY), DOCUMENT_KEY, "semi"
    )
    row_num = row_number().over(
        Window.partitionBy(DOCUMENT_KEY).orderBy(
            col("row").cast("string"), isnull("text")
        )
    )
    return restore_document_columns(
        matched_df.withColumn("copy", row_num).filter("copy = 1"), docs, col("text")
    )


def sample_texts(labelled_df: DataFrame, limit: int) -> DataFrame:
    """Apply ``sample_rows`` to ``(label, text)`` rows, sampling by text hash and counting duplicates once."""
    return sample_rows(labelled_df.select("label", text_bytes()), "text", limit)


def sample_rows(labelled_df: DataFrame, hash_column: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows by hashing ``hash_column``, stratified about evenly by non-null ``label``.

    All rows are kept if no label exceeds its quota. ``weight`` is the number of rows a sampled row represents.
    """
    hashed_df = labelled_df.dropna(subset="label").withColumn(
        "draw", xxhash64(hash_column)
    )
    label_counts = hashed_df.groupBy("label").agg(
        approx_count_distinct("draw").alias("size")
    )
    # Collect one row per label, capped at the limit because the sample cannot hold more labels than rows.
    label_counts = label_counts.orderBy(desc("size"), "label").limit(limit).collect()
    fractions = map_from_arrays(
        array([lit(label) for label, _ in label_counts]).cast(
            f"array<{hashed_df.schema['label'].dataType.simpleString()}>"
        ),
        array(
            [
                lit(limit / len(label_counts) / max(count, 1))
                for _, count in label_counts
            ]
        ).cast("array<double>"),
    )
    fraction = try_element_at(fractions, col("label"))
    sampled_df = hashed_df.filter(
        pmod("draw", lit(2**48)) < fraction * 2**48
    ).distinct()
    return (
        sampled_df.orderBy("draw", "label")
        .limit(limit)
        .withColumn("weight", greatest(1 / fraction, lit(1.0)))
    )


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
