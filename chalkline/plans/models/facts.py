"""Review fact tables: full refresh, deduplicated and incremental."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc_nulls_first,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from chalkline.functions.keys import SCHOOL, fingerprint, school_id, surrogate_key
from chalkline.operators.joins import salted_join, skew_safe_join
from chalkline.operators.lineage import cached, materialize
from chalkline.operators.numbering import add_row_index
from chalkline.operators.ranking import top_k_per_group
from chalkline.plans.feeds.loading import find_new_files
from chalkline.plans.feeds.records import (
    REVIEW_FEED,
    get_accepted_records,
    summarize_file_status,
    parse_records,
)
from chalkline.sources.landing import read_landed_files
from chalkline.sources.tables import read_table
from chalkline.sources.warehouse import Warehouse

REVIEWS_FACT = "fact.reviews_fact"
DEDUPLICATED_FACT = "fact.reviews_fact_deduplicated"
INCREMENTAL_FACT = "fact.reviews_fact_incremental"
APPLIED_FILES = "fact.applied_review_files"

REVIEW_KEY_COLUMNS = [*SCHOOL, "review"]
_MEASURES = [
    "polarity",
    "subjectivity",
    "sentiment",
    "positive_highlights",
    "negative_highlights",
]


def build_review_facts(stored_reviews: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one fact row per row of a stored review table, with a 1-based ``review_id`` and a ``school_id``."""
    return add_row_index(stored_reviews, "review_id").select(
        "review_id", school_id(), *REVIEW_KEY_COLUMNS, *_MEASURES, *extra_columns
    )


def build_deduplicated_facts(reviews: DataFrame) -> DataFrame:
    """Deduplicate by school and review text, keeping the row with the highest polarity (nulls rank first)."""
    projected = reviews.select(*REVIEW_KEY_COLUMNS, "processed_review", *_MEASURES)
    deduplicated = top_k_per_group(
        projected,
        REVIEW_KEY_COLUMNS,
        [desc_nulls_first("polarity"), *_MEASURES[1:], "processed_review"],
    )
    return deduplicated.select(
        surrogate_key(*REVIEW_KEY_COLUMNS, "polarity").alias("review_fact_id"),
        school_id(),
        "*",
    )


def find_new_reviews(records: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the records of reviews not yet in the fact table, taking each from the earliest file that contains it.

    This is equivalent to applying the files sequentially, but takes a single step. The fact table is
    prefiltered to candidate matches with a cheap hash, and the candidates are then compared by fingerprint.
    """
    quick_hash = xxhash64(*REVIEW_KEY_COLUMNS).alias("quick_hash")
    key = fingerprint(*REVIEW_KEY_COLUMNS).alias("review_key")
    hashes = materialize(records.select(quick_hash).distinct())
    candidates = salted_join(
        fact.select(*REVIEW_KEY_COLUMNS, quick_hash), hashes, ["quick_hash"], "semi"
    )
    existing_keys = candidates.select(key, lit(True).alias("held"))
    incoming = records.select("*", key, struct("modified_at", "path").alias("file"))
    earliest_files = (
        incoming.select("review_key", "file")
        .unionByName(existing_keys, allowMissingColumns=True)
        .groupBy("review_key")
        .agg(F.min("file").alias("file"), bool_or("held").alias("held"))
        .filter("held IS NULL")
    )
    return skew_safe_join(
        incoming, earliest_files, ["review_key", "file"], "semi"
    ).select(records.columns)


def update_incremental_fact(
    warehouse: Warehouse, stored_reviews: DataFrame, files: DataFrame
) -> DataFrame:
    """Seed the incremental fact from stored reviews if missing, append unseen reviews from new files, and return it."""
    if not warehouse.has(INCREMENTAL_FACT):
        initial = build_review_facts(stored_reviews).withColumn(
            "source_path", lit(None).cast("string")
        )
        warehouse.load(append={INCREMENTAL_FACT: initial})

    new_files = find_new_files(warehouse, APPLIED_FILES, REVIEW_FEED.files_in(files))
    if new_files is not None:
        fact = warehouse.read(INCREMENTAL_FACT)
        max_id = fact.select(zeroifnull(F.max("review_id"))).scalar()
        with cached(parse_records(new_files, REVIEW_FEED)) as records:
            accepted = get_accepted_records(records).select(
                *REVIEW_KEY_COLUMNS, *_MEASURES, "path", "modified_at"
            )
            new_facts = build_review_facts(
                materialize(find_new_reviews(accepted, fact)), "path"
            )
            new_facts = new_facts.withColumn(
                "review_id", col("review_id") + max_id
            ).withColumnRenamed("path", "source_path")
            warehouse.load(
                append={
                    INCREMENTAL_FACT: new_facts,
                    APPLIED_FILES: summarize_file_status(records),
                }
            )
    return warehouse.read(INCREMENTAL_FACT)


def reviews_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the review fact table from the scored reviews."""
    facts = build_review_facts(read_table(spark, data_dir, "reviews_sentiment"))
    return (warehouse or Warehouse.scratch(spark)).replace(REVIEWS_FACT, facts)


def reviews_fact_deduplicated(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the deduplicated fact table, with one row per school and review text."""
    facts = build_deduplicated_facts(read_table(spark, data_dir, "reviews_sentiment"))
    return (warehouse or Warehouse.scratch(spark)).replace(DEDUPLICATED_FACT, facts)


def reviews_fact_incremental(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append previously unseen reviews from newly landed files to the incremental fact table."""
    reviews = read_table(spark, data_dir, "reviews_sentiment")
    files = read_landed_files(spark, data_dir)
    return update_incremental_fact(
        warehouse or Warehouse.scratch(spark), reviews, files
    )
