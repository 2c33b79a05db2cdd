"""Change tracking for schools across crawls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, row_number, struct, when

from chalkline.functions.keys import SCHOOL
from chalkline.functions.ratings import parse_rating
from chalkline.operators.joins import salted_join
from chalkline.operators.lineage import materialize
from chalkline.plans.schools.backlog import iter_pending_batches
from chalkline.sources.keyed import KeyedTable
from chalkline.sources.tables import read_table
from chalkline.sources.warehouse import Warehouse

CURRENT_SCHOOLS = "staging.school_current"
MERGED_BATCHES = "staging.merged_batches"
RATING_HISTORY = "dim.school_rating_history"

# Columns taken from a school's latest row. Timestamp ties go to the greater values, compared in this order.
_STATE_COLUMNS = [
    "city",
    "gs_rating",
    "academic_progress",
    "test_scores",
    "equity_scores",
    "school_link",
]


def merge_new_batches(warehouse: Warehouse, raw_schools: DataFrame) -> DataFrame:
    """Upsert unprocessed raw batches into the current schools table and return that table.

    The row with the latest extraction time is kept, so batches can arrive in any order.
    """
    current_table = KeyedTable(warehouse, CURRENT_SCHOOLS, SCHOOL)
    for df, ledger_entries in iter_pending_batches(
        warehouse, MERGED_BATCHES, raw_schools
    ):
        updates = df.selectExpr(
            *SCHOOL,
            *_STATE_COLUMNS,
            "extracted_at AS first_seen",
            "extracted_at AS last_seen",
        )
        current_table.merge(
            updates, _get_latest_state, also={MERGED_BATCHES: ledger_entries}
        )
    return current_table.read()


def build_rating_history(raw_schools: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of site ratings, with one row per school and validity period.

    Rows are deduplicated to one per school and crawl before the window functions run.
    """
    window = Window.partitionBy(*SCHOOL).orderBy("valid_from")
    changed = lag("valid_from").over(window).isNull() | ~lag("rating").over(
        window
    ).eqNullSafe(col("rating"))
    return (
        raw_schools.filter("address IS NOT NULL")
        .groupBy(*SCHOOL, col("extracted_at").alias("valid_from"))
        .agg(F.max(parse_rating("gs_rating")).alias("rating"))
        .withColumn("changed", changed)
        .filter("changed")
        .select(
            *SCHOOL,
            row_number().over(window).alias("version"),
            "rating",
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
        )
    )


def diff_consecutive_batches(raw_schools: DataFrame) -> DataFrame:
    """Return the schools added, removed or rerated between consecutive crawls of each city.

    Each row is emitted twice, as the new side of its own crawl's diff and the old side of the next
    crawl's, so a single aggregation can compare both sides.
    """
    window = Window.partitionBy("city").orderBy("started_at", "batch_id")
    crawls = materialize(
        raw_schools.groupBy("city", "batch_id")
        .agg(F.min("extracted_at").alias("started_at"))
        .withColumns(
            {
                "before": lag("batch_id").over(window),
                "after": lead("batch_id").over(window),
            }
        )
    )
    ratings = raw_schools.select(
        "city", "batch_id", *SCHOOL, parse_rating("gs_rating").alias("rating")
    )
    stack_sql = "stack(2, batch_id, before, true, after, batch_id, false) AS (batch_id, previous_batch_id, is_new)"
    comparisons = (
        salted_join(ratings, crawls, ["city", "batch_id"])
        .selectExpr("city", *SCHOOL, "rating", stack_sql)
        .dropna(subset=["batch_id", "previous_batch_id"])
        .groupBy("city", "batch_id", "previous_batch_id", *SCHOOL)
        .agg(
            expr("bool_and(is_new) AS only_new"),
            expr("bool_and(NOT is_new) AS only_old"),
            expr("max(rating) FILTER (WHERE NOT is_new) AS old_rating"),
            expr("max(rating) FILTER (WHERE is_new) AS new_rating"),
        )
    )
    change_type = (
        when(col("only_new"), "added")
        .when(col("only_old"), "removed")
        .when(~col("old_rating").eqNullSafe(col("new_rating")), "rerated")
    )
    return comparisons.select(
        "city",
        "batch_id",
        "previous_batch_id",
        *SCHOOL,
        change_type.alias("change"),
        "old_rating",
        "new_rating",
    ).filter("change IS NOT NULL")


def school_current_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest known state of each crawled school, keeping one row per school."""
    return merge_new_batches(
        warehouse or Warehouse.scratch(spark),
        read_table(spark, data_dir, "raw_school_info"),
    )


def school_rating_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the rating history table from all batches, so that late-arriving batches are ordered correctly."""
    history = build_rating_history(read_table(spark, data_dir, "raw_school_info"))
    return (warehouse or Warehouse.scratch(spark)).replace(RATING_HISTORY, history)


def crawl_batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes between consecutive crawls of each city."""
    return diff_consecutive_batches(read_table(spark, data_dir, "raw_school_info"))


def _get_latest_state(sightings: DataFrame) -> DataFrame:
    latest = F.max(struct("last_seen", *_STATE_COLUMNS)).alias("latest")
    merged = sightings.groupBy(*SCHOOL).agg(
        latest, F.min("first_seen").alias("first_seen")
    )
    return merged.select(
        *SCHOOL,
        *[f"latest.{column}" for column in _STATE_COLUMNS],
        "first_seen",
        "latest.last_seen",
    )
