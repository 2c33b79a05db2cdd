"""Raw-to-staging transformation that adds grade flags, score category and coordinates."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, count, count_if, current_timestamp

from chalkline.functions.ratings import GRADE_LABELS, parse_rating, score_category
from chalkline.operators.lineage import materialize
from chalkline.plans.schools.backlog import iter_pending_batches
from chalkline.plans.schools.geocoding import (
    get_address_coordinates,
    geocode,
    with_coordinates,
)
from chalkline.sources.tables import read_table
from chalkline.sources.warehouse import Warehouse

STAGED_SCHOOLS = "staging.school_info"
STAGED_SCHOOLS_BY_BATCH = "staging.school_info_by_batch"
STAGED_BATCHES = "staging.staged_batches"


def enrich_schools(raw_df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add grade flags, score category, latitude and longitude to every raw row."""
    return geocode(_with_grade_flags_and_category(raw_df), gazetteer)


def stage_all(
    warehouse: Warehouse, raw_df: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Append all raw rows to staging, whether or not they were staged before, and return the appended rows."""
    load_id = warehouse.load(
        append={
            STAGED_SCHOOLS: _with_transformed_at(
                enrich_schools(raw_df, gazetteer)
            ).drop("batch_id")
        }
    )
    return warehouse.read_load(STAGED_SCHOOLS, load_id)


def stage_new_batches(
    warehouse: Warehouse, raw_df: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Append the raw batches that are not staged yet, and return the whole staging table."""
    # Aggregate the gazetteer lazily: once for all loads, and not at all if there are no new batches.
    get_coordinates = cache(lambda: materialize(get_address_coordinates(gazetteer)))
    for df, ledger_entries in iter_pending_batches(warehouse, STAGED_BATCHES, raw_df):
        staged = _with_transformed_at(
            with_coordinates(_with_grade_flags_and_category(df), get_coordinates())
        )
        warehouse.load(
            append={STAGED_SCHOOLS_BY_BATCH: staged, STAGED_BATCHES: ledger_entries}
        )
    return warehouse.read(STAGED_SCHOOLS_BY_BATCH)


def school_staging_transform(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage every raw school row, and return the new rows."""
    raw_df = read_table(spark, data_dir, "raw_school_info")
    gazetteer = read_table(spark, data_dir, "gazetteer")
    return stage_all(warehouse or Warehouse.scratch(spark), raw_df, gazetteer).drop(
        "transformed_at"
    )


def staging_incremental_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage new raw batches, and count the staged rows by batch and score category."""
    raw_df = read_table(spark, data_dir, "raw_school_info")
    gazetteer = read_table(spark, data_dir, "gazetteer")
    staged = stage_new_batches(warehouse or Warehouse.scratch(spark), raw_df, gazetteer)
    return staged.groupBy("batch_id", "score_category").agg(
        count("*").alias("staged_rows"),
        count("latitude").alias("geocoded_rows"),
        *[
            count_if(flag).alias(f"{flag.removeprefix('is_')}_rows")
            for flag in GRADE_LABELS
        ],
    )


def _with_grade_flags_and_category(raw_df: DataFrame) -> DataFrame:
    flags = {
        flag: array_contains("school_types", label).eqNullSafe(True)
        for flag, label in GRADE_LABELS.items()
    }
    return raw_df.withColumns(
        {**flags, "score_category": score_category(parse_rating("gs_rating"))}
    )


def _with_transformed_at(df: DataFrame) -> DataFrame:
    return df.drop("extracted_at").withColumn("transformed_at", current_timestamp())
