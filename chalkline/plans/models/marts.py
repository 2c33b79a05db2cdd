"""Marts that join schools to their review summaries."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, struct

from chalkline.functions.keys import SCHOOL, fingerprint, school_id
from chalkline.plans.models.dimensions import DIMENSIONS, PERFORMANCE
from chalkline.plans.models.facts import REVIEW_KEY_COLUMNS
from chalkline.plans.models.large_schools import school_id_in_sql, find_skewed_schools
from chalkline.plans.models.review_lists import (
    chunk_number_sql,
    find_skewed_review_schools,
    review_chunks_sql,
    review_summary_sql,
    unchunked_summary_sql,
)
from chalkline.sources.tables import read_table
from chalkline.sources.warehouse import Warehouse

SCHOOL_MART = "analytics.school_performance_reviews_mart"
ONE_ROW_MART = "analytics.mart_one_row_per_school"

COPIES_PER_BLOCK = 1000

# Deduplication keeps each school's highest row by these columns. The address is only carried through.
REPRESENTATIVE_ORDER = [
    "composite_score",
    "gso_rating",
    "latitude",
    "longitude",
    "school_name",
    "city",
    "score_category",
    "address",
]

_RATINGS = ", ".join(column for column in PERFORMANCE.columns if column not in SCHOOL)
_COLUMNS = f"""place.*, details.* EXCEPT (school_id, school_name, address, school_types), {_RATINGS},
               summary.* EXCEPT (school_id, review_count)"""


def mart_sql(
    dimensions: Sequence[str],
    summary: str,
    skewed_summary: str,
    skewed_ids: Collection[str],
) -> str:
    """Return SQL for the mart with ``school_id``, joining each school's location, details and performance rows.

    Non-skewed schools use the ``summary`` review query, and all four relations are joined on the same
    partitioning. Schools in ``skewed_ids`` use ``skewed_summary`` and are split across tasks.
    """
    location, details, performance, summary = _filter_relations(
        f"NOT {school_id_in_sql(skewed_ids)}", *dimensions, f"({summary})"
    )
    non_skewed_sql = f"""
        SELECT {_COLUMNS}
        FROM {location} AS place
        JOIN {details} AS details ON details.school_id = place.school_id
        JOIN {performance} AS performance ON performance.school_id = place.school_id
        LEFT JOIN {summary} AS summary ON summary.school_id = place.school_id
    """
    if not skewed_ids:
        return non_skewed_sql
    return f"{non_skewed_sql} UNION ALL ({_skewed_mart_sql(*_filter_relations(school_id_in_sql(skewed_ids), *dimensions, f'({skewed_summary})'))})"


def mart_over_fact_sql(
    spark: SparkSession, dimensions: Sequence[str], fact_table: str
) -> str:
    """Return ``mart_sql`` over catalog relations, optimized for the schools that are currently skewed."""
    reviews = spark.table(fact_table)
    skewed_counts = find_skewed_review_schools(reviews.filter("school_id IS NOT NULL"))
    chunks_sql = review_chunks_sql(
        fact_table,
        chunk_number_sql(skewed_counts, reviews.count() if skewed_counts else 0),
    )
    skewed_schools = skewed_counts | _find_skewed_source_schools(
        spark.table(dimensions[-1])
    )
    return mart_sql(
        dimensions,
        unchunked_summary_sql(fact_table),
        review_summary_sql(f"({chunks_sql})"),
        skewed_schools,
    )


def build_mart_from_chunks(schools: DataFrame, chunks: DataFrame) -> DataFrame:
    """Build the mart with ``school_id`` from review list chunks and source schools that already have that column."""
    dimensions = [f"({dimension.sql('{schools}')})" for dimension in DIMENSIONS]
    summary = review_summary_sql("{chunks}")
    query = mart_sql(dimensions, summary, summary, _find_skewed_source_schools(schools))
    return schools.sparkSession.sql(
        query, schools=schools.drop("school_id"), chunks=chunks
    )


def build_one_row_mart(schools: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row per school, with a review count and mean polarity that match the deduplicated fact table."""
    deduplicated_schools = (
        schools.dropna(subset=SCHOOL)
        .groupBy(school_id())
        .agg(
            F.max(struct(REPRESENTATIVE_ORDER)).alias("best"),
            count("*").alias("source_rows"),
        )
        .select("school_id", "best.*", "source_rows")
    )
    summaries = (
        reviews.dropna(subset=SCHOOL)
        .groupBy(school_id(), fingerprint(*REVIEW_KEY_COLUMNS))
        .agg(expr("if(count(polarity) = count(*), max(polarity), NULL) AS polarity"))
        .groupBy("school_id")
        .agg(count("*").alias("review_count"), avg("polarity").alias("polarity"))
    )
    return deduplicated_schools.join(summaries, "school_id", "left").selectExpr(
        "school_id",
        *SCHOOL,
        "city",
        "latitude",
        "longitude",
        "gso_rating",
        "composite_score",
        "score_category",
        "source_rows",
        "coalesce(review_count, 0) AS review_count",
        "polarity",
    )


def mart_one_row_per_school(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the mart with schools and reviews deduplicated, so it can be aggregated without double counting."""
    schools = read_table(spark, data_dir, "geoencoded_schools")
    mart = build_one_row_mart(schools, read_table(spark, data_dir, "reviews_sentiment"))
    return (warehouse or Warehouse.scratch(spark)).replace(ONE_ROW_MART, mart)


def _find_skewed_source_schools(schools: DataFrame) -> dict[str, int]:
    return find_skewed_schools(
        schools.filter("school_id IS NOT NULL"), COPIES_PER_BLOCK
    )


def _filter_relations(condition: str, *relations: str) -> list[str]:
    return [f"(SELECT * FROM {relation} WHERE {condition})" for relation in relations]


def _skewed_mart_sql(
    location: str, details: str, performance: str, summary: str
) -> str:
    """Return the mart SQL for skewed schools.

    Performance is the only relation with unbounded duplicates. They are collapsed into counts, joined
    last in blocks distributed across tasks, and only then exploded back into rows. That join is
    null-safe so that Spark can split it further (see ``skew_safe_join``).
    """
    return f"""
        WITH counted AS (SELECT school_id, {_RATINGS}, count(*) AS copies FROM {performance} GROUP BY ALL),
        blocks AS (SELECT *, explode(sequence(0, copies - 1, {COPIES_PER_BLOCK})) AS first_copy FROM counted)
        SELECT {_COLUMNS}
        FROM {location} AS place
        JOIN {details} AS details ON details.school_id = place.school_id
        JOIN (SELECT DISTINCT school_id, first_copy FROM blocks) AS needed ON needed.school_id = place.school_id
        LEFT JOIN {summary} AS summary ON summary.school_id = place.school_id
        JOIN blocks ON blocks.school_id <=> place.school_id AND blocks.first_copy = needed.first_copy
        LATERAL VIEW explode(sequence(1, least(copies - blocks.first_copy, {COPIES_PER_BLOCK}))) AS copy_no
    """
