"""Data quality audits of the school key: nulls, duplicates, collisions and spelling variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, inline, lit

from chalkline.functions.keys import SCHOOL, school_id, normalized_school_key
from chalkline.operators.joins import skew_safe_join
from chalkline.operators.lineage import union_all
from chalkline.plans.models.dimensions import DETAILS, DIMENSIONS, LOCATION
from chalkline.sources.tables import read_table

_FACT = "reviews_fact"


def run_key_tests(schools: DataFrame, reviews: DataFrame) -> DataFrame:
    """Validate ``school_id`` in the dimension and fact tables. All tests share one row count per id and model."""
    models = {dimension.name: dimension.of(schools) for dimension in DIMENSIONS} | {
        _FACT: reviews.select(school_id())
    }
    rows_per_id = (
        union_all(
            df.select("school_id", lit(model).alias("model"))
            for model, df in models.items()
        )
        .groupBy("school_id")
        .agg(*[count_if(col("model") == model).alias(model) for model in models])
    )
    tests = [
        *[
            (model, "not_null", f"sum({model}) FILTER (WHERE school_id IS NULL)")
            for model in models
        ],
        *[
            (dim.name, "unique", f"count(school_id) FILTER (WHERE {dim.name} > 1)")
            for dim in DIMENSIONS
        ],
        (
            _FACT,
            "relationships",
            f"sum({_FACT}) FILTER (WHERE school_id IS NOT NULL AND {LOCATION.name} = 0)",
        ),
    ]
    results_sql = ", ".join(
        f"struct('{model}' AS model, '{test}' AS test, coalesce({failures_sql}, 0) AS failures)"
        for model, test, failures_sql in tests
    )
    results = rows_per_id.selectExpr(f"array({results_sql}) AS results").select(
        inline("results")
    )
    return results.withColumn("passed", col("failures") == 0)


def find_key_conflicts(schools: DataFrame) -> DataFrame:
    """Return the (name, address) pairs that share an id with another pair or have multiple spellings."""
    pairs = (
        schools.dropna(subset=SCHOOL)
        .groupBy(*SCHOOL)
        .agg(count("*").alias("source_rows"))
    )
    pairs = conflicts = pairs.select("*", school_id(), normalized_school_key())
    for key, count_col in {
        "school_id": "pairs_sharing_id",
        "spelling": "spellings",
    }.items():
        duplicate_keys = (
            pairs.groupBy(key)
            .agg(count("*").alias(count_col))
            .filter(col(count_col) > 1)
        )
        conflicts = skew_safe_join(conflicts, duplicate_keys, [key], "left").fillna(
            {count_col: 1}
        )
    return conflicts.filter("pairs_sharing_id > 1 OR spellings > 1").select(
        *SCHOOL, "school_id", "pairs_sharing_id", "spellings", "source_rows"
    )


def compute_mart_fanout(schools: DataFrame) -> DataFrame:
    """Return per-dimension row counts for schools with multiple mart rows, without building the mart."""
    keyed_schools = schools.dropna(subset=SCHOOL)
    location_counts = (
        keyed_schools.groupBy(*LOCATION.columns)
        .count()
        .groupBy(school_id())
        .agg(
            F.min("school_name").alias("school_name"),
            count("*").alias("location_rows"),
            F.sum("count").alias("performance_rows"),
        )
    )
    detail_counts = (
        DETAILS.of(keyed_schools)
        .groupBy("school_id")
        .agg(count("*").alias("details_rows"))
    )
    return (
        location_counts.filter("performance_rows > 1")
        .join(detail_counts, "school_id")
        .select(
            "school_id",
            "school_name",
            "location_rows",
            "details_rows",
            "performance_rows",
        )
        .withColumn(
            "mart_rows", expr("location_rows * details_rows * performance_rows")
        )
    )


def model_key_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the models for null keys, duplicate keys and orphan reviews."""
    schools = read_table(spark, data_dir, "geoencoded_schools")
    return run_key_tests(schools, read_table(spark, data_dir, "reviews_sentiment"))


def school_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schools that collide on one hashed key or are split across several."""
    return find_key_conflicts(read_table(spark, data_dir, "geoencoded_schools"))


def mart_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join fan-out that gives some schools multiple mart rows."""
    return compute_mart_fanout(read_table(spark, data_dir, "geoencoded_schools"))
