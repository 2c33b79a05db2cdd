"""Audits of orphan reviews, which match no school on name and address and so are excluded from the mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from chalkline.functions.keys import SCHOOL, school_id, normalized_school_key
from chalkline.operators.joins import skew_safe_join
from chalkline.sources.tables import read_table


def find_orphan_reviews(reviews: DataFrame, schools: DataFrame) -> DataFrame:
    """Return the unmatched (name, address) pairs in ``reviews``, each with its best match, if any, in ``likeliest``.

    ``candidates`` counts the schools that differ from the pair only in case and whitespace. The best
    match is the one with the most source rows; ties are broken by ascending name and address.
    """
    school_keys = (
        schools.dropna(subset=SCHOOL)
        .groupBy(*SCHOOL)
        .agg(count("*").alias("source_rows"))
    )
    school_keys = school_keys.select("*", school_id(), normalized_school_key())
    candidates = school_keys.groupBy("spelling").agg(
        count("*").alias("candidates"),
        F.min(struct(-col("source_rows"), *SCHOOL, "school_id")).alias("likeliest"),
    )
    review_counts = (
        reviews.groupBy(*SCHOOL)
        .agg(count("*").alias("reviews"))
        .select("*", school_id())
    )
    unmatched = skew_safe_join(
        review_counts, school_keys.select("school_id"), ["school_id"], "anti"
    )
    return skew_safe_join(
        unmatched.select("*", normalized_school_key()), candidates, ["spelling"], "left"
    ).drop("spelling")


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews excluded from the mart by name and address, with the reason for each exclusion."""
    reason_sql = """CASE WHEN school_id IS NULL THEN 'null_key'
                     WHEN candidates > 0 THEN 'spelling'
                     ELSE 'unknown_school' END AS reason"""
    return _read_orphan_reviews(spark, data_dir).selectExpr(
        *SCHOOL, reason_sql, "reviews"
    )


def orphan_review_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match review keys that are only spelling variants to their school, so that their reviews can be recovered."""
    match_exprs = [
        f"likeliest.{column} AS matched_{column}" for column in ("school_id", *SCHOOL)
    ]
    spelling_variants = _read_orphan_reviews(spark, data_dir).filter("candidates > 0")
    return spelling_variants.selectExpr(*SCHOOL, "reviews", "candidates", *match_exprs)


def _read_orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_orphan_reviews(
        read_table(spark, data_dir, "reviews_sentiment"),
        read_table(spark, data_dir, "geoencoded_schools"),
    )
