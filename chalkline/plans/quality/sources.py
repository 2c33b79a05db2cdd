"""Data quality checks for the raw and staging tables. A failing check is reported as a row; it does not raise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    expr,
    isnotnull,
    isnull,
    zeroifnull,
)

from chalkline.functions.keys import SCHOOL
from chalkline.functions.ratings import (
    CATEGORIES,
    SUBSCORES,
    parse_rating,
    score_category,
)
from chalkline.functions.sentiments import SENTIMENTS
from chalkline.plans.crawl.reviews import has_valid_review_link
from chalkline.sources.tables import read_validated, read_table

# Each rule is a SQL predicate that is true for failing rows.
_KEY_MISSING = "school_name IS NULL OR address IS NULL"
SCHOOL_RULES = {
    "key_missing": _KEY_MISSING,
    "category_unknown": f"score_category IS NULL OR score_category NOT IN {CATEGORIES}",
    "rating_range": "gso_rating NOT BETWEEN 1 AND 10",
    "position_range": "latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180",
    "position_half": "(latitude IS NULL) != (longitude IS NULL)",
}
REVIEW_RULES = {
    "key_missing": _KEY_MISSING,
    "review_empty": "review IS NULL OR review = ''",
    "sentiment_unknown": f"sentiment IS NULL OR sentiment NOT IN {SENTIMENTS}",
    "polarity_range": "polarity NOT BETWEEN -1 AND 1",
    "subjectivity_range": "subjectivity NOT BETWEEN 0 AND 1",
}


def check_sources(schools: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one result row per source and rule, scanning each source once."""
    by_school = _count_failures(schools, SCHOOL_RULES, SCHOOL).selectExpr(
        "*", "if(rows_checked > 1 AND key_missing = 0, rows_checked, 0) AS key_repeated"
    )
    rules = [*SCHOOL_RULES, "key_repeated"]
    totals = by_school.select(
        [zeroifnull(F.sum(column)).alias(column) for column in ("rows_checked", *rules)]
    )
    return _build_rule_report(totals, "geoencoded_schools").unionByName(
        _build_rule_report(
            _count_failures(reviews, REVIEW_RULES, []), "reviews_sentiment"
        )
    )


def profile_batches(raw_schools: DataFrame) -> DataFrame:
    """Count missing and invalid card fields per batch and city. A spike indicates a page layout change."""
    checks = {
        "no_address": expr("address IS NULL OR address = ''"),
        "no_rating": isnull("gs_rating"),
        "bad_rating": isnotnull("gs_rating") & parse_rating("gs_rating").isNull(),
        "no_subratings": coalesce(*SUBSCORES).isNull(),
        "no_types": array_size("school_types") == 0,
        "no_review_link": isnull("review_link"),
        "bad_review_link": ~has_valid_review_link(),
    }
    by_school = raw_schools.groupBy("batch_id", "city", *SCHOOL).agg(
        F.min("extracted_at").alias("extracted_at"),
        count("*").alias("card_rows"),
        *[count_if(condition).alias(check) for check, condition in checks.items()],
    )
    return by_school.groupBy("batch_id", "city").agg(
        F.min("extracted_at").alias("extracted_at"),
        F.sum("card_rows").alias("card_rows"),
        count("*").alias("schools"),
        *[F.sum(check).alias(check) for check in checks],
    )


def build_category_crosstab(schools: DataFrame) -> DataFrame:
    """Cross-tabulate the supplied score category against the category derived from the site rating."""
    return (
        schools.groupBy(
            "score_category", score_category(col("gso_rating")).alias("rating_category")
        )
        .agg(
            count("*").alias("school_rows"),
            F.min("composite_score").alias("min_composite"),
            F.max("composite_score").alias("max_composite"),
        )
        .withColumn("agrees", equal_null("score_category", "rating_category"))
    )


def source_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the columns, keys, labels and ranges of both staging sources."""
    schools = read_validated(spark, data_dir, "geoencoded_schools")
    return check_sources(schools, read_validated(spark, data_dir, "reviews_sentiment"))


def raw_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and invalid fields in each extraction batch, by city."""
    return profile_batches(read_table(spark, data_dir, "raw_school_info"))


def score_category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the supplier's score categories with those derived from the site rating."""
    return build_category_crosstab(read_table(spark, data_dir, "geoencoded_schools"))


def _count_failures(df: DataFrame, rules: dict[str, str], keys: list[str]) -> DataFrame:
    failure_counts = [
        expr(f"count_if({condition}) AS {rule}") for rule, condition in rules.items()
    ]
    return df.groupBy(*keys).agg(count("*").alias("rows_checked"), *failure_counts)


def _build_rule_report(totals: DataFrame, source_table: str) -> DataFrame:
    return totals.unpivot("rows_checked", None, "rule", "rows_failed").selectExpr(
        f"'{source_table}' AS source_table",
        "rule",
        "rows_checked",
        "rows_failed",
        "rows_failed = 0 AS passed",
    )
