"""Join schools with their review sentiment metrics.

Reviews are pre-aggregated to one row per school before any join to avoid skew from heavily reviewed schools.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, explode, expr, zeroifnull

from chalkline.functions.keys import SCHOOL
from chalkline.functions.sentiments import SENTIMENTS, sentiment_counts
from chalkline.operators.ranking import top_k_per_group
from chalkline.plans.dashboard.selection import (
    GRADE_FLAGS,
    get_matching_choices,
    apply_saved_filters,
)
from chalkline.sources.tables import read_table

MIN_SCHOOLS_TO_CORRELATE = 3

# Means within this tolerance are treated as equal, since floating-point sums depend on summation order.
_ROUNDING_TOLERANCE = 1e-12


def aggregate_reviews_by_school(reviews: DataFrame) -> DataFrame:
    """Compute per-school review and sentiment counts, mean polarity, and polarity and subjectivity sums and counts."""
    score_aggs = [
        agg_expr
        for score_column in ("polarity", "subjectivity")
        for agg_expr in (
            F.sum(score_column).alias(f"{score_column}_sum"),
            count(score_column).alias(f"{score_column}_count"),
        )
    ]
    return reviews.groupBy(*SCHOOL).agg(
        count("*").alias("reviews"),
        avg("polarity").alias("polarity"),
        *sentiment_counts(),
        *score_aggs,
    )


def summarize_sentiment_by_filter(
    schools: DataFrame, saved_filters: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per saved filter, summarizing the reviews of the distinct schools it matches."""
    count_columns = ["schools", "reviewed_schools", "reviews", *SENTIMENTS]
    totals = (
        apply_saved_filters(schools, saved_filters)
        .select("filter_id", *SCHOOL)
        .dropna()
        .distinct()
        .join(aggregate_reviews_by_school(reviews), SCHOOL, "left")
        .groupBy("filter_id")
        .agg(
            count("*").alias("schools"),
            count("reviews").alias("reviewed_schools"),
            *[F.sum(column).alias(column) for column in count_columns[2:]],
            _weighted_mean("polarity"),
            _weighted_mean("subjectivity"),
        )
    )
    return (
        saved_filters.select("filter_id")
        .join(totals, "filter_id", "left")
        .fillna(0, count_columns)
    )


def get_top_k_schools(schools: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` schools by composite score for each city and grade level."""
    scores = (
        schools.dropna(subset=["city", *SCHOOL, "composite_score"])
        .withColumn("grade_level", explode(get_matching_choices(GRADE_FLAGS)))
        .groupBy("city", "grade_level", *SCHOOL)
        .agg(F.max("composite_score").alias("composite_score"))
    )
    top_schools = top_k_per_group(
        scores,
        ["city", "grade_level"],
        [desc("composite_score"), *SCHOOL],
        k,
        "school_rank",
    )
    return (
        top_schools.join(aggregate_reviews_by_school(reviews), SCHOOL, "left")
        .withColumn("review_count", zeroifnull("reviews"))
        .select(
            "city",
            "grade_level",
            "school_rank",
            *SCHOOL,
            "composite_score",
            "review_count",
            "polarity",
        )
    )


def correlate_rating_with_polarity(schools: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the per-city Pearson correlation between schools' maximum site rating and mean review polarity."""
    ratings = (
        schools.dropna(subset=["city", "gso_rating"])
        .groupBy("city", *SCHOOL)
        .agg(F.max("gso_rating").alias("rating"))
    )
    is_correlation_defined = (
        f"count(*) >= {MIN_SCHOOLS_TO_CORRELATE} AND max(rating) > min(rating)"
        f" AND max(polarity) - min(polarity) > {_ROUNDING_TOLERANCE}"
    )
    pearson_sql = "try_divide(covar_pop(rating, polarity), stddev_pop(rating) * stddev_pop(polarity))"
    return (
        ratings.join(
            aggregate_reviews_by_school(reviews.filter("polarity IS NOT NULL")), SCHOOL
        )
        .groupBy("city")
        .agg(
            count("*").alias("schools"),
            avg("rating").alias("mean_rating"),
            avg("polarity").alias("mean_polarity"),
            expr(f"if({is_correlation_defined}, {pearson_sql}, NULL) AS correlation"),
        )
    )


def dashboard_sentiment_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment tab metrics for each saved filter."""
    tables = ("dashboard_schools", "dashboard_filters", "reviews_sentiment")
    return summarize_sentiment_by_filter(
        *(read_table(spark, data_dir, table) for table in tables)
    )


def city_top_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten schools for each city and grade level."""
    schools = read_table(spark, data_dir, "dashboard_schools")
    return get_top_k_schools(schools, read_table(spark, data_dir, "reviews_sentiment"))


def rating_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between site ratings and review sentiment for each city."""
    schools = read_table(spark, data_dir, "geoencoded_schools")
    return correlate_rating_with_polarity(
        schools, read_table(spark, data_dir, "reviews_sentiment")
    )


def _weighted_mean(score_column: str) -> Column:
    return expr(
        f"try_divide(sum({score_column}_sum), sum({score_column}_count)) AS mean_{score_column}"
    )
