"""Review sentiment trends for each school across crawls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from chalkline.functions.keys import SCHOOL
from chalkline.functions.sentiments import SENTIMENTS, sentiment_counts
from chalkline.plans.sentiment.scoring import with_sentiment_scores
from chalkline.sources.tables import read_table


def summarize_sentiment_by_crawl(
    raw_reviews: DataFrame, lexicon_table: DataFrame
) -> DataFrame:
    """Compute the new-review and cumulative mean polarity for each school and crawl with new reviews.

    Reviews have no date, so each is counted once, in the first crawl it appears in. The window
    runs over pre-aggregated data, with one row per school and crawl.
    """
    first_seen = (
        raw_reviews.filter("address IS NOT NULL")
        .groupBy(*SCHOOL, col("review_text").alias("review"))
        .agg(F.min("extracted_at").alias("first_seen"))
    )
    by_crawl = (
        with_sentiment_scores(first_seen, lexicon_table)
        .groupBy(*SCHOOL, "first_seen")
        .agg(
            count("*").alias("new_reviews"),
            F.sum("polarity").alias("polarity_sum"),
            *sentiment_counts(),
        )
    )
    running_window = Window.partitionBy(*SCHOOL).orderBy("first_seen")
    return by_crawl.select(
        *SCHOOL,
        "first_seen",
        "new_reviews",
        *SENTIMENTS,
        expr("polarity_sum / new_reviews AS new_polarity"),
        (
            F.sum("polarity_sum").over(running_window)
            / F.sum("new_reviews").over(running_window)
        ).alias("polarity_so_far"),
    )


def school_sentiment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether each school's newer reviews are more positive or negative than its earlier ones."""
    reviews = read_table(spark, data_dir, "raw_school_review")
    return summarize_sentiment_by_crawl(
        reviews, read_table(spark, data_dir, "sentiment_lexicon")
    )
