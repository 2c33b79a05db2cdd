"""Streaming review scoring and aggregation. Late reviews are always accepted, so there are no watermarks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr

from chalkline.functions.keys import SCHOOL, fingerprint, school_id
from chalkline.functions.sentiments import NEGATIVE, sentiment_counts
from chalkline.operators.lineage import materialize
from chalkline.operators.ranking import top_k_per_group
from chalkline.plans.feeds.records import (
    REVIEW_FEED,
    get_accepted_records,
    parse_records,
)
from chalkline.plans.sentiment.scoring import with_sentiment_scores
from chalkline.sources.keyed import KeyedTable
from chalkline.sources.landing import stream_landed_files
from chalkline.sources.tables import read_stream, read_table
from chalkline.sources.warehouse import Warehouse
from chalkline.streaming.runner import Stream, run_streams

SCORED_REVIEWS = "staging.scored_reviews"
SCHOOL_SUMMARY = "analytics.school_review_summary"
CITY_SENTIMENT = "analytics.city_sentiment"


def build_scoring_stream(
    warehouse: Warehouse, raw_reviews: DataFrame, lexicon: DataFrame
) -> Stream:
    """Build a stream that deduplicates reviews by school and text, then scores the new ones.

    The stream is stateless: it deduplicates against ``review_key`` in the scored reviews table.
    """

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        new_reviews = top_k_per_group(batch_df, ["review_key"], ["review_key"])
        if warehouse.has(SCORED_REVIEWS):
            # Keys from a small micro-batch are broadcast, so the target table is scanned without a shuffle.
            batch_keys = materialize(batch_df.select("review_key").distinct())
            existing_reviews = warehouse.read(SCORED_REVIEWS).join(
                batch_keys, "review_key", "semi"
            )
            new_reviews = new_reviews.join(
                materialize(existing_reviews.select("review_key")), "review_key", "anti"
            )
        warehouse.load(
            load_id,
            append={SCORED_REVIEWS: with_sentiment_scores(new_reviews, lexicon)},
        )

    reviews = raw_reviews.selectExpr(*SCHOOL, "review_text AS review")
    keyed_reviews = reviews.select(
        fingerprint(*SCHOOL, "review").alias("review_key"), "*"
    )
    return Stream(warehouse, "review_scoring", keyed_reviews, write_batch)


def build_school_summary_stream(warehouse: Warehouse, reviews: DataFrame) -> Stream:
    """Build a stream that keeps per-school aggregates in Spark's state store and upserts the changed rows."""
    summary_table = KeyedTable(warehouse, SCHOOL_SUMMARY, ["school_id"])
    totals = (
        reviews.dropna(subset=SCHOOL)
        .groupBy(school_id())
        .agg(
            count("*").alias("review_count"),
            count("polarity").alias("scored_count"),
            avg("polarity").alias("polarity"),
            *sentiment_counts(),
        )
    )
    return Stream(
        warehouse, "review_summary", totals, summary_table.upsert, output_mode="update"
    )


def build_city_sentiment_stream(
    warehouse: Warehouse, files: DataFrame, schools: DataFrame
) -> Stream:
    """Build a stream that maintains per-city aggregates. Reviews of unmatched schools count under a null city.

    Reviews are pre-aggregated by school before the city lookup join, then added to the stored totals.
    """
    sentiment_table = KeyedTable(warehouse, CITY_SENTIMENT, ["city"])
    city_lookup = materialize(
        schools.groupBy(school_id()).agg(F.min("city").alias("city"))
    )

    def write_batch(new_files: DataFrame, load_id: str) -> None:
        school_totals = (
            get_accepted_records(parse_records(new_files, REVIEW_FEED))
            .groupBy(school_id())
            .agg(
                count("*").alias("reviews"),
                count_if(col("sentiment") == NEGATIVE).alias("negative"),
                F.sum("polarity").alias("polarity_sum"),
                count("polarity").alias("scored"),
                F.max("modified_at").alias("last_file_at"),
            )
        )
        sentiment_table.merge(
            school_totals.join(city_lookup, "school_id", "left"),
            _aggregate_by_city,
            load_id,
        )

    return Stream(warehouse, "city_sentiment", REVIEW_FEED.files_in(files), write_batch)


def review_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score raw reviews as they arrive, skipping previously crawled duplicates."""
    warehouse = warehouse or Warehouse.scratch(spark)
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    run_streams(
        build_scoring_stream(
            warehouse, read_stream(spark, data_dir, "raw_school_review"), lexicon
        ),
        every=every,
    )
    return warehouse.read(SCORED_REVIEWS).drop("review_key")


def review_summary_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each school's review summary as scored reviews arrive."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_streams(
        build_school_summary_stream(
            warehouse, read_stream(spark, data_dir, "reviews_sentiment")
        ),
        every=every,
    )
    return warehouse.read(SCHOOL_SUMMARY)


def city_sentiment_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each city's review sentiment as review files land."""
    warehouse = warehouse or Warehouse.scratch(spark)
    files = stream_landed_files(spark, data_dir)
    schools = read_table(spark, data_dir, "geoencoded_schools")
    run_streams(build_city_sentiment_stream(warehouse, files, schools), every=every)
    return warehouse.read(CITY_SENTIMENT).drop("polarity_sum", "scored")


def _aggregate_by_city(totals: DataFrame) -> DataFrame:
    return totals.groupBy("city").agg(
        *[
            F.sum(column).alias(column)
            for column in ("reviews", "negative", "polarity_sum", "scored")
        ],
        expr("try_divide(sum(polarity_sum), sum(scored)) AS mean_polarity"),
        F.max("last_file_at").alias("last_file_at"),
    )
