"""Approximate review statistics using mergeable sketches, so tasks shuffle kilobytes instead of raw values."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    regexp_extract_all,
    spark_partition_id,
    xxhash64,
)

from chalkline.functions.keys import SCHOOL
from chalkline.functions.sentiments import SENTIMENTS
from chalkline.operators.joins import salted_join
from chalkline.sources.tables import read_repartitioned, read_table

# HyperLogLog with 2**14 registers has a standard error of about 0.8%.
HLL_BITS = 14

# At this KLL sketch size, the rank error rarely exceeds 0.15%.
QUANTILE_SKETCH_SIZE = 2000

# With this many counters, a term's count is off by at most 0.04% of all occurrences.
TERM_COUNTERS = 10_000

# Salt buckets for two-stage aggregation. Every task emits a sketch for a large group, so this many
# tasks pre-merge them before a single task does the final merge.
MERGING_TASKS = 256


def estimate_distinct_counts(raw_reviews: DataFrame) -> DataFrame:
    """Count rows and estimate distinct reviews and schools per batch. The grand total has a null ``batch_id``."""
    school_key = [*SCHOOL, isnull("address")]
    hashes = {
        "distinct_reviews": xxhash64(*school_key, "review_text"),
        "distinct_schools": xxhash64(*school_key),
    }
    sketch_aggs = [
        hll_sketch_agg(hash_col, HLL_BITS).alias(name)
        for name, hash_col in hashes.items()
    ]
    merge_aggs = [expr("coalesce(sum(review_rows), 0) AS review_rows")]
    merge_aggs += [hll_union_agg(name).alias(name) for name in hashes]

    partials = _group_by_salted_key(raw_reviews, "batch_id").agg(
        count("*").alias("review_rows"), *sketch_aggs
    )
    batches = partials.groupBy("batch_id").agg(*merge_aggs)
    with_total = batches.unionByName(batches.agg(*merge_aggs), allowMissingColumns=True)
    return with_total.withColumns({name: hll_sketch_estimate(name) for name in hashes})


def estimate_polarity_quantiles(reviews: DataFrame, schools: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of review polarity for each city that a school is listed in."""
    cities = schools.select(*SCHOOL, "city").dropna().distinct()
    city_reviews = salted_join(
        reviews.select(*SCHOOL, "polarity").dropna(), cities, SCHOOL
    )
    percentiles = [
        f"kll_sketch_get_quantile_double(sketch, {rank / 100}D) AS p{rank}"
        for rank in (10, 50, 90)
    ]
    return (
        _group_by_salted_key(city_reviews, "city")
        .agg(
            count("*").alias("reviews"),
            expr(f"kll_sketch_agg_double(polarity, {QUANTILE_SKETCH_SIZE}) AS part"),
        )
        .groupBy("city")
        .agg(
            F.sum("reviews").alias("reviews"),
            expr(f"kll_merge_agg_double(part, {QUANTILE_SKETCH_SIZE}) AS sketch"),
        )
        .selectExpr("city", "reviews", *percentiles)
    )


def estimate_frequent_terms(reviews: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the terms estimated to make up at least ``min_share`` of each sentiment's processed text.

    Allowing for sketch error, the default keeps every term above 0.5% and none below 0.4%.
    """
    terms = explode(regexp_extract_all("processed_review", lit(r"\S+"), 0))
    occurrences = reviews.filter(col("sentiment").isin(*SENTIMENTS)).select(
        "sentiment", terms.alias("term")
    )
    top_terms_expr = f"inline(approx_top_k_estimate(sketch, {int(2 / min_share)})) AS (term, occurrences)"
    return (
        _group_by_salted_key(occurrences, "sentiment")
        .agg(
            count("*").alias("terms"),
            expr(f"approx_top_k_accumulate(term, {TERM_COUNTERS}) AS part"),
        )
        .groupBy("sentiment")
        .agg(
            F.sum("terms").alias("total_terms"),
            expr(f"approx_top_k_combine(part, {TERM_COUNTERS}) AS sketch"),
        )
        .selectExpr("sentiment", top_terms_expr, "total_terms")
        .filter(col("occurrences") >= col("total_terms") * min_share)
    )


def approx_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct review and school counts per crawl batch and overall."""
    return estimate_distinct_counts(read_table(spark, data_dir, "raw_school_review"))


def approx_polarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of review polarity in each city."""
    reviews = read_table(spark, data_dir, "reviews_sentiment")
    return estimate_polarity_quantiles(
        reviews, read_table(spark, data_dir, "geoencoded_schools")
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms per sentiment, for word clouds."""
    return estimate_frequent_terms(
        read_repartitioned(spark, data_dir, "reviews_sentiment")
    )


def _group_by_salted_key(df: DataFrame, key: str) -> GroupedData:
    return df.withColumn("_salt", spark_partition_id() % MERGING_TASKS).groupBy(
        key, "_salt"
    )
