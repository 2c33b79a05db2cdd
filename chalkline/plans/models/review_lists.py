"""Concatenate each school's review sentiments and highlights into three delimited strings.

Reviews of non-skewed schools are shuffled once and concatenated in one step. Reviews of skewed schools are
first sorted and concatenated in parallel chunks, and only the partial results are merged into one row. Use
``school_review_chunks`` for schools whose lists would exceed Spark's 2 GB row size limit.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, monotonically_increasing_id

from chalkline.functions.keys import school_id
from chalkline.functions.text import sql_literal
from chalkline.operators.joins import skew_safe_join
from chalkline.operators.lineage import materialize
from chalkline.plans.models.facts import build_review_facts
from chalkline.plans.models.large_schools import school_id_in_sql, find_skewed_schools
from chalkline.sources.tables import read_table

# Maps each output list column to its source review column and separator.
LIST_COLUMNS = {
    "sentiments": ("sentiment", ", "),
    "positive_highlights": ("positive_highlights", " "),
    "negative_highlights": ("negative_highlights", " "),
}

REVIEWS_PER_CHUNK = 2**16


def find_skewed_review_schools(reviews: DataFrame) -> dict[str, int]:
    """Return review counts by ``school_id`` for schools whose reviews exceed one chunk."""
    return find_skewed_schools(reviews, REVIEWS_PER_CHUNK)


def unchunked_summary_sql(reviews: str, order: str = "review_id") -> str:
    """Return SQL for each school's review count, mean polarity and lists. ``{}`` in ``order`` is the source column."""
    list_aggs = ", ".join(
        f"coalesce(listagg({column}, '{separator}') WITHIN GROUP (ORDER BY {order.format(column)}), '') AS {name}"
        for name, (column, separator) in LIST_COLUMNS.items()
    )
    return f"SELECT school_id, count(*) AS review_count, avg(polarity) AS polarity, {list_aggs} FROM {reviews} GROUP BY ALL"


def review_chunks_sql(fact: str, chunk_expr: str) -> str:
    """Return SQL for totals and lists per school and chunk. Lists are ordered by ``review_id`` and null if empty."""
    list_aggs = ", ".join(
        f"listagg({column}, '{separator}') WITHIN GROUP (ORDER BY review_id) AS {name}"
        for name, (column, separator) in LIST_COLUMNS.items()
    )
    return f"""
        SELECT school_id, {chunk_expr} AS chunk_no, count(*) AS review_count,
               count(polarity) AS scored_count, sum(polarity) AS polarity_sum, {list_aggs}
        FROM {fact}
        GROUP BY ALL
    """


def chunk_number_sql(review_counts: Mapping[str, int], total_reviews: int) -> str:
    """Return a SQL expression that buckets each given school's reviews into ID ranges averaging one chunk each."""
    widths = [
        f"{sql_literal(key)}, {total_reviews * REVIEWS_PER_CHUNK // count}L"
        for key, count in review_counts.items()
    ]
    return (
        f"coalesce(review_id DIV try_element_at(map({', '.join(widths)}), school_id), 0)"
        if widths
        else "0L"
    )


def build_bounded_chunks(fact: DataFrame) -> DataFrame:
    """Build zero-indexed chunks of fewer than ``2 * REVIEWS_PER_CHUNK`` reviews. A non-skewed school has one chunk."""
    bucketed = fact.withColumn("id_range", expr(f"review_id DIV {REVIEWS_PER_CHUNK}"))
    offset = F.sum("count").over(
        Window.partitionBy("school_id").orderBy("id_range")
    ) - col("count")
    chunk_numbers = (
        bucketed.groupBy("school_id", "id_range")
        .count()
        .withColumn("number", floor(offset / REVIEWS_PER_CHUNK))
    )
    overflow_chunks = materialize(chunk_numbers.filter("number > 0").drop("count"))
    chunked = skew_safe_join(
        bucketed, overflow_chunks, ["school_id", "id_range"], "left", nulls_match=True
    )
    return fact.sparkSession.sql(
        review_chunks_sql("{fact}", "coalesce(number, 0)"), fact=chunked
    )


def review_summary_sql(chunks: str) -> str:
    """Return SQL that merges each school's chunks into its review count, mean polarity and complete lists."""
    list_aggs = ", ".join(
        f"coalesce(listagg({name}, '{separator}') WITHIN GROUP (ORDER BY chunk_no), '') AS {name}"
        for name, (_, separator) in LIST_COLUMNS.items()
    )
    return f"""
        SELECT school_id, sum(review_count) AS review_count,
               try_divide(sum(polarity_sum), sum(scored_count)) AS polarity, {list_aggs}
        FROM {chunks}
        GROUP BY school_id
    """


def build_text_ordered_chunks(reviews: DataFrame) -> DataFrame:
    """Build chunks with each list ordered by review text and then by value, regardless of input row order.

    Duplicates are collapsed into counts, and a range shuffle sorts the texts, splitting skewed schools across tasks.
    Each text is then represented by its sort position, so the full texts are never collected in a single task.
    """
    review_keys = ["school_id", "review"]
    indexed = (
        reviews.groupBy(*review_keys, *[column for column, _ in LIST_COLUMNS.values()])
        .agg(
            F.count("*").alias("copies"),
            F.count("polarity").alias("scored"),
            F.sum("polarity").alias("polarity"),
        )
        .repartitionByRange(*review_keys)
        .sortWithinPartitions(*review_keys)
        .withColumn("position", monotonically_increasing_id())
        .withColumn(
            "position", F.min("position").over(Window.partitionBy(*review_keys))
        )
    )
    list_aggs = [
        expr(
            f"listagg(repeat({column} || '{separator}', int(copies - 1)) || {column}, '{separator}')"
            f" WITHIN GROUP (ORDER BY position, {column}) AS {name}"
        )
        for name, (column, separator) in LIST_COLUMNS.items()
    ]
    totals = {
        "review_count": "copies",
        "scored_count": "scored",
        "polarity_sum": "polarity",
    }
    chunks = indexed.groupBy(
        "school_id", expr(f"position DIV {REVIEWS_PER_CHUNK} AS chunk_no")
    )
    return chunks.agg(
        *[F.sum(column).alias(name) for name, column in totals.items()], *list_aggs
    )


def school_review_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each school's reviews, with deterministically ordered lists."""
    reviews = read_table(spark, data_dir, "reviews_sentiment").select(school_id(), "*")
    skewed_schools = find_skewed_review_schools(reviews)
    # Repartition first: partial aggregation does not shrink lists, and each would shuffle its own copy of the text.
    non_skewed_reviews = reviews.filter(
        f"NOT {school_id_in_sql(skewed_schools)}"
    ).repartition("school_id")
    summaries = spark.sql(
        unchunked_summary_sql("{reviews}", order="review, {}"),
        reviews=non_skewed_reviews,
    )
    if not skewed_schools:
        return summaries
    chunks = build_text_ordered_chunks(reviews.filter(school_id_in_sql(skewed_schools)))
    return summaries.union(spark.sql(review_summary_sql("{chunks}"), chunks=chunks))


def school_review_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's review lists in chunks of bounded size, for schools too large to fit in one row."""
    return build_bounded_chunks(
        build_review_facts(read_table(spark, data_dir, "reviews_sentiment"))
    )
