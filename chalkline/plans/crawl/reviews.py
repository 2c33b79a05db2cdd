"""Extract reviews from landed review pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, count, desc

from chalkline.functions.keys import SCHOOL
from chalkline.functions.markup import ElementSelector, find_all
from chalkline.operators.joins import salted_join
from chalkline.operators.ranking import top_k_per_group
from chalkline.plans.crawl.batches import Batch
from chalkline.sources.tables import read_repartitioned, read_table
from chalkline.sources.warehouse import Warehouse

RAW_REVIEWS = "raw.school_review"
BAD_REVIEW_LINKS = "quarantine.bad_review_links"

# CSS selector for review text on the listing site.
REVIEW_TEXTS = ElementSelector(
    "div.review-list-column div.five-star-review div.comment > span"
)

COPIES_PER_BLOCK = 1000


def has_valid_review_link() -> Column:
    """Return whether a school's review link starts with ``http``, or null if the link is null."""
    return col("review_link").startswith("http")


def get_latest_pages(pages: DataFrame, extract_expr: Column) -> DataFrame:
    """Return ``review_link``, ``page_no`` and ``extract_expr`` for the latest successful fetch of each page.

    Extraction runs on every fetch before deduplication to avoid shuffling HTML.
    """
    fetches = pages.filter("html IS NOT NULL").select(
        "review_link", "page_no", "page_id", extract_expr
    )
    return top_k_per_group(fetches, ["review_link", "page_no"], [desc("page_id")]).drop(
        "page_id"
    )


def extract_school_reviews(schools: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per school row and non-empty review on the pages of its review link.

    Duplicate school rows are collapsed to a count before the join and exploded afterwards. Repartitioning
    by page and block of copies spreads a school with many rows or reviews across tasks to avoid skew.
    """
    review_texts = array_remove(find_all("html", REVIEW_TEXTS), "").alias("texts")
    school_blocks = (
        schools.filter(has_valid_review_link())
        .groupBy("review_link", *SCHOOL)
        .count()
        .selectExpr(
            "*", f"explode(sequence(0, count - 1, {COPIES_PER_BLOCK})) AS block"
        )
        .selectExpr(
            "review_link",
            *SCHOOL,
            "block",
            f"int(least(count - block, {COPIES_PER_BLOCK})) AS copies",
        )
    )
    return (
        salted_join(
            get_latest_pages(pages, review_texts),
            school_blocks,
            ["review_link"],
            keys_in=pages,
        )
        .repartition("review_link", "page_no", *SCHOOL, "block")
        .selectExpr(*SCHOOL, "copies", "explode(texts) AS text")
        .selectExpr(*SCHOOL, "explode(array_repeat(text, copies)) AS review_text")
    )


def load_school_reviews(
    warehouse: Warehouse,
    schools: DataFrame,
    pages: DataFrame,
    load_id: str | None = None,
) -> DataFrame:
    """Append the reviews to the raw review table as one batch and return its rows. Invalid links are quarantined."""
    batch = Batch()
    bad_links = (
        schools.filter(~has_valid_review_link())
        .groupBy(*SCHOOL, "review_link")
        .agg(count("*").alias("school_rows"))
    )
    tables = {
        RAW_REVIEWS: batch.stamp(extract_school_reviews(schools, pages)),
        BAD_REVIEW_LINKS: batch.stamp(bad_links),
    }
    return warehouse.read_load(RAW_REVIEWS, warehouse.load(load_id, append=tables))


def school_review_extract(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Extract reviews for the raw school records into the raw layer and return the new rows."""
    schools = read_table(spark, data_dir, "raw_school_info")
    pages = read_repartitioned(spark, data_dir, "review_pages")
    return load_school_reviews(
        warehouse or Warehouse.scratch(spark), schools, pages
    ).drop("batch_id", "extracted_at")
