"""Track crawl coverage and find the resume points of an interrupted crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    lit,
    split,
    struct,
    try_element_at,
    when,
)

from chalkline.functions.markup import ElementSelector, find_all
from chalkline.operators.chains import resolve_chains
from chalkline.operators.joins import skew_safe_join
from chalkline.operators.lineage import materialize
from chalkline.operators.ranking import top_k_per_group
from chalkline.plans.crawl.reviews import has_valid_review_link
from chalkline.plans.crawl.seeds import is_first_page, build_start_urls
from chalkline.sources.landing import read_city_list
from chalkline.sources.tables import read_repartitioned, read_table

# Pagination selectors and CSS classes for the site's listing and review pages.
NEXT_LISTING_LINKS = ElementSelector("a.next_page", "@href")
PAGER_BUTTONS = ElementSelector(
    "a.anchor-button", {"classes": "@class", "html": "html"}
)
DISABLED_CLASS = "disabled"
FORWARD_ICON = "icon-chevron-right"


def get_crawl_coverage(cities: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per planned or fetched start URL, with its attempt count and fetch status."""
    planned = build_start_urls(cities).selectExpr("url", "true AS planned")
    fetched = pages.withColumn("first_page", is_first_page()).selectExpr(
        "url",
        "false AS planned",
        "first_page",
        "if(html IS NOT NULL, fetched_at, NULL) AS landed_at",
    )
    status = (
        when(col("attempts") == 0, "missing")
        .when(col("landed") == 0, "failed")
        .otherwise("landed")
    )
    return (
        planned.unionByName(fetched, allowMissingColumns=True)
        .groupBy("url")
        .agg(
            bool_or("planned").alias("planned"),
            count_if(~col("planned")).alias("attempts"),
            count("landed_at").alias("landed"),
            F.max("landed_at").alias("last_landed_at"),
            bool_or("first_page").alias("first_page"),
        )
        .filter("planned OR first_page")
        .select(
            "url",
            "planned",
            "attempts",
            "landed",
            "last_landed_at",
            status.alias("status"),
        )
    )


def find_incomplete_review_links(schools: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the review links with pages still to fetch, along with the reason and the first missing page.

    The first missing page is the minimum expected page that has not landed, which avoids sorting each link's pages.
    """
    link_stats = (
        _get_fetched_or_expected_pages(schools, pages)
        .groupBy("review_link")
        .agg(
            bool_or("of_a_school").alias("of_a_school"),
            count("landing").alias("pages_landed"),
            expr(
                "int(min(page_no) FILTER (WHERE landing IS NULL AND page_no > 0)) AS resume_page"
            ),
            expr(
                "max(struct(page_no, landing.leads_on)) FILTER (WHERE landing IS NOT NULL) AS last"
            ),
        )
    )
    reason = """CASE WHEN pages_landed = 0 THEN 'not_started'
                     WHEN resume_page < last.page_no THEN 'gap'
                     WHEN last.leads_on THEN 'more_pages' END AS reason"""
    backlog = link_stats.filter("of_a_school").selectExpr(
        "review_link", reason, "pages_landed", "resume_page"
    )
    return backlog.filter("reason IS NOT NULL")


def summarize_pagination(pages: DataFrame) -> DataFrame:
    """Return one row per crawl and listing, with the page count and end status of its pagination chain."""
    next_url = get(find_all("html", NEXT_LISTING_LINKS), 0).alias("next_url")
    fetches = pages.filter("html IS NOT NULL").select(
        "page_id", "crawl_id", "url", "grade", next_url
    )
    latest_pages = materialize(
        top_k_per_group(fetches, ["crawl_id", "url"], [desc("page_id")])
    )
    next_pages = latest_pages.selectExpr(
        "crawl_id", "url AS next_url", "page_id AS next"
    )
    linked_pages = materialize(
        skew_safe_join(latest_pages, next_pages, ["crawl_id", "next_url"], "left")
    )

    first_pages = linked_pages.filter(is_first_page()).selectExpr(
        "page_id AS node", "url AS start_url"
    )
    chains = resolve_chains(linked_pages.selectExpr("page_id AS node", "next")).join(
        first_pages, "node"
    )
    return skew_safe_join(
        chains, linked_pages.withColumnRenamed("page_id", "last"), ["last"]
    ).selectExpr(
        "crawl_id",
        "start_url",
        "length AS pages",
        "url AS last_url",
        "CASE WHEN next_url IS NULL THEN 'complete' WHEN next IS NULL THEN 'broken' ELSE 'loop' END AS ending",
        "if(next IS NULL, next_url, NULL) AS resume_url",
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which planned listings have landed, failed or never been attempted."""
    return get_crawl_coverage(
        read_city_list(spark, data_dir), read_table(spark, data_dir, "listing_pages")
    )


def review_fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the review links that still have pages to fetch."""
    schools = read_table(spark, data_dir, "raw_school_info")
    return find_incomplete_review_links(
        schools, read_repartitioned(spark, data_dir, "review_pages")
    )


def listing_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each landed listing's pagination to its last page and report the resume URL of broken chains."""
    return summarize_pagination(read_repartitioned(spark, data_dir, "listing_pages"))


def _get_fetched_or_expected_pages(schools: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per link and page number, with its latest successful fetch, if any, in ``landing``.

    A page is expected if it is page 1 of a school's review link or follows a landed page.
    """
    enabled_buttons = F.filter(
        "buttons",
        lambda button: ~array_contains(
            split(button["classes"], r"\s+"), DISABLED_CLASS
        ),
    )
    has_next_page = try_element_at(enabled_buttons, lit(-1))["html"].contains(
        FORWARD_ICON
    )
    landed_and_next = (
        pages.filter("html IS NOT NULL")
        .withColumn("buttons", find_all("html", PAGER_BUTTONS))
        .select(
            "review_link",
            "page_no",
            struct("page_id", has_next_page.alias("leads_on")).alias("landing"),
        )
        .selectExpr(
            "review_link",
            "stack(2, bigint(page_no), landing, page_no + 1L, NULL) AS (page_no, landing)",
        )
    )
    first_pages = schools.filter(has_valid_review_link()).selectExpr(
        "review_link", "1L AS page_no", "true AS of_a_school"
    )
    return (
        landed_and_next.unionByName(first_pages, allowMissingColumns=True)
        .groupBy("review_link", "page_no")
        .agg(
            F.max("landing").alias("landing"),
            bool_or("of_a_school").alias("of_a_school"),
        )
    )
