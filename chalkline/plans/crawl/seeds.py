"""Build the crawl's seed URLs: one listing per city and grade level."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    lower,
    struct,
    translate,
)

from chalkline.functions.text import strip
from chalkline.sources.landing import read_city_list

# URL components of a listing's first page, and the grade codes the site supports.
SITE = "https://listings.example/"
GRADE_PARAMETER = "?gradeLevels="
GRADES = {"e": "Elementary", "m": "Middle", "h": "High"}


def build_start_urls(cities: DataFrame, base_url: str = SITE) -> DataFrame:
    """Return the listing start URL for each grade level and non-blank line of the city list."""
    grades = [
        struct(lit(code).alias("grade"), lit(name).alias("grade_name"))
        for code, name in GRADES.items()
    ]
    slug = translate(lower("city"), " ", "-")
    return (
        cities.select(strip("line").alias("city"))
        .filter("city != ''")
        .select("city", inline(array(grades)))
        .withColumn(
            "url",
            concat(lit(base_url), slug, lit(f"/schools/{GRADE_PARAMETER}"), "grade"),
        )
    )


def is_first_page() -> Column:
    """Return whether a row is the first page of its listing. Later pages have a cursor in the URL."""
    return col("url").endswith(concat(lit(GRADE_PARAMETER), "grade"))


def crawl_start_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the crawler's start URLs."""
    return build_start_urls(read_city_list(spark, data_dir))
