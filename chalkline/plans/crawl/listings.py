"""Extract school cards from landed listing pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    get,
    lit,
    posexplode,
    substring_index,
    transform,
    trim,
    try_element_at,
)

from chalkline.functions.markup import ElementSelector, find_all
from chalkline.operators.lineage import materialize
from chalkline.plans.crawl.batches import Batch
from chalkline.sources.folders import Folder
from chalkline.sources.tables import read_repartitioned
from chalkline.sources.warehouse import Warehouse

RAW_SCHOOLS_TABLE = "raw.school_info"
NAMELESS_CARDS_TABLE = "quarantine.nameless_cards"

# CSS selectors for a school card and its fields on the listing site.
CARD_SELECTOR = "li.school-card"
CARD_FIELDS = {
    "names": ElementSelector("a.name"),
    "addresses": ElementSelector(".address"),
    "ratings": ElementSelector(".gs-rating .circle-rating--search-page"),
    "subratings": ElementSelector(
        ".subratings .subrating",
        {
            "names": ElementSelector(".name"),
            "values": ElementSelector(".circle-rating--xx-small"),
        },
    ),
    "labels": ElementSelector(".filter-chips .filter-chip"),
    "stars": ElementSelector(".user-rating .five-stars .rating-value"),
    "links": ElementSelector("a", "@href"),
    "header_links": ElementSelector("div.header > a", "@href"),
}

# Maps each subrating column in the raw table to its caption on the site.
SUBRATING_CAPTIONS = {
    "academic_progress": "Academic Progress",
    "test_scores": "Test Scores",
    "equity_scores": "Equity",
}


def extract_school_cards(pages: DataFrame) -> DataFrame:
    """Return one raw school record per card. Missing fields, including the name, are null."""
    review_links = F.filter("links", lambda link: link.contains("/reviews/"))
    return _extract_cards(pages, CARD_FIELDS).select(
        get("names", 0).alias("school_name"),
        trim(substring_index(get("addresses", 0), "•", 1)).alias("address"),
        substring_index(get("ratings", 0), "/", 1).alias("gs_rating"),
        *[
            _get_last_subrating(lit(caption)).alias(column)
            for column, caption in SUBRATING_CAPTIONS.items()
        ],
        col("labels").alias("school_types"),
        get("stars", 0).alias("star_rating"),
        get(review_links, 0).alias("review_link"),
        get("header_links", 0).alias("school_link"),
        "city",
        "page_id",
    )


def extract_subratings(pages: DataFrame) -> DataFrame:
    """Return one row per card and subrating caption, including subratings with no column in the raw table."""
    cards = _extract_cards(
        pages, {field: CARD_FIELDS[field] for field in ("names", "subratings")}
    )
    captions = array_distinct(
        array_compact(transform("subratings", lambda entry: get(entry["names"], 0)))
    )
    return cards.withColumn("subrating", explode(captions)).select(
        "page_id",
        "card_no",
        get("names", 0).alias("school_name"),
        "subrating",
        _get_last_subrating(col("subrating")).alias("rating"),
    )


def load_school_cards(
    warehouse: Warehouse, pages: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Append the cards to the raw school table as one batch and return its rows. Cards with no name are quarantined."""
    if not warehouse.finished(load_id):
        with Folder.scope():
            cards = materialize(Batch().stamp(extract_school_cards(pages)))
            valid_cards = cards.filter("school_name IS NOT NULL")
            invalid_cards = cards.filter("school_name IS NULL")
            load_id = warehouse.load(
                load_id,
                append={
                    RAW_SCHOOLS_TABLE: valid_cards,
                    NAMELESS_CARDS_TABLE: invalid_cards,
                },
            )
    return warehouse.read_load(RAW_SCHOOLS_TABLE, load_id)


def school_listing_extract(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Extract school cards from the landed listing pages into the raw layer and return the new rows."""
    pages = read_repartitioned(spark, data_dir, "listing_pages")
    return load_school_cards(warehouse or Warehouse.scratch(spark), pages).drop(
        "batch_id", "extracted_at"
    )


def listing_subratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every subrating shown on the landed school cards."""
    return extract_subratings(read_repartitioned(spark, data_dir, "listing_pages"))


def _extract_cards(pages: DataFrame, fields: dict[str, ElementSelector]) -> DataFrame:
    cards = posexplode(find_all("html", ElementSelector(CARD_SELECTOR, fields))).alias(
        "index", "card"
    )
    return pages.select("page_id", "city", cards).selectExpr(
        "page_id", "city", "index + 1 AS card_no", "card.*"
    )


def _get_last_subrating(caption: Column) -> Column:
    """Return the subrating value for ``caption``, using the last occurrence if the card has duplicates."""
    matches = F.filter("subratings", lambda entry: get(entry["names"], 0) == caption)
    return get(try_element_at(matches, lit(-1))["values"], 0)
