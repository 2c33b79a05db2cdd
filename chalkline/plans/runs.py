"""End-to-end pipelines from landed data to the mart, each run as one restartable job.

Jobs that take a ``run_id`` derive each stage's load id from it. Rerunning with the same id
resumes after the last completed stage; use a new id for each new data delivery.
"""

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.lineage import materialize
from chalkline.plans.crawl.listings import load_school_cards
from chalkline.plans.crawl.reviews import load_school_reviews
from chalkline.plans.feeds.loading import load_feeds, seed_staging
from chalkline.plans.feeds.records import (
    FEEDS,
    REVIEW_FEED,
    SCHOOL_FEED,
    get_accepted_records,
    parse_records,
    rejected,
)
from chalkline.plans.models.build import build_models
from chalkline.plans.models.marts import SCHOOL_MART
from chalkline.plans.schools.exports import build_school_source
from chalkline.plans.sentiment.scoring import build_review_source
from chalkline.sources.csv_files import write_csv
from chalkline.sources.landing import Landing, read_landing_folder
from chalkline.sources.tables import (
    read_repartitioned,
    read_table,
    create_single_row_df,
)
from chalkline.sources.warehouse import Warehouse

CRAWLED_SCHOOLS = "staging.crawled_schools"
CRAWLED_REVIEWS = "staging.crawled_reviews"
FINISHED_EXPORTS = "staging.finished_exports"
EXPORTED_SCHOOLS = "staging.exported_schools"
EXPORTED_REVIEWS = "staging.exported_reviews"
UNLOADABLE_EXPORTS = "quarantine.exported_records"


def crawl_to_mart_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build the school mart from the landed listing and review pages.

    Only the raw rows added by this run are used, not those of earlier crawls.
    """
    warehouse, run_id = _resolve_run_context(spark, warehouse, run_id)
    listing_pages, review_pages = (
        read_repartitioned(spark, data_dir, table)
        for table in ("listing_pages", "review_pages")
    )
    raw_schools = load_school_cards(warehouse, listing_pages, f"{run_id}-cards")
    raw_reviews = load_school_reviews(
        warehouse, raw_schools, review_pages, f"{run_id}-reviews"
    )
    if not warehouse.finished(f"{run_id}-sources"):
        schools, reviews = _build_sources(raw_schools, raw_reviews, data_dir)
        warehouse.load(
            f"{run_id}-sources",
            replace={CRAWLED_SCHOOLS: schools, CRAWLED_REVIEWS: reviews},
        )
    return _build_mart(warehouse, CRAWLED_SCHOOLS, CRAWLED_REVIEWS, f"{run_id}-models")


def raw_to_mart_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Export the raw schools and reviews as CSV feeds, load those files into staging, and build the mart.

    Each export is a full snapshot of the raw rows, so it overwrites the previous run's records.
    """
    warehouse, run_id = _resolve_run_context(spark, warehouse, run_id)
    export_id = f"{run_id}-exports"
    if not warehouse.finished(export_id):
        folder = warehouse.new_folder("exports")
        raw_schools = read_table(spark, data_dir, "raw_school_info")
        schools, reviews = _build_sources(
            raw_schools,
            read_repartitioned(spark, data_dir, "raw_school_review"),
            data_dir,
        )
        write_csv(schools, f"{folder}/{SCHOOL_FEED.name}")
        write_csv(reviews, f"{folder}/{REVIEW_FEED.name}")
        warehouse.load(
            export_id,
            append={FINISHED_EXPORTS: create_single_row_df(spark, folder=folder)},
        )

    if not warehouse.finished(f"{run_id}-records"):
        files = read_landing_folder(
            spark, warehouse.read_load(FINISHED_EXPORTS, export_id).first().folder
        )
        schools, reviews = (materialize(parse_records(files, feed)) for feed in FEEDS)
        tables = {
            EXPORTED_SCHOOLS: get_accepted_records(schools),
            EXPORTED_REVIEWS: get_accepted_records(reviews),
        }
        rejected_records = rejected(schools).union(rejected(reviews))
        warehouse.load(
            f"{run_id}-records",
            replace={**tables, UNLOADABLE_EXPORTS: rejected_records},
        )
    return _build_mart(warehouse, EXPORTED_SCHOOLS, EXPORTED_REVIEWS)


def files_to_mart_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the landed CSV files into the staging tables and rebuild the models, including the mart."""
    warehouse = warehouse or Warehouse.scratch(spark)
    seed_staging(warehouse, data_dir)
    load_feeds(warehouse, Landing.of(spark, data_dir))
    return _build_mart(warehouse, SCHOOL_FEED.table, REVIEW_FEED.table)


def _resolve_run_context(
    spark: SparkSession, warehouse: Warehouse | None, run_id: str | None
) -> tuple[Warehouse, str]:
    if warehouse and not run_id:
        raise ValueError(
            "A run in a lasting warehouse needs a run_id: a new one to start, or an old one to resume."
        )
    return warehouse or Warehouse.scratch(spark), run_id or "trial"


def _build_sources(
    raw_schools: DataFrame, raw_reviews: DataFrame, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    spark = raw_schools.sparkSession
    gazetteer = read_table(spark, data_dir, "gazetteer")
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    return build_school_source(raw_schools, gazetteer), build_review_source(
        raw_reviews, lexicon
    )


def _build_mart(
    warehouse: Warehouse,
    schools_table: str,
    reviews_table: str,
    load_id: str | None = None,
) -> DataFrame:
    build_models(
        warehouse,
        warehouse.catalog.name(schools_table),
        warehouse.read(reviews_table),
        load_id,
    )
    return warehouse.read(SCHOOL_MART)
