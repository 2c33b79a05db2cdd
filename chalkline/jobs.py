"""Every job that can be run by name. A job takes a session and the data folder, and returns its result."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from chalkline.plans import runs
from chalkline.plans.crawl import listings, progress, reviews, seeds
from chalkline.plans.dashboard import (
    kpis,
    maps,
    opinions,
    panels,
    school_file,
    selection,
    serving,
)
from chalkline.plans.feeds import inspection, loading, recovery
from chalkline.plans.learning import (
    composite,
    peer_groups,
    rating_model,
    review_models,
    topics,
)
from chalkline.plans.models import (
    build,
    dimensions,
    facts,
    marts,
    refresh,
    review_lists,
    rollback,
)
from chalkline.plans.quality import columns, keys, orphans, positions, sources
from chalkline.plans.schools import exports, geocoding, history, identity, staging
from chalkline.plans.sentiment import highlights, scoring, sketches, trends
from chalkline.streaming import ingest, review_streams, school_streams

Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, list[Job]] = {
    "End to end": [
        runs.crawl_to_mart_run,
        runs.raw_to_mart_run,
        runs.files_to_mart_run,
        serving.raw_to_dashboard_run,
    ],
    "Crawl": [
        seeds.crawl_start_urls,
        listings.school_listing_extract,
        listings.listing_subratings,
        reviews.school_review_extract,
        progress.crawl_coverage,
        progress.listing_page_chains,
        progress.review_fetch_backlog,
    ],
    "Schools": [
        staging.school_staging_transform,
        staging.staging_incremental_load,
        geocoding.address_geocode,
        geocoding.address_fuzzy_geocode,
        exports.school_feed_export,
        exports.dashboard_export,
        history.school_current_upsert,
        history.school_rating_history,
        history.crawl_batch_changes,
        identity.school_identity_resolution,
    ],
    "Sentiment": [
        scoring.review_sentiment_analysis,
        scoring.sentiment_scorer_agreement,
        highlights.school_top_highlights,
        highlights.school_opinion_terms,
        trends.school_sentiment_history,
        sketches.approx_review_counts,
        sketches.approx_polarity_quantiles,
        sketches.approx_frequent_terms,
    ],
    "Feeds": [
        loading.staging_bulk_load,
        loading.landing_tree_load,
        inspection.stage_file_listing,
        inspection.feed_header_check,
        inspection.feed_rejected_records,
        recovery.drifted_file_recovery,
        rollback.feed_load_rollback,
    ],
    "Streams": [
        ingest.school_feed_ingest_stream,
        ingest.review_feed_ingest_stream,
        ingest.feeds_ingest_stream,
        school_streams.school_feed_upsert_stream,
        review_streams.review_scoring_stream,
        review_streams.review_summary_stream,
        review_streams.city_sentiment_stream,
    ],
    "Warehouse models": [
        build.warehouse_model_build,
        build.school_performance_reviews_mart,
        dimensions.location_dim,
        dimensions.school_details_dim,
        dimensions.school_performance_dim,
        dimensions.school_details_normalized_key,
        dimensions.school_performance_normalized_key,
        facts.reviews_fact,
        facts.reviews_fact_deduplicated,
        facts.reviews_fact_incremental,
        review_lists.school_review_rollup,
        review_lists.school_review_chunks,
        marts.mart_one_row_per_school,
        refresh.mart_incremental_refresh,
    ],
    "Quality": [
        sources.source_quality_checks,
        sources.raw_batch_audit,
        sources.score_category_audit,
        columns.source_column_profile,
        positions.school_position_audit,
        keys.model_key_tests,
        keys.school_key_conflicts,
        keys.mart_fanout_audit,
        orphans.orphan_reviews,
        orphans.orphan_review_matches,
    ],
    "Dashboard": [
        school_file.dashboard_csv_load,
        selection.dashboard_filter_options,
        panels.dashboard_filtered_schools,
        panels.dashboard_map_layer,
        kpis.dashboard_kpis,
        kpis.dashboard_kpi_tiles,
        kpis.dashboard_category_counts,
        kpis.dashboard_top_performers,
        kpis.dashboard_kpi_cube,
        opinions.dashboard_sentiment_tab,
        opinions.city_top_schools,
        opinions.rating_sentiment_correlation,
        maps.map_grid_summary,
        maps.nearby_better_schools,
        maps.school_map_clusters,
    ],
    "Learning": [
        review_models.sentiment_classifier,
        review_models.review_polarity_model,
        rating_model.missing_rating_model,
        composite.composite_weight_fit,
        peer_groups.school_peer_groups,
        topics.review_topics,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs
}
