"""Check jobs against hand-computed results on small synthetic datasets with ties, nulls and duplicates."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from hashlib import md5

import pytest

from chalkline.jobs import JOBS
from chalkline.plans.feeds.records import REVIEW_FEED, SCHOOL_FEED
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.feeds import make_feed_file, make_stage_file
from tests.support.tables import DataFolder, day

OAK, ELM, ASH = (
    {"school_name": name, "address": "1 St"} for name in ("Oak", "Elm", "Ash")
)
LOUD_OAK = {"school_name": "OAK", "address": "1  St "}
HOMELESS = {"school_name": "Oak", "address": None}
OAK_ID, ELM_ID, ASH_ID, LOUD_ID = (
    md5(key.encode()).hexdigest()
    for key in ("Oak-1 St", "Elm-1 St", "Ash-1 St", "OAK-1  St ")
)
BELOW = "Below Average"
AVERAGE = "Average"
ABOVE = "Above Average"
NO_DATA = "Data Not Available"
START_URL_PREFIX = "https://listings.example/old-lyme/schools/?gradeLevels="


def make_raw_school(school: dict, batch: int, rating: str | None, **overrides) -> dict:
    batch_metadata = {"batch_id": f"b{batch}", "extracted_at": day(batch)}
    return (
        school
        | batch_metadata
        | {"city": "Lyme", "gs_rating": rating, "school_types": []}
        | overrides
    )


def make_raw_review(school: dict, batch: int, text: str) -> dict:
    return school | {
        "batch_id": f"b{batch}",
        "extracted_at": day(batch),
        "review_text": text,
    }


def make_fetch_attempt(
    page_id: int, grade: str, html: str | None, cursor: str = ""
) -> dict:
    request_fields = {
        "crawl_id": 1,
        "city": "Old Lyme",
        "grade": grade,
        "url": START_URL_PREFIX + grade + cursor,
    }
    return request_fields | {
        "page_id": page_id,
        "fetched_at": day(page_id),
        "html": html,
    }


def make_dashboard_school(
    school: dict,
    city: str | None,
    score: float | None,
    category: str | None,
    **overrides,
) -> dict:
    flags = [
        "prek",
        "elementary",
        "middle",
        "high",
        "private",
        "public_district",
        "public_charter",
    ]
    display_fields = {
        "city": city,
        "lat": 0.5,
        "lon": -0.5,
        "composite_score": score,
        "score_category": category,
    }
    return school | display_fields | {f"is_{flag}": False for flag in flags} | overrides


def make_dashboard_filter(filter_id: int, **overrides) -> dict:
    list_defaults = dict.fromkeys(["cities", "grade_levels", "school_types"], ["All"])
    scalar_defaults = {
        "name_query": "",
        "score_category": "All",
        "include_no_data": True,
    }
    return {"filter_id": filter_id} | list_defaults | scalar_defaults | overrides


CRAWL_INPUTS = {
    "crawl_cities": [{"line": " Old Lyme\r"}, {"line": "\t"}, {"line": "OLD LYME"}],
    "listing_pages": [
        make_fetch_attempt(1, "e", ""),
        make_fetch_attempt(2, "e", None),
        make_fetch_attempt(3, "m", None),
        make_fetch_attempt(4, "h", "", "&p=2"),
    ],
    "raw_school_info": [
        make_raw_school(
            OAK,
            1,
            "4",
            test_scores="2",
            school_link="/oak",
            school_types=["Pre-K", "High school", "private"],
        ),
        make_raw_school(OAK, 1, "NR", review_link="HTTP://x"),
        make_raw_school(
            OAK, 2, " 4.0", test_scores="10", school_types=["Pre-K waitlist"]
        ),
        make_raw_school(OAK, 3, "4.5", test_scores="10", review_link="http://x"),
        make_raw_school(OAK, 3, "10", test_scores="4"),
        make_raw_school(ELM, 1, None, school_link="/oak"),
        make_raw_school(ELM, 3, ""),
        make_raw_school(LOUD_OAK, 2, "5"),
        make_raw_school(HOMELESS, 1, "6"),
        make_raw_school(HOMELESS, 2, "6"),
    ],
    "gazetteer": [
        {"place_id": 1, "address": "1 st", "latitude": 1.0, "longitude": 1.0},
        {"place_id": 2, "address": "1 St", "latitude": 2.0, "importance": 0.9},
        {
            "place_id": 3,
            "address": " 1\tST",
            "latitude": 3.0,
            "longitude": 3.0,
            "importance": 0.5,
        },
        {
            "place_id": 4,
            "address": "1 St",
            "latitude": 4.0,
            "longitude": 4.0,
            "importance": 0.5,
        },
    ],
    "dashboard_filters": [
        make_dashboard_filter(1),
        make_dashboard_filter(2, school_types=["Private"]),
        make_dashboard_filter(3, cities=[]),
    ],
}
CRAWL_RESULTS = {
    "crawl_start_urls": [
        (city, grade, name, START_URL_PREFIX + grade)
        for city in ("Old Lyme", "OLD LYME")
        for grade, name in (("e", "Elementary"), ("m", "Middle"), ("h", "High"))
    ],
    "crawl_coverage": [
        (START_URL_PREFIX + "e", True, 2, 1, day(1), "landed"),
        (START_URL_PREFIX + "m", True, 1, 0, None, "failed"),
        (START_URL_PREFIX + "h", True, 0, 0, None, "missing"),
    ],
    "address_geocode": [("1 St", 7, 3, 3, 3.0, 3.0), ("1  St ", 1, 3, 3, 3.0, 3.0)],
    "staging_incremental_load": [
        ("b1", BELOW, 1, 1, 1, 0, 0, 1),
        ("b1", NO_DATA, 2, 2, 0, 0, 0, 0),
        ("b1", AVERAGE, 1, 0, 0, 0, 0, 0),
        ("b2", BELOW, 1, 1, 0, 0, 0, 0),
        ("b2", AVERAGE, 2, 1, 0, 0, 0, 0),
        ("b3", ABOVE, 2, 2, 0, 0, 0, 0),
        ("b3", NO_DATA, 1, 1, 0, 0, 0, 0),
    ],
    "school_current_upsert": [
        ("Oak", "1 St", "Lyme", "4.5", None, "10", None, None, day(1), day(3)),
        ("Elm", "1 St", "Lyme", "", None, None, None, None, day(1), day(3)),
        ("OAK", "1  St ", "Lyme", "5", None, None, None, None, day(2), day(2)),
        ("Oak", None, "Lyme", "6", None, None, None, None, day(1), day(2)),
    ],
    "school_rating_history": [
        ("Oak", "1 St", 1, 4.0, day(1), day(3)),
        ("Oak", "1 St", 2, 10.0, day(3), None),
        ("Elm", "1 St", 1, None, day(1), None),
        ("OAK", "1  St ", 1, 5.0, day(2), None),
    ],
    "crawl_batch_changes": [
        ("Lyme", "b2", "b1", "Elm", "1 St", "removed", None, None),
        ("Lyme", "b2", "b1", "OAK", "1  St ", "added", None, 5.0),
        ("Lyme", "b3", "b2", "Oak", "1 St", "rerated", 4.0, 10.0),
        ("Lyme", "b3", "b2", "Elm", "1 St", "added", None, None),
        ("Lyme", "b3", "b2", "OAK", "1  St ", "removed", 5.0, None),
        ("Lyme", "b3", "b2", "Oak", None, "removed", 6.0, None),
    ],
    "school_identity_resolution": [
        (*school.values(), key, min(OAK_ID, ELM_ID, LOUD_ID), 3)
        for school, key in ((OAK, OAK_ID), (ELM, ELM_ID), (LOUD_OAK, LOUD_ID))
    ],
    "raw_batch_audit": [
        ("b1", "Lyme", day(1), 4, 3, 1, 1, 1, 3, 3, 3, 1),
        ("b2", "Lyme", day(2), 3, 3, 1, 0, 0, 2, 2, 3, 0),
        ("b3", "Lyme", day(3), 3, 2, 0, 0, 1, 1, 3, 2, 0),
    ],
    "raw_to_dashboard_run": [
        (1, 8, 0.5625, 1.0, 2, 2, 2, 5, 40.0, 40.0),
        (2, 1, 0.0, 0.0, 1, 1, 0, 1, 100.0, 0.0),
        (3, 0, None, None, 0, 0, 0, 0, 0.0, 0.0),
    ],
}

SENTIMENT_INPUTS = {
    "sentiment_lexicon": [
        {"word": word, "weight": weight}
        for word, weight in {"good": 40, "kind": 40, "bad": -60, "the": 0}.items()
    ],
    "raw_school_review": [
        make_raw_review(OAK, 1, "Kind. good! The GOOD, good gym? Good"),
        make_raw_review(OAK, 2, "Kind. good! The GOOD, good gym? Good"),
        make_raw_review(OAK, 2, "good but bad\nthe gym"),
        make_raw_review(HOMELESS, 1, "bad"),
    ],
    "reviews_sentiment": [
        {"review": "good, good, bad", "sentiment": " Positive", "polarity": 0.5},
        {"review": "kind", "sentiment": "positive"},
        {"review": "the", "polarity": -0.25},
        {"sentiment": "negative"},
    ],
}
SENTIMENT_RESULTS = {
    "school_top_highlights": [
        ("Oak", "1 St", "positive", 1, "The GOOD, good gym", 80),
        ("Oak", "1 St", "positive", 2, "Good", 40),
        ("Oak", "1 St", "positive", 3, "Kind", 40),
        ("Oak", "1 St", "negative", 1, "good but bad", -20),
    ],
    "school_opinion_terms": [
        ("Oak", "1 St", "positive", 1, "good", 2),
        ("Oak", "1 St", "positive", 2, "kind", 1),
        ("Oak", "1 St", "negative", 1, "bad", 1),
    ],
    "school_sentiment_history": [
        ("Oak", "1 St", day(1), 1, 1, 0, 0, 0.4, 0.4),
        ("Oak", "1 St", day(2), 1, 0, 0, 1, -0.1, 0.15),
    ],
    "sentiment_scorer_agreement": [
        ("positive", "positive", 2, 0.5 - 0.2 / 3),
        (None, "neutral", 1, 0.25),
    ],
}

STAGING_INPUTS = {
    "geoencoded_schools": [
        *[
            OAK
            | {
                "city": "Lyme",
                "gso_rating": 4.5,
                "composite_score": 0.5,
                "score_category": ABOVE,
            }
        ]
        * 2,
        OAK
        | {
            "city": "Avon",
            "gso_rating": 11.0,
            "score_category": ABOVE,
            "latitude": 91.0,
            "is_high": False,
        },
        ELM
        | {
            "city": "Lyme",
            "gso_rating": 6.0,
            "score_category": "average",
            "latitude": 90.0,
            "longitude": 180.0,
        },
        LOUD_OAK | {"city": "Lyme", "gso_rating": 7.5},
        HOMELESS,
    ],
    "reviews_sentiment": [
        OAK
        | {
            "review": "b",
            "polarity": 0.5,
            "sentiment": "positive",
            "positive_highlights": "y",
        },
        OAK
        | {
            "review": "b",
            "polarity": 1.0,
            "sentiment": "neutral",
            "positive_highlights": "z",
        },
        OAK
        | {
            "review": None,
            "polarity": -1.5,
            "sentiment": "Negative",
            "positive_highlights": "",
        },
        ELM | {"review": "a", "polarity": 0.5, "sentiment": "negative"},
        ELM | {"review": "a"},
        LOUD_OAK | {"review": "", "polarity": 0.25, "subjectivity": 1.0},
        ASH | {"review": "a", "subjectivity": 1.5},
        {"school_name": "elm ", "address": "1 ST", "review": "a"},
        HOMELESS | {"review": "a", "negative_highlights": "x"},
    ],
}
STAGING_RESULTS = {
    "location_dim": [
        (OAK_ID, "Oak", "1 St", "Lyme", None, None, None),
        (OAK_ID, "Oak", "1 St", "Avon", None, 91.0, None),
        (ELM_ID, "Elm", "1 St", "Lyme", None, 90.0, 180.0),
        (LOUD_ID, "OAK", "1  St ", "Lyme", None, None, None),
        (None, "Oak", None, None, None, None, None),
    ],
    "school_review_rollup": [
        (OAK_ID, 3, 0.0, "Negative, neutral, positive", " y z", ""),
        (ELM_ID, 2, 0.5, "negative", "", ""),
        (LOUD_ID, 1, 0.25, "", "", ""),
        (ASH_ID, 1, None, "", "", ""),
        (md5(b"elm -1 ST").hexdigest(), 1, None, "", "", ""),
        (None, 1, None, "", "", "x"),
    ],
    "mart_one_row_per_school": [
        (OAK_ID, "Oak", "1 St", "Lyme", None, None, 4.5, 0.5, ABOVE, 3, 2, -0.25),
        (ELM_ID, "Elm", "1 St", "Lyme", 90.0, 180.0, 6.0, None, "average", 1, 1, None),
        (LOUD_ID, "OAK", "1  St ", "Lyme", None, None, 7.5, None, None, 1, 1, 0.25),
    ],
    "source_quality_checks": [
        ("geoencoded_schools", "key_missing", 6, 1, False),
        ("geoencoded_schools", "key_repeated", 6, 3, False),
        ("geoencoded_schools", "category_unknown", 6, 3, False),
        ("geoencoded_schools", "rating_range", 6, 1, False),
        ("geoencoded_schools", "position_range", 6, 1, False),
        ("geoencoded_schools", "position_half", 6, 1, False),
        ("reviews_sentiment", "key_missing", 9, 1, False),
        ("reviews_sentiment", "review_empty", 9, 2, False),
        ("reviews_sentiment", "sentiment_unknown", 9, 6, False),
        ("reviews_sentiment", "polarity_range", 9, 1, False),
        ("reviews_sentiment", "subjectivity_range", 9, 1, False),
    ],
    "score_category_audit": [
        (ABOVE, ABOVE, 3, 0.5, 0.5, True),
        ("average", AVERAGE, 1, None, None, False),
        (None, ABOVE, 1, None, None, False),
        (None, NO_DATA, 1, None, None, False),
    ],
    "model_key_tests": [
        ("location_dim", "not_null", 1, False),
        ("location_dim", "unique", 1, False),
        ("school_details_dim", "not_null", 1, False),
        ("school_details_dim", "unique", 1, False),
        ("school_performance_dim", "not_null", 1, False),
        ("school_performance_dim", "unique", 1, False),
        ("reviews_fact", "not_null", 1, False),
        ("reviews_fact", "relationships", 2, False),
    ],
    "school_key_conflicts": [
        ("Oak", "1 St", OAK_ID, 1, 2, 3),
        ("OAK", "1  St ", LOUD_ID, 1, 2, 1),
    ],
    "mart_fanout_audit": [(OAK_ID, "Oak", 2, 2, 3, 12)],
    "orphan_reviews": [
        ("Ash", "1 St", "unknown_school", 1),
        ("elm ", "1 ST", "spelling", 1),
        ("Oak", None, "null_key", 1),
    ],
    "orphan_review_matches": [("elm ", "1 ST", 1, 1, ELM_ID, "Elm", "1 St")],
    "rating_sentiment_correlation": [
        ("Lyme", 3, 6.0, 0.25, 0.5),
        ("Avon", 1, 11.0, 0.0, None),
    ],
    "review_summary_stream": [
        (OAK_ID, 3, 3, 0.0, 1, 1, 0),
        (ELM_ID, 2, 1, 0.5, 0, 0, 1),
        (LOUD_ID, 1, 1, 0.25, 0, 0, 0),
        (ASH_ID, 1, 0, None, 0, 0, 0),
        (md5(b"elm -1 ST").hexdigest(), 1, 0, None, 0, 0, 0),
    ],
}

POSITION_INPUTS = {
    "geoencoded_schools": [
        OAK | {"city": "Lyme", "latitude": lat, "longitude": lon}
        for lat, lon in [
            (40.1, 72.1),
            (40.2, 72.2),
            (41.9, 71.0),
            (72.5, 40.5),
            (10, 10),
            (0, 0),
            (40, -1e30),
        ]
    ]
}
POSITION_RESULTS = {
    "school_position_audit": [
        ("Oak", "1 St", "Lyme", 72.5, 40.5, "swapped", 1),
        ("Oak", "1 St", "Lyme", 10.0, 10.0, "far_from_city", 1),
        ("Oak", "1 St", "Lyme", 0.0, 0.0, "zero", 1),
        ("Oak", "1 St", "Lyme", 40.0, -1e30, "off_globe", 1),
    ]
}

DASHBOARD_INPUTS = {
    "dashboard_schools": [
        *[make_dashboard_school(OAK, "Lyme", 3.0, ABOVE, is_high=None)] * 2,
        make_dashboard_school(ELM, "Lyme", 3.0, BELOW, is_high=True, is_private=True),
        make_dashboard_school(ASH, "avon", 1.0, NO_DATA, lat=0.75),
        make_dashboard_school(HOMELESS, None, None, None),
        make_dashboard_school(ASH, "Lyme", 9.0, ABOVE, lat=None, is_high=True),
    ],
    "dashboard_filters": [
        make_dashboard_filter(1),
        make_dashboard_filter(2, name_query="^[oa]", include_no_data=False),
        make_dashboard_filter(3, name_query="("),
    ],
    "reviews_sentiment": [
        *[OAK | {"polarity": 0.5, "sentiment": "positive"}] * 2,
        ASH | {"polarity": -1.0, "subjectivity": 1.0},
    ],
}
DASHBOARD_RESULTS = {
    "dashboard_kpis": [
        (1, 2.0, 3, 1, 2, 4, 25.0, 50.0),
        (2, 3.0, 2, 0, 2, 3, 0.0, 200 / 3),
        (3, None, 0, 0, 0, 0, 0.0, 0.0),
    ],
    "dashboard_category_counts": [
        (1, ABOVE, 2, 1),
        (1, BELOW, 1, 2),
        (1, NO_DATA, 1, 2),
        (2, ABOVE, 2, 1),
    ],
    "dashboard_top_performers": [
        *[(filter_id, "Oak", "Lyme", "1 St", 3.0) for filter_id in (1, 1, 2, 2)],
        (1, "Elm", "Lyme", "1 St", 3.0),
    ],
    "dashboard_sentiment_tab": [
        (1, 3, 2, 3, 2, 0, 0, 0.0, 1.0),
        (2, 1, 1, 2, 2, 0, 0, 0.5, None),
        (3, 0, 0, 0, 0, 0, 0, None, None),
    ],
    "dashboard_kpi_cube": [
        (None, "All", "All", 5, 2.5, 3, 1, 2, 4),
        ("avon", "All", "All", 1, 1.0, 1, 0, 0, 0),
        ("Lyme", "All", "All", 3, 3.0, 3, 1, 2, 3),
        *[(city, "High", "All", 3, 3.0, 3, 1, 2, 3) for city in (None, "Lyme")],
        *[
            (city, level, "Private", 1, 3.0, 1, 1, 0, 1)
            for city in (None, "Lyme")
            for level in ("All", "High")
        ],
    ],
    "city_top_schools": [
        ("Lyme", "High", 1, "Ash", "1 St", 9.0, 1, -1.0),
        ("Lyme", "High", 2, "Elm", "1 St", 3.0, 0, None),
        ("Lyme", "High", 3, "Oak", "1 St", 3.0, 2, 0.5),
    ],
    "map_grid_summary": [
        (1, 0, -1, 5, 0.55, -0.5, 2.5, ABOVE),
        (8, 4, -4, 4, 0.5, -0.5, 3.0, ABOVE),
        (8, 6, -4, 1, 0.75, -0.5, 1.0, NO_DATA),
        (64, 32, -32, 4, 0.5, -0.5, 3.0, ABOVE),
        (64, 48, -32, 1, 0.75, -0.5, 1.0, NO_DATA),
    ],
}

FEED_FILES = [
    make_feed_file(
        SCHOOL_FEED, "z", [OAK | {"composite_score": 0.9}, ELM, HOMELESS], at=1
    ),
    make_feed_file(
        SCHOOL_FEED,
        "b",
        [OAK | {"gso_rating": 9}, OAK | {"composite_score": 0.1}, ASH | {"is_prek": 1}],
        at=2,
    ),
    make_feed_file(SCHOOL_FEED, "a", [OAK | {"composite_score": 0.8}], at=2),
    make_feed_file(
        REVIEW_FEED,
        "a",
        [OAK | {"polarity": -1, "sentiment": "negative"}, OAK, ASH | {"polarity": 0.5}],
        at=1,
    ),
    make_feed_file(
        REVIEW_FEED,
        "b",
        [OAK | {"polarity": 0}, OAK | {"polarity": "NaN", "subjectivity": "n/a"}],
        at=1.5,
    ),
    make_stage_file("reviews", "short", ' "x", Address\n,b\n', at=3),
    make_stage_file("reviews", "empty", "", at=3),
]
FEED_INPUTS = {
    "stage_files": FEED_FILES,
    "geoencoded_schools": [OAK | {"city": "Lyme"}, OAK | {"city": "Avon"}, OAK],
}
FEED_FILE_SIZES = [len(file["content"]) for file in FEED_FILES]
FEED_RESULTS = {
    "feed_header_check": [
        *[(file["path"], file["feed"], "ok", [], []) for file in FEED_FILES[:5]],
        (
            "reviews/short.csv",
            "reviews",
            "wrong_width",
            ["school_name", *REVIEW_FEED.schema.names[2:]],
            ['"x"'],
        ),
        ("reviews/empty.csv", "reviews", "empty", REVIEW_FEED.schema.names, []),
    ],
    "feed_rejected_records": [
        ("schools/b.csv", "schools", "bad_value", 23, "is_prek", "1", "Ash"),
        ("reviews/b.csv", "reviews", "bad_value", 10, "polarity", "NaN", "Oak"),
        ("reviews/short.csv", "reviews", "field_count", 2, None, None, None),
    ],
    "feeds_ingest_stream": [
        ("schools", date(2024, 1, 2), 1, FEED_FILE_SIZES[0], 3, 0),
        ("schools", date(2024, 1, 3), 2, FEED_FILE_SIZES[1] + FEED_FILE_SIZES[2], 3, 1),
        ("reviews", date(2024, 1, 2), 2, FEED_FILE_SIZES[3] + FEED_FILE_SIZES[4], 4, 1),
        ("reviews", date(2024, 1, 4), 2, 17, 0, 1),
    ],
    "school_feed_upsert_stream": [
        (
            OAK_ID,
            "Oak",
            "1 St",
            None,
            None,
            0.1,
            None,
            None,
            None,
            "schools/b.csv",
            day(2),
        ),
        (
            ELM_ID,
            "Elm",
            "1 St",
            None,
            None,
            None,
            None,
            None,
            None,
            "schools/z.csv",
            day(1),
        ),
    ],
    "city_sentiment_stream": [
        ("Avon", 3, 1, -0.5, day(1.5)),
        (None, 1, 0, 0.5, day(1)),
    ],
}

EXAMPLES = [
    (CRAWL_INPUTS, CRAWL_RESULTS),
    (SENTIMENT_INPUTS, SENTIMENT_RESULTS),
    (STAGING_INPUTS, STAGING_RESULTS),
    (POSITION_INPUTS, POSITION_RESULTS),
    (DASHBOARD_INPUTS, DASHBOARD_RESULTS),
    (FEED_INPUTS, FEED_RESULTS),
]
EXPECTED_ROWS_BY_JOB = {
    job: rows for _, results in EXAMPLES for job, rows in results.items()
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield result futures keyed by job name. Jobs run concurrently because inputs this small leave most cores idle."""
    pool, futures = ThreadPoolExecutor(4), {}
    for tables, jobs in EXAMPLES:
        data_dir = DataFolder(tmp_path_factory.mktemp("example")).land(**tables)
        futures |= {
            job: pool.submit(
                lambda run_job, path: collect_rows(run_job(spark, path)),
                JOBS[job],
                data_dir,
            )
            for job in jobs
        }
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB)
def test_job_output_matches_hand_computed_rows(results, job):
    rows = results[job].result()
    assert_same_rows(
        rows,
        [
            dict(zip(rows[0], values, strict=True))
            for values in EXPECTED_ROWS_BY_JOB[job]
        ],
    )
