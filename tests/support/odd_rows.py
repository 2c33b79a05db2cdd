"""Small tables with nulls, duplicates and edge cases. All rows defined here are synthetic test data."""

import random

from chalkline.plans.feeds.records import REVIEW_FEED, SCHOOL_FEED
from chalkline.schemas import DASHBOARD_HEADERS, SCHEMAS
from tests.support.feeds import format_csv, make_feed_file, make_stage_file
from tests.support.tables import day, read_input_rows

# Tables that allow duplicate rows, mapped to their non-nullable columns.
REPEATABLE_COLUMNS = {
    "crawl_cities": {"line"},
    "raw_school_info": {
        "batch_id",
        "city",
        "extracted_at",
        "school_name",
        "school_types",
    },
    "raw_school_review": {"batch_id", "extracted_at", "review_text", "school_name"},
    "geoencoded_schools": set(),
    "reviews_sentiment": set(),
    "dashboard_schools": set(),
}

OAK = {"school_name": "Oak", "address": "1 Elm St, Lyme, ZQ, 10001"}

# Two schools whose hashed keys collide, two spelling variants of one school, and incomplete keys.
SCHOOLS = [
    OAK,
    {"school_name": "A-B", "address": "C"},
    {"school_name": "A", "address": "B-C"},
    {"school_name": " OAK", "address": "1  ELM St,\tLyme, ZQ, 10001 "},
    {"school_name": "Oak", "address": "1 Élm St, Lyme, ZQ, 10001"},
    {"school_name": 'École "Un", \\ deux\n', "address": ""},
    {"school_name": "", "address": " "},
    {"school_name": "Oak", "address": None},
]
TEXTS = [
    "Good. BAD!good good?\n\tgreat, but awful \r. Good",
    "fine avoids",
    " \t ",
    "🙂",
    "the a an",
    'NAÏVE "kind" back\\slash, good2bad',
    "good " * 3000 + "awful.",
]
RATINGS = [
    "4",
    "4.5",
    " 5 ",
    "6.0",
    "6.01",
    "0",
    "",
    "NaN",
    "-3",
    "7.",
    ".5",
    "1e1",
    "\t7",
    "7\n",
    "٧",
    None,
]
NUMERIC_STRINGS = [
    "+1.",
    "-.5",
    "1E3",
    "1e999",
    "NaN",
    "Infinity",
    "1d",
    "0x1p3",
    " 1",
    "1\n",
    "7/10",
    "1e-999",
]
LIST_LITERALS = [
    "[]",
    "[ ]",
    "['a','b']",
    "[\"it's\", 'a, b', '']",
    "['a' 'b']",
    "['a',]",
    "a",
    "['a'] ",
    "['\\']",
]


def build_edge_case_tables(sample_dir: str) -> dict[str, list[dict]]:
    """Load the sample tables, then append duplicates with randomly nulled columns and the edge-case rows."""
    tables = {name: read_input_rows(sample_dir, name) for name in SCHEMAS}
    rng = random.Random(7)
    for name, required_columns in REPEATABLE_COLUMNS.items():
        duplicates = rng.choices(tables[name], k=len(tables[name]) // 3)
        tables[name] += [
            {
                column: value
                for column, value in row.items()
                if column in required_columns or rng.random() > 0.15
            }
            for row in duplicates
        ]
    for name, rows in (
        _build_crawl_edge_cases()
        | _build_source_edge_cases()
        | _build_stage_file_edge_cases()
        | _build_dashboard_edge_cases()
    ).items():
        tables[name] += rows
    return tables


def _build_crawl_edge_cases() -> dict[str, list[dict]]:
    school_type_lists = [
        [],
        [""],
        ["Pre-K waitlist"],
        ["PRIVATE", "Pre-K", "Children's center"],
        ["", "a, b", 'the "best"'],
    ]
    batch_metadata = [
        {"batch_id": f"odd-{i}", "extracted_at": day(-i // 2)} for i in range(3)
    ]
    return {
        "crawl_cities": [
            {"line": line}
            for line in ("", " \t\r", "\x0bSan  ÉLAN\r", "san  élan", "\xa0Lyme")
        ],
        "listing_pages": [
            {
                "page_id": -page_id,
                "crawl_id": 1,
                "city": "Lyme",
                "grade": grade,
                "url": "x?gradeLevels=e",
            }
            | {"fetched_at": day(page_id), "html": html}
            for page_id, grade, html in [(1, "e", None), (2, "m", "")]
        ],
        "raw_school_info": [
            SCHOOLS[i % len(SCHOOLS)]
            | batch_metadata[i % len(batch_metadata)]
            | {
                "gs_rating": rating,
                "test_scores": rating,
                "school_types": school_type_lists[i % len(school_type_lists)],
                "city": "Lyme",
            }
            | {
                "review_link": ["", "HTTP://x", "http"][i % 3],
                "school_link": ["", "x", None, "y", None][i % 5],
            }
            for i, rating in enumerate(RATINGS)
        ],
        "raw_school_review": [
            school | batch_metadata[0] | {"review_text": text}
            for school in SCHOOLS
            for text in TEXTS
        ],
        "gazetteer": [
            {
                "place_id": -1,
                "address": OAK["address"],
                "latitude": 1.5,
                "longitude": 1.5,
            },
            {
                "place_id": -2,
                "address": OAK["address"].upper(),
                "latitude": 2.5,
                "longitude": 2.5,
                "importance": -1.0,
            },
            {
                "place_id": -3,
                "address": f" {OAK['address']}",
                "latitude": 3.5,
                "longitude": 3.5,
                "importance": -1.0,
            },
            {
                "place_id": -4,
                "address": OAK["address"],
                "latitude": 4.5,
                "importance": 9.0,
            },
            {"place_id": -5, "address": "", "latitude": 5.5, "longitude": 5.5},
        ],
    }


def _build_source_edge_cases() -> dict[str, list[dict]]:
    school_type_lists = [None, [], ["a", "b"], ["b", "a"]]
    sentiments = [
        (None, None, None),
        (0.5, "positive", ""),
        (0.5, " Positive", "x"),
        (-3.0, "negative", "é"),
    ]
    return {
        "geoencoded_schools": [
            school
            | {
                "city": "Lyme",
                "coordinates": " 1,2",
                "gso_rating": rating,
                "school_types": school_types,
            }
            for school in SCHOOLS
            for rating, school_types in zip([0.0, 4.5, 11.0, None], school_type_lists)
        ],
        "reviews_sentiment": [
            school
            | {
                "review": text,
                "polarity": polarity,
                "sentiment": label,
                "positive_highlights": highlight,
            }
            for school in [*SCHOOLS, OAK | {"school_name": "oak "}]
            for text in [None, "", *TEXTS[:4]]
            for polarity, label, highlight in sentiments[len(text or "") % 2 :]
        ],
    }


def _build_stage_file_edge_cases() -> dict[str, list[dict]]:
    reviews = [
        school | {"review": text, "polarity": 0.25}
        for school in SCHOOLS
        for text in TEXTS
    ]
    headers = list(DASHBOARD_HEADERS.values())[::-1]
    return {
        "stage_files": [
            make_feed_file(
                SCHOOL_FEED,
                "numbers",
                [
                    OAK | {"gso_rating": number, "latitude": number}
                    for number in NUMERIC_STRINGS
                ],
            ),
            make_feed_file(
                SCHOOL_FEED,
                "lists",
                [OAK | {"school_types": text} for text in LIST_LITERALS],
                at=-1,
            ),
            make_feed_file(
                SCHOOL_FEED,
                "flags",
                [OAK | {"is_high": flag} for flag in ("TRUE", "false", "1", " true")],
            ),
            make_feed_file(SCHOOL_FEED, "keys", SCHOOLS),
            make_feed_file(REVIEW_FEED, "texts", reviews * 2, at=0.99),
            make_feed_file(REVIEW_FEED, "same-texts", reviews * 2, at=0.99),
            make_feed_file(REVIEW_FEED, "header-only", []),
            make_stage_file("reviews", "empty", ""),
            make_stage_file("reviews", "empty-again", ""),
            make_stage_file(
                "reviews",
                "quoted",
                '" A\n,""b",,REVIEW,a,a\n"","""",",","\n",1,"2","\r",\\,""""",",\n,\n""\nx',
            ),
            make_stage_file(
                "dashboard",
                "mirrored",
                format_csv(
                    headers, *([text] * 18 for text in [*NUMERIC_STRINGS, "0.0", "-0"])
                ),
            ),
            make_stage_file("dashboard", "empty", ""),
            make_stage_file("unknown", "other", "a,b\n1,2"),
        ]
    }


def _build_dashboard_edge_cases() -> dict[str, list[dict]]:
    coordinates = [
        (89.999, 0.0),
        (89.999, 180.0),
        (0.0, 179.999),
        (0.001, -180.0),
        (0.0, 0.0),
        (0.0, 0.0),
        (91.0, -0.5),
    ]
    default_filters = {
        "cities": ["All"],
        "grade_levels": ["All"],
        "school_types": ["All"],
        "score_category": "All",
    }
    filter_overrides = [
        {"name_query": "["},
        {"name_query": r'éCOLE "\w+", \\'},
        {"name_query": "^$"},
        {"name_query": "o'k|.ak"},
        {
            "cities": ["Lyme", "O'Hare"],
            "grade_levels": ["College"],
            "school_types": ["Private", "Other"],
        },
    ]
    return {
        "dashboard_schools": [
            school
            | {
                "lat": lat,
                "lon": lon,
                "city": city,
                "score_category": category,
                "composite_score": score,
            }
            for school, (lat, lon) in zip(SCHOOLS, coordinates)
            for city, category, score in [
                ("Lyme", "Below Average", 2.0),
                ("All", "Above Average", 3.0),
            ]
        ],
        "dashboard_filters": [
            {"filter_id": 2**40 + i, "name_query": "", "include_no_data": False}
            | default_filters
            | override
            for i, override in enumerate(filter_overrides)
        ],
    }
