"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
TIMESTAMP = TimestampType()
LABELS = ArrayType(STRING)


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    "crawl_cities": _build_schema(line=STRING),
    "listing_pages": _build_schema(
        page_id=BIGINT,
        crawl_id=BIGINT,
        city=STRING,
        grade=STRING,
        url=STRING,
        fetched_at=TIMESTAMP,
        html=STRING,
    ),
    "review_pages": _build_schema(
        page_id=BIGINT,
        review_link=STRING,
        page_no=INT,
        fetched_at=TIMESTAMP,
        html=STRING,
    ),
    "raw_school_info": _build_schema(
        school_name=STRING,
        address=STRING,
        gs_rating=STRING,
        academic_progress=STRING,
        test_scores=STRING,
        equity_scores=STRING,
        school_types=LABELS,
        star_rating=STRING,
        review_link=STRING,
        school_link=STRING,
        city=STRING,
        batch_id=STRING,
        extracted_at=TIMESTAMP,
    ),
    "raw_school_review": _build_schema(
        school_name=STRING,
        address=STRING,
        review_text=STRING,
        batch_id=STRING,
        extracted_at=TIMESTAMP,
    ),
    "gazetteer": _build_schema(
        place_id=BIGINT,
        address=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        importance=DOUBLE,
    ),
    "sentiment_lexicon": _build_schema(word=STRING, weight=INT),
    "stage_files": _build_schema(
        path=STRING, feed=STRING, modified_at=TIMESTAMP, content=STRING
    ),
    "geoencoded_schools": _build_schema(
        school_name=STRING,
        address=STRING,
        gso_rating=DOUBLE,
        academic_progress=DOUBLE,
        test_scores=DOUBLE,
        equity_scores=DOUBLE,
        school_types=LABELS,
        star_rating=DOUBLE,
        review_link=STRING,
        school_link=STRING,
        city=STRING,
        is_prek=BOOLEAN,
        is_elementary=BOOLEAN,
        is_middle=BOOLEAN,
        is_high=BOOLEAN,
        normalized_test_scores=DOUBLE,
        normalized_academic_progress=DOUBLE,
        normalized_equity_scores=DOUBLE,
        composite_score=DOUBLE,
        score_category=STRING,
        coordinates=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    "reviews_sentiment": _build_schema(
        school_name=STRING,
        address=STRING,
        review=STRING,
        processed_review=STRING,
        polarity=DOUBLE,
        subjectivity=DOUBLE,
        sentiment=STRING,
        highlights=STRING,
        positive_highlights=STRING,
        negative_highlights=STRING,
    ),
    "dashboard_schools": _build_schema(
        school_name=STRING,
        city=STRING,
        address=STRING,
        lat=DOUBLE,
        lon=DOUBLE,
        score_category=STRING,
        composite_score=DOUBLE,
        academic_progress=DOUBLE,
        test_scores=DOUBLE,
        star_rating=DOUBLE,
        school_types=STRING,
        is_prek=BOOLEAN,
        is_elementary=BOOLEAN,
        is_middle=BOOLEAN,
        is_high=BOOLEAN,
        is_private=BOOLEAN,
        is_public_district=BOOLEAN,
        is_public_charter=BOOLEAN,
    ),
    "dashboard_filters": _build_schema(
        filter_id=BIGINT,
        name_query=STRING,
        cities=LABELS,
        grade_levels=LABELS,
        school_types=LABELS,
        score_category=STRING,
        include_no_data=BOOLEAN,
    ),
}

# Maps ``dashboard_schools`` columns to the dashboard's CSV headers.
DASHBOARD_HEADERS = {
    "school_name": "School Name",
    "city": "City",
    "address": "Address",
    "lat": "lat",
    "lon": "lon",
    "score_category": "Score Category",
    "composite_score": "Composite Score",
    "academic_progress": "Academic Progress",
    "test_scores": "Test Scores",
    "star_rating": "Star Rating",
    "school_types": "School Types",
    "is_prek": "IsPreK",
    "is_elementary": "IsElementary",
    "is_middle": "IsMiddle",
    "is_high": "IsHigh",
    "is_private": "Private",
    "is_public_district": "Public District",
    "is_public_charter": "Public Charter",
}


def require_columns(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df``, or raise if one is missing or has the wrong type."""
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch(f"{table}: " + "; ".join(errors))
    expected_columns = SCHEMAS[table].names
    return df if df.columns == expected_columns else df.select(expected_columns)
