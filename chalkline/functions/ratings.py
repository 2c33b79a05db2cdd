"""School ratings, score categories, and grade and sector labels."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Score categories.
BELOW_AVERAGE = "Below Average"
AVERAGE = "Average"
ABOVE_AVERAGE = "Above Average"
NO_DATA = "Data Not Available"
CATEGORIES = (BELOW_AVERAGE, AVERAGE, ABOVE_AVERAGE, NO_DATA)

# Labels on a school's listing card, keyed by the flag column they set.
GRADE_LABELS = {
    "is_prek": "Pre-K",
    "is_elementary": "Elementary school",
    "is_middle": "Middle school",
    "is_high": "High school",
}
SECTOR_LABELS = {
    "is_private": "Private",
    "is_public_district": "Public District",
    "is_public_charter": "Public Charter",
}

LOWEST_RATING, HIGHEST_RATING = 1, 10
SUBSCORES = ("test_scores", "academic_progress", "equity_scores")


def parse_rating(column: str) -> Column:
    """Parse a scraped rating as a double; null unless it is digits with an optional fraction, such as ``' 4.5'``."""
    raw_rating = col(column)
    return when(
        raw_rating.rlike(r"\A *[0-9]+(\.[0-9]+)? *\z"), raw_rating.try_cast("double")
    )


def score_category(rating: Column) -> Column:
    """Map a numeric site rating to its score category.

    The thresholds assume integer ratings. Any value outside the two lower ranges, including 4.5,
    is classified as above average, for consistency with the existing staging tables.
    """
    return (
        when(rating.isNull(), NO_DATA)
        .when(rating <= 4, BELOW_AVERAGE)
        .when(rating.between(5, 6), AVERAGE)
        .otherwise(ABOVE_AVERAGE)
    )


def mean_ignore_nulls_sql(*columns: str) -> str:
    """Return SQL for the row-wise mean of the columns, ignoring nulls. The mean is null if all values are null."""
    total = " + ".join(f"coalesce({column}, 0D)" for column in columns)
    non_null_count = " + ".join(f"int({column} IS NOT NULL)" for column in columns)
    return f"try_divide({total}, {non_null_count})"
