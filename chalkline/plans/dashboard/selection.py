"""Dashboard sidebar filter options and the predicates that select schools."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)

from chalkline.functions.patterns import to_java_regex
from chalkline.functions.ratings import (
    ABOVE_AVERAGE,
    AVERAGE,
    BELOW_AVERAGE,
    NO_DATA,
    SECTOR_LABELS,
)
from chalkline.operators.numbering import add_ordered_row_index
from chalkline.sources.tables import read_table

# Sidebar choices and the flag columns they filter on.
ALL = "All"
GRADE_FLAGS = {
    "Pre-K": "is_prek",
    "Elementary": "is_elementary",
    "Middle": "is_middle",
    "High": "is_high",
}
SECTOR_FLAGS = {label: flag for flag, label in SECTOR_LABELS.items()}
CATEGORY_CHOICES = (BELOW_AVERAGE, AVERAGE, ABOVE_AVERAGE)


@dataclass(frozen=True)
class SidebarFilter:
    """Filter criteria selected in the sidebar.

    ``name_query`` is a Perl-style regular expression, matched case-insensitively anywhere in the
    school name. An empty city list matches no schools, whereas an empty flag list matches all of them.
    """

    name_query: str = ""
    cities: Sequence[str] = (ALL,)
    grade_levels: Sequence[str] = (ALL,)
    school_types: Sequence[str] = (ALL,)
    score_category: str = ALL
    include_no_data: bool = True

    def predicate(self, spark: SparkSession) -> Column:
        """Build the filter predicate for ``dashboard_schools``."""
        conditions = [
            *_build_flag_predicates(self.grade_levels, GRADE_FLAGS),
            *_build_flag_predicates(self.school_types, SECTOR_FLAGS),
        ]
        if ALL not in self.cities:
            conditions.append(col("city").isin(list(self.cities)))
        if self.score_category != ALL:
            conditions.append(col("score_category") == self.score_category)
        if not self.include_no_data:
            conditions.append(has_scores())
        if self.name_query:
            conditions.append(_name_matches(spark, self.name_query))
        return reduce(operator.and_, conditions) if conditions else lit(True)

    def apply(self, schools: DataFrame) -> DataFrame:
        """Return the schools that have coordinates and match this filter."""
        return filter_with_coordinates(schools).filter(
            self.predicate(schools.sparkSession)
        )


def filter_with_coordinates(schools: DataFrame) -> DataFrame:
    """Drop schools without coordinates, which the dashboard excludes."""
    return schools.dropna(subset=["lat", "lon"])


def has_flag(flag: str) -> Column:
    """Return the flag, treating null as true so that missing data never hides a school."""
    return coalesce(flag, lit(True))


def has_scores() -> Column:
    """Return true unless the score category is ``NO_DATA``; a null category passes."""
    return ~col("score_category").eqNullSafe(NO_DATA)


def get_matching_choices(flags: dict[str, str]) -> Column:
    """Return an array of the choices whose flag is true or null for the row."""
    return array_compact(
        array([when(has_flag(flag), choice) for choice, flag in flags.items()])
    )


def apply_saved_filters(schools: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """Return one row per school and matching saved filter, tagged with its ``filter_id``.

    All filters are evaluated as predicates in a single scan, regardless of how many there are.
    This avoids joining or shuffling the schools and compiles each name pattern only once.
    """
    matches = []
    for row in saved_filters.toLocalIterator():
        sidebar_filter = SidebarFilter(
            **{field.name: row[field.name] for field in fields(SidebarFilter)}
        )
        matches.append(
            when(sidebar_filter.predicate(schools.sparkSession), row.filter_id)
        )
    # Spark skips codegen inside ``array_compact``, so generated methods do not grow with the number of filters.
    filter_ids = array_compact(array(matches).cast("array<bigint>"))
    return filter_with_coordinates(schools).select(
        explode(filter_ids).alias("filter_id"), "*"
    )


def read_selected_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored schools and saved filters, and pass them to ``apply_saved_filters``."""
    schools = read_table(spark, data_dir, "dashboard_schools")
    return apply_saved_filters(
        schools, read_table(spark, data_dir, "dashboard_filters")
    )


def build_sidebar_choices(schools: DataFrame) -> DataFrame:
    """Return the choices for the four sidebar controls in display order, each with 'All' at index 0."""
    static_choices = {
        "city": (),
        "grade_level": GRADE_FLAGS,
        "school_type": SECTOR_FLAGS,
        "score_category": CATEGORY_CHOICES,
    }
    controls = [
        struct(lit(control).alias("control"), lit([ALL, *choices]).alias("choices"))
        for control, choices in static_choices.items()
    ]
    static_rows = schools.sparkSession.tvf.inline(array(controls)).selectExpr(
        "control", "posexplode(choices) AS (choice_no, choice)"
    )
    cities = (
        filter_with_coordinates(schools)
        .selectExpr("'city' AS control", "city AS choice")
        .dropna()
        .distinct()
    )
    return static_rows.unionByName(
        add_ordered_row_index(cities, ["choice"], "choice_no")
    )


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available options for each sidebar control."""
    return build_sidebar_choices(read_table(spark, data_dir, "dashboard_schools"))


def _build_flag_predicates(
    choices: Sequence[str], flags: dict[str, str]
) -> list[Column]:
    predicates = (
        []
        if ALL in choices
        else [has_flag(flag) for choice, flag in flags.items() if choice in choices]
    )
    return [reduce(operator.or_, predicates)] if predicates else []


def _name_matches(spark: SparkSession, query: str) -> Column:
    """Match school names against a user-supplied regex. An invalid one matches nothing instead of failing the job."""
    pattern = f"(?iUd){to_java_regex(query)}"
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return lit(False)
    return col("school_name").rlike(pattern)
