"""Parse landed files into typed records with row-level validation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode_outer, expr, lit
from pyspark.sql.types import StructType

from chalkline.functions import delimited
from chalkline.functions.keys import SCHOOL
from chalkline.functions.text import sql_array
from chalkline.operators.lineage import pushdown_barrier
from chalkline.schemas import SCHEMAS, STRING
from chalkline.sources.landing import FILE_METADATA_COLUMNS, to_landed_files


@dataclass(frozen=True)
class Feed:
    """A landing folder whose files have the columns of the input table ``source``, in order."""

    name: str
    source: str

    @property
    def schema(self) -> StructType:
        """The expected schema of the feed's files."""
        return SCHEMAS[self.source]

    @property
    def table(self) -> str:
        """The staging table for accepted records, with the feed's columns plus ``path``."""
        return f"staging.{self.source}"

    @property
    def quarantine(self) -> str:
        """The quarantine table for rejected records."""
        return f"quarantine.{self.name}_feed"

    @property
    def history(self) -> str:
        """The load history table, with one row per loaded file."""
        return f"staging.{self.name}_load_history"

    def files_in(self, files: DataFrame) -> DataFrame:
        """Filter the landed files to this feed."""
        return files.filter(col("feed") == self.name)


SCHOOL_FEED = Feed("schools", "geoencoded_schools")
REVIEW_FEED = Feed("reviews", "reviews_sentiment")
FEEDS = (SCHOOL_FEED, REVIEW_FEED)


def split_records(
    files: DataFrame, columns: Sequence[str], headers: Sequence[str] | None = None
) -> DataFrame:
    """Split files into one row per data ``record``, with each column as a string; empty fields become null.

    Fields are mapped by position, or by name if ``headers`` is given. Each row also has ``field_count``,
    ``expected_count`` and ``names_school``, which indicates whether the file has a school key column.
    A file without records yields one row with a null record, so that its status can still be reported.
    """
    if headers:
        header_sql = delimited.parse_header("content")
        indices_sql = f"transform({sql_array(headers)}, name -> int(array_position(header, lower(name))) - 1) AS places"
        files = files.selectExpr("*", f"{header_sql} AS header").selectExpr(
            "*", indices_sql, "size(header) AS expected_count"
        )
        field_indices = [f"places[{i}]" for i in range(len(columns))]
    else:
        files = files.withColumn("expected_count", lit(len(columns)))
        field_indices = range(len(columns))

    has_key_sql = " OR ".join(
        f"{index} >= 0" for index, name in zip(field_indices, columns) if name in SCHOOL
    )
    count_exprs = ["array_size(fields) AS field_count", "expected_count"]
    field_exprs = [
        f"{delimited.unescape_field(f'get(fields, {index})')} AS {name}"
        for index, name in zip(field_indices, columns)
    ]
    return (
        to_landed_files(files)
        .withColumn(
            "record", explode_outer(expr(delimited.extract_data_records("content")))
        )
        .withColumn("fields", expr(delimited.fields("record")))
        .selectExpr(
            *FILE_METADATA_COLUMNS,
            "record",
            *count_exprs,
            f"{has_key_sql} AS names_school",
            *field_exprs,
        )
    )


def parse_records(
    files: DataFrame, feed: Feed, *, by_header: bool = False
) -> DataFrame:
    """Parse the feed's files into one row per record, with either the ``values`` or the ``rejection`` struct set.

    A file without records yields one row in which both are null.
    """
    column_names = feed.schema.names
    typed_fields_sql = ", ".join(
        f"{delimited.parse_field(column.name, column.dataType)} AS {column.name}"
        for column in feed.schema
    )
    validated = (
        split_records(
            feed.files_in(files),
            column_names,
            headers=column_names if by_header else None,
        )
        .withColumn("typed", expr(f"struct({typed_fields_sql})"))
        .withColumn("fault", _first_validation_error(feed.schema))
    )
    rejection_fields_sql = f"fault.reason, field_count, fault.bad_column, fault.bad_value, {column_names[0]} AS first_field, record"
    parse_result = pushdown_barrier(
        values=expr("if(record IS NOT NULL AND fault IS NULL, typed, NULL)"),
        rejection=expr(f"if(fault IS NOT NULL, struct({rejection_fields_sql}), NULL)"),
    )
    return validated.select(*FILE_METADATA_COLUMNS, parse_result)


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return the typed columns of accepted records, with the source file's ``path`` and ``modified_at``."""
    return records.filter("values IS NOT NULL").select(
        "values.*", "path", "modified_at"
    )


def rejected(records: DataFrame) -> DataFrame:
    """Return rejected records with their rejection reason, first invalid value and raw text."""
    return records.filter("rejection IS NOT NULL").select("path", "feed", "rejection.*")


def summarize_file_status(records: DataFrame) -> DataFrame:
    """Return the load status and record counts for each file."""
    status_sql = """CASE WHEN rows_loaded + rows_rejected = 0 THEN 'empty'
                     WHEN rows_rejected = 0 THEN 'loaded'
                     WHEN rows_loaded = 0 THEN 'failed'
                     ELSE 'partial' END AS status"""
    return (
        records.groupBy(*FILE_METADATA_COLUMNS)
        .agg(
            count("values").alias("rows_loaded"),
            count("rejection").alias("rows_rejected"),
        )
        .selectExpr(
            *FILE_METADATA_COLUMNS,
            status_sql,
            "rows_loaded + rows_rejected AS rows_parsed",
            "rows_loaded",
            "rows_rejected",
        )
    )


def _first_validation_error(schema: StructType) -> Column:
    """Return a record's first error: no school key column, a wrong field count, or the leftmost unparseable value."""
    cases = [
        f"WHEN record IS NOT NULL AND NOT names_school THEN {_rejection_struct_sql('no_key_column', 'NULL', 'NULL')}",
        f"WHEN field_count != expected_count THEN {_rejection_struct_sql('field_count', 'NULL', 'NULL')}",
    ]
    for name in (column.name for column in schema if column.dataType != STRING):
        cases.append(
            f"WHEN {name} IS NOT NULL AND typed.{name} IS NULL THEN {_rejection_struct_sql('bad_value', repr(name), name)}"
        )
    return expr(f"CASE {' '.join(cases)} END")


def _rejection_struct_sql(reason: str, column: str, value: str) -> str:
    return f"struct('{reason}' AS reason, string({column}) AS bad_column, string({value}) AS bad_value)"
