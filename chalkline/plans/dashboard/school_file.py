"""Read and parse the dashboard's CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField

from chalkline.functions import delimited
from chalkline.operators.lineage import pushdown_barrier
from chalkline.plans.dashboard.selection import filter_with_coordinates
from chalkline.plans.feeds.records import split_records
from chalkline.schemas import BOOLEAN, DASHBOARD_HEADERS, SCHEMAS
from chalkline.sources.landing import read_landed_files


def parse_school_files(files: DataFrame) -> DataFrame:
    """Parse the dashboard feed into typed rows, resolving column positions from each file's header."""
    raw_records = split_records(
        files.filter("feed = 'dashboard'"),
        list(DASHBOARD_HEADERS),
        list(DASHBOARD_HEADERS.values()),
    )
    typed_columns = {
        field.name: expr(_cast_column_sql(field))
        for field in SCHEMAS["dashboard_schools"]
    }
    return raw_records.filter("record IS NOT NULL").select(
        pushdown_barrier(**typed_columns)
    )


def dashboard_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard's landed CSV files and keep the schools that have coordinates."""
    return filter_with_coordinates(
        parse_school_files(read_landed_files(spark, data_dir))
    )


def _cast_column_sql(field: StructField) -> str:
    """Return SQL that casts a column to its type. Booleans are false only for 'False' or zero; empty values are true."""
    if field.dataType == BOOLEAN:
        return f"coalesce({delimited.parse_boolean(field.name)}, {delimited.parse_double(field.name)} != 0, true)"
    return delimited.parse_field(field.name, field.dataType)
