"""Helpers that build input tables from Python rows. Each row is a dict, and omitted columns are null."""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from chalkline.definitions import load_sql_definition
from chalkline.schemas import SCHEMAS
from chalkline.sources.tables import get_table_path


class DataFolder:
    """A data directory of initially empty tables. Each appended batch adds one Parquet file to its table."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self.land(**{table_name: [] for table_name in SCHEMAS})

    def land(self, **tables: list[dict]) -> str:
        """Append the rows to their tables and return the data directory path."""
        for table_name, rows in tables.items():
            folder = Path(get_table_path(self.path, table_name))
            folder.mkdir(parents=True, exist_ok=True)
            # Spark ignores file names with a leading underscore, so a running stream never reads a partial file.
            pq.write_table(_to_arrow_table(table_name, rows), folder / "_landing")
            (folder / "_landing").rename(folder / f"{uuid4().hex}.parquet")
        return self.path


def day(offset_days: float) -> datetime:
    """Return the UTC timestamp ``offset_days`` days after 2024-01-01."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset_days)


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the input table's schema."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), SCHEMAS[table_name])


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table's rows without Spark."""
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def run_sql_definition(
    data_dir: str, definition_name: str, **table_overrides: str
) -> list[dict]:
    """Run a SQL definition in DuckDB and return its rows, first replacing any overridden input tables with their query results."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.from_arrow(
                pq.read_table(get_table_path(data_dir, table_name))
            ).create(table_name)
        for table_name, query in table_overrides.items():
            connection.execute(f"CREATE OR REPLACE TABLE {table_name} AS {query}")
        result = connection.sql(load_sql_definition(definition_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    unknown_columns = {column for row in rows for column in row} - set(
        SCHEMAS[table_name].names
    )
    assert not unknown_columns, f"{table_name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))
