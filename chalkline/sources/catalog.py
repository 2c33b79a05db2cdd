"""Warehouse DDL. All tables are external, so these statements never modify data files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chalkline.functions.text import sql_literal
from chalkline.sources.folders import Folder


class Catalog:
    """Spark catalog wrapper for tables and views named ``layer.name``. A layer's database is created on first use."""

    def __init__(self, spark: SparkSession, root: str, prefix: str):
        self._spark = spark
        self._root = root
        self._prefix = prefix
        self._layers: set[str] = set()

    def name(self, table: str) -> str:
        """Return the prefixed SQL identifier of a table or view."""
        return self._prefix + table

    def read(self, table: str) -> DataFrame:
        """Read a table or view."""
        return self._spark.table(self.name(table))

    def publish_view(self, view: str, query: str) -> None:
        """Create or replace a view."""
        self._create_layer(view)
        self._spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {query}")

    def create_partitioned(
        self, table: str, schema: StructType, partition_column: str, location: str
    ) -> None:
        """Create a partitioned table if it does not exist, appending ``partition_column`` to the schema."""
        self._create_layer(table)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_schema_to_ddl(schema)}, {partition_column} STRING)"
            f" USING parquet PARTITIONED BY ({partition_column}) LOCATION {sql_literal(location)}"
        )

    def add_partitions(
        self, table: str, partition_column: str, values: Iterable[str]
    ) -> None:
        """Register partitions in the catalog, making them visible to readers."""
        partitions = " ".join(
            f"PARTITION ({partition_column} = {sql_literal(value)})" for value in values
        )
        self._spark.sql(
            f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {partitions}"
        )

    def drop_partition(self, table: str, partition_column: str, value: str) -> None:
        """Drop a partition from the catalog without deleting its files."""
        partition = f"PARTITION ({partition_column} = {sql_literal(value)})"
        self._spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {partition}")

    def point_at(self, table: str, schema: StructType, location: str) -> None:
        """Set an external Parquet table's location, creating or recreating the table if needed."""
        self._create_layer(table)
        spark = self._spark
        name = self.name(table)
        columns = _schema_to_ddl(schema)
        location = sql_literal(Folder(spark, location).uri)
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} exists and does not belong to this warehouse."
                )
            if _schema_to_ddl(spark.table(name).schema) == columns:
                spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
                spark.catalog.refreshTable(name)
                return
            spark.sql(f"DROP TABLE {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION {location}")

    def _create_layer(self, table: str) -> None:
        layer = table.partition(".")[0]
        if layer not in self._layers:
            location = sql_literal(f"{self._root}/{layer}")
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.name(layer)} LOCATION {location}"
            )
            self._layers.add(layer)


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
