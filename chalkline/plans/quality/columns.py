"""Profile the columns of the staging sources against their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from chalkline.operators.lineage import union_all
from chalkline.plans.feeds.records import FEEDS
from chalkline.schemas import SCHEMAS
from chalkline.sources.tables import read_unvalidated


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Return the schema status and null counts of each column declared for ``table`` or present in ``df``."""
    declared_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[table]
    }
    stored_types = {name.lower(): data_type for name, data_type in df.dtypes}
    profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(declared_types.get(name)).cast("string").alias("declared_type"),
            lit(stored_types.get(name)).cast("string").alias("stored_type"),
            count(col(f"`{name}`") if name in stored_types else lit(None)).alias(
                "filled_rows"
            ),
        )
        for name in declared_types | stored_types
    ]
    status_expr = """CASE WHEN stored_type IS NULL THEN 'missing'
                     WHEN declared_type IS NULL THEN 'extra'
                     WHEN stored_type != declared_type THEN 'mistyped'
                     ELSE 'ok' END AS status"""
    return (
        df.agg(count("*").alias("table_rows"), array(profiles).alias("profiles"))
        .select(lit(table).alias("source_table"), "table_rows", inline("profiles"))
        .selectExpr(
            "* EXCEPT (table_rows)",
            "table_rows - filled_rows AS null_rows",
            status_expr,
        )
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, extra columns, type mismatches and null counts for both staging sources."""
    sources = {
        feed.source: read_unvalidated(spark, data_dir, feed.source) for feed in FEEDS
    }
    return union_all(profile_columns(df, table) for table, df in sources.items())
