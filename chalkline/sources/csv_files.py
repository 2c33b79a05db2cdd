"""Read and write CSV folders using the feeds' CSV dialect."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from chalkline.functions.delimited import format_labels, parse_labels
from chalkline.schemas import LABELS, STRING

# Quotes are doubled and whitespace is preserved. Without charToEscapeQuoteEscaping, NUL characters are dropped.
DIALECT = {
    "header": True,
    "sep": ",",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so each file is read by a single task.
MAX_RECORDS_PER_FILE = 50_000

_log = logging.getLogger(__name__)


def write_csv(df: DataFrame, folder: str, header: list[str] | None = None) -> None:
    """Write ``df`` to a new CSV folder, with an optional custom header. String arrays are serialized as text."""
    serialized_arrays = {
        name: expr(format_labels(name)) for name in _get_array_columns(df.schema)
    }
    writer = df.withColumns(serialized_arrays).toDF(*(header or df.columns)).write
    writer.options(**DIALECT, maxRecordsPerFile=MAX_RECORDS_PER_FILE).csv(folder)
    _log.info("Wrote CSV files to %s", folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, matching columns by position. Unquoted empty fields are null."""
    array_cols = _get_array_columns(schema)
    csv_schema = StructType(
        [
            StructField(f.name, STRING if f.name in array_cols else f.dataType)
            for f in schema
        ]
    )
    # Spark also reads quoted empty fields as null unless nullValue is set to a non-empty sentinel.
    reader = spark.read.schema(csv_schema).options(
        **DIALECT, multiLine=True, mode="FAILFAST", nullValue=uuid4().hex
    )
    return reader.csv(folder).withColumns(
        {name: expr(parse_labels(name)) for name in array_cols}
    )


def export_csv(
    df: DataFrame, folder: str, header: list[str] | None = None
) -> DataFrame:
    """Write ``df`` as CSV and return the data read back from the files."""
    write_csv(df, folder, header)
    return read_csv(df.sparkSession, folder, df.schema)


def _get_array_columns(schema: StructType) -> list[str]:
    return [
        field.name
        for field in schema
        if field.dataType.simpleString() == LABELS.simpleString()
    ]
