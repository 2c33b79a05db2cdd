"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a single file or a folder of files.

An input can be redirected to a catalog table, which lets one job read another job's output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from chalkline.schemas import SCHEMAS, require_columns
from chalkline.sources.folders import Folder

ROW_GROUP_BYTES = 128 * 2**20
MIN_TASK_BYTES = 128 * 2**10
MAX_BYTES_PER_TRIGGER = 256 * 2**30

_REDIRECT_SETTING = "spark.chalkline.input.{}"


def redirect_input(spark: SparkSession, name: str, catalog_table: str) -> None:
    """Redirect an input to a Parquet table in the catalog for this session's batch jobs."""
    if name not in SCHEMAS:
        raise ValueError(f"{name} is not one of the inputs: {', '.join(SCHEMAS)}")
    spark.conf.set(_REDIRECT_SETTING.format(name), catalog_table)


def get_input_redirect(spark: SparkSession, name: str) -> str | None:
    """Return the catalog table that an input is redirected to, if any."""
    return spark.conf.get(_REDIRECT_SETTING.format(name), None)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_unvalidated(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without schema validation."""
    catalog_table = get_input_redirect(spark, name)
    return (
        spark.table(catalog_table)
        if catalog_table
        else spark.read.parquet(get_table_path(data_dir, name))
    )


def read_validated(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate its stored schema against the declared one."""
    return require_columns(read_unvalidated(spark, data_dir, name), name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if get_input_redirect(spark, name):
        return read_validated(spark, data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning it if needed for expensive per-row work such as parsing or scoring."""
    return repartition_if_needed(read_table(spark, data_dir, name), data_dir, name)


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream that picks up each new Parquet file."""
    if get_input_redirect(spark, name):
        raise ValueError(
            f"A stream reads {name} from the data folder; it cannot follow a catalog table."
        )
    # The file source only accepts a single file when its path is a glob pattern.
    return (
        create_file_stream_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes a backlog in bounded micro-batches and accepts files of any age."""
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BYTES_PER_TRIGGER, maxFileAge="36500d"
    )


def repartition_if_needed(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition an input table that has so few files or row groups that most cores would be idle.

    Other tables are returned unchanged, so large inputs are never shuffled.
    """
    spark = df.sparkSession
    if get_input_redirect(spark, name):
        return df
    num_files, size_bytes = Folder(spark, data_dir).extent(f"{name}.parquet")
    scan_tasks = max(num_files, size_bytes // ROW_GROUP_BYTES, 1)
    target_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    return (
        df.repartition(target_partitions) if target_partitions >= 2 * scan_tasks else df
    )


def create_single_row_df(spark: SparkSession, **values) -> DataFrame:
    """Create a single-row DataFrame of literals, such as an entry for a progress-tracking table."""
    return spark.range(1, numPartitions=1).select(
        [lit(value).alias(name) for name, value in values.items()]
    )
