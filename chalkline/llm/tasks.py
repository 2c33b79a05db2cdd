"""Helpers to run this package's NumPy code in Spark tasks on size-bounded batches and materialize the results."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from chalkline.llm.arrays import slice_by_size
from chalkline.operators.lineage import materialize
from chalkline.sources.folders import Folder

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Bytes of text that a task processes at a time, regardless of Spark's input batch size.
SLICE_BYTES = 2 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_partitions(
    rows: DataFrame, work: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply ``work`` to the Arrow batches of each partition. ``work`` must yield columns in ``schema`` order."""
    _ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in work(batches):
            yield pa.record_batch(
                _cast_to_schema(columns, arrow_schema), names=arrow_schema.names
            )

    return rows.mapInArrow(process_partition, schema)


def map_values(
    rows: DataFrame,
    column: str,
    work: Callable[..., Columns],
    schema: str,
    also: Sequence[str] = (),
) -> DataFrame:
    """Replace a non-null binary column and the ``also`` columns with the output of ``work``, one row per input row."""
    _ship_package(rows.sparkSession)
    input_columns = [column, *also]
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)
    output_schema = StructType(
        [field for field in rows.schema if field.name not in input_columns]
        + added_schema.fields
    )

    def process_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, column):
            added_columns = _cast_to_schema(
                work(*batch.select(input_columns).columns), arrow_schema
            )
            yield pa.record_batch(
                batch.drop_columns(input_columns).columns + added_columns,
                names=output_schema.names,
            )

    return rows.mapInArrow(process_partition, output_schema)


def split_batches(
    batches: Batches, column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches so each holds at most ``max_bytes`` in ``column``. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch rows so that no key spans multiple batches. The input must be sorted by ``key``."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (buffer and buffer[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffer, batch[:last_key_start]])
            buffer = []
        buffer.append(batch[last_key_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and immediately delete its shuffle files.

    Spark otherwise keeps shuffle files until garbage collection, so a multi-step job would need
    enough disk space for all of its shuffles at once.
    """
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return materialize(rows)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def _cast_to_schema(columns: Columns, arrow_schema: pa.Schema) -> list[pa.Array]:
    return [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, arrow_schema.types, strict=True)
    ]


@cache
def _ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors as a zip file, so it does not need to be installed on them."""
    package = __name__.partition(".")[0]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for path, source in _iter_source_files(files(package), package):
            zip_file.writestr(path, source)
    folder = Folder.temporary(spark, "code")
    filename = f"{package}-{uuid4().hex}.zip"
    folder.write_bytes(filename, archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder.escaped_uri}/{filename}")


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
