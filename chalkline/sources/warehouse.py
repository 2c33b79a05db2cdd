"""A warehouse of plain Parquet tables and views in the Spark catalog, with one database per layer.

Jobs write data first and publish it afterwards. A *load* writes each of its DataFrames to a new directory,
creates a single commit marker, and only then registers the directories in the catalog with ``ALTER TABLE``.
Each load is assigned a *stamp*, a unique and sortable version identifier::

    <root>/<layer>/<table>/load=<stamp>/      rows appended to a table, one partition per load
    <root>/<layer>/<table>/version=<stamp>/   full snapshot of a replaced table
    <root>/_retired/<stamp>.<stamp>.<table>   tombstone: the first load drops the second load's partition
    <root>/_loads/<stamp>.<load id>           commit marker for the load

A job that fails before committing leaves all tables unchanged, and files are never overwritten or deleted.
Jobs may run concurrently, provided each table has a single writer at a time.
"""

import logging
import re
from collections.abc import Iterable, Mapping
from functools import partial
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chalkline.operators.concurrency import run_concurrently
from chalkline.schemas import SchemaMismatch
from chalkline.sources.catalog import Catalog
from chalkline.sources.folders import Folder

LOAD_COLUMN = "load"
_VERSION = "version"

_log = logging.getLogger(__name__)


class Warehouse:
    """A collection of tables named ``layer.table`` under one root directory.

    ``prefix`` is prepended to each layer's database name to isolate warehouses that share a
    catalog. Opening a warehouse registers the tables from its committed loads, so a job can
    resume without a persistent metastore.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.uri
        self.catalog = Catalog(spark, self.root, prefix)
        self._lock = RLock()
        self._appends: dict[str, list[str]] = {}
        self._versions: dict[str, str] = {}
        markers = [
            path.removeprefix("_loads/").split(".", 1)
            for path in self._folder.glob("_loads/*")
        ]
        self._finished = {load_id: stamp for stamp, load_id in markers}
        if self._finished:
            self._register_finished_loads()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared directory. It lasts until the application ends."""
        return cls(
            spark,
            Folder.temporary(spark, "warehouse").uri,
            prefix=f"scratch_{uuid4().hex[:12]}_",
        )

    def has(self, table: str) -> bool:
        """Return whether any load has written to the table."""
        return bool(self.stamps(table))

    def stamps(self, table: str) -> list[str]:
        """Return the stamps of the table's active loads, oldest first."""
        return (
            [self._versions[table]]
            if table in self._versions
            else sorted(self._appends.get(table, []))
        )

    def finished(self, load_id: str | None) -> bool:
        """Return whether a load with this ID has been committed."""
        return load_id in self._finished

    def read(self, table: str) -> DataFrame:
        """Read a table or view. A table is read as a snapshot, so later loads do not affect the DataFrame."""
        return (
            self.read_loads(table).drop(LOAD_COLUMN)
            if table in self._appends
            else self.catalog.read(table)
        )

    def read_loads(self, table: str, after: str = "") -> DataFrame:
        """Read the rows appended after the given stamp, including each row's load stamp."""
        latest_stamp = max(self.stamps(table), default="")
        return self.catalog.read(table).filter(
            f"{LOAD_COLUMN} > '{after}' AND {LOAD_COLUMN} <= '{latest_stamp}'"
        )

    def read_load(self, table: str, load_id: str) -> DataFrame:
        """Read the rows that a single committed load appended to the table."""
        return (
            self.catalog.read(table)
            .filter(f"{LOAD_COLUMN} = '{self._finished[load_id]}'")
            .drop(LOAD_COLUMN)
        )

    def create_table(self, table: str, schema: StructType) -> None:
        """Create an empty table for appends if it does not already exist."""
        with self._lock:
            if table not in self._appends:
                self.catalog.create_partitioned(
                    table, schema, LOAD_COLUMN, self._location(table)
                )
                self._appends[table] = []

    def load(
        self,
        load_id: str | None = None,
        *,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        retire: Mapping[str, Iterable[str]] | None = None,
    ) -> str:
        """Atomically append to and replace tables, and return the load ID. Repeating a committed ID is a no-op.

        ``retire`` maps an append table to the stamps of earlier loads whose partitions should be dropped.
        """
        load_id = load_id or uuid4().hex
        if not re.fullmatch(r"[\w.-]+", load_id):
            raise ValueError(
                f"A load id holds only letters, digits, '_', '.' and '-', not {load_id!r}."
            )
        if self.finished(load_id):
            return load_id
        for table, df in (append or {}).items():
            if (
                table in self._appends
                and df.dtypes != self.catalog.read(table).dtypes[:-1]
            ):
                raise SchemaMismatch(
                    f"{table} has other columns than the rows to append: {df.dtypes}"
                )

        with self._lock:
            stamp = _next_stamp(self._finished.values())
        outputs = [(table, LOAD_COLUMN, df) for table, df in (append or {}).items()]
        outputs += [(table, _VERSION, df) for table, df in (replace or {}).items()]
        writes = [
            partial(df.write.parquet, self._location(table, f"{kind}={stamp}"))
            for table, kind, df in outputs
        ]
        run_concurrently(self.spark, writes)

        retired = [
            (table, old_stamp)
            for table, stamps in (retire or {}).items()
            for old_stamp in stamps
        ]
        for table, old_stamp in retired:
            self._folder.write_bytes(f"_retired/{stamp}.{old_stamp}.{table}", b"")
        with self._lock:
            self._folder.touch(f"_loads/{stamp}.{load_id}")
            self._finished[load_id] = stamp
            for table, kind, df in outputs:
                self._publish(table, kind, df.schema, [stamp])
            for table, old_stamp in retired:
                self._retire(table, old_stamp)
        _log.info(
            "Load %s published %s", load_id, ", ".join(table for table, _, _ in outputs)
        )
        return load_id

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a single table and return a DataFrame that reads the new version."""
        self.load(replace={table: df})
        return self.read(table)

    def new_folder(self, subdir: str) -> str:
        """Return an unused path under ``<root>/<subdir>`` for non-table files. It sorts after existing paths."""
        existing_stamps = (
            path.rpartition("/")[2] for path in self._folder.glob(f"{subdir}/*")
        )
        return f"{self.root}/{subdir}/{_next_stamp(existing_stamps)}"

    def unused_folders(self) -> list[str]:
        """List directories of old versions and retired or aborted loads, safe to delete while no job is running."""
        return [
            self._location(table, f"{kind}={stamp}")
            for (table, kind), stamps in self._written_folders().items()
            for stamp in sorted(set(stamps) - set(self.stamps(table)))
        ]

    def _location(self, table: str, *subpaths: str) -> str:
        return "/".join([self.root, *table.split("."), *subpaths])

    def _publish(
        self, table: str, kind: str, schema: StructType, stamps: list[str]
    ) -> None:
        if kind == LOAD_COLUMN:
            self.create_table(table, schema)
            self.catalog.add_partitions(table, LOAD_COLUMN, stamps)
            self._appends[table] += stamps
        else:
            self.catalog.point_at(
                table, schema, self._location(table, f"{kind}={stamps[-1]}")
            )
            self._versions[table] = stamps[-1]

    def _retire(self, table: str, stamp: str) -> None:
        self.catalog.drop_partition(table, LOAD_COLUMN, stamp)
        self._appends[table] = [
            other for other in self._appends[table] if other != stamp
        ]

    def _written_folders(self) -> dict[tuple[str, str], list[str]]:
        stamps: dict[tuple[str, str], list[str]] = {}
        for path in self._folder.glob("*/*/*=*"):
            layer, table, kind, stamp = re.split("[/=]", path)
            stamps.setdefault((f"{layer}.{table}", kind), []).append(stamp)
        return stamps

    def _register_finished_loads(self) -> None:
        for (table, kind), written_stamps in self._written_folders().items():
            if stamps := sorted(set(written_stamps) & set(self._finished.values())):
                schema = self.spark.read.parquet(
                    self._location(table, f"{kind}={stamps[-1]}")
                ).schema
                self._publish(table, kind, schema, stamps)
        for path in self._folder.glob("_retired/*"):
            stamp, old_stamp, table = path.removeprefix("_retired/").split(".", 2)
            if stamp in self._finished.values():
                self._retire(table, old_stamp)


def _next_stamp(stamps: Iterable[str]) -> str:
    """Generate a stamp that sorts after the given stamps and is unique across attempts."""
    sequence_number = int(max(stamps, default="0").partition("-")[0]) + 1
    return f"{sequence_number:010d}-{uuid4().hex[:12]}"
