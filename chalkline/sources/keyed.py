"""Merge-on-read upserts using a base table, a change table and a view over both. Cost scales with the change size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from chalkline.operators.joins import skew_safe_join
from chalkline.operators.lineage import cached
from chalkline.sources.warehouse import LOAD_COLUMN, Warehouse

_CURRENT_ROWS_SQL = """
WITH changes AS (SELECT * FROM {changes} WHERE {load} BETWEEN '{first_stamp}' AND '{last_stamp}'),
     newest AS (SELECT {keys}, max({load}) AS {load} FROM changes GROUP BY {keys})
SELECT * FROM {base} AS stored LEFT ANTI JOIN newest ON {same_key}
UNION ALL
SELECT * EXCEPT ({load}) FROM changes AS stored LEFT SEMI JOIN newest ON {same_key} AND stored.{load} = newest.{load}
"""


class KeyedTable:
    """A warehouse table that supports upserts by key without rewriting unchanged rows.

    An upsert appends to ``<table>_changes``. The view ``<table>`` merges the latest change for each key
    with ``<table>_base``. Changes are compacted into the base table after ``fold_after`` change loads.
    A key may have several rows, and key comparison is null-safe.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        keys: Sequence[str],
        fold_after: int = 16,
    ):
        self.warehouse = warehouse
        self.table = table
        self.keys = keys
        self.fold_after = fold_after
        self._base = f"{table}_base"
        self._changes = f"{table}_changes"
        # The previous run may have stopped between committing a change and updating the view.
        if self.exists():
            self._publish()

    def exists(self) -> bool:
        """Return whether the base table exists."""
        return self.warehouse.has(self._base)

    def stamp(self) -> str:
        """Return the stamp of the table's latest load, or an empty string if there is none."""
        return max(
            [*self.warehouse.stamps(self._base), *self.warehouse.stamps(self._changes)],
            default="",
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.warehouse.load(replace={self._base: df})
        self._publish()

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later upserts."""
        return self.warehouse.spark.sql(self._query())

    def upsert(
        self,
        df: DataFrame,
        load_id: str | None = None,
        also: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Upsert ``df`` by key, and append to the tables in ``also`` in the same load."""
        if self.exists():
            self.warehouse.load(load_id, append={self._changes: df, **(also or {})})
        else:
            self.warehouse.load(load_id, replace={self._base: df}, append=also)
        if len(self._unfolded()) >= self.fold_after:
            self.warehouse.load(
                replace={self._base: self.read().sortWithinPartitions(*self.keys)}
            )
        self._publish()

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        load_id: str | None = None,
        also: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Combine incoming and existing rows and upsert the result; ``combine`` must return one row per key."""
        if not self.exists():
            self.upsert(combine(df), load_id, also)
            return
        with cached(combine(df)) as incoming:
            existing = skew_safe_join(
                self.read(),
                incoming.select(*self.keys),
                self.keys,
                "semi",
                nulls_match=True,
            )
            self.upsert(combine(incoming.unionByName(existing)), load_id, also)

    def last_change(self) -> DataFrame:
        """Return the rows written by the latest upsert, excluding the initial load."""
        prior_stamps = self.warehouse.stamps(self._changes)[:-1]
        return self.warehouse.read_loads(
            self._changes, after=max(prior_stamps, default="")
        ).drop(LOAD_COLUMN)

    def _publish(self) -> None:
        self.warehouse.catalog.publish_view(self.table, self._query())

    def _unfolded(self) -> list[str]:
        base_stamp = self.warehouse.stamps(self._base)[-1]
        return [
            stamp
            for stamp in self.warehouse.stamps(self._changes)
            if stamp > base_stamp
        ]

    def _query(self) -> str:
        base = self.warehouse.catalog.name(self._base)
        uncompacted_stamps = self._unfolded()
        if not uncompacted_stamps:
            return f"SELECT * FROM {base}"
        return _CURRENT_ROWS_SQL.format(
            base=base,
            changes=self.warehouse.catalog.name(self._changes),
            load=LOAD_COLUMN,
            first_stamp=uncompacted_stamps[0],
            last_stamp=uncompacted_stamps[-1],
            keys=", ".join(self.keys),
            same_key=" AND ".join(
                f"stored.{key} <=> newest.{key}" for key in self.keys
            ),
        )
