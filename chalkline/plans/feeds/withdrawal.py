"""Roll back staging rows that were loaded from bad files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from chalkline.operators.joins import skew_safe_join
from chalkline.operators.lineage import materialize, union_all
from chalkline.plans.feeds.records import FEEDS, Feed
from chalkline.sources.warehouse import LOAD_COLUMN, Warehouse

WITHDRAWN_FILES = "staging.withdrawn_files"


def get_withdrawn_table_name(feed: Feed) -> str:
    """Return the quarantine table for rows withdrawn from a feed's staging table."""
    return f"quarantine.{feed.name}_withdrawn"


def withdraw_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Atomically move the rows loaded from the given files, matched on ``path``, from staging to quarantine.

    Only the loads containing those rows are rewritten. The files stay in the load history, so they
    are never reloaded. The operation is idempotent.
    """
    loaded_files = union_all(
        warehouse.read(feed.history).select("path", "feed") for feed in FEEDS
    )
    files_to_withdraw = loaded_files.join(files, "path", "semi")
    if warehouse.has(WITHDRAWN_FILES):
        files_to_withdraw = files_to_withdraw.join(
            warehouse.read(WITHDRAWN_FILES), "path", "anti"
        )
    files_to_withdraw = materialize(files_to_withdraw)
    if warehouse.has(WITHDRAWN_FILES) and files_to_withdraw.isEmpty():
        return

    paths = files_to_withdraw.select("path")
    append = {
        WITHDRAWN_FILES: files_to_withdraw.withColumn(
            "withdrawn_at", current_timestamp()
        )
    }
    retire = {}
    for feed in FEEDS:
        staged_rows = warehouse.read_loads(feed.table)
        affected_loads = skew_safe_join(
            staged_rows.select("path", LOAD_COLUMN).distinct(), paths, ["path"], "semi"
        )
        load_ids = [
            load_id
            for (load_id,) in affected_loads.select(LOAD_COLUMN).distinct().collect()
        ]
        rows_to_rewrite = staged_rows.filter(col(LOAD_COLUMN).isin(load_ids)).drop(
            LOAD_COLUMN
        )
        append[get_withdrawn_table_name(feed)] = skew_safe_join(
            rows_to_rewrite, paths, ["path"], "semi"
        )
        if load_ids:
            append[feed.table], retire[feed.table] = (
                skew_safe_join(rows_to_rewrite, paths, ["path"], "anti"),
                load_ids,
            )
    warehouse.load(append=append, retire=retire)
