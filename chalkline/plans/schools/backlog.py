"""Incremental processing of raw batches that have not yet been loaded into a target table."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from chalkline.sources.warehouse import Warehouse

# Every load scans the raw table, so the number of batches per load doubles up to a cap. A large backlog
# then needs few scans, and an interrupted run loses at most about as many batches as it has already committed.
FIRST_LOAD_BATCHES = 4
MAX_LOAD_BATCHES = 1024


def iter_pending_batches(
    warehouse: Warehouse, ledger: str, raw_df: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield ``(raw rows, ledger entries)`` for each chunk of batches not yet recorded in the ledger.

    The caller must append the entries to the ledger in the same load as the processed rows. Batches are
    selected by id rather than timestamp, so late-arriving batches are still processed. If there has never
    been a batch, one empty load is yielded so that the tables are created.
    """
    pending = raw_df.groupBy("batch_id").agg(F.min("extracted_at").alias("started_at"))
    if warehouse.has(ledger):
        pending = pending.join(warehouse.read(ledger), "batch_id", "anti")
    pending_ids = (
        batch.batch_id
        for batch in pending.orderBy("started_at", "batch_id").toLocalIterator()
    )
    chunk_size = FIRST_LOAD_BATCHES
    while batch_ids := list(islice(pending_ids, chunk_size)):
        yield _prepare_batch_load(raw_df, batch_ids)
        chunk_size = min(2 * chunk_size, MAX_LOAD_BATCHES)
    if not warehouse.has(ledger):
        yield _prepare_batch_load(raw_df, [])


def _prepare_batch_load(
    raw_df: DataFrame, batch_ids: list[str]
) -> tuple[DataFrame, DataFrame]:
    entries = raw_df.sparkSession.tvf.explode(
        lit(batch_ids).cast("array<string>")
    ).toDF("batch_id")
    return raw_df.filter(col("batch_id").isin(batch_ids)), entries.withColumn(
        "loaded_at", current_timestamp()
    )
