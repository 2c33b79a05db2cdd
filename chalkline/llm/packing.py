"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Chunks of equal length are interchangeable, so a single packing plan for the whole corpus is computed
from its length histogram, which has at most ``capacity`` rows. Spark then numbers the chunks within
each length, and that number determines each chunk's slot in the plan.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    row_number,
    struct,
)

from chalkline.llm.arrays import flatten, lengths_to_offsets, concat_ranges, to_binary
from chalkline.llm.bin_completion import MAX_SEARCH_STEPS, PackingPlan, plan_bins
from chalkline.llm.documents import text_bytes
from chalkline.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    split_batches,
    materialize_and_clean_shuffle,
)
from chalkline.llm.tokens import TOKEN_ID_DTYPE, Encoder

# Broadcast plans with up to this many slot ranges (about 60 MB). Larger plans use a shuffle join.
MAX_BROADCAST_SLOTS = 1_000_000

_SLOT_COLUMNS = [
    "length",
    "first_number",
    "end_number",
    "each",
    "first_sequence",
    "first_offset",
]


def chunk_documents(
    docs: DataFrame, encoder: Encoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into chunks of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. Only a document's first chunk can be shorter than
    ``capacity``. Null or empty text yields a single chunk containing only ``end_id``. Null ids and
    duplicate rows get no special handling, and other columns are ignored.
    """
    chunk_fn = partial(
        _chunk_batches,
        encoder=docs.sparkSession.sparkContext.broadcast(encoder),
        capacity=capacity,
        end_id=end_id,
    )
    texts = docs.select(col("doc_id").cast("long"), text_bytes())
    return map_partitions(
        texts, chunk_fn, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, search_steps: int = MAX_SEARCH_STEPS
) -> DataFrame:
    """Bin-pack rows by ``length``, adding or replacing the zero-based ``sequence_id`` and ``offset`` columns.

    Chunks within a sequence are contiguous. The result never uses more sequences than best-fit
    decreasing. Rows with a null or non-positive length get nulls, and a length greater than
    ``capacity`` raises an error.
    """
    spark = chunks.sparkSession
    lengths = greatest(col("length").cast("long"), lit(0)).alias("length")
    rows = materialize_and_clean_shuffle(
        chunks.drop("sequence_id", "offset").select(lengths, struct("*").alias("row"))
    )
    length_counts = dict(
        rows.filter("length > 0")
        .groupBy("length")
        .count()
        .limit(capacity + 1)
        .collect()
    )
    slot_ranges = _build_slot_ranges(plan_bins(length_counts, capacity, search_steps))

    slots = spark.createDataFrame(slot_ranges).withColumnRenamed(
        "length", "slot_length"
    )
    join_condition = expr(
        "length = slot_length AND number >= first_number AND number < end_number"
    )
    if len(slot_ranges) <= MAX_BROADCAST_SLOTS:
        slots = broadcast(slots)
    assigned = _number_by_length(rows).join(slots, join_condition, "left")
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (number - first_number) DIV each AS sequence_id",
        "first_offset + (number - first_number) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, plus chunk ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _chunk_batches(
    batches: Batches, encoder: Broadcast, capacity: int, end_id: int
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        id_bytes, offsets = flatten(encoder.value.encode(batch["text"], end_id))
        token_counts = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
        chunk_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_indices = concat_ranges(0, chunk_counts)
        ends = (
            token_counts[doc_indices]
            - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        ids = to_binary(
            id_bytes.view(TOKEN_ID_DTYPE), lengths_to_offsets(ends - starts)
        )
        yield batch["doc_id"].take(
            doc_indices
        ), chunk_indices, starts, ends - starts, ids


def _number_by_length(rows: DataFrame) -> DataFrame:
    """Number materialized rows from 0 within each length, windowing by file to avoid skew on frequent lengths."""
    rows = rows.selectExpr(
        "*", "_metadata.file_name AS file", "_metadata.row_index AS position"
    )
    cumulative_window = Window.partitionBy("length").orderBy("file")
    file_offsets = rows.groupBy("length", "file").count()
    file_offsets = file_offsets.select(
        "length",
        "file",
        (F.sum("count").over(cumulative_window) - col("count")).alias("base"),
    )
    file_row_number = row_number().over(
        Window.partitionBy("length", "file").orderBy("position")
    )
    return rows.join(file_offsets, ["length", "file"]).withColumn(
        "number", col("base") + file_row_number - 1
    )


def _build_slot_ranges(plan: PackingPlan) -> pa.Table:
    """Return the range of chunk numbers for every packing pattern and length, with ``each`` chunks per sequence."""
    slot_ranges = []
    next_number = Counter()
    sequence_id = 0
    for pattern, num_bins in plan:
        offset = 0
        for length, per_bin in Counter(pattern).items():
            slot_ranges.append(
                (
                    length,
                    next_number[length],
                    next_number[length] + per_bin * num_bins,
                    per_bin,
                    sequence_id,
                    offset,
                )
            )
            next_number[length] += per_bin * num_bins
            offset += per_bin * length
        sequence_id += num_bins
    return pa.table(
        list(np.array(slot_ranges, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
