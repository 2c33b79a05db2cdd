"""Substring deduplication: remove every byte covered by a long substring that also occurs earlier in the corpus.

The corpus is too large for one task to index, so it is sharded by content. The anchor (minimizer) of a
``min_bytes`` window is the minimum hash of its short substrings, so equal windows have equal anchors.
Adjacent windows with the same anchor form a segment. Segments whose anchor occurs more than once are shuffled
by anchor and processed in blocks: the earliest segment per anchor goes into a run-length index, later
segments are checked against it using matching statistics, and those with unmatched windows get a second index.

Hot anchors are salted into slices. The first occurrence of each window in a slice is reprocessed with
the hash of the whole window as its anchor, until no slices remain. The result is always exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    isnull,
    length,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from chalkline.llm.arrays import (
    slice_by_size,
    flatten,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_binary,
    find_true_runs,
    pack_byte_windows,
)
from chalkline.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    pack_metadata_columns,
    restore_document_columns,
    text_bytes,
)
from chalkline.llm.run_index import MAX_SYMBOLS, RunLengthIndex
from chalkline.llm.skew import with_slice_counts
from chalkline.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    map_values,
    split_batches,
    materialize_and_clean_shuffle,
    rebatch_by_key,
)
from chalkline.operators.lineage import union_all

MIN_BYTES = 100
ANCHOR_BYTES = 28
SEGMENT_WINDOWS = 74
BLOCK_SEGMENTS = 12_000

# Bytes of text hashed at a time, small enough to keep the arrays in the CPU cache.
_HASH_CHUNK_SIZE = 2**16

# A passage is a substring of a document's text, starting at byte offset ``origin``.
_PASSAGE_KEY = [*DOCUMENT_KEY, "origin"]


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_segments: int = BLOCK_SEGMENTS
) -> DataFrame:
    """Return the document key, ``start`` and ``end`` of byte ranges covering all repeats. Ranges may overlap.

    A substring of ``min_bytes`` is a repeat if it also occurs in an earlier document or earlier in the same one.
    """
    block_segments = min(block_segments, MAX_SYMBOLS // (min_bytes + SEGMENT_WINDOWS))
    if min_bytes < 1 or block_segments < 8:
        raise ValueError(
            "A repeat needs at least one byte, and an index room for at least eight segments."
        )
    match = partial(_match_blocks, window=min_bytes, block_segments=block_segments)
    passages = docs.select(*key_columns(), lit(0).alias("origin"), text_bytes())
    anchor_bytes = min(ANCHOR_BYTES, (min_bytes + 1) // 2)
    span_dfs = []
    while True:
        segments = _find_candidate_segments(
            passages, min_bytes, anchor_bytes, block_segments // 4
        )
        blocks = segments.repartition("shard").sortWithinPartitions("shard")
        spans = materialize_and_clean_shuffle(
            map_partitions(
                blocks,
                match,
                "place long, variant long, start int, end int, text binary",
            )
        )
        span_dfs.append(spans.filter("text IS NULL").drop("text"))
        passages = spans.filter("text IS NOT NULL").select(
            *DOCUMENT_KEY, col("start").alias("origin"), "text"
        )
        if passages.isEmpty():
            return union_all(span_dfs)
        anchor_bytes = min_bytes


def repeat_report(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_segments: int = BLOCK_SEGMENTS
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_removed, n_spans, kept)`` for each row; ``kept`` holds the remaining bytes.

    ``n_spans`` counts the removed spans after merging. Nothing is removed from null, empty or short texts.
    See ``chalkline.llm.documents`` for null ids and other edge cases.
    """
    df = docs.select(
        *key_columns(),
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        text_bytes(),
    )
    deduplicated = _remove_repeated_spans(
        df, find_repeated_spans(docs, min_bytes, block_segments), whole_characters=False
    )
    return deduplicated.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept")


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove repeated substrings and drop any documents that become empty.

    A character is removed if any of its bytes is. Texts without repeats, including nulls, are unchanged.
    """
    df = docs.select(
        *key_columns(),
        pack_metadata_columns(docs),
        isnull("text").alias("missing"),
        text_bytes(),
    )
    deduplicated = _remove_repeated_spans(
        df, find_repeated_spans(docs, min_bytes), whole_characters=True
    )
    text = when(~col("missing"), col("kept").cast("string"))
    return restore_document_columns(
        deduplicated.filter("n_removed = 0 OR length(kept) > 0"),
        docs,
        text,
        edited=True,
    )


def _find_candidate_segments(
    passages: DataFrame, window: int, anchor_bytes: int, slice_rows: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once, with their bytes. ``slice`` is 0 unless the anchor is hot."""
    expand = partial(
        map_partitions,
        work=partial(_compute_anchors, window=window, anchor_bytes=anchor_bytes),
        schema="place long, variant long, origin int, anchor long, start int, size int",
    )
    anchors = with_slice_counts(passages, _PASSAGE_KEY, expand, "anchor", slice_rows)
    salt = when(
        col("slices") > 1, pmod(F.hash(*DOCUMENT_KEY, "start"), col("slices")) + 1
    ).otherwise(0)
    salted = anchors.withColumn("slice", salt).selectExpr(
        *_PASSAGE_KEY, "anchor ^ slice AS shard", "slice", "start", "size"
    )
    counted = salted.withColumn("peers", count("*").over(Window.partitionBy("shard")))
    candidates = materialize_and_clean_shuffle(
        counted.filter("peers > 1 OR slice > 0").drop("peers")
    )

    segment_set = collect_set(struct("shard", "slice", "start", "size")).alias("wanted")
    joined = passages.join(
        candidates.repartition(*DOCUMENT_KEY).groupBy(_PASSAGE_KEY).agg(segment_set),
        _PASSAGE_KEY,
    )
    ranked = joined.withColumn(
        "copy", row_number().over(Window.partitionBy(_PASSAGE_KEY).orderBy("origin"))
    )
    schema = "place long, variant long, shard long, slice int, start int, text binary"
    return map_partitions(ranked.filter("copy = 1"), _extract_segments, schema)


def _remove_repeated_spans(
    df: DataFrame, spans: DataFrame, whole_characters: bool
) -> DataFrame:
    spans_by_doc = (
        spans.repartition(*DOCUMENT_KEY)
        .groupBy(DOCUMENT_KEY)
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )
    remove = partial(_remove_spans, whole_characters=whole_characters)
    schema = "n_removed long, n_spans long, kept binary"
    return map_values(
        df.join(spans_by_doc, DOCUMENT_KEY, "left").drop(*DOCUMENT_KEY),
        "text",
        remove,
        schema,
        also=["spans"],
    )


def _compute_anchors(
    batches: Batches, window: int, anchor_bytes: int
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        data, offsets = flatten(batch["text"])
        if len(data) < window:
            continue
        changes, anchors, exits = _find_anchor_changes(data, window, anchor_bytes)
        # Windows starting at or after ``limits`` cross into the next passage.
        limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        bounds = np.concatenate([changes, offsets, limits])
        # An anchor that persists after its substring exits the window occurs twice. Split there so it is counted twice.
        bounds = np.sort(
            np.concatenate(
                [bounds, np.append(exits, 0)[np.searchsorted(exits, bounds, "right")]]
            )
        )
        bounds = bounds[run_start_mask(bounds)]
        run_starts, run_ends = bounds[:-1], bounds[1:]
        passage_idx = np.searchsorted(offsets, run_starts, "right") - 1

        segment_counts = np.where(
            run_starts < limits[passage_idx],
            -((run_starts - run_ends) // SEGMENT_WINDOWS),
            0,
        )
        starts = (
            np.repeat(run_starts, segment_counts)
            + concat_ranges(0, segment_counts) * SEGMENT_WINDOWS
        )
        sizes = (
            np.minimum(np.repeat(run_ends, segment_counts) - starts, SEGMENT_WINDOWS)
            + window
            - 1
        )
        passage_idx = np.repeat(passage_idx, segment_counts)
        place, variant, origin = (
            batch[name].to_numpy()[passage_idx] for name in _PASSAGE_KEY
        )
        anchor = anchors[np.searchsorted(changes, starts, "right") - 1]
        yield place, variant, origin, anchor, starts - offsets[
            passage_idx
        ] + origin, sizes


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the offsets where the anchor changes, the new anchors, and the offsets where one exits the window."""
    positions, anchors, exits = [], [], []
    for start in range(0, len(data) - window + 1, _HASH_CHUNK_SIZE):
        chunk = data[start : start + _HASH_CHUNK_SIZE + window - 1]
        width = min(anchor_bytes, 8)
        hashes = pack_byte_windows(chunk)[: len(chunk) - width + 1] << np.uint64(
            64 - 8 * width
        )
        while (step := min(width, anchor_bytes - width)) > 0:
            hashes = mix64(hashes[:-step]) + hashes[step:]
            width = width + step
        hashes = mix64(hashes)
        minimizers, width = hashes, 1
        while (step := min(width, window - anchor_bytes + 1 - width)) > 0:
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        changes = np.flatnonzero(run_start_mask(minimizers))
        positions.append(start + changes)
        anchors.append(minimizers[changes])
        exits.append(
            start + 1 + np.flatnonzero(hashes[: len(minimizers)] == minimizers)
        )
    positions = np.concatenate(positions)
    anchors = np.concatenate(anchors)
    return (
        positions[run_start_mask(anchors)],
        anchors[run_start_mask(anchors)].view(np.int64),
        np.concatenate(exits),
    )


def _extract_segments(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        data, offsets = flatten(batch["text"])
        passage_idx = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
        shard, salt, start, size = (
            column.to_numpy() for column in batch["wanted"].flatten().flatten()
        )
        place, variant, origin = (
            batch[name].to_numpy()[passage_idx] for name in _PASSAGE_KEY
        )
        data_start = offsets[passage_idx] + start - origin
        yield place, variant, shard, salt, start, _extract_substrings(
            data, data_start, data_start + size
        )


def _match_blocks(
    batches: Batches, window: int, block_segments: int
) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "shard"):
        bounds = np.append(
            np.flatnonzero(run_start_mask(batch["shard"].to_numpy())), len(batch)
        )
        # Balance the block sizes, since a small block takes as many streaming steps as a large one.
        target_size = min(
            len(batch) // -(-len(batch) // block_segments) + block_segments // 8,
            block_segments,
        )
        for shards in slice_by_size(np.diff(bounds), target_size):
            rows = batch[bounds[shards.start] : bounds[shards.stop]]
            for start in range(0, len(rows), block_segments):
                yield from _match_block(
                    rows[start : start + block_segments],
                    window,
                    is_whole=len(rows) <= block_segments,
                )


def _match_block(
    block: pa.RecordBatch, window: int, is_whole: bool
) -> Iterator[Columns]:
    """Yield a block's repeats as spans with null text, then its unresolved windows as spans with text."""
    place, variant, shard, salt, start = (
        column.to_numpy() for column in block.drop_columns("text").columns
    )
    order = np.lexsort((start, variant, place, shard ^ salt))
    texts = block["text"].take(order)
    data, offsets = flatten(texts)
    sizes = np.diff(offsets)
    is_window_start = concat_ranges(-sizes, sizes) <= -window

    is_earliest = run_start_mask((shard ^ salt)[order])
    index = RunLengthIndex(texts.filter(is_earliest))
    is_repeat = np.empty(len(data), bool)
    is_repeat[np.repeat(is_earliest, sizes)] = index.earlier_repeats(window)
    is_repeat[np.repeat(~is_earliest, sizes)] = (
        index.matching_statistics(texts.filter(~is_earliest)) >= window
    )

    # A window missing from the earliest segments can only have occurred earlier in a segment with unmatched windows.
    has_unmatched = ~is_earliest & np.logical_or.reduceat(
        is_window_start & ~is_repeat, offsets[:-1]
    )
    if has_unmatched.any():
        is_repeat[np.repeat(has_unmatched, sizes)] |= RunLengthIndex(
            texts.filter(has_unmatched)
        ).earlier_repeats(window)

    is_unresolved = (
        is_window_start
        & ~is_repeat
        & np.repeat((salt[order] > 0) | (not is_whole), sizes)
    )
    for mask, include_text in ((is_repeat, False), (is_unresolved, True)):
        span_starts, span_ends = find_true_runs(mask, offsets)
        span_ends += window - 1
        segment_idx = np.searchsorted(offsets, span_starts, "right") - 1
        row_idx = order[segment_idx]
        shift = start[row_idx] - offsets[segment_idx]
        text = (
            _extract_substrings(data, span_starts, span_ends)
            if include_text
            else pa.nulls(len(row_idx))
        )
        yield place[row_idx], variant[
            row_idx
        ], span_starts + shift, span_ends + shift, text


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    text = data.tobytes()
    return [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> Columns:
    data, offsets = flatten(texts)
    doc_offsets = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0))
    # Sorting starts and ends independently changes how they pair up, but the spans still cover the same bytes.
    starts, ends = (
        np.sort(doc_offsets + column.to_numpy()) for column in spans.flatten().flatten()
    )
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]

    is_new_span = run_start_mask(doc_idx) | (starts > np.roll(ends, 1))
    doc_idx = doc_idx[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    n_removed = np.bincount(doc_idx, ends - starts, len(texts)).astype(np.int64)
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    remaining_bytes = data[
        np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    ]
    return (
        n_removed,
        np.bincount(doc_idx, minlength=len(texts)),
        to_binary(remaining_bytes, offsets - lengths_to_offsets(n_removed)),
    )
