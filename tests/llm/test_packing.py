"""Test bin packing against exhaustive search, and check that packed sequences round-trip."""

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chalkline.llm.bin_completion import (
    best_fit_decreasing,
    count_bins,
    lower_bound,
    plan_bins,
)
from chalkline.llm.packing import chunk_documents, pack_chunks, assemble_sequences
from chalkline.llm.queries import packed_pieces
from chalkline.llm.tokens import TOKEN_ID_DTYPE
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)


def count_optimal_bins(lengths, capacity):
    """Return the optimal bin count using bitmask DP, minimizing (bin count, last bin load) for each item subset."""
    best = [(0, capacity)]
    for subset in range(1, 2 ** len(lengths)):
        transitions = (
            (*best[subset ^ 1 << item], length)
            for item, length in enumerate(lengths)
            if subset >> item & 1
        )
        best.append(
            min(
                (bins, load + size) if load + size <= capacity else (bins + 1, size)
                for bins, load, size in transitions
            )
        )
    return best[-1][0]


def count_best_fit_bins(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        remaining_capacities.append(
            (
                capacity
                if best_fit is None
                else remaining_capacities.pop(remaining_capacities.index(best_fit))
            )
            - length
        )
    return len(remaining_capacities)


def split_into_pieces(token_ids, capacity):
    ends = list(range(len(token_ids), 0, -capacity))[::-1]
    return [
        (chunk_index, start, token_ids[start:end])
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def assert_contiguous_packing(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert len(sequence_lengths) <= count_best_fit_bins(
        [row.length for row in rows], capacity
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(4, 11) | st.integers(1, 24), max_size=11))
def test_small_plans_are_optimal(lengths):
    counts = Counter(lengths)
    plan = plan_bins(counts, 24)
    assert (
        Counter(length for pattern, bin_count in plan for length in pattern * bin_count)
        == counts
    )
    assert all(sum(pattern) <= 24 for pattern, _ in plan)
    assert (
        lower_bound(counts, 24) <= count_bins(plan) == count_optimal_bins(lengths, 24)
    )
    assert count_bins(best_fit_decreasing(counts, 24)) == count_best_fit_bins(
        lengths, 24
    )


@pytest.mark.parametrize("copies", [1, 10**9])
def test_bin_completion_uses_fewer_bins_than_best_fit_at_any_scale(copies):
    counts = {
        length: count * copies
        for length, count in {51: 6, 27: 6, 26: 6, 23: 12}.items()
    }
    assert count_bins(plan_bins(counts, 100, search_steps=0)) == 11 * copies
    assert count_bins(plan_bins(counts, 100)) == 9 * copies


def test_packed_sequences_preserve_all_token_ids(spark, encoder, library_ids):
    documents = [
        *make_edge_case_documents(),
        (1, generate_text(1, 8000)),
        *((i, generate_text(i, i)) for i in range(2, 60)),
    ]
    packed_df = pack_chunks(
        chunk_documents(create_documents_df(spark, documents), encoder, 64, end_id=2),
        64,
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    assert_contiguous_packing(rows, 64)
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in rows
    ]
    expected = [
        (doc_id, *chunk)
        for doc_id, text in documents
        for chunk in split_into_pieces([*library_ids(text), 2], 64)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_leaves_empty_chunks_unassigned_and_rejects_oversized_chunks(spark):
    chunks_df = spark.createDataFrame(
        [(3, "a", 9), (None, "b", 9), (0, "c", 9)],
        "length int, number string, offset int",
    )
    assert sort_rows(pack_chunks(chunks_df, 4)) == [
        (0, "c", None, None),
        (3, "a", 0, 0),
        (None, "b", None, None),
    ]
    with pytest.raises(ValueError, match="between 1 and 2"):
        pack_chunks(chunks_df, 2)


def test_sample_corpus(spark, sample_dir, sample, library_ids):
    rows = packed_pieces(spark, sample_dir).collect()
    assert_contiguous_packing(rows, 1024)
    expected = [
        (
            doc_id,
            chunk_index,
            start,
            len(token_ids),
            crc32(np.array(token_ids, TOKEN_ID_DTYPE)),
        )
        for doc_id, text in sample
        for chunk_index, start, token_ids in split_into_pieces(
            [*library_ids(text), 2], 1024
        )
    ]
    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)
