"""Byte-level byte-pair encoding (BPE) from a rank file, vectorized over all pre-tokenized pieces in a batch.

Pieces are bucketed by length into the rows of a padded matrix. On each iteration, every row merges
its leftmost lowest-ranked pair, shifts the remaining tokens left and looks up the two new pairs in
a hash table. Rows with no merges left are removed from the matrix.
"""

import heapq
from base64 import b64decode
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from chalkline.llm.arrays import (
    slice_by_size,
    flatten,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from chalkline.llm.tasks import map_values
from chalkline.llm.tokens import TOKEN_ID_DTYPE, Encoder

# The pre-tokenization pattern that common byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merging a row is quadratic in its width, so longer pieces use an equivalent heap-based algorithm.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
MATRIX_CELLS = 2**18

# Sentinel used both as row padding and as the rank of a pair that cannot be merged.
_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Linear-probing hash table that maps token pairs to merged tokens, with vectorized lookups."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._bits = (4 * len(merged) + 1).bit_length()
        keys = _pack_pair_keys(left, right)
        home_slots = self._homes(keys)
        order = np.argsort(home_slots)
        # Insert keys in home slot order. On a collision, a key takes the slot after the previous key.
        positions = np.arange(len(keys))
        slots = np.maximum.accumulate(home_slots[order] - positions) + positions
        capacity = max(2**self._bits, slots.max(initial=0) + 1) + 1
        self._keys = np.full(capacity, -1)
        self._merged = np.full(capacity, _NO_MERGE, np.int32)
        self._keys[slots], self._merged[slots] = keys[order], merged[order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, which is also the ID of the merged token."""
        keys = _pack_pair_keys(left, right).ravel()
        slots = self._homes(keys)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys >= 0)]
            slots[pending] += 1
        return self._merged[slots].reshape(left.shape)

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)


class BytePairCodec(Encoder):
    """BPE encoder and decoder built from a token-to-rank mapping, which must include all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.vocabulary_size = max(ranks.values()) + 1

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        """Load a codec from a file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({b64decode(token): int(rank) for token, rank in lines})

    def encode_words(self, words: list[str]) -> pa.Array:
        pieces_by_word = list(map(regex.compile(SPLIT_PATTERN).findall, words))
        pieces = [
            piece.encode() for word_pieces in pieces_by_word for piece in word_pieces
        ]
        data, offsets = flatten(pa.array(pieces, pa.large_binary()))
        starts, lengths = offsets[:-1], np.diff(offsets)

        # Each piece's tokens are written at the start of its byte range, and the rest is padded.
        tokens = self._byte_ids[data]
        piece_ids = np.array(
            [self._ranks.get(piece, _NO_MERGE) for piece in pieces], np.int32
        )
        is_token = piece_ids != _NO_MERGE
        tokens[np.repeat(is_token, lengths)] = _NO_MERGE
        tokens[starts[is_token]] = piece_ids[is_token]

        buckets = np.where(is_token, -1, np.searchsorted(BUCKET_WIDTHS, lengths))
        for bucket, width in enumerate(BUCKET_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            for chunk in slice_by_size(
                np.full(len(piece_indices), width), MATRIX_CELLS
            ):
                positions = concat_ranges(
                    starts[piece_indices[chunk]], lengths[piece_indices[chunk]]
                )
                token_mask = np.arange(width) < lengths[piece_indices[chunk], None]
                matrix = np.full(token_mask.shape, _NO_MERGE, np.int32)
                matrix[token_mask] = tokens[positions]
                tokens[positions] = self._merge_rows(matrix)[token_mask]
        for index in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            tokens[offsets[index] : offsets[index + 1]] = self._merge_long(
                pieces[index]
            )

        non_padding = tokens != _NO_MERGE
        word_offsets = offsets[
            lengths_to_offsets([len(word_pieces) for word_pieces in pieces_by_word])
        ]
        return to_binary(
            tokens[non_padding].astype(TOKEN_ID_DTYPE),
            lengths_to_offsets(non_padding)[word_offsets],
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each token ID sequence to bytes. Raise ``IndexError`` for an out-of-vocabulary ID."""
        id_bytes, offsets = flatten(ids)
        token_bytes = self._spellings.take(pa.array(id_bytes.view(TOKEN_ID_DTYPE)))
        if token_bytes.null_count:
            raise IndexError("An id is not in the vocabulary.")
        data, token_offsets = flatten(token_bytes)
        return to_binary(data, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize])

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        merged = np.full_like(tokens, _NO_MERGE)
        row_ids = np.arange(len(tokens))
        # Pad one column on each side so that every pair has two neighbours.
        tokens = np.pad(tokens, ((0, 0), (1, 1)), constant_values=_NO_MERGE)
        ranks = self._pairs.ranks(tokens[:, :-1], tokens[:, 1:])
        while True:
            cols = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(cols)), cols]
            active = min_ranks != _NO_MERGE
            merged[row_ids[~active], : tokens.shape[1] - 2] = tokens[~active, 1:-1]
            if not active.any():
                return merged
            row_ids = row_ids[active]
            cols = cols[active]
            min_ranks = min_ranks[active]
            rows = np.arange(active.sum())
            tokens = _drop_cell_per_row(tokens[active], cols)
            ranks = _drop_cell_per_row(ranks[active], cols)
            tokens[rows, cols] = min_ranks
            ranks[rows, cols - 1] = self._pairs.ranks(tokens[rows, cols - 1], min_ranks)
            ranks[rows, cols] = self._pairs.ranks(min_ranks, tokens[rows, cols + 1])

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge an oversized piece using a heap. Return the token ID starting at each byte, or padding."""
        size = len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and ends[start] < size:
                end = ends[ends[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if 0 < middle < size and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:end]] if end else _NO_MERGE
            for start, end in enumerate(ends)
        ]

    @cached_property
    def _pairs(self) -> MergeTable:
        ranks = self._ranks
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        return MergeTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @cached_property
    def _spellings(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.vocabulary_size)],
            pa.large_binary(),
        )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Replace the ``ids`` column with a binary ``decoded`` column. Null ``ids`` decode to empty bytes.

    Other columns are preserved, except that an existing ``decoded`` column is overwritten.
    """
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)
    input_df = encoded_df.drop("decoded").withColumn("ids", coalesce("ids", lit(b"")))
    return map_values(
        input_df,
        "ids",
        lambda ids: [broadcast_codec.value.decode(ids)],
        "decoded binary",
    )


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_cell_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the matrix with the cell at ``columns[i]`` removed from each row ``i``."""
    return np.where(
        np.arange(matrix.shape[1] - 1) < columns[:, None], matrix[:, :-1], matrix[:, 1:]
    )
