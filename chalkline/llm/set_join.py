"""Candidate filters for an exact Jaccard similarity join, applied to the posting lists of one task.

Sets are sorted by a global token order. Similar sets must pass the prefix, length and positional filters:
they share a prefix token, have similar sizes, and have enough tokens after the first shared one (Xiao et al., 2008).
The Hamming distance of their parity bitmaps is at most the size of their symmetric difference (Sandes et al., 2020).
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from chalkline.llm.arrays import (
    slice_by_size,
    flatten,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_binary,
)

# Bitmap widths in 64-bit words. Each set uses the narrowest with at least one bit per token, or else the widest.
BITMAP_WORDS = np.array([1, 2, 4, 8, 16, 32])

PAIR_BATCH_SIZE = 2**17
_INITIAL_STRIDE = 32


def compute_prefix_sizes(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix length of each set that guarantees a shared token with any similar set."""
    return sizes + -sizes * threshold.numerator // threshold.denominator + 1


def build_parity_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a bitmap for each set by flipping one bit per token."""
    widths = BITMAP_WORDS[np.searchsorted(64 * BITMAP_WORDS[:-1], sizes)]
    offsets = lengths_to_offsets(widths)
    word_idx = np.repeat(offsets[:-1], sizes) + (
        tokens.view(np.int64) >> 6 & np.repeat(widths - 1, sizes)
    )
    bitmaps = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(bitmaps, word_idx, np.uint64(1) << (tokens & np.uint64(63)))
    return to_binary(bitmaps, offsets)


@dataclass(frozen=True)
class Postings:
    """Posting list entries, sorted by list and set size.

    ``ranks`` gives the corpus order of their sets. Entries with ``posted`` false can probe but are never matched.
    """

    lists: np.ndarray
    sizes: np.ndarray
    positions: np.ndarray
    ranks: np.ndarray
    bitmaps: pa.Array
    posted: np.ndarray

    def candidates(
        self, probes: np.ndarray, threshold: Fraction, quota: int
    ) -> tuple[np.ndarray, ...]:
        """Return the (probe, earlier entry) pairs that pass all filters, and the probes that exceeded the quota.

        Each probe is capped at ``quota`` pairs, so a posting list of near-duplicates takes linear time.
        """
        starts, ends = self._fitting_sizes(probes, threshold)
        match_counts = np.zeros(len(self.sizes), np.int64)
        later_chunks = [probes[:0]]
        earlier_chunks = [probes[:0]]
        stride = _INITIAL_STRIDE
        while len(probes):
            counts = np.minimum(ends - starts, stride)
            for batch in slice_by_size(counts, PAIR_BATCH_SIZE):
                pairs = np.repeat(probes[batch], counts[batch]), concat_ranges(
                    starts[batch], counts[batch]
                )
                later, earlier = self._filter(*pairs, threshold)
                within_quota = (
                    match_counts[later]
                    + np.arange(len(later))
                    - np.searchsorted(later, later)
                    < quota
                )
                np.add.at(match_counts, later, 1)
                later_chunks.append(later[within_quota])
                earlier_chunks.append(earlier[within_quota])
            active = (starts + stride < ends) & (match_counts[probes] <= quota)
            probes = probes[active]
            starts = starts[active] + stride
            ends = ends[active]
            stride = 2 * stride
        return (
            np.concatenate(later_chunks),
            np.concatenate(earlier_chunks),
            np.flatnonzero(match_counts > quota),
        )

    def _fitting_sizes(
        self, probes: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of each probe's posting list that passes the length and probe-side positional filters."""
        num, denom = threshold.as_integer_ratio()
        sizes = self.sizes[probes]
        list_keys = np.cumsum(run_start_mask(self.lists)) << 32
        min_sizes = -(-sizes * num // denom)
        max_sizes = np.minimum(
            (sizes - self.positions[probes]) * (num + denom) // num - sizes, 2**32 - 1
        )
        keys = list_keys + self.sizes
        starts = np.searchsorted(keys, list_keys[probes] + min_sizes)
        return starts, np.maximum(
            np.searchsorted(keys, list_keys[probes] + max_sizes, "right"), starts
        )

    def _filter(
        self, later: np.ndarray, earlier: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        num, denom = threshold.as_integer_ratio()
        sizes = self.sizes[earlier]
        total_sizes = self.sizes[later] + sizes
        passes_positional = (sizes - self.positions[earlier]) * (
            num + denom
        ) >= total_sizes * num
        eligible = np.flatnonzero(
            passes_positional
            & self.posted[earlier]
            & (self.ranks[earlier] < self.ranks[later])
        )
        later = later[eligible]
        earlier = earlier[eligible]
        total_sizes = total_sizes[eligible]
        passes_bitmap = self._differing_bits(later, earlier) * (
            denom + num
        ) <= total_sizes * (denom - num)
        return later[passes_bitmap], earlier[passes_bitmap]

    def _differing_bits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Hamming distance of each bitmap pair, XOR-folding the wider bitmap to the narrower width."""
        data, offsets = flatten(self.bitmaps)
        words = data.view(np.uint64)
        starts = offsets // 8
        widths = np.diff(offsets) // 8
        min_widths = np.minimum(widths[left], widths[right])
        distances = np.zeros(len(left), np.int64)
        for width in BITMAP_WORDS[BITMAP_WORDS <= min_widths.max(initial=0)]:
            pairs = np.flatnonzero(min_widths == width)
            word_offsets = np.arange(width)[:, None]
            diff_bits = (
                words[starts[left[pairs]] + word_offsets]
                ^ words[starts[right[pairs]] + word_offsets]
            )
            for side in (left[pairs], right[pairs]):
                for fold_offset in range(width, widths[side].max(initial=0), width):
                    wider = np.flatnonzero(widths[side] > fold_offset)
                    diff_bits[:, wider] ^= words[
                        starts[side[wider]] + fold_offset + word_offsets
                    ]
            distances[pairs] = np.bitwise_count(diff_bits).sum(axis=0)
        return distances
