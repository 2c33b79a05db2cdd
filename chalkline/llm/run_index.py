"""A run-length compressed Burrows-Wheeler index (r-index) of a set of strings (Gagie, Navarro and Prezza, 2018).

The suffix array is sampled only at the first and last row of each BWT run. These samples are enough
to stream matching statistics (Bannai, Gagie and I, 2020) and to find repeats within the indexed
strings. The longest common prefix (LCP) of two suffixes is computed directly from the text.
"""

import numpy as np
import pyarrow as pa

from chalkline.llm.arrays import (
    flatten,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    pack_byte_windows,
)

_SEPARATOR = 256

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = 2**21


class RunLengthIndex:
    """An index of one or more byte strings, limited to ``MAX_SYMBOLS`` bytes and separators in total."""

    def __init__(self, strings: pa.Array):
        data, offsets = flatten(strings)
        text = np.insert(data, offsets[1:], 0)
        if len(text) > MAX_SYMBOLS:
            raise ValueError(f"An index holds at most {MAX_SYMBOLS} symbols.")
        separators = offsets[1:] + np.arange(len(strings))
        self._words = pack_byte_windows(text)
        self._to_end = (
            np.repeat(separators, np.diff(offsets) + 1) - np.arange(len(text))
        ).astype(np.int32)

        suffix_array = _build_suffix_array(text, self._to_end)
        symbols = text.astype(np.int16)
        symbols[separators] = _SEPARATOR
        bwt = symbols[suffix_array - 1]
        # Separators are treated as distinct symbols, so each one forms its own run.
        is_run_start = run_start_mask(bwt) | (bwt == _SEPARATOR)
        self._run_rows = np.append(np.flatnonzero(is_run_start), len(text))
        self._run_symbols = bwt[self._run_rows[:-1]]
        self._first_samples, self._last_samples = (
            suffix_array[self._run_rows[:-1]],
            suffix_array[self._run_rows[1:] - 1],
        )

        self._head_bits = np.packbits(
            np.pad(is_run_start, (0, -len(is_run_start) % 64)), bitorder="little"
        ).view("<u8")
        self._runs_before = lengths_to_offsets(np.bitwise_count(self._head_bits)) - 1

        by_symbol = np.argsort(self._run_symbols, kind="stable")
        self._directory = self._run_symbols[by_symbol].astype(
            np.int32
        ) * MAX_SYMBOLS + by_symbol.astype(np.int32)
        self._steps_back = np.empty(self.runs, np.int32)
        lf_rows = (
            len(strings) + lengths_to_offsets(np.diff(self._run_rows)[by_symbol])[:-1]
        )
        self._steps_back[by_symbol] = lf_rows - self._run_rows[by_symbol]

    @property
    def runs(self) -> int:
        """The number of runs in the BWT."""
        return len(self._run_symbols)

    def matching_statistics(self, patterns: pa.Array) -> np.ndarray:
        """Return the length of the longest indexed substring starting at each byte of each pattern.

        All distinct patterns are processed together, right to left, one byte per step.
        """
        encoded = patterns.dictionary_encode()
        data, offsets = flatten(encoded.dictionary)
        sizes = np.diff(offsets)
        ends = offsets[1:][np.argsort(-sizes)]
        statistics = np.empty(len(data), np.int32)
        rows = np.zeros(len(ends), np.int64)
        lengths = np.zeros(len(ends), np.int64)
        pointers = np.full(len(ends), self._first_samples[0])
        for step, num_active in enumerate(
            len(sizes) - np.cumsum(np.bincount(sizes))[:-1], 1
        ):
            rows = rows[:num_active]
            pointers = pointers[:num_active]
            lengths = lengths[:num_active]
            positions = ends[:num_active] - step
            symbols = data[positions]
            runs = self._runs_at(rows)
            mismatched = np.flatnonzero(self._run_symbols[runs] != symbols)
            if len(mismatched):
                nearest = self._nearest(
                    symbols[mismatched],
                    runs[mismatched],
                    pointers[mismatched],
                    lengths[mismatched],
                )
                (
                    runs[mismatched],
                    rows[mismatched],
                    pointers[mismatched],
                    lengths[mismatched],
                ) = nearest
            rows += self._steps_back[runs]
            pointers -= 1
            lengths += 1
            not_found = mismatched[lengths[mismatched] == 0]
            rows[not_found], pointers[not_found] = 0, self._first_samples[0]
            statistics[positions] = lengths
        pattern_ids = encoded.indices.to_numpy()
        return statistics[concat_ranges(offsets[pattern_ids], sizes[pattern_ids])]

    def earlier_repeats(self, length: int) -> np.ndarray:
        """Return a mask of the indexed bytes that start a substring of ``length`` bytes with an earlier occurrence."""
        samples, prev_samples = self._first_samples[1:], self._last_samples[:-1]
        max_lcp = np.minimum(self._to_end[samples], self._to_end[prev_samples])
        samples, prev_samples, max_lcp = (
            values[max_lcp >= length] for values in (samples, prev_samples, max_lcp)
        )
        excess_lcp = self._common_prefix(samples, prev_samples, max_lcp) - length
        samples, prev_samples, excess_lcp = (
            values[excess_lcp >= 0] for values in (samples, prev_samples, excess_lcp)
        )

        # Between consecutive samples, a suffix and its suffix array predecessor advance together.
        sample_bounds = np.append(np.sort(self._first_samples), len(self._to_end))
        counts = np.minimum(
            excess_lcp + 1,
            sample_bounds[np.searchsorted(sample_bounds, samples, "right")] - samples,
        )
        linked = concat_ranges(samples, counts)
        roots = np.arange(len(self._to_end))
        roots[linked] = concat_ranges(prev_samples, counts)
        while not np.array_equal(ancestors := roots[roots[linked]], roots[linked]):
            roots[linked] = ancestors

        members = np.concatenate([linked, roots[linked]])
        earliest = np.arange(len(roots))
        np.minimum.at(earliest, roots[linked], linked)
        is_repeat = np.zeros(len(roots), bool)
        is_repeat[members] = earliest[roots[members]] < members
        return is_repeat[self._to_end > 0]

    def _runs_at(self, rows: np.ndarray) -> np.ndarray:
        word_idx = rows >> 6
        return self._runs_before[word_idx] + np.bitwise_count(
            self._head_bits[word_idx] << (~rows & 63).view(np.uint64)
        )

    def _nearest(
        self,
        target_symbols: np.ndarray,
        runs: np.ndarray,
        pointers: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the run, row, suffix and match length at the target symbol's previous or next BWT occurrence.

        The occurrence with the longer match is chosen. The length is -1 if the symbol is not in the index.
        """
        slots = np.searchsorted(
            self._directory,
            (target_symbols.astype(np.int32) * MAX_SYMBOLS + runs).astype(np.int32),
        )
        symbols, neighbor_runs = np.divmod(
            self._directory[np.stack([slots - 1, slots])], MAX_SYMBOLS
        )
        samples = np.stack(
            [
                self._last_samples[neighbor_runs[0]],
                self._first_samples[neighbor_runs[1]],
            ]
        )
        limits = np.minimum(lengths, self._to_end[samples])
        lcp = self._common_prefix(
            np.tile(pointers, 2), samples.ravel(), limits.ravel()
        ).reshape(2, -1)
        lcp[symbols != target_symbols] = -1
        use_previous = lcp[0] >= lcp[1]
        runs, samples, lcp = (
            np.where(use_previous, *pair) for pair in (neighbor_runs, samples, lcp)
        )
        return runs, self._run_rows[runs + use_previous] - use_previous, samples, lcp

    def _common_prefix(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        lcp = np.zeros(len(left), np.int64)
        active, offset = np.arange(len(left)), 0
        while len(active):
            diff_bits = (
                self._words[left[active] + offset] ^ self._words[right[active] + offset]
            )
            lcp[active] += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            )
            offset += 8
            active = active[(diff_bits == 0) & (limits[active] > offset)]
        return np.minimum(lcp, limits)


def _build_suffix_array(text: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Separators sort before all bytes, with ties broken by position."""
    position_bits = (len(text) - 1).bit_length()
    codes = np.cumsum(np.bincount(text) > 0)[text]
    code_bits = int(codes.max()).bit_length()
    prefix_length = (63 - position_bits) // code_bits
    keys = np.zeros(len(text) + 1, np.int64)
    separators = np.flatnonzero(suffix_lengths == 0)
    for i in range(prefix_length):
        keys[:-1] = codes << i * code_bits | keys[1:]
        keys[separators] = 0

    suffix_array = np.empty(len(text), np.int64)
    ranks = np.empty(len(text), np.int32)
    rows = positions = np.arange(len(text))
    keys = keys[:-1]
    while len(rows):
        packed = np.sort(keys << position_bits | positions)
        suffix_array[rows] = positions = packed & (1 << position_bits) - 1
        is_group_start = run_start_mask(packed >> position_bits) | (
            suffix_lengths[positions] < prefix_length
        )
        ranks[positions] = first_rows = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, positions = rows[tied], positions[tied]
        keys = first_rows[tied] << position_bits | ranks[positions + prefix_length]
        prefix_length *= 2
    return suffix_array
