"""Bin packing on a length histogram, using best-fit decreasing followed by bin completion (Korf, 2002 and 2003).

A plan is a list of bin patterns, each with the number of bins that use it. Both algorithms process
equal-length items in bulk, so their cost depends on the capacity and very little on the item count.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

BinPattern = tuple[int, ...]
PackingPlan = list[tuple[BinPattern, int]]

# Each step examines one length. Exhausting this budget takes a few seconds.
MAX_SEARCH_STEPS = 1_000_000


def plan_bins(
    counts: Mapping[int, int], capacity: int, search_steps: int = MAX_SEARCH_STEPS
) -> PackingPlan:
    """Pack ``counts[length]`` items of each positive length. The plan is optimal unless ``search_steps`` is exhausted.

    The result is deterministic and never worse than best-fit decreasing.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"Every length must lie between 1 and {capacity}.")
    return _BinCompletionSearch(counts, capacity, search_steps).improve(
        best_fit_decreasing(counts, capacity)
    )


def count_bins(plan: PackingPlan) -> int:
    """Return the total number of bins in a plan."""
    return sum(num_bins for _, num_bins in plan)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> PackingPlan:
    """Assign each item, longest first, to the fullest bin with enough residual capacity."""
    bins_by_residual: dict[int, PackingPlan] = defaultdict(list)
    residuals: list[int] = []

    def add_bins(pattern: BinPattern, num_bins: int) -> None:
        if num_bins:
            residual = capacity - sum(pattern)
            insort(residuals, residual)
            bins_by_residual[residual].append((pattern, num_bins))

    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            idx = bisect_left(residuals, length)
            pattern, num_bins = (
                bins_by_residual[residuals.pop(idx)].pop()
                if idx < len(residuals)
                else ((), remaining)
            )
            # The selected bin remains the best fit for this length until no more items fit.
            items_per_bin = min((capacity - sum(pattern)) // length, remaining)
            bins_used = min(num_bins, remaining // items_per_bin)
            add_bins(pattern + (length,) * items_per_bin, bins_used)
            add_bins(pattern, num_bins - bins_used if pattern else 0)
            remaining -= bins_used * items_per_bin
    return [group for groups in bins_by_residual.values() for group in groups]


def lower_bound(counts: Mapping[int, int], capacity: int) -> int:
    """Return a lower bound on the bin count, accounting for unavoidable waste in bins with long items."""
    total_length = sum(length * count for length, count in counts.items())
    surplus = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        if 2 * length > capacity:
            surplus[capacity - length] += (capacity - length) * count
        else:
            surplus[length] -= length * count
    return -(-(total_length + int(np.cumsum(surplus).max())) // capacity)


class _BinCompletionSearch:
    """Depth-first branch-and-bound search over bin completions for the longest remaining item, least waste first."""

    def __init__(self, counts: Mapping[int, int], capacity: int, search_steps: int):
        self._left = Counter(counts)
        self._capacity = capacity
        self._steps = search_steps
        self._bins_used = 0
        self._bins_to_beat = 0

    def improve(self, incumbent: PackingPlan) -> PackingPlan:
        self._bins_to_beat = count_bins(incumbent)
        min_bins = lower_bound(self._left, self._capacity)
        path: PackingPlan = []
        stack = [self._branches()]
        while stack and self._steps > 0 and self._bins_to_beat > min_bins:
            if len(path) == len(stack):
                pattern, num_bins = path.pop()
                self._use(pattern, -num_bins)
            branch = next(stack[-1], None)
            if branch is None:
                stack.pop()
                continue
            self._use(*branch)
            path.append(branch)
            if any(self._left.values()):
                stack.append(self._branches())
            elif self._bins_used < self._bins_to_beat:
                incumbent, self._bins_to_beat = list(path), self._bins_used
        return incumbent

    def _use(self, pattern: BinPattern, num_bins: int) -> None:
        self._bins_used += num_bins
        for length in pattern:
            self._left[length] -= num_bins

    def _branches(self) -> Iterator[tuple[BinPattern, int]]:
        """Yield each undominated pattern containing the longest item, with its maximum bin count, then with one bin."""
        remaining = +self._left
        self._steps -= len(remaining)
        min_bins = self._bins_used + lower_bound(remaining, self._capacity)
        total_length = sum(length * count for length, count in remaining.items())
        longest = max(remaining)
        residual = self._capacity - longest
        candidates = {
            length: count - (length == longest)
            for length, count in remaining.items()
            if length <= residual
        }
        lengths = sorted(length for length, count in candidates.items() if count)
        subset_sums = _compute_subset_sums(lengths, candidates, residual)
        available_mask = sum(1 << length for length in lengths)
        for waste in range(residual + 1):
            max_waste = (
                self._bins_to_beat - 1 - self._bins_used
            ) * self._capacity - total_length
            if min_bins >= self._bins_to_beat or waste > max_waste:
                return
            for subset in self._with_sum(
                residual - waste, lengths, candidates, subset_sums
            ):
                depleted_mask = sum(
                    1 << length
                    for length in set(subset)
                    if subset.count(length) == candidates[length]
                )
                if not _is_dominated(subset, waste, available_mask - depleted_mask):
                    pattern = (longest, *subset)
                    max_bins = min(
                        remaining[length] // count
                        for length, count in Counter(pattern).items()
                    )
                    yield from (
                        (pattern, num_bins)
                        for num_bins in sorted({max_bins, 1}, reverse=True)
                    )

    def _with_sum(
        self,
        target: int,
        lengths: list[int],
        counts: dict[int, int],
        subset_sums: list[int],
    ) -> Iterator[BinPattern]:
        """Yield every subset of items that sums to ``target``, those with the longest items first."""
        stack = [((), target, len(lengths))]
        while stack and self._steps > 0:
            self._steps -= 1
            subset, remaining, num_lengths = stack.pop()
            num_lengths = bisect_right(lengths, remaining, hi=num_lengths)
            if not remaining:
                yield subset
            elif subset_sums[num_lengths] >> remaining & 1:
                length = lengths[num_lengths - 1]
                for copies in range(min(counts[length], remaining // length) + 1):
                    stack.append(
                        (
                            subset + (length,) * copies,
                            remaining - copies * length,
                            num_lengths - 1,
                        )
                    )


def _compute_subset_sums(
    lengths: list[int], counts: Mapping[int, int], max_sum: int
) -> list[int]:
    """For each ``i``, return a bitset of the subset sums up to ``max_sum`` reachable with the first ``i`` lengths."""
    mask = (2 << max_sum) - 1
    subset_sums = [1]
    for length in lengths:
        reachable = subset_sums[-1]
        copies = min(counts[length], max_sum // length)
        step = 1
        while copies:
            step = min(step, copies)
            reachable |= reachable << step * length & mask
            copies, step = copies - step, 2 * step
        subset_sums.append(reachable)
    return subset_sums


def _is_dominated(subset: BinPattern, waste: int, excluded_mask: int) -> bool:
    """Return whether an excluded item could be added, or replace a shorter item or several no longer in total.

    ``excluded_mask`` has a bit set for each length with at least one item outside the subset.
    """
    single_item_sums = multi_item_sums = 0
    for length in subset:
        multi_item_sums |= (multi_item_sums | single_item_sums) << length
        single_item_sums |= 1 << length
    improving_lengths = (1 | single_item_sums | multi_item_sums) << 1 if waste else 0
    gain = 1
    while gain < waste:
        improving_lengths |= improving_lengths << min(gain, waste - gain)
        gain *= 2
    return bool((multi_item_sums | improving_lengths) & excluded_mask)
