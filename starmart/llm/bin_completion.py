"""Bin packing by bin completion (Korf, AAAI 2002) for the bounded set of items in a single task.

A bin is a list of item sizes. Sets of sizes and of subset sums are stored as integer bitsets.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched

Bin = list[int]

# A bin can have very many completions, so they are enumerated and ranked in batches of this size.
_MAX_COMPLETIONS_COMPARED = 8
# Number of search depths at which best-fit decreasing packs the remaining items.
_FINISHES = 16


def pack(sizes: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack items of size 1 to `capacity` into the fewest bins found within `steps` search steps.

    Every item is packed, and the result never uses more bins than best-fit decreasing. If the search
    finishes within its step budget, the packing is optimal.
    """
    return _BinCompletionSearch(sizes, capacity, steps).run()


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[Bin] = []
    bins_by_residual: dict[int, list[Bin]] = defaultdict(list)
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + _lowest_set_bit(feasible_mask)
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << (residual - size)
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total size plus the unavoidable waste beside large items."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carry = 0
    for residual in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= residual:
            carry += small_sizes.pop()
        waste += max(residual - carry, 0)
        carry = max(carry - residual, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _BinCompletionSearch:
    """Depth-first branch-and-bound search. Each level completes the bin holding the largest remaining item."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self.capacity = capacity
        self.steps = steps
        self._sizes = sizes
        self._counts = [0] * (capacity + 1)
        self._available = 0
        self._put_back(sizes)

    def run(self) -> list[Bin]:
        """Return the best packing found, pruning branches that waste too much space to beat the incumbent.

        Best-fit decreasing periodically completes the partial solution, which may improve the incumbent.
        """
        incumbent = best_fit_decreasing(self._sizes, self.capacity)
        lower_bound = bin_count_lower_bound(self._sizes, self.capacity)
        best_fit_depth = best_fit_interval = len(incumbent) // _FINISHES + 1
        closed_bins: list[Bin] = []
        stack: list[Iterator[Bin]] = []
        required_space = sum(self._sizes)
        while len(incumbent) > lower_bound and self.steps > 0:
            if len(closed_bins) == best_fit_depth or not self._available:
                incumbent = min(
                    incumbent,
                    closed_bins + best_fit_decreasing(self._left(), self.capacity),
                    key=len,
                )
                best_fit_depth += best_fit_interval
            max_waste = (len(incumbent) - 1) * self.capacity - required_space
            if len(stack) == len(closed_bins):
                stack.append(self._completions(max_waste))
            if max_waste >= 0 and (completion := next(stack[-1], None)):
                self._take(completion)
                closed_bins.append(completion)
                required_space += self.capacity - sum(completion)
            elif closed_bins:
                stack.pop()
                required_space -= self.capacity - sum(closed_bins[-1])
                self._put_back(closed_bins.pop())
            else:
                break
        return incumbent

    def _left(self) -> list[int]:
        return [size for size, count in enumerate(self._counts) for _ in range(count)]

    def _completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest item and waste at most `max_waste`.

        Within each batch, fuller bins come first, with ties going to those that use fewer small items.
        """
        candidates = (
            (items, self.capacity - sum(items), excluded)
            for items, excluded in self._maximal_bins()
        )
        undominated = (
            items
            for items, waste, excluded in candidates
            if waste <= max_waste and not _is_dominated(items, waste, excluded)
        )
        for batch in batched(undominated, _MAX_COMPLETIONS_COMPARED):
            yield from sorted(
                batch, key=lambda items: (-sum(items), len(items), -items[-1])
            )

    def _maximal_bins(self) -> Iterator[tuple[Bin, int]]:
        """Yield the bins that contain the largest item and cannot be extended by a smaller one.

        Each bin is sorted in descending order and paired with a bitset of the sizes left unpacked.
        """
        items: Bin = []
        excluded = self._available
        residual = self.capacity
        max_size = self.capacity
        while self.steps > 0:
            self.steps -= 1
            while feasible_mask := excluded & ((2 << min(residual, max_size)) - 1):
                max_size = feasible_mask.bit_length() - 1
                copies = min(self._counts[max_size], residual // max_size)
                items += [max_size] * copies
                residual -= max_size * copies
                if copies == self._counts[max_size]:
                    excluded ^= 1 << max_size
            yield items.copy(), excluded
            while len(items) > 1:
                size = items.pop()
                excluded = excluded | 1 << size
                residual = residual + size
                # This item dominates any replacement except multiple items with a larger total size.
                min_size = _lowest_set_bit(excluded)
                max_size = min(size - 1, residual - min_size)
                if size < residual and min_size <= max_size:
                    break
            else:
                return

    def _take(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            self._counts[size] -= 1
            if not self._counts[size]:
                self._available ^= 1 << size

    def _put_back(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            self._counts[size] += 1
            self._available |= 1 << size


def _lowest_set_bit(mask: int) -> int:
    return (mask & -mask).bit_length() - 1


def _is_dominated(items: Bin, waste: int, excluded: int) -> bool:
    """Return whether one excluded item can replace a subset of `items[1:]` and leave the bin at least as full."""
    subset_sums, multi_item_sums = 1, 0
    for size in items[1:]:
        multi_item_sums |= (subset_sums ^ 1) << size
        subset_sums |= subset_sums << size
    larger_sizes = subset_sums << 1 if waste else 0
    covered_waste = 1
    while covered_waste < waste:
        larger_sizes |= larger_sizes << min(covered_waste, waste - covered_waste)
        covered_waste *= 2
    return bool(excluded & (multi_item_sums | larger_sizes))
