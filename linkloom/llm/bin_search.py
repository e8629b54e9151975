"""Bin packing for one pool of lengths: best-fit decreasing, then swap-based local search.

Bins with the same lengths are interchangeable, so a bin is stored as a sorted tuple of lengths and
a packing as a count per distinct bin. A swap is applied to identical bins in bulk.
"""

import itertools
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

Lengths = tuple[int, ...]

# Number of items a bin swaps out -> numbers it may swap in: a move, one for one, or two for one.
_SWAP_SIZES = {0: (1,), 1: (1, 2), 2: (1,)}


class _SortedMultiMap:
    """A multimap from integer keys to sorted entries, with a sorted list of its non-empty keys."""

    def __init__(self) -> None:
        self.keys: list[int] = []
        self.entries: dict[int, list] = defaultdict(list)

    def add(self, key: int, entry) -> None:
        if not self.entries[key]:
            insort(self.keys, key)
        insort(self.entries[key], entry)

    def remove(self, key: int, entry) -> None:
        bucket = self.entries[key]
        del bucket[bisect_left(bucket, entry)]
        if not bucket:
            del self.keys[bisect_left(self.keys, key)]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> Counter[Lengths]:
    """Assign each item, longest first, to the bin where it leaves the least free space."""
    bins: list[list[int]] = []
    bins_by_free_space = _SortedMultiMap()
    for length in sorted(lengths, reverse=True):
        key_index = bisect_left(bins_by_free_space.keys, length)
        if key_index < len(bins_by_free_space.keys):
            free_space = bins_by_free_space.keys[key_index]
            bin_index = bins_by_free_space.entries[free_space][-1]
            bins_by_free_space.remove(free_space, bin_index)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(length)
        bins_by_free_space.add(free_space - length, bin_index)
    return Counter(tuple(reversed(contents)) for contents in bins)


def _swap_subsets(contents: Lengths) -> list[Lengths]:
    """Return the distinct combinations of one or two lengths from a bin."""
    counts = Counter(contents)
    equal_pairs = [(length, length) for length, count in counts.items() if count > 1]
    return [*zip(counts), *itertools.combinations(counts, 2), *equal_pairs]


def _apply_swap(contents: Lengths, removed: Lengths, added: Lengths) -> Lengths:
    result = [*contents, *added]
    for length in removed:
        result.remove(length)
    return tuple(sorted(result))


class _SwapSearch:
    """A packing with the swap candidates of its underfull bins indexed by item count and size."""

    def __init__(self, bins: Counter[Lengths], capacity: int):
        self.bins: Counter[Lengths] = Counter()
        self._capacity = capacity
        self._offers = {1: _SortedMultiMap(), 2: _SortedMultiMap()}
        for contents, count in bins.items():
            self._change(contents, count)

    def improve(self, receiver: Lengths) -> bool:
        """Apply the best swap for ``receiver`` by squared-fill gain. Return False if none helps."""
        if receiver not in self.bins or not (
            best := max(self._swaps(receiver), default=None)
        ):
            return False
        _, outgoing, donor, incoming = best
        num_swaps = min(self.bins[receiver], self.bins[donor]) // (
            2 if donor == receiver else 1
        )
        for contents, removed, added in (
            (receiver, outgoing, incoming),
            (donor, incoming, outgoing),
        ):
            self._change(contents, -num_swaps)
            self._change(_apply_swap(contents, removed, added), num_swaps)
        return True

    def _swaps(
        self, receiver: Lengths
    ) -> Iterator[tuple[int, Lengths, Lengths, Lengths]]:
        """Yield (gain, outgoing, donor, incoming) swaps, using the emptiest donor for each size."""
        fill = sum(receiver)
        for outgoing in [(), *_swap_subsets(receiver)]:
            min_size = sum(outgoing)
            max_size = sum(outgoing) + self._capacity - fill
            for candidates in map(self._offers.get, _SWAP_SIZES[len(outgoing)]):
                sizes = candidates.keys
                for size in sizes[
                    bisect_left(sizes, min_size) : bisect_right(sizes, max_size)
                ]:
                    for donor_fill, donor, incoming in candidates.entries[size]:
                        if donor != receiver or self.bins[donor] > 1:
                            delta = size - min_size
                            gain = delta * (fill + delta - donor_fill)
                            if gain > 0 or (
                                not delta and len(outgoing) == 2 and donor_fill < fill
                            ):
                                yield gain, outgoing, donor, incoming
                            break

    def _change(self, contents: Lengths, count: int) -> None:
        if not contents:
            return
        is_new = contents not in self.bins
        self.bins[contents] += count
        if is_removed := not self.bins[contents]:
            del self.bins[contents]
        if (is_new or is_removed) and (fill := sum(contents)) < self._capacity:
            update = _SortedMultiMap.add if is_new else _SortedMultiMap.remove
            for subset in _swap_subsets(contents):
                update(self._offers[len(subset)], sum(subset), (fill, contents, subset))


def improve_by_swaps(bins: Counter[Lengths], capacity: int) -> Counter[Lengths]:
    """Swap items between underfull bins as long as the sum of squared fills increases.

    This shifts load from emptier bins to fuller ones until some are empty and can be removed. Bins
    with the most free space are processed first, before nearly full ones use up the items that
    would fit. A bin with no improving swap, even a full one, exchanges two items for one of the
    same total length from an emptier bin. That preserves all fills and frees small items for later
    swaps. The search stops when no swap helps or the total free space is less than one bin.
    """
    search = _SwapSearch(bins, capacity)
    total_length = sum(sum(contents) * count for contents, count in bins.items())
    while search.bins.total() * capacity - total_length >= capacity:
        if not sum(map(search.improve, sorted(search.bins, key=sum))):
            break
    return search.bins
