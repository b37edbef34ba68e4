"""Best-fit-decreasing bin packing over a histogram of item sizes.

The bin that receives an item remains the best fit for the next item of that size as long as it has
space. Equal-sized items can therefore be placed in bulk, with the same result as placing them one
by one, so the cost scales with the number of distinct sizes and bins, not the number of items.
"""

from bisect import insort
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of the items of one `size` with indices [`first`, `end`) to `bin`."""

    size: int
    first: int
    end: int
    bin: int


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack items, given as counts per size, largest first, each into the fullest bin it fits.

    Ties go to the lowest bin id. An item larger than `capacity` gets its own bin.
    """
    open_bins, n_bins, placements = None, 0, []
    for size in sorted(counts, reverse=True):
        n_placed = 0
        while n_placed < counts[size]:
            open_bins, best_bin = _pop_ceiling(open_bins, (size, 0))
            free_space, bin_id = best_bin or (capacity, n_bins)
            n_bins = max(n_bins, bin_id + 1)
            n_items = min(counts[size] - n_placed, max(1, free_space // size))
            placements.append(Placement(size, n_placed, n_placed + n_items, bin_id))
            n_placed += n_items
            if free_space > n_items * size:
                open_bins = _insert(open_bins, (free_space - n_items * size, bin_id))
    return placements


def find_bin_capacity(counts: Mapping[int, int], n_bins: int) -> int:
    """Find a near-minimal capacity that fits the items into `n_bins` bins, so they fill evenly.

    Items larger than the average load each reserve a bin. The search starts from the average load
    of the remaining bins, as in MULTIFIT (Coffman, Garey and Johnson, 1978).
    """
    total = sum(size * count for size, count in counts.items())
    free_bins = n_bins
    for size in sorted(counts, reverse=True):
        if size * free_bins <= total:
            break
        total = total - size * counts[size]
        free_bins = free_bins - counts[size]

    def fits(capacity: int) -> bool:
        return all(
            placement.bin < n_bins
            for placement in best_fit_decreasing(counts, capacity)
        )

    upper = max(1, -(-total // free_bins))
    lower = upper - 1
    precision = step = max(1, upper >> 16)
    while not fits(upper):
        lower, upper, step = upper, upper + step, 2 * step
    while upper - lower > precision:
        middle = (lower + upper) // 2
        lower, upper = (lower, middle) if fits(middle) else (middle, upper)
    return upper


def level(placements: Iterable[Placement], n_bins: int) -> list[Placement]:
    """Rebalance by moving items from the fullest bin to the emptiest while that reduces the gap.

    Best fit only limits the maximum load. With few or large items, the last bins stay underfilled.
    """
    bin_contents = [Counter() for _ in range(n_bins)]
    for size, first, end, bin_id in placements:
        bin_contents[bin_id][size] += end - first
    bins_by_load = sorted(
        (sum(size * count for size, count in items.items()), bin_id)
        for bin_id, items in enumerate(bin_contents)
    )
    while len(bins_by_load) > 1:
        (max_load, source_bin), (min_load, target_bin) = (
            bins_by_load.pop(),
            bins_by_load[0],
        )
        gap, items = max_load - min_load, bin_contents[source_bin]
        # The minimum load never decreases, so a bin with no movable items needs no revisiting.
        if movable_sizes := [
            size for size, count in items.items() if count and size < gap
        ]:
            size = min(movable_sizes, key=lambda size: (abs(gap - 2 * size), size))
            count = min(items[size], max(1, gap // (2 * size)))
            items[size] -= count
            bin_contents[target_bin][size] += count
            del bins_by_load[0]
            insort(bins_by_load, (min_load + count * size, target_bin))
            insort(bins_by_load, (max_load - count * size, source_bin))
    n_placed, rebalanced = Counter(), []
    for bin_id, items in enumerate(bin_contents):
        for size, count in (+items).items():
            rebalanced.append(
                Placement(size, n_placed[size], n_placed[size] + count, bin_id)
            )
            n_placed[size] += count
    return rebalanced


_Key = tuple[int, int]


class _Tree(NamedTuple):
    """An AVL tree of (free space, bin id) keys. None is the empty tree."""

    left: "_Tree | None"
    key: _Key
    right: "_Tree | None"
    height: int


def _height(tree: _Tree | None) -> int:
    return tree.height if tree else 0


def _make_node(left: _Tree | None, key: _Key, right: _Tree | None) -> _Tree:
    return _Tree(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Tree | None, key: _Key, right: _Tree | None) -> _Tree:
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, key, right)


def _insert(tree: _Tree | None, key: _Key) -> _Tree:
    if not tree:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _pop_ceiling(tree: _Tree | None, min_key: _Key) -> tuple[_Tree | None, _Key | None]:
    """Remove the smallest key >= `min_key`. Return the new tree and that key, or None if absent."""
    if not tree:
        return None, None
    if tree.key < min_key:
        right, found = _pop_ceiling(tree.right, min_key)
        return _rebalance(tree.left, tree.key, right), found
    left, found = _pop_ceiling(tree.left, min_key)
    if found:
        return _rebalance(left, tree.key, tree.right), found
    right, successor = _pop_ceiling(tree.right, min_key)
    return (_rebalance(left, successor, right) if successor else left), tree.key
