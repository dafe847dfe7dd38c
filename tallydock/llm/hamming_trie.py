"""Find pairs of 64-bit values within a given Hamming distance by traversing pairs of trie nodes.

A node pair represents all pairs of values in the two subtrees. The Hamming distance between the nodes' prefixes
is a lower bound for all of those pairs, so the node pair is pruned as soon as it exceeds the maximum distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_PAIRS_PER_BATCH = 2**15


@dataclass(frozen=True)
class Tries:
    """Path-compressed binary tries. Node ``i`` is the root of the ``i``-th range of values.

    A node's ``path`` is one value from its subtree, and ``open_bits`` masks the bits after the common prefix.
    The mask is 0 for a leaf. The children of an internal node are ``child`` and ``child + 1``.
    """

    path: np.ndarray
    open_bits: np.ndarray
    child: np.ndarray
    first_value: np.ndarray

    @classmethod
    def over(cls, values: np.ndarray, starts: np.ndarray) -> "Tries":
        """Build one trie per range of ``values`` delimited by ``starts``. Each range must be sorted and unique."""
        first = starts
        last = np.append(starts[1:], len(values)) - 1
        levels, num_nodes = [], 0
        while len(first):
            open_bits = values[first] ^ values[last]
            for shift in (1, 2, 4, 8, 16, 32):
                open_bits |= open_bits >> shift
            is_internal = open_bits > 0
            num_nodes += len(first)
            levels.append(
                (
                    values[first],
                    open_bits,
                    num_nodes + 2 * (np.cumsum(is_internal) - 1),
                    first,
                )
            )
            first = first[is_internal]
            last = last[is_internal]
            split = _batch_bisect_right(
                values, first, last, values[first] | (open_bits[is_internal] >> 1)
            )
            first = np.stack([first, split], 1).ravel()
            last = np.stack([split - 1, last], 1).ravel()
        return cls(*map(np.concatenate, zip(*levels)))

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of values within ``max_distance`` bits, from corresponding ``left`` and ``right`` subtrees.

        A node paired with itself yields each pair of its values once. The traversal is depth-first over
        bounded batches of node pairs, so memory use does not depend on the number of matches.
        """
        stack = [(left[left != right], right[left != right])]
        self_paired = left[left == right]
        while len(
            self_paired := self.child[self_paired[self.open_bits[self_paired] > 0]]
        ):
            stack.append((self_paired, self_paired + 1))
            self_paired = np.concatenate([self_paired, self_paired + 1])
        stack = [tuple(map(np.concatenate, zip(*stack)))]
        while stack:
            left, right = stack.pop()
            if len(left) > _PAIRS_PER_BATCH:
                stack += zip(np.array_split(left, 2), np.array_split(right, 2))
                continue
            left_open = self.open_bits[left]
            right_open = self.open_bits[right]
            open_mask = left_open | right_open
            is_candidate = (
                np.bitwise_count((self.path[left] ^ self.path[right]) & ~open_mask)
                <= max_distance
            )
            if (is_match := is_candidate & (open_mask == 0)).any():
                yield self.first_value[left[is_match]], self.first_value[
                    right[is_match]
                ]
            if len(to_expand := np.flatnonzero(is_candidate & ~is_match)):
                left, right = left[to_expand], right[to_expand]
                shallower = np.where(
                    left_open[to_expand] > right_open[to_expand], left, right
                )
                children = self.child[shallower]
                other = left + right - shallower
                stack.append(
                    (
                        np.concatenate([children, children + 1]),
                        np.concatenate([other, other]),
                    )
                )


def merge_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each pair in place, where ``roots[i]`` is the smallest index in ``i``'s component."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _batch_bisect_right(
    values: np.ndarray, low: np.ndarray, high: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Run a vectorized binary search over many ranges. Requires ``values[low] <= targets < values[high]``."""
    while (high - low > 1).any():
        middle = (low + high) // 2
        is_above = values[middle] > targets
        low = np.where(is_above, low, middle)
        high = np.where(is_above, middle, high)
    return high
