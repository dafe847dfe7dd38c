"""Count vectors stored as hash-consed segment trees, for summing element-wise costs between two vectors.

All trees in a forest share one node table per level, which deduplicates identical subtrees. Most terms are rare,
so long runs of counts are 0 or 1, and comparing two trees visits far fewer distinct node pairs than there are leaves.
"""

from collections.abc import Callable

import numpy as np
from pandas import factorize

# Returns the cost of each pair of leaves, given as indices into `CountForest.leaf_counts`.
LeafCostFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class CountForest:
    """One segment tree per row of a count matrix. The number of columns must be a power of two."""

    def __init__(self, counts: np.ndarray):
        nodes, self.leaf_counts = factorize(counts.ravel())
        # The left and right child of each node, with one array per level from the bottom up.
        self._children: list[np.ndarray] = []
        while len(nodes) > len(counts):
            nodes, *children = _intern_pairs(nodes[0::2], nodes[1::2])
            self._children.append(np.column_stack(children))
        self._roots = nodes

    def node_count(self) -> int:
        """Return the number of distinct subtrees."""
        return len(self.leaf_counts) + sum(map(len, self._children))

    def price(self, first_tree: int, second_tree: int, leaf_cost_fn: LeafCostFn) -> int:
        """Return the total cost over all aligned leaf pairs of the two trees."""
        first_root = self._roots[[first_tree]]
        second_root = self._roots[[second_tree]]
        return int(
            self._prices(len(self._children), first_root, second_root, leaf_cost_fn)[0]
        )

    def _prices(
        self,
        height: int,
        first_nodes: np.ndarray,
        second_nodes: np.ndarray,
        leaf_cost_fn: LeafCostFn,
    ) -> np.ndarray:
        """Return the cost of each node pair, recursing level by level and evaluating each distinct pair only once."""
        if height == 0:
            return leaf_cost_fn(first_nodes, second_nodes)
        children = self._children[height - 1]
        pair_ids, *unique_pairs = _intern_pairs(
            *(
                children.take(nodes, axis=0).ravel()
                for nodes in (first_nodes, second_nodes)
            )
        )
        costs = self._prices(height - 1, *unique_pairs, leaf_cost_fn)[pair_ids]
        return costs[0::2] + costs[1::2]


def _intern_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate pairs with a hash table. Return each pair's ID, and the left and right value for each ID."""
    pair_ids, unique_pairs = factorize(left << 32 | right)
    return pair_ids, unique_pairs >> 32, unique_pairs & (2**32 - 1)
