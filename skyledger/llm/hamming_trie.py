"""Hamming distance similarity joins over binary tries of 64-bit fingerprints, using NumPy.

A trie's sorted fingerprints are its leaves from left to right, so each node covers a leaf range.
The tries are path-compressed. Multiple tries share the same arrays and are traversed together.
"""

from collections.abc import Iterator

import numpy as np

# Maximum number of node pairs per batch, which bounds memory use in the depth-first traversal.
_PAIRS_AT_ONCE = 2**16


class HammingTries:
    """A forest of tries whose sorted leaves begin at ``offsets`` in ``fingerprints``.

    With n leaves, node i < n is leaf i, and node n + i is the internal node that splits before
    leaf i. If a trie has duplicate leaves, only the first is used.
    """

    def __init__(self, fingerprints: np.ndarray, offsets: np.ndarray) -> None:
        num_leaves = len(fingerprints)
        self._leaves = fingerprints
        # Any leaf under a node gives the node's common prefix: all but the lowest `_open` bits.
        self._bits = np.concatenate([fingerprints, fingerprints])
        self._open = np.zeros(2 * num_leaves, np.uint64)
        self._children = np.zeros((2, 2 * num_leaves), np.int64)
        # Indices of the first and last leaf under each node.
        self._ends = np.zeros((2, 2 * num_leaves), np.int64)

        low = offsets
        high = np.append(offsets[1:], num_leaves)
        self.roots = nodes = self._nodes_of(low, high)
        while (is_internal := nodes >= num_leaves).any():
            parents = nodes[is_internal]
            low = np.concatenate([low[is_internal], parents - num_leaves])
            high = np.concatenate([parents - num_leaves, high[is_internal]])
            nodes = self._nodes_of(low, high)
            self._children[:, parents] = nodes.reshape(2, -1)

    def join(
        self,
        one: np.ndarray,
        other: np.ndarray,
        max_distance: int,
        labels: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of leaf pairs under the given node pairs that are within ``max_distance``.

        A pair is pruned as soon as the Hamming distance between its prefixes exceeds the limit.
        Otherwise the higher node is expanded into its children. A node paired with itself yields
        each pair of its leaves once. Two nodes with equal ``labels`` are skipped, and the caller
        may update the labels between batches.
        """
        left, right = self._children
        stack = [np.stack([one, other])]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIRS_AT_ONCE:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            in_order = self._open[pairs[0]] >= self._open[pairs[1]]
            higher, lower = np.where(in_order, pairs, pairs[::-1])
            suffix_bits = self._open[higher]
            distances = np.bitwise_count(
                (self._bits[higher] ^ self._bits[lower]) >> suffix_bits
            )
            is_candidate = distances <= max_distance
            is_internal = suffix_bits > 0
            is_self_pair = higher == lower
            if labels is not None:
                is_candidate &= labels[higher] != labels[lower]

            is_match = is_candidate & ~is_internal & ~is_self_pair
            if is_match.any():
                yield higher[is_match], lower[is_match]
            should_expand = is_candidate & is_internal & ~is_self_pair
            expanded = higher[should_expand]
            unexpanded = lower[should_expand]
            self_paired = higher[is_internal & is_self_pair]
            if len(expanded) or len(self_paired):
                first_nodes = [
                    left[expanded],
                    right[expanded],
                    left[self_paired],
                    right[self_paired],
                    left[self_paired],
                ]
                second_nodes = [
                    unexpanded,
                    unexpanded,
                    left[self_paired],
                    right[self_paired],
                    right[self_paired],
                ]
                stack.append(
                    np.stack(
                        [np.concatenate(first_nodes), np.concatenate(second_nodes)]
                    )
                )

    def classes(self, max_distance: int) -> np.ndarray:
        """Self-join each trie and label every leaf with the first leaf in its connected component.

        Node pairs whose leaves are all in the same component cannot merge anything further.
        Skipping them avoids most comparisons among near-duplicates.
        """
        first, last = self._ends
        components = np.arange(len(self._leaves))
        unique_labels = -1 - np.arange(len(first))
        labels = unique_labels.copy()
        for edges in self.join(self.roots, self.roots, max_distance, labels):
            components = _merge_components(components, *edges)
            run_ids = np.cumsum(np.diff(components, prepend=0) != 0)
            labels[:] = np.where(
                run_ids[first] == run_ids[last], components[first], unique_labels
            )
        return components

    def _nodes_of(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the node covering each leaf range, using binary search on its branching bit."""
        suffix_mask = self._leaves[low] ^ self._leaves[high - 1]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> np.uint64(shift)
        branch_bit = suffix_mask ^ (suffix_mask >> np.uint64(1))
        left, right = low, high - 1
        while (right - left > 1).any():
            middle = (left + right) // 2
            is_set = (self._leaves[middle] & branch_bit) != 0
            left = np.where(is_set, left, middle)
            right = np.where(is_set, middle, right)
        nodes = np.where(suffix_mask > 0, len(self._leaves) + right, low)
        self._open[nodes] = np.bitwise_count(suffix_mask)
        self._ends[:, nodes] = low, high - 1
        return nodes


def _merge_components(
    components: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Union ``one`` with ``other`` and return the smallest member of each item's component."""
    while (is_disconnected := components[one] != components[other]).any():
        one = components[one[is_disconnected]]
        other = components[other[is_disconnected]]
        np.minimum.at(components, np.maximum(one, other), np.minimum(one, other))
        while ((grandparents := components[components]) != components).any():
            components = grandparents
    return components
