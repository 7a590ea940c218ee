"""Longest common extension queries over a chunk of documents, using suffix trees, Euler tours and range minima.

The common prefix length of two suffixes is the string depth of their lowest common ancestor, which is
the shallowest node that an Euler tour visits between their leaves (Bender and Farach-Colton, 2000).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from rillwork.llm.arrays import changes, lengths_to_offsets


def build_suffix_tree(text: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Build the suffix tree of a text whose last symbol is unique, online and in linear time (Ukkonen, 1995).

    Node ``i`` is the leaf for suffix ``i``. Internal nodes follow, starting with the root. Returns each
    node's parent and, for each internal node, its string depth and one suffix that passes through it.
    """
    n = len(text)
    root = node = n
    parent = [root] * (n + 1)
    depth = [n] * n + [0]
    suffix = [*range(n), 0]
    children = [None] * n + [{}]
    suffix_link = [root] * (2 * n + 1)
    next_leaf = 0
    for end, symbol in enumerate(text):
        # Suffixes from ``next_leaf`` onward have no leaf yet. A leaf's suffix link is never read, so 0 means none.
        unlinked = 0
        while next_leaf <= end:
            edges = children[node]
            pos = next_leaf + depth[node]
            if pos == end:
                suffix_link[unlinked] = node
                if symbol in edges:
                    break
                edges[symbol] = next_leaf
                parent[next_leaf] = node
                unlinked = 0
            else:
                child = edges[text[pos]]
                match_length = end - next_leaf
                if depth[child] <= match_length:
                    node = child
                    continue
                edge_symbol = text[suffix[child] + match_length]
                if edge_symbol == symbol:
                    break
                suffix_link[unlinked] = edges[text[pos]] = parent[child] = parent[
                    next_leaf
                ] = split_node = len(parent)
                children.append({edge_symbol: child, symbol: next_leaf})
                parent.append(node)
                depth.append(match_length)
                suffix.append(next_leaf)
                unlinked = split_node
            next_leaf += 1
            node = suffix_link[node]
    return parent, depth[n:], suffix[n:]


def _binary_lifting_table(parent: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each distance 1, 2, 4, ..., return the nodes that have an ancestor at that distance, and those ancestors."""
    ancestor = parent.copy()
    nodes = np.flatnonzero(parent >= 0)
    jumps = []
    while len(nodes):
        jumps.append((nodes, ancestor[nodes]))
        ancestor[nodes] = next_ancestor = ancestor[ancestor[nodes]]
        nodes = nodes[next_ancestor >= 0]
    return jumps


def _euler_tour(parent: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the Euler tour of a forest and the index of each node's first visit. Roots have parent -1.

    Children are visited in ascending ``label`` order. Subtree sizes and then positions are accumulated by
    pointer doubling, so even a tree as deep as its text needs only a logarithmic number of array operations.
    """
    jumps = _binary_lifting_table(parent)
    tour_lengths = np.full(len(parent), 2)
    for nodes, ancestors in jumps:
        np.add.at(tour_lengths, ancestors, tour_lengths[nodes])
    order = np.argsort(parent * (label.max() + 1) + label)
    offsets = lengths_to_offsets(tour_lengths[order])[:-1]
    first_visit = np.empty_like(tour_lengths)
    first_visit[order] = (
        1 + offsets - np.maximum.accumulate(offsets * changes(parent[order]))
    )
    for nodes, ancestors in jumps:
        first_visit[nodes] += first_visit[ancestors]
    tour = np.zeros(2 * len(parent) + 1, np.int64)
    tour[first_visit], tour[first_visit + tour_lengths - 1] = (
        np.arange(len(parent)),
        parent,
    )
    return tour, first_visit


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the minimum of each inclusive range ``[low, high]``, using a sparse table held one level at a time."""
    levels = np.frexp(high - low + 1)[1] - 1
    minima = np.empty(len(low), np.int64)
    for level in range(levels.max(initial=-1) + 1):
        queries = np.flatnonzero(levels == level)
        width = 1 << level
        minima[queries] = np.minimum(
            values[low[queries]], values[high[queries] + 1 - width]
        )
        values = np.minimum(values[:-width], values[width:])
    return minima


class SuffixForest:
    """One suffix tree per text in a concatenated array. Symbols are positive, and each text is terminated by 0."""

    def __init__(self, symbols: np.ndarray):
        symbol_list = symbols.tolist()
        n_nodes = 0
        trees = []
        for start, stop in pairwise([0, *(np.flatnonzero(symbols == 0) + 1).tolist()]):
            parent, depth, suffix = (
                np.array(column, np.int64)
                for column in build_suffix_tree(symbol_list[start:stop])
            )
            leaves = np.arange(stop - start)
            parent += n_nodes
            parent[len(leaves)] = -1
            depth = np.concatenate([len(leaves) - leaves, depth])
            suffix = np.concatenate([leaves, suffix])
            trees.append((parent, depth, suffix + start, leaves + n_nodes))
            n_nodes += len(parent)
        parent, depth, suffix, leaves = map(np.concatenate, zip(*trees))
        tour, first_visit = _euler_tour(
            parent, symbols[suffix + np.where(parent < 0, 0, depth[parent])]
        )
        self._depths = depth.astype(np.int32)[tour]
        self.ranks = first_visit[leaves]
        """Position of each suffix in the Euler tour. Within a text, this orders the suffixes lexicographically."""

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common extension length for each pair of distinct positions in the same text."""
        left, right = self.ranks[left], self.ranks[right]
        return _range_minima(
            self._depths, np.minimum(left, right), np.maximum(left, right)
        )
