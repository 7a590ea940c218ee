"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). Each iteration inserts one more
symbol of every string. The new suffix's position is derived from the partial BWT, and its longest common
prefix (LCP) with each neighbour from the partial LCP array. An iteration scans one record array
sequentially and writes the next; suffixes are never compared directly. Shorter strings start in later
iterations, so that all strings finish in the last one and the array stays small for longer.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rillwork.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges


class SortedSuffixes(NamedTuple):
    """Suffix and LCP arrays for the non-empty suffixes of all strings, sorted ascending with ties in input order."""

    starts: np.ndarray
    """Start offset of each suffix in the concatenated strings."""
    shared: np.ndarray
    """Length of each suffix's longest common prefix with the previous suffix."""


def _extend_lcp(
    lcp: np.ndarray, lower: np.ndarray, upper: np.ndarray, same_symbol: np.ndarray
) -> np.ndarray:
    """Return the LCP lengths of the suffixes at ``lower`` and ``upper`` after prepending their preceding symbols."""
    lengths = np.zeros(len(lower), lcp.dtype)
    # Run the range-minimum queries in reverse order so that reduceat does not scan the gaps between ranges.
    query_indices = np.flatnonzero(same_symbol)[::-1]
    if len(query_indices):
        bounds = np.stack(
            [lower[query_indices] + 1, upper[query_indices] + 1], axis=1
        ).ravel()
        lengths[query_indices] = np.minimum.reduceat(lcp, bounds)[::2] + 1
    return lengths


def sort_suffixes(data: np.ndarray, lengths: np.ndarray) -> SortedSuffixes:
    """Sort the suffixes of the byte strings concatenated in ``data``. Runtime grows with the maximum string length."""
    num_strings = len(lengths)
    in_alphabet = np.bincount(data, minlength=256) > 0
    sentinel = int(in_alphabet.sum())
    # Prefix each string with a sentinel that sorts last and marks a suffix as having no preceding symbol.
    string_starts = lengths_to_offsets(lengths)[:-1] + np.arange(num_strings) + 1
    text = np.full(len(data) + num_strings, sentinel, np.min_scalar_type(sentinel))
    text[concat_ranges(string_starts, lengths)] = (np.cumsum(in_alphabet) - 1)[data]

    # Initialize with the empty suffixes, plus a trailing padding entry that keeps every range in bounds.
    fields = [
        ("start", np.int32),
        ("symbol", text.dtype),
        ("shared", np.min_scalar_type(lengths.max(initial=0))),
    ]
    suffixes = np.zeros(num_strings + 1, np.dtype(fields, align=True))
    suffixes["start"], suffixes["symbol"] = (
        np.append(string_starts + lengths, 1),
        sentinel,
    )
    insert_positions = np.zeros(0, np.int64)
    raw_dtype = np.dtype((np.void, suffixes.itemsize))
    for column in range(lengths.max(initial=0), 0, -1):
        new_strings = np.flatnonzero(lengths == column)
        suffixes["symbol"][new_strings] = text[string_starts[new_strings] + column - 1]
        active = np.concatenate([new_strings, np.sort(insert_positions)])
        bwt = suffixes["symbol"].copy()
        lcp = suffixes["shared"].copy()
        symbol_order = np.argsort(bwt, kind="stable")
        is_active = np.zeros(len(bwt), bool)
        is_active[active] = True
        symbols = bwt[active]
        ranks = np.empty(len(active), np.int64)
        ranks[np.argsort(symbols, kind="stable")] = np.flatnonzero(
            is_active.take(symbol_order)
        )
        insert_positions = num_strings + ranks

        is_existing = np.ones(len(bwt) + len(insert_positions), bool)
        is_existing[insert_positions] = False
        extended_starts = suffixes["start"][active] - 1
        merged = np.empty(len(is_existing), suffixes.dtype)
        merged.view(raw_dtype)[is_existing] = suffixes.view(raw_dtype)
        merged["start"][insert_positions], merged["symbol"][insert_positions] = (
            extended_starts,
            text[extended_starts - 1],
        )
        predecessors = symbol_order[ranks - 1]
        successors = symbol_order[ranks + 1]
        merged["shared"][insert_positions] = _extend_lcp(
            lcp, predecessors, active, bwt[predecessors] == symbols
        )
        merged["shared"][insert_positions + 1] = _extend_lcp(
            lcp, active, successors, bwt[successors] == symbols
        )
        suffixes = merged

    starts = suffixes["start"][num_strings:-1]
    return SortedSuffixes(
        starts - parent_indices(lengths + 1)[starts] - 1,
        suffixes["shared"][num_strings:-1],
    )
