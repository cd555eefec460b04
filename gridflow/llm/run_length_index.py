"""A run-length index over a bounded shard of texts, and the matching statistics of those texts against each other.

Based on Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs Bounded
Space" (2020). The index stores the run-length encoded Burrows-Wheeler transform (BWT) and samples the suffix array
only at run boundaries, so its size scales with the amount of non-repeated content rather than total text length.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridflow.llm.arrays import Ragged, run_start_mask

_MAX_COMPARISON_WIDTH = 256


class RunLengthIndex(NamedTuple):
    """A run-length BWT index. Positions are offsets into the concatenated texts, each followed by a unique sentinel.

    The ``i``-th sentinel is encoded as symbol ``i``, and a byte as its value plus the number of texts.
    """

    text_offsets: np.ndarray
    run_symbols: np.ndarray
    run_lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray
    # Longest common prefix (LCP) length at each run boundary: a run's first suffix vs. the previous run's last suffix.
    border_matches: np.ndarray

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the LCP lengths of each position's suffix with its lexicographic predecessor and successor.

        The larger of the two is the longest match starting at any other position. Within a run, adjacent suffixes
        are preceded by the same symbol, so their LCP is the previous position's minus one. A new match can therefore
        start only at a sampled run boundary, and one pass in text order propagates each match to the next sample.
        """
        positions = np.arange(self.run_lengths.sum())

        def propagate_matches(samples: np.ndarray) -> np.ndarray:
            match_ends = positions.copy()
            match_ends[samples] += self.border_matches
            return np.maximum.accumulate(match_ends) - positions

        return propagate_matches(self.first_suffixes[1:]), propagate_matches(
            self.last_suffixes[:-1]
        )


def build_index(texts: Ragged) -> RunLengthIndex:
    """Build a run-length index over one or more texts."""
    symbol_type = np.min_scalar_type(len(texts) + 255)
    symbols = np.insert(
        texts.values.astype(symbol_type) + len(texts),
        texts.offsets[1:],
        np.arange(len(texts)),
    )
    suffixes = suffix_array(symbols)
    bwt = symbols[suffixes - 1]
    run_starts = np.flatnonzero(run_start_mask(bwt))
    run_lengths = np.diff(run_starts, append=len(symbols))
    first_suffixes = suffixes[run_starts]
    last_suffixes = suffixes[run_starts + run_lengths - 1]
    text_offsets = texts.offsets + np.arange(len(texts) + 1)
    boundary_lcps = _common_prefix_lengths(
        symbols, first_suffixes[1:], last_suffixes[:-1]
    )
    return RunLengthIndex(
        text_offsets,
        bwt[run_starts],
        run_lengths,
        first_suffixes,
        last_suffixes,
        boundary_lcps,
    )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = max((63 - size.bit_length()) // symbol_bits, 1)
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    ranks = np.empty(size, np.int32)
    rows = tied = np.arange(size)
    while True:
        keys, order = _sort_with_indices(keys)
        tied = tied[order]
        is_group_start = run_start_mask(keys)
        group_ranks = np.maximum.accumulate(rows * is_group_start)
        ranks[tied] = group_ranks
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        if not len(still_tied):
            break
        rows, tied = rows[still_tied], tied[still_tied]
        keys = group_ranks[still_tied] * size + ranks[tied + prefix_length]
        prefix_length *= 2
    suffixes = np.empty(size, np.int64)
    suffixes[ranks] = np.arange(size)
    return suffixes


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    When both fit in 63 bits, packing each index into its key's low bits is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes.

    Most pairs mismatch early, so the comparison window starts small and grows.
    """
    padded = np.pad(symbols, (0, _MAX_COMPARISON_WIDTH))
    lengths = np.zeros(len(left), np.int64)
    active, width = np.arange(len(left)), 8
    while len(active):
        windows = sliding_window_view(padded, width)
        mismatches = (
            windows[left[active] + lengths[active]]
            != windows[right[active] + lengths[active]]
        )
        first_mismatch = mismatches.argmax(axis=1)
        still_matching = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active] += np.where(still_matching, width, first_mismatch)
        active = active[still_matching]
        width = min(2 * width, _MAX_COMPARISON_WIDTH)
    return lengths
