"""Anchors (minimizers) for routing all occurrences of a string to one partition without processing each individually.

A *window* is a fixed-length substring. Its *anchor* is the minimum fingerprint of its shorter byte n-grams, so
identical windows have identical anchors. Consecutive windows usually share an anchor and form a *segment*.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from gridflow.llm.arrays import Ragged, run_start_mask, concat_ranges

# Chunk size in windows, small enough for the working arrays to fit in the CPU cache.
_WINDOWS_AT_ONCE = 1 << 15
# Periodic text has the same anchor throughout, so cap its segments at roughly this many windows.
_LONGEST_PERIODIC_STRETCH = 512


class AnchorSegments(NamedTuple):
    """Segments of a text, each covering the windows that start in ``[start, stop)`` and share an anchor.

    ``recurs`` is true if the anchor occurs at multiple positions, so the segment may contain duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_anchor_segments(
    texts: Ragged, window_size: int, anchor_bytes: int, seed: int
) -> AnchorSegments:
    """Group the sliding windows of each text into segments that share an anchor."""
    run_starts, anchors = _find_anchor_changes(
        texts.values, window_size, anchor_bytes, seed
    )
    eligible_idx = np.flatnonzero(texts.lengths >= window_size)
    low = np.searchsorted(run_starts, texts.offsets[eligible_idx], "right") - 1
    high = np.searchsorted(
        run_starts, texts.offsets[eligible_idx + 1] - window_size, "right"
    )
    run_idx = concat_ranges(low, high - low)
    text_idx = np.repeat(eligible_idx, high - low)
    start = np.maximum(run_starts[run_idx] - texts.offsets[text_idx], 0)
    next_run_start = np.append(run_starts, len(texts.values))[run_idx + 1]
    stop = np.minimum(
        next_run_start - texts.offsets[text_idx],
        texts.lengths[text_idx] - window_size + 1,
    )
    anchor = anchors[run_idx].view(np.int64)

    first_runs = np.flatnonzero(
        run_start_mask(text_idx)
        | run_start_mask(anchor)
        | run_start_mask(start // _LONGEST_PERIODIC_STRETCH)
    )
    run_counts = np.diff(first_runs, append=len(text_idx))
    return AnchorSegments(
        text_idx[first_runs],
        start[first_runs],
        stop[first_runs + run_counts - 1],
        anchor[first_runs],
        run_counts > 1,
    )


def _find_anchor_changes(
    content: np.ndarray, window_size: int, anchor_bytes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and anchors of windows whose anchor position differs from the previous window's."""
    multipliers = (
        np.random.default_rng(seed).integers(1 << 64, size=65, dtype=np.uint64) | 3
    )
    position_mask = np.uint64((1 << (_WINDOWS_AT_ONCE + window_size).bit_length()) - 1)
    chunk_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for offset in range(0, len(content) - window_size + 1, _WINDOWS_AT_ONCE):
        chunk = content[offset : offset + _WINDOWS_AT_ONCE + window_size - 1].astype(
            np.uint64
        )
        fingerprints = _sliding_reduce(
            chunk,
            anchor_bytes,
            lambda left, right, level: left * multipliers[level] + right,
        )
        sort_keys = ((fingerprints * multipliers[-1]) & ~position_mask) | np.arange(
            len(fingerprints), dtype=np.uint64
        )
        min_keys = _sliding_reduce(
            sort_keys,
            window_size - anchor_bytes + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        run_starts = np.flatnonzero(run_start_mask(min_keys))
        positions = (min_keys[run_starts] & position_mask).astype(np.int64)
        chunk_results.append(
            (offset + run_starts, offset + positions, fingerprints[positions])
        )
    run_starts, positions, anchors = map(np.concatenate, zip(*chunk_results))
    position_changed = run_start_mask(positions)
    return run_starts[position_changed], anchors[position_changed]


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
):
    """Reduce each sliding window of ``width`` values, doubling the covered span at each level."""
    span, level = 1, 0
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], level)
        span, level = span + step, level + 1
    return values
