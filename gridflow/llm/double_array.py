"""A double-array trie of byte strings (Aoe, 1989) with vectorised batch lookups."""

from collections import deque
from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

ROOT = 0
NO_VALUE = -1


class DoubleArrayTrie(NamedTuple):
    """A trie in which state ``s`` transitions to ``t = base[s] + byte`` if ``check[t] == s``."""

    base: np.ndarray
    check: np.ndarray
    values: np.ndarray

    def step(
        self, states: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each lookup by one byte. Return the indices with a valid transition and their new states."""
        targets = self.base[states] + next_bytes
        valid_idx = np.flatnonzero(self.check[targets] == states)
        return valid_idx, targets[valid_idx]


def build_trie(entries: Mapping[bytes, int]) -> DoubleArrayTrie:
    """Build the trie breadth-first, using first-fit allocation for each state's children."""
    occupied = bytearray(b"\x01")
    bases, parents, values = {}, {}, {}
    # Keep separate search cursors for single-child and multi-child states so that single children backfill gaps.
    cursors = [1, 1]
    queue = deque([(ROOT, 0, sorted(entries))])
    while queue:
        state, depth, keys = queue.popleft()
        if keys and len(keys[0]) == depth:
            values[state] = entries[keys.pop(0)]
        children = {
            byte: list(group) for byte, group in groupby(keys, lambda key: key[depth])
        }
        if not children:
            continue
        min_byte, is_branch = min(children), len(children) > 1
        cursors[is_branch] = _first_fit(
            occupied,
            [byte - min_byte for byte in children],
            max(cursors[is_branch], min_byte),
        )
        bases[state] = cursors[is_branch] - min_byte
        for byte, group in children.items():
            child = bases[state] + byte
            occupied[child], parents[child] = 1, state
            queue.append((child, depth + 1, group))

    def to_dense_array(cells: dict[int, int], default: int) -> np.ndarray:
        array = np.full(len(occupied) + 256, default, np.int64)
        array[list(cells)] = list(cells.values())
        return array

    return DoubleArrayTrie(
        to_dense_array(bases, 0),
        to_dense_array(parents, -1),
        to_dense_array(values, NO_VALUE),
    )


def _first_fit(occupied: bytearray, offsets: list[int], start: int) -> int:
    """Return the first cell at or after ``start`` with all ``offsets`` from it free, growing ``occupied`` as needed."""
    while True:
        cell = occupied.find(0, start)
        cell = max(len(occupied), start) if cell < 0 else cell
        occupied.extend(bytes(max(cell + 256 - len(occupied), 0)))
        if not any(occupied[cell + offset] for offset in offsets):
            return cell
        start = cell + 1
