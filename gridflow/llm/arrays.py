"""Array helpers for the work inside tasks, where many texts are handled at once as one buffer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where rows of these lengths start when laid end to end, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` of every pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value starts a run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``part / whole`` of counts, and 0 where there is nothing."""
    return part / np.maximum(whole, 1)


def chunk_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Cut rows into consecutive slices of about ``size`` values. No row is cut."""
    starts = np.flatnonzero(run_start_mask(offsets[:-1] // size))
    return (
        slice(start, stop)
        for start, stop in pairwise([*starts.tolist(), len(offsets) - 1])
    )


def label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the smallest node that the edges connect it with."""
    labels = np.arange(count)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := labels[labels], labels):
            labels = jumped
        left, right = labels[left], labels[right]
        apart = left != right
        left, right = left[apart], right[apart]
    return labels


def struct_array(**fields) -> pa.StructArray:
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


class Ragged:
    """Rows of different lengths, laid end to end: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def of_binary(cls, texts: pa.Array | pa.ChunkedArray | Sequence[bytes]) -> Ragged:
        """The bytes of each text. A null has none."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        elif not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.large_binary())
        if not len(texts):
            return cls.of_lists([], np.uint8)
        texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        _, offsets, content = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype=np.int32) -> Ragged:
        offsets = lengths_to_offsets(list(map(len, rows)))
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    @classmethod
    def concatenate(cls, parts: Iterable[Ragged]) -> Ragged:
        parts = list(parts)
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def __getitem__(self, rows: slice) -> Ragged:
        start, stop, _ = rows.indices(len(self))
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return concat_ranges(np.zeros(len(self), np.int64), self.lengths)

    def parts(self, size: int) -> Iterator[Ragged]:
        """The rows in order, about ``size`` values at a time."""
        return (self[rows] for rows in chunk_slices(self.offsets, size))

    def holding(self, values: np.ndarray) -> Ragged:
        """Rows of the same lengths with other values."""
        return Ragged(values, self.offsets)

    def take(self, rows: np.ndarray) -> Ragged:
        starts = self.offsets[rows]
        return self.between(starts, self.offsets[rows + 1])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> Ragged:
        """New rows, cut from the values at these positions."""
        return Ragged(
            self.values[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def where(self, keep: np.ndarray) -> Ragged:
        """The same rows with only the flagged values."""
        kept = np.flatnonzero(keep)
        return Ragged(self.values[kept], np.searchsorted(kept, self.offsets))

    def joined(self, row_offsets: np.ndarray) -> Ragged:
        """Consecutive rows put together, from each of ``row_offsets`` to the next."""
        return Ragged(self.values, self.offsets[row_offsets])

    def reduce(self, function: np.ufunc = np.add) -> np.ndarray:
        """One figure for each row, by default its sum. That of an empty row is 0."""
        filled = self.lengths > 0
        reduced = function.reduceat(self.values, self.offsets[:-1][filled])
        figures = np.zeros(len(self), reduced.dtype)
        figures[filled] = reduced
        return figures

    def frequencies(self) -> Ragged:
        """For each row of non-negative 32-bit values, how often each distinct value occurs in it."""
        pairs = np.sort(self.owners() << 32 | self.values)
        starts = np.flatnonzero(run_start_mask(pairs))
        return Ragged(
            np.diff(starts, append=len(pairs)), np.searchsorted(starts, self.offsets)
        )

    def distinct(self) -> tuple[Ragged, np.ndarray]:
        """The distinct rows of bytes in order of first appearance, and the place of every row among them."""
        encoded = self.to_binary().dictionary_encode()
        return Ragged.of_binary(encoded.dictionary), encoded.indices.to_numpy()

    def to_binary(self) -> pa.Array:
        """Each row's memory as one value."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_strings(self) -> list[str]:
        return [
            text.decode(errors="replace")
            for text in self.to_binary().to_numpy(zero_copy_only=False)
        ]

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
