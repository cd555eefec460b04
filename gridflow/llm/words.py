"""Word splitting and shingling for batches of texts. Words are byte sequences delimited by ASCII whitespace."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from gridflow.llm.arrays import (
    Ragged,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Polynomial hash multiplier. Any large odd number makes the hash order-sensitive.
_ODD = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Dictionary-encoded texts: the unique words (``spellings``) and each text's indices into them (``of_texts``)."""

    spellings: Ragged
    of_texts: Ragged


def split_words(texts: Ragged) -> Words:
    non_space = (texts.values != 0x20) & ((texts.values < 0x09) | (texts.values > 0x0D))
    is_word_start = non_space & (run_start_mask(non_space) | text_start_mask(texts))
    starts = np.flatnonzero(is_word_start[non_space])
    unique_words, indices = Ragged(
        texts.values[non_space], np.append(starts, np.count_nonzero(non_space))
    ).distinct()
    return Words(
        unique_words,
        Ragged(indices, np.searchsorted(np.flatnonzero(is_word_start), texts.offsets)),
    )


def text_start_mask(texts: Ragged) -> np.ndarray:
    """Return a boolean mask marking the first byte of each text."""
    is_start = np.zeros(len(texts.values) + 1, bool)
    is_start[texts.offsets] = True
    return is_start[:-1]


def _hashes(words: Ragged) -> np.ndarray:
    return words.holding(mix64((words.places() + 1) << 8 | words.values)).reduce()


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= _ODD
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes, ignoring ASCII case.

    A shingle is ``width`` consecutive words. A shorter text yields one shingle, and a text without words yields none.
    """
    unique_words, words = split_words(texts)
    is_upper = (unique_words.values >= ord("A")) & (unique_words.values <= ord("Z"))
    lowercased = np.where(is_upper, unique_words.values | 0x20, unique_words.values)
    word_hashes = _hashes(unique_words.holding(lowercased))

    # Zero-pad each text so that one with fewer than ``width`` words still fills a shingle.
    padded_offsets = lengths_to_offsets(words.lengths + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.lengths)] = word_hashes[
        words.values
    ]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    shingles = Ragged(
        window_hashes(padded, width)[concat_ranges(padded_offsets[:-1], counts)],
        lengths_to_offsets(counts),
    )
    for text_shingles in shingles:
        text_shingles.sort()
    return shingles.where(run_start_mask(shingles.values) | text_start_mask(shingles))


class WordEncodingCache:
    """Encode texts word by word, caching about ``capacity`` bytes of words to avoid re-encoding them.

    Frequent words tend to appear early, so the cache keeps the first words it sees and never evicts.
    """

    _NEW_BYTES_AT_ONCE = 32 << 10

    def __init__(self, encode: Callable[[Ragged], Ragged], capacity: int = 12 << 20):
        self._encode = encode
        self._capacity = capacity
        # Sorted hashes and their entry indices. An empty sentinel entry with the maximum hash keeps lookups in bounds.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._entries = np.array([0], np.int32)
        self._spellings = Ragged.of_binary([b""])
        self._ids = Ragged.of_lists([[]])

    def __call__(self, words: Words) -> Ragged:
        """Return the token ids of each text."""
        hashes = _hashes(words.spellings)
        order = np.argsort(hashes)
        hashes = hashes[order]
        unique_words = words.spellings.take(order)
        positions = np.searchsorted(self._hashes, hashes)
        entries = self._entries[positions]
        is_cached = pc.equal(
            self._spellings.take(entries).to_binary(), unique_words.to_binary()
        ).to_numpy(False)
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)

        uncached_words = unique_words.take(misses)
        encoded = [
            self._encode(chunk)
            for chunk in uncached_words.parts(self._NEW_BYTES_AT_ONCE)
        ]
        ids = Ragged.concatenate([self._ids.take(entries[hits]), *encoded])
        if len(self._spellings.values) < self._capacity:
            self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
            self._entries = np.insert(
                self._entries,
                positions[misses],
                len(self._ids) + np.arange(len(misses)),
            )
            self._spellings = Ragged.concatenate([self._spellings, uncached_words])
            self._ids = Ragged.concatenate([self._ids, *encoded])

        inverse_order = np.empty(len(order), np.int64)
        inverse_order[order[np.concatenate([hits, misses])]] = np.arange(len(order))
        return ids.take(inverse_order[words.of_texts.values]).joined(
            words.of_texts.offsets
        )
