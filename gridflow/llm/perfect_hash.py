"""A minimal perfect hash table of 64-bit keys, laid out so that a lookup takes a few small reads.

Based on Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017): each level is a bit
array marking the keys that hash without collision, and colliding keys move to the next level. A key's slot is the
rank of its bit. Keys are not stored; a fingerprint in each slot is used to reject keys that are not in the table.
"""

from collections.abc import Callable, Sequence

import numpy as np

from gridflow.llm.arrays import mix64, lengths_to_offsets

# Table layout: the bit-array words of each level in order, followed by one slot per key.
WORD_DTYPE = np.dtype([("bits", "<u8"), ("bits_before", "<i8")])
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<u4")]
)

# With two bits per remaining key, a lookup visits 1.65 levels on average.
_BITS_PER_KEY = 2
_LEVEL_SEED = 0x9E3779B97F4A7C15

# Takes a record dtype and byte offsets, and returns the records at those offsets.
RecordReader = Callable[[np.dtype, np.ndarray], np.ndarray]


def build_table(keys: np.ndarray, **fields: np.ndarray) -> tuple[list[int], bytes]:
    """Return the word count per level and a serialized table mapping distinct keys to ``SLOT_DTYPE`` fields."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("The keys of a perfect hash table must be distinct.")
    level_sizes = []
    key_bits = np.empty(len(keys), np.int64)
    remaining = np.arange(len(keys))
    while len(remaining):
        words = -(-_BITS_PER_KEY * len(remaining) // 64)
        bits = _bit_in_level(keys[remaining], len(level_sizes), words)
        collision_free = np.bincount(bits)[bits] == 1
        key_bits[remaining[collision_free]] = (
            64 * sum(level_sizes) + bits[collision_free]
        )
        level_sizes.append(words)
        remaining = remaining[~collision_free]

    bitmap = np.zeros(64 * sum(level_sizes), bool)
    bitmap[key_bits] = True
    ranks = lengths_to_offsets(bitmap)
    words = np.empty(sum(level_sizes), WORD_DTYPE)
    slots = np.empty(len(keys), SLOT_DTYPE)
    words["bits"], words["bits_before"] = (
        np.packbits(bitmap, bitorder="little").view("<u8"),
        ranks[:-1:64],
    )
    for name, values in {"fingerprint": mix64(keys), **fields}.items():
        slots[name][ranks[key_bits]] = values
    return level_sizes, words.tobytes() + slots.tobytes()


def find_slots(
    keys: np.ndarray, level_sizes: Sequence[int], read: RecordReader
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and slots of the keys found. The fingerprint is bijective, so there are no false positives."""
    ranks = np.full(len(keys), -1)
    remaining = np.arange(len(keys))
    for level, (n_words, first_word) in enumerate(
        zip(level_sizes, lengths_to_offsets(level_sizes))
    ):
        word_idx, bit_offsets = np.divmod(
            _bit_in_level(keys[remaining], level, n_words), 64
        )
        words = read(WORD_DTYPE, (first_word + word_idx) * WORD_DTYPE.itemsize)
        bit_mask = np.uint64(1) << bit_offsets.astype(np.uint64)
        is_set = (words["bits"] & bit_mask) != 0
        ranks[remaining[is_set]] = (
            words["bits_before"] + np.bitwise_count(words["bits"] & (bit_mask - 1))
        )[is_set]
        remaining = remaining[~is_set]
    candidates = np.flatnonzero(ranks >= 0)
    slots = read(
        SLOT_DTYPE,
        sum(level_sizes) * WORD_DTYPE.itemsize
        + ranks[candidates] * SLOT_DTYPE.itemsize,
    )
    is_match = slots["fingerprint"] == mix64(keys[candidates])
    return candidates[is_match], slots[is_match]


def make_memory_reader(table: bytes) -> RecordReader:
    """Return a reader for an in-memory table."""
    buffer = np.frombuffer(table, np.uint8)
    return (
        lambda dtype, offsets: buffer[offsets[:, None] + np.arange(dtype.itemsize)]
        .view(dtype)
        .ravel()
    )


def _bit_in_level(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    seed = (level + 1) * _LEVEL_SEED % (1 << 64)
    return (mix64(mix64(keys) ^ seed) % (64 * n_words)).astype(np.int64)
