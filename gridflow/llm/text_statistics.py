"""Document-level counts and ratios used by the quality rules and the quality classifier."""

import string

import numpy as np

from gridflow.llm.arrays import Ragged, run_start_mask, mix64, ratio
from gridflow.llm.words import Words, split_words, text_start_mask, window_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 5
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_ENTROPY_UNIT = 2.0**-44
_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_BYTE_CLASSES = {
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": SYMBOLS,
    "punctuation": string.punctuation.encode(),
    "full_stop": b".",
    "comma": b",",
    "exclamation": b"!?",
    "line_break": b"\n",
    "non_ascii": bytes(range(0x80, 0x100)),
}


def base_counts(texts: Ragged, words: Words) -> dict[str, np.ndarray]:
    """Compute the ``BASE_COUNTS`` for each text.

    These count words, characters in words, ``SYMBOLS``, non-blank lines that duplicate an earlier line, and words
    covered by a 5-gram that occurs more than once in the text.
    """
    return _base_counts_from_histograms(texts, words, _byte_histograms(texts))


def quality_features(texts: Ragged) -> dict[str, np.ndarray]:
    """Compute quality classifier features for each text. No feature depends on a language or a word list."""
    words = split_words(texts)
    histograms = _byte_histograms(texts)
    counts = _base_counts_from_histograms(texts, words, histograms)
    n_words = counts["n_words"]
    word_ids = words.of_texts
    word_bytes = words.spellings.lengths[word_ids.values]
    frequencies = word_ids.frequencies()

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return ratio(word_ids.holding(mask).reduce(), n_words)

    return {
        "n_words": n_words,
        "word_length": ratio(counts["word_chars"], n_words),
        "short_words": word_fraction(word_bytes <= 3),
        "long_words": word_fraction(word_bytes >= 15),
        "doubled_words": word_fraction(
            ~(run_start_mask(word_ids.values) | text_start_mask(word_ids))
        ),
        "distinct_words": ratio(frequencies.lengths, n_words),
        "top_word": ratio(frequencies.reduce(np.maximum), n_words),
        "word_entropy": entropy(frequencies) / np.log2(np.maximum(n_words, 2)),
        "repeat_words": ratio(counts["n_repeat_words"], n_words),
        "dup_lines": counts["n_dup_lines"]
        / (_count_bytes_in_class(histograms, b"\n") + 1),
        **{
            name: ratio(_count_bytes_in_class(histograms, byte_class), texts.lengths)
            for name, byte_class in _BYTE_CLASSES.items()
        },
    }


def entropy(frequencies: Ragged) -> np.ndarray:
    """Return the entropy of each row of counts, in bits."""
    probs = frequencies.values / np.repeat(frequencies.reduce(), frequencies.lengths)
    # Rounded terms sum exactly, so the result is independent of term order, which varies with the rest of the batch.
    return frequencies.holding(
        np.rint(probs * np.log2(1 / probs) / _ENTROPY_UNIT) * _ENTROPY_UNIT
    ).reduce()


def _base_counts_from_histograms(
    texts: Ragged, words: Words, histograms: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "n_words": words.of_texts.lengths,
        "word_chars": texts.lengths
        - _count_bytes_in_class(histograms, _WHITE_SPACE + _CONTINUATION_BYTES),
        "n_symbols": _count_bytes_in_class(histograms, SYMBOLS),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text.tobytes()) for text in texts], np.int64
        ),
        "n_repeat_words": _count_repeated_words(words.of_texts),
    }


def _byte_histograms(texts: Ragged) -> np.ndarray:
    return np.array(
        [np.bincount(text, minlength=256) for text in texts], np.int64
    ).reshape(len(texts), 256)


def _count_bytes_in_class(histograms: np.ndarray, byte_class: bytes) -> np.ndarray:
    return histograms[:, list(byte_class)].sum(axis=1)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Ragged) -> np.ndarray:
    text_ids = words.owners()
    ngram_hashes = window_hashes(
        mix64(text_ids << 32 | words.values), REPEAT_WINDOW_WORDS
    )
    # Each word is hashed with its text id, so an n-gram that spans two texts matches no other n-gram.
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(~run_start_mask(ngram_hashes[order]))
    starts = np.concatenate([order[duplicates], order[duplicates - 1]])
    covered = np.zeros(len(text_ids), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        covered[starts + offset] = True
    return words.holding(covered).reduce()
