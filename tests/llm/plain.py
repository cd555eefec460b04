"""Naive reference implementations used to verify the corpus operators."""

import math
import re
import string
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def base_counts(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text: str | None, width: int) -> frozenset:
    words = words_of((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def near_duplicate_components(texts: dict, width: int, threshold: str) -> dict:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    numerator, denominator = Fraction(threshold).as_integer_ratio()

    def is_similar(left: frozenset, right: frozenset) -> bool:
        min_size, max_size = sorted((len(left), len(right)))
        return 0 < numerator * max_size <= denominator * min_size and denominator * len(
            left & right
        ) >= numerator * len(left | right)

    return components(
        shingle_sets,
        (
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ),
    )


def repeated_spans(texts: list[bytes], width: int) -> list[list[tuple[int, int]]]:
    counts = Counter(
        hash(text[start : start + width])
        for text in texts
        for start in range(len(text) - width + 1)
    )
    spans_per_text = []
    for text in texts:
        spans = []
        for start in range(len(text) - width + 1):
            if counts[hash(text[start : start + width])] > 1:
                span_start = (
                    spans.pop()[0] if spans and start <= spans[-1][1] else start
                )
                spans.append((span_start, start + width))
        spans_per_text.append(spans)
    return spans_per_text


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def segmentations(text: bytes, pieces: dict[bytes, float]):
    """Yield every segmentation of the text into pieces, with its log score."""
    if not text:
        yield (), 0.0
    for length in range(1, len(text) + 1):
        if text[:length] in pieces:
            for rest, score in segmentations(text[length:], pieces):
                yield (text[:length], *rest), pieces[text[:length]] + score


def entropy(values) -> float:
    counts = Counter(values)
    return -sum(
        count / counts.total() * math.log2(count / counts.total())
        for count in counts.values()
    )


def repeat_digests(texts: list[bytes], width: int) -> list[tuple]:
    """Return (byte length, removed byte count, removed span count, SHA-256 of the remainder) for each text."""
    return [
        (
            len(text),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(without(text, spans)).hexdigest(),
        )
        for text, spans in zip(texts, repeated_spans(texts, width))
    ]
