"""Unigram language model over a SentencePiece vocabulary (Kudo, 2018), with Viterbi segmentation.

Texts are not normalised, so encoding and decoding round-trip exactly. The vocabulary's whitespace marker represents
a space, and a space is prepended to each text. A literal marker character, like any out-of-vocabulary character, is
encoded with byte fallback.
"""

from collections.abc import Sequence
from itertools import pairwise, starmap

import numpy as np
from sentencepiece import SentencePieceProcessor

from gridflow.llm.arrays import Ragged, run_start_mask
from gridflow.llm.double_array import NO_VALUE, ROOT, build_trie
from gridflow.llm.vocabularies import read_vocabulary
from gridflow.llm.words import Words, text_start_mask

WHITESPACE_MARKER = "▁"
# Score penalty for a byte-fallback character, relative to the lowest-scoring piece, as in SentencePiece.
FALLBACK_PENALTY = 10
# Scores are quantised to multiples of this unit, so the best path does not depend on summation order.
SCORE_UNIT = 2.0**-20
# Number of low bits in a path score that store the length of its last piece. Ties go to the longer last piece.
LENGTH_BITS = 8
_LENGTH_MASK = (1 << LENGTH_BITS) - 1


class UnigramModel:
    """Unigram tokenizer that maps each token id to its bytes (empty for control tokens) and a log score."""

    def __init__(
        self,
        token_bytes: Sequence[bytes],
        log_scores: Sequence[float],
        is_byte: Sequence[bool],
    ):
        self.spells = Ragged.of_binary(token_bytes)
        self.is_byte = np.array(is_byte, bool)
        byte_to_id = {
            token_bytes[id_]: id_ for id_ in np.flatnonzero(self.is_byte).tolist()
        }
        piece_to_id = {
            piece: id_
            for id_, piece in enumerate(token_bytes)
            if piece and not is_byte[id_]
        }
        if len(byte_to_id) != 256 or self.spells.lengths.max() > _LENGTH_MASK:
            raise ValueError(
                "The vocabulary needs a fallback piece for every byte, and no piece of over 255 bytes."
            )
        self.trie = build_trie(byte_to_id | piece_to_id)

        scores = np.array(log_scores, float)
        fallback_score = (
            scores[list(piece_to_id.values())].min(initial=0) - FALLBACK_PENALTY
        )
        for (byte,), id_ in byte_to_id.items():
            scores[id_] = 0 if byte & 0xC0 == 0x80 else fallback_score
        self.scores = np.round(scores / SCORE_UNIT).astype(np.int64)

        self._inside_a_piece = np.zeros(1 << 16, bool)
        self._inside_a_piece[
            _byte_pairs(self.spells.values)[~text_start_mask(self.spells)[1:]]
        ] = True

    @classmethod
    def from_file(cls, path: str) -> "UnigramModel":
        """Load the vocabulary from a SentencePiece model file.

        BPE model scores are integer ranks. They are converted to log probabilities using Zipf's law, so texts
        are segmented with the unigram algorithm rather than the model's BPE merges.
        """
        processor = SentencePieceProcessor(model_proto=read_vocabulary(path))
        ids = list(range(len(processor)))
        is_byte = processor.is_byte(ids)
        is_special = np.any(
            [
                processor.is_control(ids),
                processor.is_unknown(ids),
                processor.is_unused(ids),
            ],
            axis=0,
        )
        token_bytes = [
            (
                b""
                if special
                else (
                    bytes.fromhex(piece[3:5])
                    if byte
                    else piece.replace(WHITESPACE_MARKER, " ").encode()
                )
            )
            for piece, byte, special in zip(
                processor.id_to_piece(ids), is_byte, is_special
            )
        ]
        scores = np.array(processor.get_score(ids))
        if np.array_equal(scores, np.round(scores)):
            ranked_ids = np.flatnonzero(~(is_special | is_byte))
            weights = 1 / np.arange(1, len(ranked_ids) + 1)
            scores[ranked_ids] = np.log(weights / weights.sum())
        return cls(token_bytes, scores, is_byte)

    def pre_tokens(self, texts: Ragged) -> Words:
        """Split texts between bytes that are never adjacent within a piece. This does not affect segmentation."""
        non_empty = texts.lengths > 0
        content = np.insert(texts.values, texts.offsets[:-1][non_empty], ord(" "))
        prefixed_texts = Ragged(
            content, texts.offsets + np.append(0, np.cumsum(non_empty))
        )
        is_start = text_start_mask(prefixed_texts)
        is_start[1:] |= ~self._inside_a_piece[_byte_pairs(content)]
        starts = np.flatnonzero(is_start)
        unique_words, word_indices = Ragged(
            content, np.append(starts, len(content))
        ).distinct()
        return Words(
            unique_words,
            Ragged(word_indices, np.searchsorted(starts, prefixed_texts.offsets)),
        )

    def viterbi(self, words: Ragged) -> Ragged:
        """Return each pre-token's best-path token ids. Vectorised across pre-tokens, one byte position at a time."""
        positions = words.places()
        starts, ends, ids = self.matches(words)
        columns = positions[ends - 1]
        order = np.argsort(
            columns.astype(np.min_scalar_type(columns.max(initial=0))), kind="stable"
        )
        starts = starts[order]
        ends = ends[order]
        ids = ids[order]
        by_column = starmap(
            slice,
            pairwise(
                np.append(np.flatnonzero(run_start_mask(columns[order])), len(order))
            ),
        )

        # Lattice node 0 is the empty path, the shared start node of all pre-tokens.
        best_scores = np.full(len(positions) + 1, np.iinfo(np.int64).min)
        best_scores[0] = 0
        sources = starts * (positions[starts] > 0)
        edge_scores = (self.scores[ids] << LENGTH_BITS) | (ends - starts)
        for edges in by_column:
            np.maximum.at(
                best_scores,
                ends[edges],
                (best_scores[sources[edges]] & ~_LENGTH_MASK) + edge_scores[edges],
            )

        last_lengths = best_scores & _LENGTH_MASK
        is_best = last_lengths[ends] == ends - starts
        last_ids = np.zeros(len(best_scores), np.int32)
        backpointers = np.zeros(len(best_scores), np.int64)
        last_ids[ends[is_best]], backpointers[ends[is_best]] = (
            ids[is_best],
            sources[is_best],
        )
        on_path = np.zeros(len(best_scores), bool)
        nodes = words.offsets[1:]
        while len(nodes := nodes[nodes > 0]):
            on_path[nodes] = True
            nodes = backpointers[nodes]
        return words.holding(last_ids[1:]).where(on_path[1:])

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to bytes and strip the prepended space. Unknown ids are skipped."""
        valid_ids = ids.where((ids.values >= 0) & (ids.values < len(self.spells)))
        texts = self.spells.take(valid_ids.values).joined(valid_ids.offsets)
        has_prefix = texts.lengths > 0
        has_prefix[has_prefix] = texts.values[texts.offsets[:-1][has_prefix]] == ord(
            " "
        )
        content = np.delete(texts.values, texts.offsets[:-1][has_prefix])
        return Ragged(content, texts.offsets - np.append(0, np.cumsum(has_prefix)))

    def matches(self, words: Ragged) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every piece in the pre-tokens, using one trie traversal per byte offset."""
        word_ends = np.repeat(words.offsets[1:], words.lengths)
        starts = np.arange(len(words.values))
        states, length = np.full(len(starts), ROOT), 0
        results = [(starts[:0],) * 3]
        while len(starts):
            active, states = self.trie.step(states, words.values[starts + length])
            starts, length = starts[active], length + 1
            ids = self.trie.values[states]
            matched = np.flatnonzero(ids != NO_VALUE)
            results.append((starts[matched], starts[matched] + length, ids[matched]))
            in_bounds = np.flatnonzero(starts + length < word_ends[starts])
            starts = starts[in_bounds]
            states = states[in_bounds]
        return tuple(map(np.concatenate, zip(*results)))


def _byte_pairs(content: np.ndarray) -> np.ndarray:
    return content[:-1].astype(np.uint16) << 8 | content[1:]
