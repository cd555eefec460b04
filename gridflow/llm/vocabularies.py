"""Load pretrained tokenizers from files and encode batches of words or texts."""

import os
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridflow.llm.arrays import Ragged

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()


class SentencePieceVocabulary:
    """Tokenizer backed by a SentencePiece ``.model`` file."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)

    def encode_words(self, words: Ragged) -> Ragged:
        return Ragged.of_lists(self._model.encode(words.to_strings(), num_threads=1))

    def fallback_ids(self) -> np.ndarray:
        """Return a boolean mask of the ids that are byte-fallback or unknown tokens."""
        ids = list(range(len(self._model)))
        return np.logical_or(self._model.is_byte(ids), self._model.is_unknown(ids))


class JsonVocabulary:
    """Tokenizer backed by a Hugging Face ``tokenizers`` JSON file."""

    # Separator for words encoded in a single call: a control character that forms its own word and token.
    _WORD_END = "\x01"

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self.ignores_white_space = self._encode(["a b"]) == self._encode(
            [" a \n\t b\n"]
        )
        self._word_end = self._encode([f" {self._WORD_END}"])[0]

    def encode_texts(self, texts: Ragged) -> Ragged:
        return Ragged.of_lists(self._encode(texts.to_strings()))

    def encode_words(self, words: Ragged) -> Ragged:
        """Encode each word with a leading space. Words are concatenated where possible, which halves the cost."""
        prefixed_words = [f" {word}" for word in words.to_strings()]
        if self.ignores_white_space and len(self._word_end) == 1:
            [ids] = Ragged.of_lists(
                self._encode([f" {self._WORD_END}".join([*prefixed_words, ""])])
            )
            word_ends = np.flatnonzero(ids == self._word_end[0])
            if len(word_ends) == len(words):
                return Ragged(
                    np.delete(ids, word_ends),
                    np.append(0, word_ends - np.arange(len(word_ends))),
                )
        return Ragged.of_lists(self._encode(prefixed_words))

    def fallback_ids(self) -> np.ndarray:
        """Return a boolean mask of the ids that decode to incomplete UTF-8 sequences."""
        return np.array(
            [
                "�" in text
                for text in self._tokenizer.decode_batch(
                    [[id_] for id_ in range(self.size)]
                )
            ]
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def load_vocabulary(content: bytes) -> JsonVocabulary | SentencePieceVocabulary:
    return (
        JsonVocabulary(content)
        if content.startswith(b"{")
        else SentencePieceVocabulary(content)
    )
