"""Tests for encoding, decoding and token counting with a unigram model."""

import math
import random
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gridflow.llm.arrays import Ragged
from gridflow.llm.double_array import NO_VALUE, ROOT, build_trie
from gridflow.llm.piece_encoding import decode_pieces, encode_pieces
from gridflow.llm.token_counts import (
    single_word_scores,
    count_tokens,
    terminal_scores,
    token_totals,
    trie_levels,
)
from gridflow.llm.unigram import SCORE_UNIT, UnigramModel
from gridflow.llm.words import WordEncodingCache
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_ROWS,
    as_lists,
    get_physical_plan,
    prose,
    make_ragged,
)
from tests.support import collect_multiset, collect_tuples

# Use integer scores so that many paths tie.
vocabularies = st.dictionaries(
    st.text("ab", min_size=1, max_size=4).map(str.encode), st.integers(-4, -1)
)


def make_unigram_model(pieces: dict[bytes, float]) -> UnigramModel:
    byte_pieces = [bytes([byte]) for byte in range(256)]
    return UnigramModel(
        [*byte_pieces, *pieces],
        [*[0] * 256, *pieces.values()],
        [True] * 256 + [False] * len(pieces),
    )


def encode(model: UnigramModel, *texts: str) -> Ragged:
    return WordEncodingCache(model.viterbi)(model.pre_tokens(make_ragged(*texts)))


def serialize_sentencepiece_model(pieces: dict[str, float]) -> bytes:
    """Serialize a SentencePiece unigram model to protobuf, with byte fallback and no normalization."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        fields = (
            bytes([0x0A, len(text.encode())])
            + text.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    piece_protos = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    piece_protos += [serialize_piece(text, score, 1) for text, score in pieces.items()]
    byte_fallback = b"\x12\x03\x98\x02\x01"
    keep_whitespace = b"\x1a\x02\x20\x00"
    return b"".join([*piece_protos, byte_fallback, keep_whitespace])


@settings(max_examples=100)
@given(
    st.sets(
        st.binary(min_size=1, max_size=4) | st.text("abc", min_size=1).map(str.encode)
    ),
    st.binary(max_size=3),
)
def test_double_array_trie_contains_exactly_the_inserted_keys(keys, probe_key):
    entries = {key: i for i, key in enumerate(sorted(keys))}
    trie = build_trie(entries)
    for key in (
        *keys,
        probe_key,
        *(key[:-1] for key in keys),
        *(key + probe_key for key in keys),
    ):
        states = np.array([ROOT])
        for byte in key:
            _, states = trie.step(states, np.full(len(states), byte))
        assert [*trie.values[states], NO_VALUE][0] == entries.get(key, NO_VALUE)


@settings(max_examples=150)
@given(vocabularies, st.sets(st.text("ab", min_size=1, max_size=9), min_size=1))
def test_viterbi_and_shared_forward_scores_match_brute_force(vocabulary, words):
    pieces = {b"a": -2, b"b": -3, **vocabulary}
    words = sorted(words)
    model = make_unigram_model(pieces)
    for word, ids, forward in zip(
        words,
        model.viterbi(make_ragged(*words)),
        terminal_scores(make_ragged(*words), model),
    ):
        paths = list(plain.segmentations(word.encode(), pieces))
        best_path, score = max(
            paths,
            key=lambda path: (path[1], [len(piece) for piece in reversed(path[0])]),
        )
        likelihood = sum(math.exp(score) for _, score in paths)
        assert tuple(model.spells.take(ids).to_binary().to_pylist()) == best_path
        assert (forward["n_tokens"], forward["best"] * SCORE_UNIT) == (
            len(best_path),
            score,
        )
        assert forward["log_likelihood"] == pytest.approx(math.log(likelihood))
        assert forward["expected_tokens"] == pytest.approx(
            sum(len(p) * math.exp(s) for p, s in paths) / likelihood
        )
        assert single_word_scores(make_ragged(word), model) == pytest.approx(
            forward.item()
        )


def test_common_prefixes_share_trie_nodes():
    levels = trie_levels(make_ragged("car", "card", "care", "cat", "do"))
    assert [bytes(next_bytes) for _, next_bytes, *_ in levels] == [
        b"cd",
        b"ao",
        b"rt",
        b"de",
    ]


def test_token_ids_match_sentencepiece(tmp_path):
    # The pieces and their scores are synthetic. Some pieces cross word boundaries.
    rng = random.Random(0)
    escaped_text = prose(0, 400).replace(" ", "▁")
    substrings = {
        escaped_text[start : start + rng.randint(1, 6)]
        for start in range(len(escaped_text))
    }
    model_proto = serialize_sentencepiece_model(
        {
            piece: rng.uniform(-9, -3)
            for piece in sorted(substrings | set(escaped_text) | {"é", "▁▁", "üx"})
        }
    )
    (tmp_path / "unigram.model").write_bytes(model_proto)
    texts = [*map(prose, range(20)), "the  é\tü üx 漢\n", ""]
    model = UnigramModel.from_file(str(tmp_path / "unigram.model"))
    assert as_lists(encode(model, *texts)) == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)


@settings(max_examples=100)
@given(st.lists(st.text() | st.text(" ▁\r\n;ae<s>")))
def test_encode_decode_round_trip(unigram_model, texts):
    assert unigram_model.decode(encode(unigram_model, *texts)).to_strings() == texts


def test_edge_cases_round_trip_with_consistent_token_counts(
    unigram_model, odd_documents
):
    encoded_df = encode_pieces(odd_documents, unigram_model)
    counts_df = count_tokens(odd_documents, unigram_model)
    decoded_df = decode_pieces(encoded_df.drop("text"), unigram_model)
    assert collect_tuples(decoded_df, "doc_id", "text", "round_trip") == [
        (doc_id, text or "", True) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_tuples(encoded_df, "ids", "n_byte_tokens")[:2] == [([], 0)] * 2
    assert collect_tuples(counts_df, "doc_id", "n_tokens") == collect_tuples(
        encoded_df, "doc_id", "n_tokens"
    )
    assert (
        "Exchange" not in get_physical_plan(decoded_df) + get_physical_plan(counts_df)
        and get_physical_plan(counts_df).count("EvalPython") == 1
    )

    total_tokens = sum(count for count, in collect_tuples(encoded_df, "n_tokens"))
    assert collect_multiset(token_totals(odd_documents, unigram_model, ["lang"])) == {
        (None, len(EDGE_CASE_ROWS), total_tokens): 1
    }


def test_handles_undecodable_ids_and_empty_input(spark, unigram_model, no_documents):
    # Synthetic IDs: control tokens, out-of-vocabulary IDs, and a byte token that is not valid UTF-8 on its own.
    ids_df = spark.createDataFrame(
        [(None,), ([1, 2, None, -5, 10**6],), ([3 + 0xFF],)], "ids array<int>"
    )
    assert collect_tuples(decode_pieces(ids_df, unigram_model), "text") == [
        ("",),
        ("",),
        ("\ufffd",),
    ]
    assert (
        decode_pieces(
            encode_pieces(no_documents, unigram_model), unigram_model
        ).collect()
        == []
    )
    assert count_tokens(no_documents, unigram_model).collect() == []
