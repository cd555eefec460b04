import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridflow.llm import perfect_hash
from gridflow.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from gridflow.llm.token_store import TokenStore, write_token_store
from gridflow.llm.vocabularies import JsonVocabulary, read_vocabulary
from gridflow.llm.words import WordEncodingCache, split_words
from tests.llm.support import EDGE_CASE_ROWS, as_lists, documents, prose, make_ragged
from tests.support import collect_tuples

longs = st.integers(-(2**63), 2**63 - 1)


def encode_with_reference_tokenizer(
    vocabulary: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_buffer(read_vocabulary(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=100)
@given(st.sets(longs), st.sets(longs))
@example(set(range(50_000)), set(range(50_000, 100_000)))
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(member_keys, other_keys):
    keys = np.array(sorted(member_keys), np.int64)
    unknown_keys = np.array(sorted(other_keys - member_keys), np.int64)
    levels, table = perfect_hash.build_table(
        keys, offset=np.arange(len(keys)), shard=0, n_tokens=1
    )
    assert (
        len(table)
        == sum(levels) * perfect_hash.WORD_DTYPE.itemsize
        + len(keys) * perfect_hash.SLOT_DTYPE.itemsize
    )
    assert 64 * sum(levels) <= 4 * len(keys) + 512

    matched_indices, slots = perfect_hash.find_slots(
        np.concatenate([keys, unknown_keys]),
        levels,
        perfect_hash.make_memory_reader(table),
    )
    assert (
        matched_indices.tolist() == slots["offset"].tolist() == list(range(len(keys)))
    )


@given(
    st.lists(st.text() | st.text("aΣİ's1 .\n\x01\u0301\u00a0\x1c\x85"), min_size=100)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    cache = WordEncodingCache(
        JsonVocabulary(read_vocabulary(WORD_VOCABULARY)).encode_words
    )
    actual = [
        ids for text in texts for ids in as_lists(cache(split_words(make_ragged(text))))
    ]
    assert actual == encode_with_reference_tokenizer(WORD_VOCABULARY, texts)


@pytest.mark.parametrize(
    "vocabulary, end_id, id_type",
    [(WORD_VOCABULARY, 1, "<u2"), (BYTE_VOCABULARY, 70_000, "<u4")],
)
def test_shards_store_raw_ids_in_order_and_support_lookup_by_doc_id(
    uncoalesced, tmp_path, vocabulary, end_id, id_type
):
    rows = [(7 * i - 100, f" {prose(i, i)}\n") for i in range(60)]
    expected = [
        [*ids, end_id]
        for ids in encode_with_reference_tokenizer(
            vocabulary, [text for _, text in rows]
        )
    ]
    write_token_store(
        documents(uncoalesced, rows[::-1]),
        str(tmp_path / "a store"),
        vocabulary,
        end_id,
    )

    # An orphan file from a failed task is ignored because it is not in the manifest.
    (tmp_path / "a store" / "shards" / "000000-lost.bin").write_bytes(b"\xff" * 10)
    store = TokenStore.open(str(tmp_path / "a store"))
    shards = [
        np.fromfile(tmp_path / "a store" / name, id_type)
        for name, _ in store.shards
        if name
    ]
    assert len(shards) > 1 and np.concatenate(shards).tolist() == sum(expected, [])
    assert [store.get(doc_id).tolist() for doc_id, _ in rows] == expected
    assert store.get(0) is None

    fetched = sorted(collect_tuples(store.fetch(documents(uncoalesced, rows[::3]))))
    assert [np.frombuffer(ids, "<u4").tolist() for *_, ids in fetched] == expected[::3]
    assert [start for _, start, *_ in fetched] == [
        len(sum(expected[:i], [])) for i in range(0, 60, 3)
    ]


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents, tmp_path):
    store = write_token_store(
        odd_documents, str(tmp_path / "odd"), WORD_VOCABULARY, end_id=1
    )
    expected = [
        [*ids, 1]
        for ids in encode_with_reference_tokenizer(
            WORD_VOCABULARY, [text for _, text in EDGE_CASE_ROWS]
        )
    ]
    assert sum(count for _, count in store.shards) == sum(map(len, expected))
    fetched = collect_tuples(store.fetch(odd_documents), "doc_id", "ids")
    assert len(fetched) == len(EDGE_CASE_ROWS)
    for doc_id, ids in fetched:
        candidates = [
            tokens
            for (key, _), tokens in zip(EDGE_CASE_ROWS, expected)
            if key == doc_id
        ]
        assert (
            ids is None
            if doc_id is None
            else np.frombuffer(ids, "<u4").tolist() in candidates
        )

    empty_store = write_token_store(
        no_documents, str(tmp_path / "empty"), WORD_VOCABULARY, end_id=1
    )
    assert empty_store.get(1) is None and set(
        collect_tuples(empty_store.fetch(odd_documents), "start", "ids")
    ) == {(None, None)}
    with pytest.raises(FileExistsError):
        write_token_store(
            no_documents, str(tmp_path / "odd"), WORD_VOCABULARY, end_id=1
        )
