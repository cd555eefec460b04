import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridflow.llm import words
from gridflow.llm.arrays import Ragged, label_components
from gridflow.llm.components import connected_components
from gridflow.llm.text_statistics import base_counts
from gridflow.llm.words import WordEncodingCache, shingle_sets, split_words
from gridflow.sources.scratch import scratch_tables
from tests.llm import plain
from tests.llm.support import as_lists, make_ragged
from tests.support import collect_tuples

texts = st.lists(
    st.none() | st.text("aAbé#\u00a0 \n\t\x0b\x1c") | st.text("ab \n", min_size=40),
    max_size=8,
)


@settings(max_examples=200)
@given(texts)
def test_split_words_and_base_counts_match_reference(batch):
    tokenized = split_words(make_ragged(*batch))
    vocabulary = tokenized.spellings.to_strings()
    assert [[vocabulary[index] for index in row] for row in tokenized.of_texts] == list(
        map(plain.words_of, batch)
    )
    assert list(zip(*base_counts(make_ragged(*batch), tokenized).values())) == list(
        map(plain.base_counts, batch)
    )


@settings(max_examples=200)
@given(texts, st.integers(1, 5))
def test_hashed_shingles_preserve_intersection_sizes(batch, width):
    hashed = [
        set(row)
        for text in batch
        for row in as_lists(shingle_sets(make_ragged("other text", text), width))[1:]
    ]
    reference = [plain.shingles(text, width) for text in batch]
    assert [[len(a & b) for b in hashed] for a in hashed] == [
        [len(a & b) for b in reference] for a in reference
    ]


@pytest.mark.parametrize("capacity, encoded", [(1 << 20, 4), (1, 5)])
def test_encoding_cache_reencodes_words_only_when_full(capacity, encoded):
    cache_misses = []

    def encode(new_words: Ragged) -> Ragged:
        cache_misses.extend(new_words.to_strings())
        return new_words.holding(new_words.values.astype(np.int32))

    cache = WordEncodingCache(encode, capacity)
    for batch in (["ab c ab", ""], ["c de", "ab"], ["de f"], [None]):
        expected = [list((text or "").replace(" ", "").encode()) for text in batch]
        assert as_lists(cache(split_words(make_ragged(*batch)))) == expected
    assert len(cache_misses) == encoded


def test_encoding_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        words, "_hashes", lambda vocabulary: np.zeros(len(vocabulary), np.uint64)
    )
    cache = WordEncodingCache(
        lambda new_words: new_words.holding(new_words.values.astype(np.int32))
    )
    assert [
        as_lists(cache(split_words(make_ragged(text)))) for text in ("a b", "b a")
    ] == [[[97, 98]], [[98, 97]]]


@settings(max_examples=100)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_label_components_matches_reference(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert label_components(30, left, right).tolist() == list(
        plain.components(range(30), edges).values()
    )


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((9999, spoke) for spoke in range(1000, 3000)),
        (5000, 5001),
        (5001, 5000),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (7000, 7000), (None, 7001)], "left long, right long"
    )
    with scratch_tables(spark, "test") as store:
        actual = collect_tuples(connected_components(edges_df, store))
    assert sorted(actual) == sorted(
        plain.components({node for edge in edges for node in edge}, edges).items()
    )
