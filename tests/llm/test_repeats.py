import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gridflow.llm import anchors
from gridflow.llm.repeats import drop_repeated_passages, remove_repeats
from gridflow.llm.run_length_index import build_index
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    get_physical_plan,
    prose,
    make_ragged,
)
from tests.support import collect_multiset, collect_tuples

small_alphabet_texts = st.lists(
    st.text("ab", max_size=30) | st.text("a\x00é", max_size=10), min_size=1, max_size=6
)


def check(docs_df, texts, min_bytes, **options) -> None:
    contents = [(text or "").encode() for text in texts]
    expected_spans = plain.repeated_spans(contents, min_bytes)
    rows = collect_tuples(
        remove_repeats(docs_df, min_bytes, **options),
        "text",
        "removed_spans",
        "kept_bytes",
    )
    actual = [
        (
            (text or "").encode(),
            [tuple(span.values()) for span in removed_spans],
            kept_bytes,
        )
        for text, removed_spans, kept_bytes in rows
    ]
    assert sorted(actual) == sorted(
        zip(contents, expected_spans, map(plain.without, contents, expected_spans))
    )


@settings(max_examples=200)
@given(small_alphabet_texts)
def test_index_bwt_and_matching_statistics_match_brute_force(texts):
    index = build_index(make_ragged(*texts))
    symbols = [
        symbol
        for sentinel, text in enumerate(texts)
        for symbol in (*(len(texts) + b for b in text.encode()), sentinel)
    ]
    suffixes = [symbols[start:] for start in range(len(symbols))]
    suffix_array = sorted(range(len(symbols)), key=suffixes.__getitem__)
    assert np.repeat(index.run_symbols, index.run_lengths).tolist() == [
        symbols[start - 1] for start in suffix_array
    ]

    def longest_match_length(suffix: list) -> int:
        return max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other in suffixes
                if other is not suffix
            ),
            default=0,
        )

    assert np.maximum(*index.matching_statistics()).tolist() == list(
        map(longest_match_length, suffixes)
    )


def test_duplicate_texts_add_few_bwt_runs():
    baseline_runs, duplicated_runs = (
        len(build_index(make_ragged(*[prose(0, 500)] * n_copies)).run_lengths)
        for n_copies in (1, 100)
    )
    assert duplicated_runs < baseline_runs + 200


@settings(max_examples=200)
@given(small_alphabet_texts, st.integers(1, 8), st.integers(0, 7))
def test_segments_cover_all_windows_and_equal_windows_share_an_anchor(
    texts, anchor_bytes, extra_bytes
):
    window_bytes = anchor_bytes + extra_bytes
    contents = [text.encode() for text in texts]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "_WINDOWS_AT_ONCE", 7)
        segments = anchors.find_anchor_segments(
            make_ragged(*texts), window_bytes, anchor_bytes, seed=0
        )
    windows = [
        (text_idx, start, segment_idx)
        for segment_idx, (text_idx, *bounds) in enumerate(zip(*segments[:3]))
        for start in range(*bounds)
    ]
    expected_positions = [
        (text_idx, start)
        for text_idx, content in enumerate(contents)
        for start in range(len(content) - window_bytes + 1)
    ]
    assert [window[:2] for window in windows] == expected_positions
    first_segment = {}
    for text_idx, start, segment_idx in windows:
        if (
            content := contents[text_idx][start : start + window_bytes]
        ) in first_segment:
            assert segments.anchor[first_segment[content]] == segments.anchor[
                segment_idx
            ] and (
                first_segment[content] != segment_idx or segments.recurs[segment_idx]
            )
        first_segment.setdefault(content, segment_idx)


def test_repeat_must_reach_min_length_within_one_document(spark):
    at_threshold = prose(0, 200)[:400]
    too_short = prose(1, 200)[:399]
    split_passage = prose(2, 200)[:500]
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{too_short}6",
        f"7{too_short}8",
        split_passage,
        split_passage[:250],
        split_passage[250:],
    ]
    texts += ["a" * 400, "b" * 401, f"{prose(3, 90)}|{prose(3, 90)}"]
    check(documents(spark, texts), texts, 400)


@pytest.mark.parametrize("shard_stretches", [2048, 8])
def test_frequent_passages_and_near_duplicates_match_reference(spark, shard_stretches):
    passage, base = prose(0, 14), prose(1, 100)
    texts = [
        f"{prose(seed, 10)} {passage} {prose(-seed - 1000, 10)}"
        for seed in range(100, 300)
    ]
    texts += (
        [replace_words(base, seed, 7 * seed % 100) for seed in range(60)]
        + [base] * 40
        + ["la " * 2000, "la " * 25]
    )
    check(documents(spark, texts), texts, 60, shard_stretches=shard_stretches)


def test_removal_respects_utf8_boundaries_and_updates_n_chars(spark):
    # The characters before the passage share their last UTF-8 byte, and those after it share their first.
    passage = prose(0, 20)
    texts = [f"é{passage}ü", f"ũ{passage}ö", passage, "left alone", None]
    docs_df = documents(spark, texts).withColumn("n_chars", lit(-1))
    assert sorted(collect_tuples(drop_repeated_passages(docs_df, 50))) == [
        (0, "éü", 2),
        (1, "ũö", 2),
        (3, "left alone", -1),
        (4, None, -1),
    ]


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    check(odd_documents, [text for _, text in EDGE_CASE_ROWS], 100)
    deduped_df = drop_repeated_passages(odd_documents, 100)
    assert (
        deduped_df.columns == odd_documents.columns
        and get_physical_plan(deduped_df).count("EvalPython") == 1
    )
    assert collect_multiset(deduped_df) == {
        row: 1
        for row in collect_multiset(odd_documents)
        if row[0] not in (7, 2**63 - 1)
    }
    assert remove_repeats(no_documents).isEmpty()
