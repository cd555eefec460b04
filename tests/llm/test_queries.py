"""Validate the predefined queries on the sample tables against SQL, reference implementations and held-out labels."""

import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridflow.llm import queries, queries_sql
from gridflow.llm.vocabularies import read_vocabulary
from tests.llm import plain
from tests.llm.support import documents, prose
from tests.support import collect_multiset, collect_tuples, values


@pytest.fixture
def larger_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES),
        (queries.tokenizer_fertility, queries_sql.BASE_COUNTS),
        (queries.url_verdicts, queries_sql.MATCHING_URL_RULES),
    ],
    ids=["near duplicates", "base counts", "url rules"],
)
def test_sql_expressible_columns_match_duckdb(spark, larger_dir, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{larger_dir}/{name}.parquet'"
            )
        expected = conn.sql(statement)
        assert collect_multiset(query(spark, larger_dir), *expected.columns) == Counter(
            expected.fetchall()
        )


def test_fertility_bands_reject_low_quality_and_keep_high_quality_documents(
    spark, larger_dir
):
    fertility_df = queries.tokenizer_fertility(spark, larger_dir).where(
        "NOT base_failed"
    )
    counts = collect_multiset(
        fertility_df.join(queries.read_table(spark, larger_dir, "labels"), "doc_id"),
        "quality",
        "kept",
    )
    assert (
        counts[1, False] <= 0.01 * counts[1, True]
        and counts[0, False] > counts[0, True]
    )


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, larger_dir):
    items = [
        item.lower().split()
        for item in values(queries.read_table(spark, larger_dir, "benchmark"), "text")
    ]
    texts = collect_tuples(
        queries.read_table(spark, larger_dir, "documents"), "doc_id", "text"
    )
    normalized = {doc_id: " ".join(text.lower().split()) for doc_id, text in texts}
    expected = {
        doc_id: any(" ".join(item) in text for item in items)
        for doc_id, text in normalized.items()
    }
    assert (
        dict(
            collect_tuples(
                queries.template_contamination(spark, larger_dir),
                "doc_id",
                "contaminated",
            )
        )
        == expected
    )
    assert any(expected.values())


def test_token_store_digests(spark, sample_dir, sample_texts):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(queries.WORD_VOCABULARY))
    ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for text in sample_texts.values()
    ]
    checksums = (zlib.crc32(np.array(row, "<u4")) for row in ids)
    expected = zip(
        sample_texts, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert sorted(
        collect_tuples(queries.token_store_digests(spark, sample_dir))
    ) == list(expected)


def test_uniform_shards(spark, sample_dir, sample_texts):
    shards_df = queries.uniform_shards(spark, sample_dir)
    contents = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in contents.items()
    ]
    assert sorted(collect_tuples(shards_df.drop("shard", "slot"))) == expected
    assert sorted(
        24 * slot + shard for shard, slot in collect_tuples(shards_df, "shard", "slot")
    ) == list(range(len(expected)))


def test_repeated_passages(spark, sample_dir, sample_texts):
    texts = [text.encode() for text in sample_texts.values()]
    digests = plain.repeat_digests(texts, 400)
    spans_per_text = plain.repeated_spans(texts, 200)
    expected = [
        (*digest, bool(spans)) for digest, spans in zip(digests, spans_per_text)
    ]
    assert [
        row[1:]
        for row in sorted(collect_tuples(queries.repeated_passages(spark, sample_dir)))
    ] == expected


def test_reports_repeated_passage_below_removal_threshold(spark, tmp_path):
    passage = prose(0, 51)
    texts = [f"{prose(1)} {passage}", f"{passage} {prose(2)}", prose(3), None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_tuples(
        queries.repeated_passages(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "has_repeated_passage",
    )
    assert sorted(actual) == [(0, 0, True), (1, 0, True), (2, 0, False), (3, 0, False)]


def test_sentencepiece_decodes_ids_and_token_counts_match(
    spark, sample_dir, sample_texts
):
    encoded = dict(
        collect_tuples(queries.unigram_pieces(spark, sample_dir), "doc_id", "ids")
    )
    processor = SentencePieceProcessor(
        model_proto=read_vocabulary(queries.PIECE_VOCABULARY)
    )
    assert {
        doc_id: processor.decode(ids) for doc_id, ids in encoded.items()
    } == sample_texts
    counts = dict(
        collect_tuples(
            queries.document_token_counts(spark, sample_dir), "doc_id", "n_tokens"
        )
    )
    assert counts == {doc_id: len(ids) for doc_id, ids in encoded.items()}


def test_predicts_held_out_labels_without_leakage(spark, larger_dir, tmp_path):
    scores = sorted(collect_tuples(queries.quality_scores(spark, larger_dir)))
    labels = dict(
        collect_tuples(
            queries.read_table(spark, larger_dir, "labels"), "doc_id", "quality"
        )
    )
    held_out = {
        doc_id: predicted for doc_id, is_held_out, _, predicted in scores if is_held_out
    }
    assert set(held_out) == {
        row[0] for row in scores if zlib.crc32(str(row[0]).encode()) % 4 == 2
    }
    assert (
        np.mean(
            [
                labels[doc_id] == held_out[doc_id]
                for doc_id in held_out.keys() & labels.keys()
            ]
        )
        > 0.97
    )

    flipped_labels = [
        1 - quality if doc_id in held_out else quality
        for doc_id, quality in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{larger_dir}/documents.parquet")
    assert (
        sorted(collect_tuples(queries.quality_scores(spark, str(tmp_path)))) == scores
    )
