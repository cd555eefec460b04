"""End-to-end pipeline tests on a synthetic corpus with one case targeting each stage."""

import pytest
from pyspark.sql.functions import col, length, lit, size

import corpus_pipeline
from tests.llm.support import documents, replace_words, prose
from tests.support import collect_multiset, collect_tuples

PASSAGE, ITEM = prose(1000, 51), prose(1001, 20)
CLEAN_TEXTS = [prose(seed, 40 + seed) for seed in range(80)]
GARBLED_TEXTS = [
    prose(seed, 40 + seed).replace(" ", "$$$ ") for seed in range(100, 130)
]
DUPLICATE_TEXTS = [CLEAN_TEXTS[0], replace_words(CLEAN_TEXTS[79], 50)]
SHARED_PASSAGE_TEXTS = [
    f"{prose(200)},{PASSAGE},{prose(201)}",
    f"{prose(202)}.{PASSAGE}",
]
CONTAMINATED_TEXTS = [f"{prose(203)} {ITEM} {prose(204)}"]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    docs_df = documents(
        spark,
        [
            *CLEAN_TEXTS,
            *GARBLED_TEXTS,
            *DUPLICATE_TEXTS,
            *SHARED_PASSAGE_TEXTS,
            *CONTAMINATED_TEXTS,
        ],
    )
    tables = {
        "documents": docs_df.withColumns(
            {"lang": lit("en"), "source": lit("test"), "n_chars": length("text")}
        ),
        "labels": docs_df.select(
            "doc_id", (~col("text").contains("$")).cast("int").alias("quality")
        ),
        "benchmark": documents(spark, [ITEM]).withColumnRenamed("doc_id", "item_id"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return data_dir


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, corpus_dir):
    result_df = corpus_pipeline.run(spark, corpus_dir)
    expected = [*CLEAN_TEXTS, f"{prose(200)},,{prose(201)}", f"{prose(202)}."]
    assert collect_tuples(result_df.orderBy("doc_id"), "text", "n_chars") == [
        (text, len(text)) for text in expected
    ]
    assert collect_multiset(result_df, "round_trip", size("ids") > 0) == {
        (True, True): len(expected)
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, odd_documents, no_documents, name, stage
):
    result_df = stage(spark, odd_documents, corpus_dir)
    assert {(None, prose(1)), (None, prose(2)), (6, prose(3)), (6, prose(4))} <= set(
        collect_tuples(result_df, "doc_id", "text")
    )
    assert result_df.dtypes == odd_documents.dtypes or name == "piece_encoding"
    assert stage(spark, no_documents, corpus_dir).collect() == []
