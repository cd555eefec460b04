"""Five-stage pipeline that turns raw documents into token IDs for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` contains the
Parquet tables ``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves its input columns,
regardless of their names. All stages process long texts without truncation, pass through nulls in other columns, and
return an empty result for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gridflow.llm.chosen_path import ForestParams
from gridflow.llm.decontamination import drop_contaminated
from gridflow.llm.near_duplicates import drop_near_duplicates
from gridflow.llm.piece_encoding import encode_pieces
from gridflow.llm.quality_classifier import drop_low_quality
from gridflow.llm.queries import PIECE_VOCABULARY, quality_model, read_table
from gridflow.llm.repeats import MIN_PASSAGE_BYTES, drop_repeated_passages
from gridflow.llm.unigram import UnigramModel
from gridflow.session import build_session
from gridflow.sources.scratch import scratch_tables, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table.

    Null text is treated as empty. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a similarity of at least 0.8.

    Each group keeps the document with the smallest ID (nulls last). Texts with no words are kept.
    Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(
        docs, shingle_words=5, forest=ForestParams(threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every long passage that occurs more than once.

    Documents whose entire text is removed are dropped, including duplicate rows that meet the minimum
    passage length. Null and empty input texts are kept.
    """
    return drop_repeated_passages(docs, MIN_PASSAGE_BYTES)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token IDs to each document, validated by round-trip decoding.

    All rows are kept. Null or empty text produces no IDs. Existing columns with the output names are overwritten.
    """
    return encode_pieces(docs, UnigramModel.from_file(PIECE_VOCABULARY))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing results as Parquet between stages."""
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark, "corpus-pipeline") as write_scratch:
        for stage in filter_stages:
            docs = write_scratch(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "corpus-pipeline")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and encode a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
