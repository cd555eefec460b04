"""Predefined queries that run the corpus operators on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, size

from gridflow.execution import new_scratch_path
from gridflow.llm.boosting import TreeEnsemble
from gridflow.llm.chosen_path import ForestParams
from gridflow.llm.corpus import row_key, text_bytes
from gridflow.llm.decontamination import contamination_report
from gridflow.llm.fertility import fertility_report
from gridflow.llm.near_duplicates import near_duplicate_components
from gridflow.llm.piece_encoding import encode_pieces
from gridflow.llm.quality_classifier import (
    MIN_SCORE,
    quality_score,
    train_quality_model,
)
from gridflow.llm.repeats import MIN_PASSAGE_BYTES, remove_repeats, find_repeated_spans
from gridflow.llm.sharding import shuffle_into_shards
from gridflow.llm.token_counts import count_tokens
from gridflow.llm.token_store import write_token_store
from gridflow.llm.unigram import UnigramModel
from gridflow.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table

# File names relative to TOKENIZER_DIR.
PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

# Storage overhead per document, in addition to its text.
ID_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def tokenizer_fertility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document by its word counts and its fertility metrics under two pretrained vocabularies."""
    vocabularies = {"piece": PIECE_VOCABULARY, "byte": BYTE_VOCABULARY}
    return fertility_report(read_table(spark, data_dir, "documents"), vocabularies)


def template_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with substituted values."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_store_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, fetch each through the index, and return its offset and checksum."""
    docs = read_table(spark, data_dir, "documents")
    store = write_token_store(
        docs, new_scratch_path(spark, "tokens"), WORD_VOCABULARY, end_id=1
    )
    return store.fetch(docs).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def uniform_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards with equal row counts, and return each document's position and checksum."""
    return shuffle_into_shards(
        read_table(spark, data_dir, "documents"), shards=24
    ).select(
        "doc_id",
        (length(text_bytes()).cast("long") + ID_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    components = near_duplicate_components(
        docs, shingle_words=3, forest=ForestParams(threshold=0.85)
    )
    return components.select(
        "doc_id", "n_shingles", "component_id", "kept", "component_size"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes from the corpus, and report what is removed and kept per document.

    A passage of over fifty words can fall below that threshold and be kept, so ``has_repeated_passage`` flags
    documents with any repeated substring of ``MIN_PASSAGE_BYTES``, whether or not it was removed.
    """
    docs = read_table(spark, data_dir, "documents")
    n_bytes = length(text_bytes()).cast("long")
    repeat_flags = find_repeated_spans(docs, MIN_PASSAGE_BYTES).select(
        "key", lit(True).alias("has_repeated_passage")
    )
    digests = remove_repeats(docs, min_bytes=400).select(
        row_key(),
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    return (
        digests.join(repeat_flags.hint("merge"), "key", "left")
        .drop("key")
        .fillna({"has_repeated_passage": False})
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by ``URL_RULES``, and block the aliases of blocked pages."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def unigram_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode to its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, UnigramModel.from_file(PIECE_VOCABULARY)).drop("text")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens ``unigram_pieces`` would produce for each document, without materializing them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, UnigramModel.from_file(PIECE_VOCABULARY)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the held-out labels."""
    score = quality_score(quality_model(spark, data_dir)).alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))
