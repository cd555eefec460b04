"""Near-duplicate document detection by Jaccard similarity of word shingles.

Identical shingle sets are deduplicated first. Chosen-path trees then find candidate groups among the
distinct sets (``chosen_path``), and every edge is verified against the full sets (``set_overlap``).
"""

from fractions import Fraction
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from gridflow.llm.arrays import Ragged, struct_array
from gridflow.llm.chosen_path import (
    ForestParams,
    find_candidate_edges,
    minhash_sketches,
)
from gridflow.llm.components import connected_components
from gridflow.llm.corpus import pack_with_key, of_texts, row_key, text_bytes, unpack_row
from gridflow.llm.set_overlap import find_verified_components
from gridflow.llm.words import shingle_sets
from gridflow.operators.joins import join_aggregate
from gridflow.sources.scratch import scratch_tables, materialize

_PROFILE_SCHEMA = "n_shingles long, digest binary, sketch binary"


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: ForestParams = ForestParams(threshold=0.8),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``kept`` per document.

    Documents are linked if their similarity is at least the forest's threshold. There are no false positives, and true
    pairs are found with at least the forest's recall. Each component is identified by its smallest id, and that
    document is kept. Each task compares about twice ``block_bytes`` of text.

    Texts that are null or have no words are never linked. A text shorter than a shingle counts as one shingle, and
    long texts are not truncated. Null ids sort last, and a hash of the text breaks ties between equal ids. Rows
    with the same id and text get the same result. Other columns are ignored, and empty input returns no rows.
    """
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        profile = of_texts(
            partial(_compute_shingle_profiles, shingle_words, forest.seed),
            _PROFILE_SCHEMA,
            bytes_at_once=1 << 20,
        )
        profiles = store(
            docs.select(row_key(), profile.alias("profile")).select("key", "profile.*")
        )
        sets = store(_deduplicate_sets(profiles))

        groups = connected_components(
            find_candidate_edges(sets, forest, store), store
        ).toDF("id", "group")
        candidates = sets.select("id", "n_shingles", "first.key").join(groups, "id")
        members = candidates.join(
            docs.select(row_key(), text_bytes().alias("text")), "key"
        ).dropDuplicates(["key"])
        threshold = Fraction(forest.threshold).limit_denominator(1_000_000)
        components = find_verified_components(
            members.drop("key"), shingle_words, threshold, block_bytes, store
        )
        return materialize(
            _assign_components(profiles, sets, components), "near-duplicates"
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: ForestParams = ForestParams(threshold=0.8),
) -> DataFrame:
    """Keep one document, with all its columns, per component found by ``near_duplicate_components``.

    Rows with the same id and text are deduplicated.
    """
    kept_keys = (
        near_duplicate_components(docs, shingle_words, forest)
        .where("kept")
        .select("key")
        .distinct()
    )
    return unpack_row(
        pack_with_key(docs).dropDuplicates(["key"]).join(kept_keys, "key")
    )


def _compute_shingle_profiles(shingle_words: int, seed: int, texts: Ragged) -> pa.Array:
    sets = shingle_sets(texts, shingle_words)
    digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
    return struct_array(
        n_shingles=sets.lengths, digest=digests, sketch=minhash_sketches(sets, seed)
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return each distinct set with its first document, document count and an id (stable only once materialized)."""
    first_doc = F.min(struct(isnull("key.doc_id").alias("unnamed"), "key"))
    grouped = profiles.where(col("n_shingles") > 0).groupBy("digest", "n_shingles")
    distinct_sets = grouped.agg(
        first_doc.alias("first"),
        count("*").alias("copies"),
        first("sketch").alias("sketch"),
    )
    return distinct_sets.withColumn("id", monotonically_increasing_id())


def _assign_components(
    profiles: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    assignments = sets.join(components.withColumnRenamed("node", "id"), "id", "left")
    # A set with a single document and no edges needs no component label.
    assignments = assignments.where(isnotnull("component") | (col("copies") > 1))
    assignments = assignments.withColumn("component", coalesce("component", "id"))
    representatives = assignments.groupBy("component").agg(
        F.min("first")["key"].alias("keeper"), F.sum("copies").alias("size")
    )
    labels = join_aggregate(
        assignments.select("digest", "component"), representatives, ["component"]
    )
    representative_key = coalesce("keeper", "key")
    return profiles.join(labels, "digest", "left").select(
        "key",
        "key.doc_id",
        "n_shingles",
        representative_key["doc_id"].alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
        (representative_key == col("key")).alias("kept"),
    )
