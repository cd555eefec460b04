"""Set similarity search using the Chosen Path algorithm on MinHash sketches.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Two sets have the same token
(MinHash value) at a position with probability equal to their Jaccard similarity. Each tree node samples its own
positions and buckets its sets by those tokens, so similar sets tend to share a bucket. Small nodes are compared
pairwise, and independent trees recover the pairs that a single tree misses.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from gridflow.llm.arrays import Ragged, mix64, lengths_to_offsets, label_components
from gridflow.operators.joins import join_aggregate
from gridflow.sources.scratch import Store

NUM_PERMUTATIONS = 128
_TOKEN_TYPE = np.dtype("<u2")
# A node is dense if its mean similarity, estimated from _DENSITY_TOKENS tokens, reaches _DENSITY_THRESHOLD * threshold.
_DENSITY_TOKENS = 32
_DENSITY_THRESHOLD = 0.6


@dataclass(frozen=True)
class ForestParams:
    """Parameters for a forest sized to find a pair at similarity ``threshold`` with probability ``recall``.

    Each tree has at most ``depth`` levels, and each branch hashes ``tokens_per_branch`` tokens. Nodes with at most
    ``leaf_size`` sets are not split further.
    """

    threshold: float
    recall: float = 0.99999
    leaf_size: int = 128
    depth: int = 3
    tokens_per_branch: int = 4
    seed: int = 0

    def __post_init__(self):
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be from 0.5 to 1, and the recall between 0 and 1."
            )

    def branches(self, level: int) -> int:
        """Return the branching factor at ``level``. At the root, a pair at the threshold shares one branch on average.

        Few sets reach deeper levels, so extra branches there are cheap and reduce the number of trees, each of which
        must process every set.
        """
        return math.ceil(
            (1 if level == 1 else 3) * self.threshold**-self.tokens_per_branch
        )

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching tokens for a pair in a leaf. Uses up to half of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 2)
        )

    @property
    def trees(self) -> int:
        """Minimum number of trees needed to stay within the other half of the false-negative budget."""
        p_same_branch = (
            np.arange(NUM_PERMUTATIONS + 1) / NUM_PERMUTATIONS
        ) ** self.tokens_per_branch
        p_same_leaf = np.ones(NUM_PERMUTATIONS + 1)
        for level in range(self.depth, 0, -1):
            p_same_leaf = 1 - (1 - p_same_branch * p_same_leaf) ** self.branches(level)
        pmf = self._agreement_odds()[self.min_agreement :]
        p_miss = 1 - p_same_leaf[self.min_agreement :]
        return next(
            num_trees
            for num_trees in count(1)
            if pmf @ p_miss**num_trees <= (1 - self.recall) / 2
        )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching tokens for a pair at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(NUM_PERMUTATIONS, k) * p**k * q ** (NUM_PERMUTATIONS - k)
                for k in range(NUM_PERMUTATIONS + 1)
            ],
            float,
        )


def minhash_sketches(sets: Ragged, seed: int) -> pa.Array:
    """Compute each set's MinHash sketch: the low 16 bits of its minimum under ``NUM_PERMUTATIONS`` permutations."""
    hashes = (mix64(sets.values) >> 32).astype(np.uint32)
    non_empty = sets.lengths > 0
    starts = sets.offsets[:-1][non_empty]
    tokens = np.zeros((len(sets), NUM_PERMUTATIONS), _TOKEN_TYPE)
    for position, factor in enumerate(
        np.random.default_rng(seed).integers(
            1 << 32, size=NUM_PERMUTATIONS, dtype=np.uint32
        )
        | 1
    ):
        tokens[non_empty, position] = np.minimum.reduceat(hashes * factor, starts)
    return Ragged(
        tokens.ravel(), np.arange(len(sets) + 1) * NUM_PERMUTATIONS
    ).to_binary()


def find_candidate_edges(
    sets: DataFrame, params: ForestParams, store: Store
) -> DataFrame:
    """Return edges connecting potentially similar sets (``id``, ``sketch``), as spanning trees rather than all pairs.

    Splitting barely shrinks a large, dense node such as a cluster of near-duplicates, so all its sets become
    candidates. The same applies to nodes that are still oversized at the last level, so no candidates are dropped.
    """
    # Force a sort-merge join instead of a broadcast: Spark's size estimates ignore the fan-out per tree and branch.
    sketches = sets.select("id", "sketch").hint("merge")
    frontier = sets.select(
        "id", "sketch", explode(sequence(lit(1), lit(params.trees))).alias("node")
    )
    leaves, cluster_edges = [], []
    for level in range(1, params.depth + 1):
        children = store(_expand_frontier(frontier, params, level))
        leaves.append(children.where(col("size") <= params.leaf_size))
        oversized = children.where(col("size") > params.leaf_size)
        sparse = (
            None
            if level == params.depth or oversized.isEmpty()
            else store(_find_sparse_nodes(oversized, sketches, params))
        )
        if sparse is None or sparse.isEmpty():
            cluster_edges.append(oversized.select("id", "first"))
            break
        cluster_edges.append(
            oversized.join(sparse, "node", "left_anti").select("id", "first")
        )
        frontier = oversized.join(sparse, "node", "left_semi").join(sketches, "id")
    leaf_edges = _compare_leaves(
        reduce(DataFrame.union, leaves), sketches, params.min_agreement
    )
    return reduce(DataFrame.union, cluster_edges, leaf_edges)


def _find_sparse_nodes(
    oversized: DataFrame, sketches: DataFrame, params: ForestParams
) -> DataFrame:
    """Return the nodes whose mean similarity is low enough to make splitting worthwhile.

    Similarity is estimated from a sample of about ``leaf_size`` sets per node: the more sets share a token, the more
    biased each of its bits is.
    """
    sample = oversized.where(pmod(xxhash64("id"), "size") < params.leaf_size).join(
        sketches, "id"
    )
    bits = (
        _token_at(lit(position)) >= lit(b"\x80") for position in range(_DENSITY_TOKENS)
    )
    similarity = (
        sum(F.pow(avg(when(bit, 1).otherwise(-1)), 2) for bit in bits) / _DENSITY_TOKENS
    )
    nodes = sample.groupBy("node").agg(similarity.alias("similarity"))
    return nodes.where(
        col("similarity") < _DENSITY_THRESHOLD * params.threshold
    ).select("node")


def _expand_frontier(
    frontier: DataFrame, params: ForestParams, level: int
) -> DataFrame:
    """Assign each set to one child per branch of its node, dropping children that contain only one set."""
    branched = frontier.withColumn(
        "branch", explode(sequence(lit(1), lit(params.branches(level))))
    )
    path = xxhash64(lit(params.seed), "node", "branch")
    tokens = (
        _token_at(pmod(xxhash64(path, lit(i)), NUM_PERMUTATIONS))
        for i in range(params.tokens_per_branch)
    )
    children = branched.select("id", xxhash64(path, *tokens).alias("node"))
    sizes = children.groupBy("node").agg(
        F.count("*").alias("size"), F.min("id").alias("first")
    )
    # Force a sort-merge join: Spark estimates the children to be smaller than their input and would broadcast them.
    return join_aggregate(
        children.hint("merge"), sizes.where(col("size") > 1), ["node"]
    )


def _token_at(position: Column) -> Column:
    return substring(
        "sketch",
        (position * _TOKEN_TYPE.itemsize + 1).cast("int"),
        _TOKEN_TYPE.itemsize,
    )


def _compare_leaves(
    leaves: DataFrame, sketches: DataFrame, min_agreement: int
) -> DataFrame:
    # Most trees produce the same small leaves, so deduplicate them before comparing.
    unique_leaves = (
        leaves.groupBy("node")
        .agg(sort_array(collect_list("id")).alias("ids"))
        .select("ids")
        .distinct()
    )
    members = unique_leaves.select(
        xxhash64("ids").alias("leaf"), explode("ids").alias("id")
    ).join(sketches, "id")
    grouped = members.groupBy("leaf").agg(
        collect_list(struct("id", "sketch")).alias("members")
    )
    return grouped.mapInArrow(
        partial(_link_similar_sketches, min_agreement), "left long, right long"
    )


def _link_similar_sketches(
    min_agreement: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten()
        ids, nodes = np.unique(members.field("id").to_numpy(), return_inverse=True)
        tokens = (
            Ragged.of_binary(members.field("sketch"))
            .values.view(_TOKEN_TYPE)
            .reshape(-1, NUM_PERMUTATIONS)
        )
        roots = np.empty(len(members), np.int64)
        for start, stop in pairwise(
            lengths_to_offsets(batch["members"].value_lengths().to_numpy()).tolist()
        ):
            leaf = tokens[start:stop]
            is_similar = (
                np.count_nonzero(leaf[:, None] == leaf, axis=2) >= min_agreement
            )
            roots[start:stop] = start + label_components(
                stop - start, *np.nonzero(is_similar)
            )
        labels = label_components(len(ids), nodes, nodes[roots])
        non_root = labels != np.arange(len(ids))
        yield pa.RecordBatch.from_pydict(
            {"left": ids[non_root], "right": ids[labels[non_root]]}
        )
