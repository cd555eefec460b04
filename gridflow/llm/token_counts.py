"""Token counts under a unigram model, computed without materializing the tokens.

The distinct pre-tokens in a batch of texts are inserted into a trie. The forward scores of a prefix do not depend on
what follows it, so they are computed once per trie node and reused by all pre-tokens with that prefix. A pre-token's
terminal node holds its counts, and a text's counts are the sums over its pre-tokens.
"""

import math
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gridflow.llm.arrays import (
    Ragged,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    chunk_slices,
    struct_array,
)
from gridflow.llm.corpus import WorkerSingleton, of_texts, with_struct_fields
from gridflow.llm.double_array import NO_VALUE, ROOT
from gridflow.llm.unigram import LENGTH_BITS, SCORE_UNIT, UnigramModel

# Forward state of a prefix: the Viterbi path's token count and score, and their equivalents over all paths.
_FORWARD_DTYPE = np.dtype(
    [
        ("n_tokens", "i8"),
        ("best", "i8"),
        ("expected_tokens", "f8"),
        ("log_likelihood", "f8"),
    ]
)
_COUNTS_SCHEMA = "n_pre_tokens long, n_tokens long, log_score double, expected_tokens double, log_likelihood double"
_TRIE_BYTES = 512 << 10
# Longer pre-tokens, such as a line of dashes, bypass the trie because they would form a chain of single-node levels.
_MAX_TRIE_DEPTH = 128


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add each text's ``n_pre_tokens``, and the ``n_tokens`` and ``log_score`` of its best segmentation.

    ``expected_tokens`` is the mean count when segmentations are sampled, and ``log_likelihood`` marginalizes over
    all segmentations.

    Null or empty texts get zero counts, and long texts are not truncated. Ties are broken as in ``encode_pieces``.
    Rows are counted independently, so duplicate rows and nulls in other columns are allowed. Existing columns with
    the output names are overwritten, and empty input returns no rows.
    """
    shared = WorkerSingleton(docs.sparkSession, lambda x: x, model)
    return with_struct_fields(
        docs,
        of_texts(
            partial(_count_batch_tokens, shared), _COUNTS_SCHEMA, bytes_at_once=8 << 20
        ),
    )


def token_totals(docs: DataFrame, model: UnigramModel, by: Sequence[str]) -> DataFrame:
    """Return ``n_documents`` and ``n_tokens`` grouped by the ``by`` columns, including null keys."""
    grouped = count_tokens(docs, model).groupBy(*by)
    return grouped.agg(
        count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )


def _count_batch_tokens(shared: WorkerSingleton, texts: Ragged) -> pa.Array:
    model = shared.get()
    words, doc_word_ids = model.pre_tokens(texts)
    order = pc.sort_indices(words.to_binary()).to_numpy().astype(np.int64)
    terminals = np.empty(len(order), _FORWARD_DTYPE)
    for word_id in np.flatnonzero(words.lengths > _MAX_TRIE_DEPTH):
        terminals[word_id] = single_word_scores(words[word_id : word_id + 1], model)
    order = order[words.lengths[order] <= _MAX_TRIE_DEPTH]
    sorted_words = words.take(order)
    for chunk in chunk_slices(sorted_words.offsets, _TRIE_BYTES):
        terminals[order[chunk]] = terminal_scores(sorted_words[chunk], model)
    sums = {
        name: doc_word_ids.holding(terminals[name][doc_word_ids.values]).reduce()
        for name in _FORWARD_DTYPE.names
    }
    return struct_array(
        n_pre_tokens=doc_word_ids.lengths,
        n_tokens=sums["n_tokens"],
        log_score=sums["best"] * SCORE_UNIT,
        expected_tokens=sums["expected_tokens"],
        log_likelihood=sums["log_likelihood"],
    )


def trie_levels(
    words: Ragged,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Build a trie from sorted, non-empty words, level by level. Nodes are numbered breadth-first; the root is 0.

    For each level, yield its nodes' parents and bytes, then the words that end there and their terminal nodes.
    """
    lengths = words.lengths
    active = np.arange(len(words))
    nodes = np.zeros(len(words), np.int64)
    depth = last_node = 0
    while len(active):
        next_bytes = words.values[words.offsets[active] + depth]
        is_new_node = run_start_mask(nodes) | run_start_mask(next_bytes)
        parents = nodes[is_new_node]
        nodes = last_node + np.cumsum(is_new_node)
        depth, last_node = depth + 1, nodes[-1]
        is_terminal = lengths[active] == depth
        yield parents, next_bytes[is_new_node], active[is_terminal], nodes[is_terminal]
        active = active[~is_terminal]
        nodes = nodes[~is_terminal]


def terminal_scores(words: Ragged, model: UnigramModel) -> np.ndarray:
    """Compute the forward scores at each word's terminal node. Words must be sorted and distinct.

    Each node inherits its parent's *cursors*: vocabulary prefix searches that started at an ancestor (the origin)
    and still match. When a cursor completes a piece, it extends the paths from its origin to the current node.
    """
    forward = np.zeros(len(words.values) + 1, _FORWARD_DTYPE)
    terminals = np.empty(len(words), _FORWARD_DTYPE)
    piece_lengths = model.spells.lengths
    origins = np.array([0])
    states = np.array([ROOT])
    cursor_offsets = np.array([0, 1])
    first_parent, first_node = 0, 1
    for parents, next_bytes, ended_words, terminal_nodes in trie_levels(words):
        cursor_starts = cursor_offsets[parents - first_parent]
        counts = cursor_offsets[parents - first_parent + 1] - cursor_starts
        inherited = concat_ranges(cursor_starts, counts)
        nodes = np.repeat(np.arange(len(parents)), counts)
        matched, states = model.trie.step(states[inherited], next_bytes[nodes])
        nodes = nodes[matched]
        origins = origins[inherited[matched]]

        ids = model.trie.values[states]
        edges = np.flatnonzero(ids != NO_VALUE)
        level = np.arange(first_node, first_node + len(parents))
        ids = ids[edges]
        forward[level] = _forward_step(
            forward[origins[edges]], nodes[edges], model.scores[ids], piece_lengths[ids]
        )
        terminals[ended_words] = forward[terminal_nodes]

        counts = np.bincount(nodes, minlength=len(level))
        node_starts = lengths_to_offsets(counts)[:-1]
        origins = np.insert(origins, node_starts, level)
        states = np.insert(states, node_starts, ROOT)
        cursor_offsets = lengths_to_offsets(counts + 1)
        first_parent = first_node
        first_node = first_node + len(level)
    return terminals


def _forward_step(
    previous: np.ndarray, nodes: np.ndarray, scores: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Aggregate the pieces ending at each node. Every byte is a piece, so each node has at least one."""
    node_starts = np.flatnonzero(run_start_mask(nodes))
    forward = np.empty(len(node_starts), _FORWARD_DTYPE)
    paths = ((previous["best"] + scores) << LENGTH_BITS) | lengths
    best = np.maximum.reduceat(paths, node_starts)
    forward["best"] = best >> LENGTH_BITS
    forward["n_tokens"] = previous["n_tokens"][paths == best[nodes]] + 1

    log_probs = previous["log_likelihood"] + scores * SCORE_UNIT
    max_log_prob = np.maximum.reduceat(log_probs, node_starts)
    weights = np.exp(log_probs - max_log_prob[nodes])
    total_weight = np.bincount(nodes, weights)
    forward["log_likelihood"] = max_log_prob + np.log(total_weight)
    forward["expected_tokens"] = (
        np.bincount(nodes, weights * previous["expected_tokens"]) / total_weight + 1
    )
    return forward


def single_word_scores(word: Ragged, model: UnigramModel) -> tuple:
    """Compute the same scores as ``terminal_scores`` for a single word, avoiding the per-level array overhead."""
    starts, ends, ids = model.matches(word)
    order = np.argsort(ends)
    edges = zip(
        *(
            map(int, column[order])
            for column in (ends, ends - starts, model.scores[ids])
        )
    )
    recent_states = deque([(0, 0, 0.0, 0.0)], maxlen=1 << LENGTH_BITS)
    for _, pieces in groupby(edges, itemgetter(0)):
        paths, log_probs, means = [], [], []
        for _, length, score in pieces:
            n_tokens, best, expected_tokens, log_likelihood = recent_states[-length]
            paths.append((best + score, length, n_tokens + 1))
            log_probs.append(log_likelihood + score * SCORE_UNIT)
            means.append(expected_tokens + 1)
        (best, _, n_tokens), max_log_prob = max(paths), max(log_probs)
        weights = [math.exp(log_prob - max_log_prob) for log_prob in log_probs]
        expected_tokens = sum(
            weight * mean for weight, mean in zip(weights, means)
        ) / sum(weights)
        recent_states.append(
            (n_tokens, best, expected_tokens, max_log_prob + math.log(sum(weights)))
        )
    return recent_states[-1]
