"""A text quality classifier using boosted trees over document-level statistics."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, isnotnull, xxhash64

from gridflow.execution import broadcast_if_small
from gridflow.llm.arrays import Ragged
from gridflow.llm.boosting import BoostingParams, TreeEnsemble, fit_trees
from gridflow.llm.corpus import of_texts
from gridflow.llm.text_statistics import quality_features

MIN_SCORE = 0.7


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Train on the documents whose ``quality`` in ``labels`` is 0 or 1, using text features only.

    Up to ``max_examples`` are sampled by a hash of their id, so the model does not depend on input partitioning.
    Labels with a null id or any other quality value are ignored. Multiple labels for an id are averaged, and each
    distinct text with that id is a training example. With no examples, the model always scores 0.5.
    """
    valid_labels = labels.where(isnotnull("doc_id") & col("quality").isin(0, 1))
    hash_order = xxhash64("doc_id"), "doc_id"
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .orderBy(*hash_order)
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    doc_features = labelled_docs.select(
        "doc_id",
        "label",
        _map_features(_to_list_array, "array<double>").alias("features"),
    )
    examples = (
        doc_features.distinct()
        .orderBy(*hash_order, "features")
        .limit(max_examples)
        .toArrow()
    )
    return fit_trees(
        np.array(list(examples["features"].to_numpy())),
        examples["label"].to_numpy(),
        params,
    )


def quality_score(model: TreeEnsemble) -> Column:
    """Return the predicted probability, from 0 to 1, that the ``text`` column is of good quality.

    Null texts are scored as empty, and long texts are not truncated. Identical texts get identical scores.
    """
    return _map_features(
        lambda features: pa.array(model.probabilities(features)), "double"
    )


def drop_low_quality(
    docs: DataFrame, model: TreeEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged.

    Other columns may be null or have any name. Duplicate rows are all kept or all dropped. Empty input returns no rows.
    """
    return docs.where(quality_score(model) >= min_score)


def _map_features(
    compute: Callable[[np.ndarray], pa.Array], result_type: str
) -> Column:
    return of_texts(partial(_apply_to_feature_matrix, compute), result_type)


def _apply_to_feature_matrix(
    compute: Callable[[np.ndarray], pa.Array], texts: Ragged
) -> pa.Array:
    return compute(np.column_stack(list(quality_features(texts).values())))


def _to_list_array(features: np.ndarray) -> pa.Array:
    return Ragged(
        features.ravel(), np.arange(len(features) + 1) * features.shape[1]
    ).to_lists()
