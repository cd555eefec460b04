import numpy as np
import pytest
from pyspark.sql.functions import lit

from gridflow.llm import quality_classifier
from gridflow.llm.boosting import BoostingParams, TreeEnsemble, fit_trees
from gridflow.llm.quality_classifier import (
    drop_low_quality,
    quality_score,
    train_quality_model,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support import collect_tuples, values

LABEL_SCHEMA = "doc_id long, quality int"


def text_of(number: int) -> str:
    """Generate synthetic prose, corrupting every third text by inserting symbols or uppercasing it."""
    text = prose(number, 30 + number % 50)
    return (
        text
        if number % 3
        else text.replace(" ", "### ") if number % 2 else text.upper()
    )


def predict_reference(model: TreeEnsemble, row: np.ndarray) -> float:
    margin = model.bias
    for features, thresholds, leaves in zip(*model[1:]):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    return 1 / (1 + np.exp(-margin))


def test_trees_learn_ring_boundary_and_match_reference_predictions():
    features = np.random.default_rng(0).normal(size=(5000, 4))
    labels = (abs(np.hypot(features[:, 0], features[:, 2]) - 1.2) < 0.5).astype(float)
    model = fit_trees(features[:4000], labels[:4000], BoostingParams(trees=100))
    held_out_probs = model.probabilities(features[4000:])
    assert np.mean((held_out_probs > 0.5) == labels[4000:]) > 0.95
    assert held_out_probs[:50].tolist() == pytest.approx(
        [predict_reference(model, row) for row in features[4000:4050]]
    )


def test_drops_unseen_garbled_texts(spark):
    docs_df = documents(spark, list(map(text_of, range(300))))
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)], LABEL_SCHEMA
    )
    filtered_df = drop_low_quality(docs_df, train_quality_model(docs_df, labels_df))
    assert sorted(values(filtered_df, "doc_id")) == [
        doc_id for doc_id in range(300) if doc_id % 3
    ]


def test_training_sample_is_capped_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit_trees", lambda features, *_: features.tolist()
    )
    docs_df = documents(spark, list(map(text_of, range(100))))
    labels_df = docs_df.select("doc_id", lit(1).alias("quality"))
    first, second = (
        train_quality_model(
            docs_df.repartition(n), labels_df.repartition(n), max_examples=20
        )
        for n in (1, 5)
    )
    assert first == second and len(first) == 20


def test_handles_edge_cases_and_empty_input(spark, odd_documents, no_documents):
    rows = [
        (1, 0),
        (3, 0),
        (6, 1),
        (7, 1),
        (7, 0),
        (None, 1),
        (4, None),
        (5, 9),
        (99, 1),
    ]
    labels_df = spark.createDataFrame(rows, LABEL_SCHEMA)
    model = train_quality_model(odd_documents, labels_df)
    scores = values(odd_documents, quality_score(model))
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and all(0 < score < 1 for score in scores)
        and scores[0] == scores[1]
    )
    assert collect_tuples(
        drop_low_quality(odd_documents, model, min_score=0)
    ) == collect_tuples(odd_documents)

    untrained_model = train_quality_model(no_documents, labels_df)
    assert set(values(odd_documents, quality_score(untrained_model))) == {0.5}
    assert drop_low_quality(no_documents, model).isEmpty()
