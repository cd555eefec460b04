import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from gridflow.llm.sharding import (
    communication_matrix,
    even_sizes,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import EDGE_CASE_ROWS, get_physical_plan
from tests.support import collect_multiset, list_data_files, collect_tuples


def places(n_rows: int, n_shards: int) -> list[tuple[int, int]]:
    return [
        (shard, slot)
        for shard in range(n_shards)
        for slot in range(len(range(shard, n_rows, n_shards)))
    ]


def test_matrix_distribution_matches_uniform_permutations():
    source_sizes = np.array([3, 0, 2, 1])
    target_sizes = np.array([2, 2, 2])
    n_draws = 6000
    rng = np.random.default_rng(0)
    observed = Counter(
        tuple(communication_matrix(source_sizes, target_sizes, rng).ravel())
        for _ in range(n_draws)
    )
    normalizer = math.prod(
        map(math.factorial, [*source_sizes, *target_sizes])
    ) / math.factorial(6)
    probs = {
        matrix: normalizer / math.prod(map(math.factorial, matrix))
        for matrix in observed
    }
    assert sum(probs.values()) == pytest.approx(1)
    assert sum(
        (observed[matrix] - n_draws * probs[matrix]) ** 2 / (n_draws * probs[matrix])
        for matrix in observed
    ) < 3 * len(observed)


def test_matrix_marginals_are_exact_for_a_trillion_rows():
    source_sizes = even_sizes(10**12 + 7, 300)
    target_sizes = even_sizes(10**12 + 7, 500)
    matrix = communication_matrix(source_sizes, target_sizes, np.random.default_rng(0))
    assert (
        matrix.sum(axis=1).tolist() == source_sizes.tolist()
        and matrix.sum(axis=0).tolist() == target_sizes.tolist()
    )


@pytest.mark.parametrize("shards, max_partitions", [(24, 1024), (3, 1024), (1, 5)])
def test_shards_are_balanced_and_uncorrelated_with_input_order(
    spark, shards, max_partitions
):
    # Heavily skewed partitions, some of them empty.
    skewed_df = spark.range(0, 32_000, 1, 16).where(
        "id < 4000 OR (id > 10000 AND id % 10 = 0)"
    )
    shuffled_df = shuffle_into_shards(skewed_df, shards, max_partitions=max_partitions)
    ids, shard, slot = np.array(sorted(collect_tuples(shuffled_df))).T
    assert ids.tolist() == [id_ for id_, in collect_tuples(skewed_df)]
    assert sorted(zip(shard, slot)) == places(len(ids), shards)
    for positions in (slot, shard * len(ids) / shards + slot):
        assert (
            abs(np.corrcoef(ids, positions)[0, 1]) < 0.05
            and abs(np.corrcoef(positions[:-1], positions[1:])[0, 1]) < 0.05
        )

    plan = get_physical_plan(shuffled_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"\bExchange ", plan)) == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )


def test_shuffle_is_determined_by_seed(spark):
    baseline, same_seed, other_seed = (
        collect_multiset(shuffle_into_shards(spark.range(200), 4, seed))
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        spark.range(0, 1000, 1, 8).withColumn("id", lit(0)), str(tmp_path / "shards"), 3
    )
    files = list_data_files(tmp_path, ".parquet")
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) > 3 and slots == [slot for _, slot in places(1000, 3)]


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    shuffled_df = shuffle_into_shards(odd_documents, 24)
    assert sorted(collect_tuples(shuffled_df, "shard", "slot")) == places(
        len(EDGE_CASE_ROWS), 24
    )
    assert collect_multiset(shuffled_df.drop("shard", "slot")) == collect_multiset(
        odd_documents.drop("shard", "slot")
    )
    assert shuffle_into_shards(no_documents, 24).isEmpty()
    with pytest.raises(ValueError):
        shuffle_into_shards(odd_documents, 0)
