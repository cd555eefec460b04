import pyarrow.parquet as pq
import pytest

from gridflow.llm.queries import PIECE_VOCABULARY
from gridflow.llm.unigram import UnigramModel
from gridflow.sources import scratch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)


@pytest.fixture
def odd_documents(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each intermediate result that an operator materializes."""
    plans, original_write = [], scratch._written

    def capture_plan_and_write(rows, path):
        plans.append(get_physical_plan(rows))
        return original_write(rows, path)

    monkeypatch.setattr(scratch, "_written", capture_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def unigram_model() -> UnigramModel:
    return UnigramModel.from_file(PIECE_VOCABULARY)
