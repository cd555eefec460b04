"""Check that each query with reference SQL returns the same rows as that SQL on sample, edge-case and empty tables."""

import importlib
import math
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest

import gridflow.queries
from gridflow.sources.datasets import SCHEMAS
from tests import odd_tables
from tests.support import write_parquet


def find_queries_with_sql() -> dict:
    queries = {}
    for module in pkgutil.iter_modules(gridflow.queries.__path__, "gridflow.queries."):
        if module.name.endswith("_sql"):
            continue
        statements = vars(importlib.import_module(f"{module.name}_sql"))
        for name, function in vars(importlib.import_module(module.name)).items():
            if (
                getattr(function, "__module__", None) == module.name
                and name.upper() in statements
            ):
                queries[name] = (function, statements[name.upper()])
    return queries


QUERIES = find_queries_with_sql()


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    tmp_dir = tmp_path_factory.mktemp(request.param)
    for name, schema in SCHEMAS.items():
        write_parquet(
            tmp_dir / f"{name}.parquet",
            schema,
            odd_tables.TABLES[name] if request.param == "odd" else [],
        )
    return str(tmp_dir)


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        yield connection


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since a single query on tables this small leaves most cores idle."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(query) -> pa.Table:
        return query(spark.newSession(), data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, query)
            for name, (query, _) in QUERIES.items()
            if name in selected
        }
        pool.shutdown(cancel_futures=True)


def normalize_for_comparison(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )


def same(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, results, database):
    actual = normalize_for_comparison(results[name].result())
    expected = normalize_for_comparison(database.sql(QUERIES[name][1]).to_arrow_table())

    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        assert all(
            map(same, actual_row.values(), expected_row.values())
        ), f"{actual_row} is not {expected_row}"
