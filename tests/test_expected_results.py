"""Compare each ready-made query's output with the result of its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, run_duckdb
from watchlake.expected import build_expected_sql, statements
from watchlake.ready_made import discover_queries

QUERIES = discover_queries()

# Queries whose last column has no fixed expected value, mapped to reference SQL for the rest.
PARTIAL_REFERENCE_QUERIES = {
    "append_new_users": "first_loads_of_users",
    "append_new_sessions": "first_loads_of_sessions",
}
REFERENCE_QUERIES = {
    name: name for name in QUERIES if name in statements()
} | PARTIAL_REFERENCE_QUERIES


@pytest.fixture(scope="module")
def input_dirs(awkward_dir, data_dir):
    return {"awkward": awkward_dir, "sf0.01": f"{data_dir}/sf0.01"}


@pytest.fixture(scope="module")
def results(request, spark, input_dirs):
    """Run the selected test cases concurrently, since each query leaves most cores idle."""

    def run_query(name: str, dataset: str) -> pa.Table:
        return QUERIES[name](spark, input_dirs[dataset]).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["inputs"])
        for item in request.session.items
        if item.function is test_query_returns_the_stated_rows
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["awkward", "sf0.01"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_query_returns_the_stated_rows(results, input_dirs, name, inputs):
    actual = results[name, inputs].result()
    if name in PARTIAL_REFERENCE_QUERIES:
        actual = actual.remove_column(actual.num_columns - 1)
    expected = run_duckdb(
        input_dirs[inputs], build_expected_sql(REFERENCE_QUERIES[name])
    )
    assert expected.num_rows > 0
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("query", ["silver_sessions", "silver_ad_impressions"])
def test_batch_partitioned_across_all_cores_matches_reference_sql(
    spark, data_dir, query
):
    input_dir = f"{data_dir}/sf0.1"
    expected = run_duckdb(input_dir, build_expected_sql(query))
    assert_same_rows(QUERIES[query](spark, input_dir).toArrow(), expected)


def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
