"""Check each built-in query that has a SQL equivalent against its reference SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from pulseloom import plans
from pulseloom.plans import sql
from tests.support import query_duckdb, assert_same_rows, collect_sorted_rows

MODULES = [
    importlib.import_module(f"pulseloom.plans.{module_info.name}")
    for module_info in pkgutil.iter_modules(plans.__path__)
]
QUERIES = {
    name: query
    for module in MODULES
    for name, query in vars(module).items()
    if name in sql.names() and getattr(query, "__module__", None) == module.__name__
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        df = QUERIES[name](spark, data_dir)
        return df.columns, collect_sorted_rows(df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["fleet"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["fleet"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("fleet", ["small_fleet", "hostile_fleet"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, results, name, fleet):
    expected_columns, expected_rows = query_duckdb(
        request.getfixturevalue(fleet), sql.statement(name)
    )
    columns, rows = results[name, fleet].result()
    assert expected_rows, "the comparison needs rows"
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
