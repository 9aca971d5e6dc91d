"""Compare every query that can be expressed in SQL with its DuckDB reference query."""

import inspect
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from sheetwright.queries import exports, rules, scripts, values, worksheets
from sheetwright.queries.duckdb_sql import load_statement, list_statement_names
from tests.helpers import collect_multiset, duckdb_over

QUERIES = {
    name: function
    for module in (exports, rules, scripts, values, worksheets)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected queries, run concurrently because each is mostly idle on tables this small."""

    def run_query(name: str, data_dir: str):
        df = QUERIES[name](spark, data_dir)
        return df.columns, collect_multiset(df)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (params["name"], request.getfixturevalue(params["tables"]))
        for params in selected_params
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(request, results, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = duckdb_over(data_dir).sql(load_statement(name))
    columns, rows = results[name, data_dir].result()
    assert columns == expected.columns
    assert rows == Counter(expected.fetchall())
