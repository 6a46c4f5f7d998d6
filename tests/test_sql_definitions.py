"""Verify that every query with a SQL definition returns exactly the same result as that SQL."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from feedworks.queries import (
    deliveries,
    dimensions,
    events,
    insights,
    operations,
    optin,
    reseller,
    shopping,
    streams,
)
from feedworks.queries.definitions import has_sql_definition, sql_definition
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import assert_matches_sql, connect_duckdb, write_tables

QUERIES = {
    name: query
    for module in (
        deliveries,
        events,
        dimensions,
        optin,
        reseller,
        shopping,
        streams,
        insights,
        operations,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and has_sql_definition(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Submit the selected comparisons to a thread pool. On inputs this small, one query leaves most cores idle."""
    dataset_dirs = {
        "sample": str(data_dir / "sf0.01"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator(1).tables()
        ),
    }

    def compare_with_sql(name: str, tables: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, dataset_dirs[tables]),
            connect_duckdb(dataset_dirs[tables]),
            sql_definition(name),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_query_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
