"""Check each registered query that has a SQL definition against DuckDB, on sample and edge-case tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from cohortwise.queries.definitions import build_definition_sql, sql_files
from cohortwise.queries.registry import discover_queries
from tests.definitions import assert_same_rows, run_sql_definition, input_views

QUERIES = discover_queries()
# SQL definitions that omit a column: the current timestamp for auto-ingest, and the directory for a publication.
PARTIAL_SQL_DEFINITIONS = {"stream_auto_ingest": "ingested_lines"}
EXCLUDED_COLUMNS = {"stream_auto_ingest": ["loaded_at"]}
SQL_DEFINITIONS = {
    name: name for name in QUERIES if name in sql_files()
} | PARTIAL_SQL_DEFINITIONS


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir) -> dict[str, str]:
    return {"sample": data_dir, "odd": odd_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since planning dominates the runtime of small queries."""

    def run_query(name: str, tables: str) -> pa.Table:
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(results, folders, name, tables):
    expected = run_sql_definition(SQL_DEFINITIONS[name], folders[tables])
    actual = results[name, tables].result()
    assert expected.num_rows > 0
    assert_same_rows(actual.drop_columns(EXCLUDED_COLUMNS.get(name, [])), expected)


def test_single_statement_sql_matches_stepwise_execution(odd_dir):
    single_statement_result = (
        input_views(odd_dir)
        .sql(build_definition_sql("trend_restatements"))
        .to_arrow_table()
    )
    assert_same_rows(
        single_statement_result, run_sql_definition("trend_restatements", odd_dir)
    )
