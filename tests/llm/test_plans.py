"""Check each step's physical plan for scalability problems that results on small datasets cannot reveal."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from cohortwise.llm import queries, tables
from tests.llm.corpus import get_executed_plan


@pytest.fixture
def plans_of(spark, data_dir, monkeypatch):
    """Return a function that runs a query and concatenates the physical plans of its staged tables and its result."""
    plans, original_staged = [], tables.staged
    monkeypatch.setattr(
        tables,
        "staged",
        lambda df: plans.append(get_executed_plan(df)) or original_staged(df),
    )

    def capture_plans(query) -> str:
        result = query(spark, str(Path(data_dir).with_name("sf0.001")))
        return "\n".join([*plans, get_executed_plan(result)])

    return capture_plans


@pytest.mark.parametrize(
    "query",
    [
        queries.contaminated_documents,
        queries.personal_data_spans,
        queries.document_licenses,
    ],
)
def test_text_searches_avoid_python_udfs_and_use_only_equi_joins(plans_of, query):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition|InMemoryRelation",
        plans_of(query),
    )


def test_near_duplicate_query_avoids_executor_caching_and_uses_only_equi_joins(
    plans_of,
):
    plans = plans_of(queries.near_duplicate_documents)
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|InMemoryRelation|ExistingRDD", plans
    )
