from __future__ import annotations

import random
from itertools import pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortwise.errors import DataQualityError
from cohortwise.operators.compare import (
    CHANGE_TYPE_COLUMN,
    diff_by_key,
    symmetric_difference,
)
from cohortwise.operators.components import connected_components
from cohortwise.operators.concurrent import background_actions
from cohortwise.operators.keyed import null_safe_join
from cohortwise.operators.ordered import (
    RunningAggregate,
    with_row_number,
    with_running_aggregates,
)
from cohortwise.operators.projection import enforce_schema
from cohortwise.operators.sizing import as_lookup
from tests.rows import collect_multiset, collect_by_key, create_df


@pytest.fixture(scope="module")
def scattered(spark):
    """Return a session that splits small data across many partitions and Arrow batches to simulate large input."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    return session


def test_running_aggregates_match_window_when_group_spans_partitions(scattered):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot"] * 6 + [None] * 3 + ["a"]),
            n,
            rng.choice([None, *range(99)]),
        )
        for n in range(600)
    ]
    df = create_df(scattered, rows, "key string, n int, value long")
    value = F.col("value")
    actual_df = with_running_aggregates(
        df,
        ["key"],
        [F.desc("n")],
        total=RunningAggregate.total(value),
        low=RunningAggregate.least(value),
        high=RunningAggregate.greatest(value),
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(F.desc("n"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    window_aggregates = {
        "total": F.sum(value).over(preceding_window),
        "low": F.min(value).over(preceding_window),
        "high": F.max(value).over(preceding_window),
    }
    assert collect_multiset(actual_df) == collect_multiset(
        df.withColumns(window_aggregates).fillna({"total": 0})
    )


def test_row_number_is_global_without_partition_keys(scattered):
    numbered_df = with_row_number(scattered.range(300), [], [F.desc("id")])
    assert collect_by_key(numbered_df, "id", "sort_position") == {
        n: 300 - n for n in range(300)
    }
    assert with_row_number(scattered.range(0), [], ["id"]).isEmpty()


@pytest.mark.parametrize("links_per_task", [8, 1_000])
def test_connected_components_handles_shuffled_chain_star_and_self_loop(
    scattered, links_per_task
):
    chain = [f"c{n:02d}" for n in range(40)]
    random.Random(3).shuffle(chain)
    leaves = [f"s{n:02d}" for n in range(30)]
    edges = [
        *pairwise(chain),
        *((leaf, "z") for leaf in leaves * 2),
        ("alone", "alone"),
    ]
    parents = collect_by_key(
        connected_components(
            create_df(scattered, edges, "a string, b string"), links_per_task
        ),
        "node",
        "parent",
    )
    assert parents == dict.fromkeys(sorted(chain)[1:], "c00") | dict.fromkeys(
        [*leaves[1:], "z"], "s00"
    )


def test_lookup_is_broadcast_only_within_size_limit(scattered, capsys):
    for limit_bytes, expected_join in (
        (2**20, "BroadcastHashJoin"),
        (10, "SortMergeJoin"),
    ):
        joined_df = scattered.range(100).join(
            as_lookup(scattered.range(50), limit_bytes), "id"
        )
        joined_df.explain()
        assert expected_join in capsys.readouterr().out
        assert joined_df.count() == 50


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, capsys):
    lookup_df = spark.range(20_000).selectExpr(
        "id", "array_repeat(struct(repeat('label', 40), map(1, 'a')), 10) as menu"
    )
    spark.range(10**9).join(as_lookup(lookup_df), "id", "left").explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_comparisons_are_null_safe(spark):
    old_df = create_df(
        spark, [(1, None), (2, None), (3, "a"), (4, "a")], "key int, value string"
    )
    new_df = create_df(
        spark, [(1, None), (2, "a"), (3, "A"), (5, None)], "key int, value string"
    )
    changes = collect_by_key(
        diff_by_key(old_df, new_df, ["key"], ["value"]), "key", CHANGE_TYPE_COLUMN
    )
    assert changes == {2: "update", 3: "update", 4: "delete", 5: "insert"}
    differences = set(
        collect_multiset(symmetric_difference(old=old_df, new=new_df), "side", "key")
    )
    assert differences == {
        ("old", 2),
        ("old", 3),
        ("old", 4),
        ("new", 2),
        ("new", 3),
        ("new", 5),
    }
    assert null_safe_join(old_df, new_df, ["key", "value"], "full").count() == 7


def test_enforce_schema_rejects_type_mismatches_and_missing_values(spark):
    df = create_df(spark, [(1, None)], "n int, label string")
    assert collect_multiset(enforce_schema(df, "label string, n int not null")) == {
        (None, 1): 1
    }
    with pytest.raises(DataQualityError, match="n, absent"):
        enforce_schema(df, "n bigint, absent string")
    with pytest.raises(PySparkException, match="Required column label"):
        enforce_schema(df, "label string not null").collect()


def test_background_action_error_is_raised_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError), background_actions(spark) as submit:
        submit(lambda: 1 / 0)
        submit(lambda: results.append(spark.range(3).count()))
    assert results == [3]
