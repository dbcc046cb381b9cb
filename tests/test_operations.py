from __future__ import annotations

from decimal import Decimal

import pytest

from cohortwise.errors import DataQualityError
from cohortwise.models.changes import parse_deliveries
from cohortwise.operations import health, spend
from cohortwise.operators.compare import union_by_name
from tests.rows import (
    collect_multiset,
    collect_by_key,
    day,
    create_deliveries_df,
    make_envelope,
    table,
)

NOW = day(100)


def summary(spark, **rows_by_table):
    logs = {
        name: table(spark, name, rows_by_table.get(name, []))
        for name in health.SOURCE_TABLES
    }
    return health.build_health_summary(logs, NOW, Decimal("2"))


@pytest.mark.parametrize(
    ("loaded", "query_tag", "expected"),
    [
        (None, None, "NO_DATA"),
        (50, None, "ATTENTION"),
        (92.9, spend.EXPECTED_FAILURE_TAG, "STALE"),
        (93, spend.EXPECTED_FAILURE_TAG, "HEALTHY"),
    ],
)
def test_health_summary_reports_first_matching_status(
    spark, loaded, query_tag, expected
):
    raw_rows = [("{}", "f", 1, day(loaded), None)] if loaded else []
    row = summary(
        spark,
        raw_deliveries=raw_rows,
        query_history=[(1, "APP_WH", "FAIL", query_tag, day(99))],
    ).first()
    assert row.operational_status == expected


def test_health_summary_prefers_load_run_on_tied_failures_and_rejects_negative_metrics(
    spark, store
):
    summary_df = summary(
        spark,
        load_runs=[("r", "b", "a_run", "FAILED", 1, None, day(98), day(99), 1)],
        copy_history=[
            ("z_copy", "raw_deliveries", "Load failed", 0, 1, None, None, day(99))
        ],
        warehouse_metering=[("APP_WH", day(99), Decimal("-1"))],
    )
    assert collect_multiset(summary_df, "last_failed_file", "failed_load_count_7d") == {
        ("a_run", 2): 1
    }
    with pytest.raises(DataQualityError), store.run() as run:
        health.write_health_summary(run, summary_df)


def test_spend_includes_idle_warehouses_and_cost_is_null_without_price(spark):
    metering_df = table(
        spark,
        "warehouse_metering",
        [(name, day(99), Decimal("0.00005")) for name in ("APP_WH", "OTHER")],
    )
    spend_by_warehouse = collect_by_key(
        spend.summarise_recent_spend(metering_df, NOW, None),
        "warehouse_name",
        "credits_24h",
        "approximate_cost_30d",
    )
    assert spend_by_warehouse == {
        "LOAD_WH": (0, None),
        "TRANSFORM_WH": (0, None),
        "APP_WH": (0.0001, None),
        "ALL": (0.0001, None),
    }
