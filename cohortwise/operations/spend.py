"""Credit usage and cost attribution by workload for the project's warehouses."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.text import empty_to_null
from cohortwise.functions.times import instant, utc_date, utc_hour

WAREHOUSES = ("LOAD_WH", "TRANSFORM_WH", "APP_WH")
ALL_WAREHOUSES = "ALL"
EXPECTED_FAILURE_TAG = "expected_failure"


def filter_project_warehouses(df: DataFrame) -> DataFrame:
    """Filter account-level logs to this project's warehouses."""
    return df.filter(F.col("warehouse_name").isin(*WAREHOUSES))


def filter_monitored_queries(queries: DataFrame) -> DataFrame:
    """Return queries run on the project's warehouses, excluding those tagged as expected failures."""
    return filter_project_warehouses(queries).filter(
        ~F.col("query_tag").eqNullSafe(EXPECTED_FAILURE_TAG)
    )


def is_failed_query() -> Column:
    """Return a predicate matching queries whose execution status is not ``SUCCESS``."""
    return F.col("execution_status") != "SUCCESS"


def summarise_recent_spend(
    metering: DataFrame, as_of: datetime, credit_price: Decimal | None
) -> DataFrame:
    """Sum 24-hour and 30-day credits per warehouse and in total. Cost is null unless the price is positive."""
    in_last_24h = F.col("start_time") >= instant(as_of - timedelta(days=1))
    price = F.lit(credit_price if credit_price and credit_price > 0 else None).cast(
        "decimal(9,4)"
    )

    def build_summary(name: str, warehouses: tuple[str, ...]) -> Column:
        credits = F.when(
            F.col("warehouse_name").isin(*warehouses), F.col("credits_used")
        )
        credits_24h = F.zeroifnull(F.sum(F.when(in_last_24h, credits)))
        credits_30d = F.zeroifnull(F.sum(credits))
        return F.struct(
            F.lit(name).alias("warehouse_name"),
            F.round(credits_24h, 4).cast("double").alias("credits_24h"),
            F.round(credits_30d, 4).cast("double").alias("credits_30d"),
            F.round(credits_30d * price, 2)
            .cast("double")
            .alias("approximate_cost_30d"),
        )

    summaries = F.array(
        *(build_summary(name, (name,)) for name in WAREHOUSES),
        build_summary(ALL_WAREHOUSES, WAREHOUSES),
    )
    recent_usage = filter_project_warehouses(metering).filter(
        F.col("start_time") >= instant(as_of - timedelta(days=30))
    )
    return recent_usage.agg(summaries.alias("lines")).select(F.inline("lines"))


def allocate_credits_by_workload(metering: DataFrame, queries: DataFrame) -> DataFrame:
    """Allocate hourly warehouse credits to query tags in proportion to query count, then aggregate by day.

    Credits are metered per hour, not per query, so the allocation is an estimate. Hours without queries are
    assigned to the ``(idle)`` tag so that daily totals match metered usage.
    """
    hour = utc_hour("start_time").alias("hour")
    join_keys = ["warehouse_name", "hour"]
    tag = F.coalesce(empty_to_null("query_tag"), F.lit("(untagged)")).alias("query_tag")
    workloads = (
        filter_project_warehouses(queries)
        .groupBy("warehouse_name", hour, tag)
        .agg(
            F.count("*").alias("query_count"),
            F.count_if(is_failed_query()).alias("failed_query_count"),
        )
    )
    hourly_counts = workloads.groupBy(*join_keys).agg(
        F.sum("query_count").alias("hour_queries")
    )
    hourly_credits = (
        filter_project_warehouses(metering)
        .groupBy("warehouse_name", hour)
        .agg(F.sum("credits_used").alias("used"))
    )
    query_share = F.coalesce(F.col("query_count") / F.col("hour_queries"), F.lit(1.0))
    return (
        workloads.join(hourly_counts, join_keys)
        .join(hourly_credits, join_keys, "full")
        .fillna({"query_tag": "(idle)"})
        .groupBy(utc_date("hour").alias("usage_date"), "warehouse_name", "query_tag")
        .agg(
            F.zeroifnull(F.sum("query_count")).alias("query_count"),
            F.zeroifnull(F.sum("failed_query_count")).alias("failed_query_count"),
            F.zeroifnull(F.sum(F.col("used").cast("double") * query_share)).alias(
                "credits"
            ),
        )
    )
