"""Single-row operational health summary for monitoring. Contains no questionnaire content."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortwise.errors import DataQualityError
from cohortwise.functions.rules import first_matching_rule
from cohortwise.functions.times import instant
from cohortwise.models.graph import TableProvider
from cohortwise.operations import loads, spend
from cohortwise.operators.compare import union_by_name
from cohortwise.storage.store import Run

HEALTH_TABLE = "operations_health"
SOURCE_TABLES = (
    "raw_deliveries",
    "load_runs",
    "copy_history",
    "query_history",
    "warehouse_metering",
)


def build_health_summary(
    tables: TableProvider, as_of: datetime, credit_price: Decimal | None = None
) -> DataFrame:
    """Summarise the five ``SOURCE_TABLES`` over lookback windows relative to ``as_of``.

    ``operational_status`` is ``NO_DATA`` if nothing was ever loaded, ``ATTENTION`` after a failed load in the last
    week or a failed query in the last day, ``STALE`` after a week without a load, and ``HEALTHY`` otherwise.

    Each source is aggregated to a single row. These rows are unioned and aggregated again, which avoids a join.
    """

    def is_within_days(timestamp_col: str, days: int) -> Column:
        return F.col(timestamp_col) >= instant(as_of - timedelta(days=days))

    def get_latest_failure(
        is_failed: Column, timestamp_col: str, precedence: int, file_col: str
    ) -> Column:
        failure = F.struct(
            F.col(timestamp_col).alias("at"),
            F.lit(precedence).alias("rank"),
            F.col(file_col).alias("file"),
        )
        return F.max(F.when(is_failed & F.isnotnull(timestamp_col), failure)).alias(
            "last_failure"
        )

    raw_stats = tables["raw_deliveries"].agg(
        F.count("*").alias("raw_row_count"), F.max("loaded_at").alias("last_success")
    )
    run_failed = F.col("status") == loads.FAILED
    run_succeeded = F.col("status") == loads.SUCCEEDED
    run_stats = tables["load_runs"].agg(
        get_latest_failure(run_failed, "completed_at", 2, "source_file"),
        F.count_if(run_failed & is_within_days("started_at", 7)).alias(
            "recent_failures"
        ),
        F.count_if(is_within_days("started_at", 30)).alias("audited_run_count_30d"),
        F.count_if(run_succeeded & is_within_days("started_at", 30)).alias(
            "successful_run_count_30d"
        ),
        F.count_if(run_failed & is_within_days("started_at", 30)).alias(
            "failed_run_count_30d"
        ),
    )
    copy_failed = loads.normalised_copy_status().isin(*loads.COPY_FAILURE_STATUSES)
    copy_stats = loads.filter_raw_history_copies(tables["copy_history"]).agg(
        F.max(
            F.when(
                loads.normalised_copy_status() == loads.COPY_LOADED,
                F.col("last_load_time"),
            )
        ).alias("last_success"),
        get_latest_failure(copy_failed, "last_load_time", 1, "file_name"),
        F.count_if(copy_failed & is_within_days("last_load_time", 7)).alias(
            "recent_failures"
        ),
    )
    failed_queries = spend.filter_monitored_queries(tables["query_history"]).filter(
        spend.is_failed_query() & is_within_days("start_time", 7)
    )
    query_stats = failed_queries.agg(
        F.count_if(is_within_days("start_time", 1)).alias("failed_query_count_24h"),
        F.max("start_time").alias("last_failed_query_at"),
    )
    credits = spend.summarise_recent_spend(
        tables["warehouse_metering"], as_of, credit_price
    )
    total_credits = credits.filter(F.col("warehouse_name") == spend.ALL_WAREHOUSES)

    metrics = union_by_name(
        [raw_stats, run_stats, copy_stats, query_stats, total_credits]
    ).agg(
        F.max("last_success").alias("last_successful_load_at"),
        F.max("last_failure").at.alias("last_failed_load_at"),
        F.max("last_failure").file.alias("last_failed_file"),
        F.sum("recent_failures").alias("failed_load_count_7d"),
        *(
            F.max(name).alias(name)
            for name in (*query_stats.columns, "raw_row_count", *run_stats.columns[2:])
        ),
        F.max("credits_24h").alias("total_credits_24h"),
        F.max("credits_30d").alias("total_credits_30d"),
        F.max("approximate_cost_30d").alias("approximate_cost_30d"),
    )
    status_rules = {
        "NO_DATA": F.isnull("last_successful_load_at"),
        "ATTENTION": (F.col("failed_load_count_7d") > 0)
        | (F.col("failed_query_count_24h") > 0),
        "STALE": ~is_within_days("last_successful_load_at", 7),
    }
    return metrics.select(
        instant(as_of).alias("observed_at"),
        first_matching_rule(status_rules, "HEALTHY").alias("operational_status"),
        "*",
    )


def with_pricing(
    summary: DataFrame, credit_price: Decimal | None, currency: str | None
) -> DataFrame:
    """Add the credit price and currency used for the cost estimate, so the stored cost can be interpreted later."""
    price = F.lit(credit_price).cast("decimal(18,4)")
    return summary.withColumns(
        {"credit_price": price, "currency": F.upper(F.lit(currency))}
    )


def write_health_summary(run: Run, summary: DataFrame) -> DataFrame:
    """Write the summary, raising ``DataQualityError`` unless it has exactly one row and no negative metrics."""
    stored = run.replace(HEALTH_TABLE, summary)
    numeric_cols = [
        field.name for field in stored.schema if isinstance(field.dataType, NumericType)
    ]
    row_count, min_value = stored.agg(
        F.count("*"), F.min(F.least(*numeric_cols))
    ).first()
    if row_count != 1 or min_value < 0:
        raise DataQualityError(
            f"The health summary has {row_count} rows and its smallest figure is {min_value}"
        )
    return stored
