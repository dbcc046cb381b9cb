"""Dashboard queries and analyst reports, with example parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.dashboard import (
    bundles,
    export,
    opening_pages,
    options,
    panels,
    reports,
)
from cohortwise.dashboard.panels import PeriodRange
from cohortwise.models import graph
from cohortwise.models.catalog import QUESTION_TEXT_COLUMNS
from cohortwise.models.graph import (
    CATEGORIES,
    CHANGE_DRIVERS,
    DIMENSION,
    DISTRIBUTION,
    FRESHNESS,
    INDICATORS,
    TREND,
)
from cohortwise.models.indicators import BENCHMARK_KEY
from cohortwise.queries.inputs import (
    LATEST_PERIOD,
    derive_category_models,
    history_store,
    derive_models,
)
from cohortwise.sources.tables import read_table
from cohortwise.storage.scratch import allocate_scratch_folder
from cohortwise.storage.store import Snapshot, Store

TRUST_ID = "trust_north"
SCHOOL_IDS = ("school_001", "school_002", "school_003", "school_004")
CATEGORY = options.DEFAULT_CATEGORY
QUESTION = options.DEFAULT_QUESTION
RECENT_PERIODS = PeriodRange("2024_spring", LATEST_PERIOD)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trust's school, period, category and question filter options, in display order."""
    return options.build_filter_options(derive_models(spark, data_dir)[INDICATORS])


def request_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each dashboard request against its tenant's options and apply defaults."""
    requests = read_table(spark, data_dir, "dashboard_requests")
    return options.resolve_requests(
        requests, derive_models(spark, data_dir)[INDICATORS]
    )


def dashboard_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the marts, serve all requests from them, and return the panel sizes of each accepted request."""
    marts = _build_marts_snapshot(spark, data_dir)
    with Store.scratch(spark).run() as run:
        bundles.process_requests(
            run, read_table(spark, data_dir, "dashboard_requests"), marts
        )
    return bundles.compute_bundle_sizes(run)


def dashboard_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each trust's trend for one question as a spreadsheet-safe CSV file and return one row per record."""
    trend = panels.filter_by_values(
        derive_models(spark, data_dir)[INDICATORS], question_code=QUESTION
    )
    return export.write_exports(trend, allocate_scratch_folder(spark, "exports"))


def selection_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests and export their selections as CSV. Return one row per request, including rejected ones."""
    indicators = derive_models(spark, data_dir).staging(
        graph.VALID, graph.EVENTS, graph.CURRENT, INDICATORS
    )[INDICATORS]
    resolved_requests = options.resolve_requests(
        read_table(spark, data_dir, "dashboard_requests"), indicators
    )
    return export.export_selections(
        resolved_requests, indicators, allocate_scratch_folder(spark, "exports")
    ).drop("file")


def tenant_dashboard_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the marts, write each trust's opening page as JSON, and return one row per stored panel entry."""
    entries = opening_pages.write_opening_pages(
        _build_marts_snapshot(spark, data_dir), allocate_scratch_folder(spark, "pages")
    )
    panel_entries = entries.filter(F.col("panel").isin(*panels.PANEL_SCHEMAS))
    return panel_entries.select(
        "trust_id", "panel", "sort_position", *opening_pages.PANEL_FIELDS
    )


def tenant_trend_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one trust's rates for one question from spring 2024 to spring 2025."""
    periods = PeriodRange("2024_spring", "2025_spring")
    panel = panels.build_indicator_trend_panel(
        derive_models(spark, data_dir, TRUST_ID)[INDICATORS],
        TRUST_ID,
        QUESTION,
        periods,
    )
    return panel.drop(
        "question_code",
        *QUESTION_TEXT_COLUMNS,
        "missing_response_count",
        "adverse_response_count",
    )


def tenant_category_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one trust's results for one category over the recent periods."""
    panel = panels.build_category_trend_panel(
        derive_category_models(spark, data_dir, TRUST_ID)[CATEGORIES],
        TRUST_ID,
        CATEGORY,
        RECENT_PERIODS,
    )
    return panel.drop("school_classification", "category_code")


def school_answer_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one school's answer distribution for one question in the latest period."""
    distribution = derive_models(spark, data_dir, TRUST_ID)[DISTRIBUTION]
    panel = panels.build_answer_panel(
        distribution, TRUST_ID, QUESTION, LATEST_PERIOD, SCHOOL_IDS[0]
    )
    return panel.drop("survey_period", "question_code")


def trust_answer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the answer distributions of unsuppressed schools by trust, period and question."""
    marts = derive_models(spark, data_dir).staging(
        graph.VALID, graph.EVENTS, graph.CURRENT
    )
    return panels.combined_distribution(marts[DISTRIBUTION], BENCHMARK_KEY)


def latest_category_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each trust's schools by the change in their most recent result per category."""
    return reports.rank_latest_category_changes(
        derive_category_models(spark, data_dir)[CATEGORIES], RECENT_PERIODS
    )


def top_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trust's top 100 school-question pairs driving one category's change in the latest period."""
    mart = derive_category_models(spark, data_dir)[CHANGE_DRIVERS]
    drivers = panels.filter_by_values(
        mart, category_code=CATEGORY, survey_period=LATEST_PERIOD
    )
    return panels.largest_contributions(drivers, ["trust_id"]).select(
        "trust_id",
        "school_id",
        "question_code",
        "sort_position",
        "is_suppressed",
        "adverse_response_rate",
        "previous_adverse_response_rate",
        "indicator_change_pp",
        "category_change_pp",
        "category_change_contribution_pp",
        "driver_rank",
    )


def worsening_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each trust's schools by how much one indicator worsened in the latest period."""
    return reports.rank_worsening_schools(
        derive_models(spark, data_dir)[INDICATORS], "has_fun", LATEST_PERIOD
    )


def benchmark_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each trust's unsuppressed indicators for the latest period by their gap to the trust benchmark."""
    return reports.rank_benchmark_gaps(
        derive_models(spark, data_dir)[INDICATORS], LATEST_PERIOD
    )


def category_driver_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down one school's change in one category by question, with interpretation notes."""
    marts = derive_category_models(spark, data_dir, TRUST_ID)
    return reports.explain_category(
        marts[CHANGE_DRIVERS],
        marts[DIMENSION],
        TRUST_ID,
        SCHOOL_IDS[0],
        CATEGORY,
        LATEST_PERIOD,
    )


def rate_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the school indicators whose adverse rate increased period over period."""
    return reports.find_rate_increases(derive_models(spark, data_dir)[TREND])


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs for each trust and question."""
    return reports.compute_headline_metrics(
        derive_models(spark, data_dir)[INDICATORS], RECENT_PERIODS
    )


def trend_chart_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot one trust's rates for charting, with a column for each of four schools."""
    return reports.build_chart_matrix(
        derive_models(spark, data_dir)[INDICATORS], TRUST_ID, SCHOOL_IDS
    )


def _build_marts_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    return history_store(
        spark, data_dir, build=[CHANGE_DRIVERS, DISTRIBUTION, FRESHNESS]
    ).snapshot()
