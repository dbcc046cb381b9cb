"""Build the five dashboard panels for a single selection or a batch of selections."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.dashboard.options import FILTER_PATTERNS
from cohortwise.functions.numbers import rate
from cohortwise.functions.periods import period_between, period_sort_key
from cohortwise.models.catalog import join_question_texts
from cohortwise.models.graph import (
    CATEGORIES,
    CHANGE_DRIVERS,
    DIMENSION,
    DISTRIBUTION,
    FRESHNESS,
    INDICATORS,
    TableProvider,
)
from cohortwise.models.indicators import BENCHMARK_KEY
from cohortwise.operators.keyed import null_safe_join, top_n_per_key
from cohortwise.operators.ordered import with_row_number
from cohortwise.operators.projection import enforce_schema
from cohortwise.operators.sieve import filter_matching_keys
from cohortwise.operators.skew import NUM_SALT_BUCKETS
from cohortwise.storage.scratch import staged

TOP_CONTRIBUTIONS = 100
_SCOPE_KEY = ("trust_id", "chosen_school")

_COMMON_FIELDS_DDL = """
    school_id string not null, school_classification string not null, survey_period string not null,
    category_code string not null, category_label string not null"""
_QUESTION_FIELDS_DDL = "question_code string not null, indicator_label string not null, interpretation_note string not null"

# Output schema for each panel, with every column needed to render or export it. Metrics that can be suppressed
# are nullable.
PANEL_SCHEMAS = {
    "trend": f"""
        {_COMMON_FIELDS_DDL}, {_QUESTION_FIELDS_DDL}, eligible_submission_count bigint not null, answered_response_count bigint not null,
        missing_response_count bigint not null, is_suppressed boolean not null, adverse_response_count bigint,
        adverse_response_rate double, missing_response_rate double, previous_adverse_response_rate double,
        period_change_pp double, trust_adverse_response_rate double, trust_gap_pp double,
        coverage_status string not null, movement_status string not null""",
    "categories": f"""
        {_COMMON_FIELDS_DDL}, eligible_submission_count bigint not null, indicator_count bigint not null,
        answered_question_response_count bigint not null, is_suppressed boolean not null,
        adverse_question_response_rate double, missing_question_response_rate double,
        previous_adverse_question_response_rate double, period_change_pp double,
        trust_adverse_question_response_rate double, trust_gap_pp double""",
    "distribution": """
        survey_period string not null, question_code string not null, answer_value string not null,
        answer_display_order int not null, is_suppressed boolean not null, response_count bigint,
        answered_response_count bigint not null, response_rate double""",
    "drivers": f"""
        {_COMMON_FIELDS_DDL}, {_QUESTION_FIELDS_DDL}, sort_position int not null, eligible_submission_count bigint not null,
        is_suppressed boolean not null, adverse_response_rate double, previous_adverse_response_rate double,
        indicator_change_pp double, category_change_pp double, category_change_contribution_pp double,
        driver_rank int not null""",
    "freshness": """
        last_loaded_at timestamp not null, latest_source_updated_at timestamp not null,
        logical_event_count bigint not null""",
}


@dataclass(frozen=True)
class PeriodRange:
    """Periods from ``first`` to ``last`` inclusive, ordered by year and season."""

    first: str
    last: str

    def includes(self, period: str = "survey_period") -> Column:
        return period_between(F.lit(self.first), F.lit(self.last), period)


def filter_by_values(df: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter for each given column, skipping None values."""
    for name, value in filters.items():
        if value is not None:
            df = df.filter(F.col(name) == value)
    return df


def filter_by_tenant(mart: DataFrame, trust_id: str) -> DataFrame:
    """Filter a mart to one trust. Unlike an optional filter, a ``trust_id`` of None matches no rows."""
    return mart.filter(F.col("trust_id") == F.lit(trust_id))


def build_indicator_trend_panel(
    indicators: DataFrame,
    trust_id: str,
    question_code: str,
    periods: PeriodRange,
    school_id: str | None = None,
) -> DataFrame:
    """Build a tenant's trend panel for a question, with rows numbered by period and school."""
    df = filter_by_values(
        filter_by_tenant(indicators, trust_id),
        question_code=question_code,
        school_id=school_id,
    )
    return _with_sort_position(
        enforce_schema(df.filter(periods.includes()), PANEL_SCHEMAS["trend"])
    )


def build_category_trend_panel(
    categories: DataFrame,
    trust_id: str,
    category_code: str,
    periods: PeriodRange,
    school_id: str | None = None,
) -> DataFrame:
    """Build a tenant's trend panel for a category, with rows numbered by period and school."""
    df = filter_by_values(
        filter_by_tenant(categories, trust_id),
        category_code=category_code,
        school_id=school_id,
    )
    return _with_sort_position(
        enforce_schema(df.filter(periods.includes()), PANEL_SCHEMAS["categories"])
    )


def build_answer_panel(
    distribution: DataFrame,
    trust_id: str,
    question_code: str,
    period: str,
    school_id: str | None = None,
) -> DataFrame:
    """Build a tenant's answer distribution for one question and period, sorted in display order."""
    df = filter_by_values(
        filter_by_tenant(distribution, trust_id),
        question_code=question_code,
        survey_period=period,
    )
    answers = combined_distribution(
        filter_by_values(df, school_id=school_id), BENCHMARK_KEY
    )
    return enforce_schema(answers, PANEL_SCHEMAS["distribution"]).orderBy(
        "answer_display_order", "answer_value"
    )


def build_driver_panel(
    marts: TableProvider,
    trust_id: str,
    category_code: str,
    period: str,
    school_id: str | None = None,
) -> DataFrame:
    """Build a tenant's panel of the schools and questions contributing most to a category's change in one period."""
    df = filter_by_values(
        filter_by_tenant(marts[CHANGE_DRIVERS], trust_id),
        category_code=category_code,
        survey_period=period,
    )
    top_drivers = largest_contributions(
        filter_by_values(df, school_id=school_id), ["trust_id"]
    )
    return enforce_schema(
        _with_question_metadata(top_drivers, marts), PANEL_SCHEMAS["drivers"]
    )


def build_freshness_panel(freshness: DataFrame, trust_id: str) -> DataFrame:
    """Build a tenant's data freshness panel."""
    return enforce_schema(
        filter_by_tenant(freshness, trust_id), PANEL_SCHEMAS["freshness"]
    )


def combined_distribution(distribution: DataFrame, group: Sequence[str]) -> DataFrame:
    """Aggregate school-level answer distributions by group. Each group must cover a single question.

    Suppressed schools do not contribute to the counts, and the rate is null for any answer with a suppressed row.
    """
    answers = distribution.groupBy(*group, "answer_value").agg(
        F.min("answer_display_order").alias("answer_display_order"),
        F.bool_or("is_suppressed").alias("is_suppressed"),
        F.sum("response_count").alias("response_count"),
    )
    return (
        answers.withColumn("answered_response_count", F.zeroifnull("response_count"))
        .withColumn("total", F.sum("response_count").over(Window.partitionBy(*group)))
        .withColumn(
            "response_rate",
            F.when(~F.col("is_suppressed"), rate("response_count", "total")),
        )
        .drop("total")
    )


def largest_contributions(
    change_drivers: DataFrame, group: Sequence[str], limit: int = TOP_CONTRIBUTIONS
) -> DataFrame:
    """Return the top ``limit`` (school, question) pairs per group by absolute contribution to the category change."""
    order_by = [
        F.abs("category_change_contribution_pp").desc_nulls_last(),
        "school_id",
        "question_code",
    ]
    return top_n_per_key(change_drivers, group, order_by, limit, "sort_position")


def with_selection_id(accepted_requests: DataFrame) -> DataFrame:
    """Add a ``selection_id`` hash of the trust and filters, so that identical requests share their panels."""
    return accepted_requests.withColumn(
        "selection_id", F.sha2(F.to_json(F.struct("trust_id", *FILTER_PATTERNS)), 256)
    )


def join_selections_to_mart(
    selections: DataFrame, mart: DataFrame, code_col: str
) -> DataFrame:
    """Join each selection to the mart rows matching its trust, school (if set), ``code_col`` and period range.

    The join is salted by school to spread a large trust's rows across tasks. A trust-wide selection (null
    ``chosen_school``) is replicated only to the salt buckets used by that trust's schools. Neither side is
    broadcast: both grow with the data and are hundreds of times larger in memory than on disk.
    """

    def compute_salt(school_col: str) -> Column:
        return F.pmod(F.hash(school_col), F.lit(NUM_SALT_BUCKETS))

    trust_salts = mart.groupBy("trust_id").agg(
        F.collect_set(compute_salt("school_id")).alias("trust_salts")
    )
    salts = F.when(F.isnull("school_id"), F.col("trust_salts")).otherwise(
        F.array(compute_salt("school_id"))
    )
    salted_selections = null_safe_join(
        selections, trust_salts.hint("merge"), ["trust_id"]
    ).select(
        "selection_id",
        "trust_id",
        F.col("school_id").alias("chosen_school"),
        code_col,
        period_sort_key("period_from").alias("earliest"),
        period_sort_key("period_to").alias("latest"),
        F.explode(salts).alias("salt"),
    )
    salted_mart = _explode_by_scope(
        mart.withColumns(
            {"period": period_sort_key(), "salt": compute_salt("school_id")}
        )
    )
    joined = null_safe_join(
        salted_mart, salted_selections.hint("merge"), [*_SCOPE_KEY, code_col, "salt"]
    )
    return joined.filter("period between earliest and latest").select(
        "selection_id", "chosen_school", *mart.columns
    )


def build_selection_panels(
    selections: DataFrame, marts: TableProvider
) -> dict[str, DataFrame]:
    """Build the panels for every distinct selection, as five tables keyed by ``selection_id``.

    The distribution and top contributions are computed before joining to the selections, which avoids
    duplicating a large trust's rows for every matching selection.
    """
    selections = staged(selections)
    selection_keys = selections.withColumnsRenamed(
        {"school_id": "chosen_school", "period_to": "survey_period"}
    )

    def build_last_period_panel(
        mart_name: str,
        code_col: str,
        reduce_fn: Callable[[DataFrame, list[str]], DataFrame],
    ) -> DataFrame:
        join_keys = [*_SCOPE_KEY, code_col, "survey_period"]
        matched = filter_matching_keys(
            _explode_by_scope(marts[mart_name]), selection_keys, join_keys
        )
        return null_safe_join(
            reduce_fn(matched, join_keys),
            selection_keys.select("selection_id", *join_keys).hint("merge"),
            join_keys,
        )

    drivers = build_last_period_panel(
        CHANGE_DRIVERS, "category_code", largest_contributions
    )
    panels = {
        "trend": join_selections_to_mart(
            selections, marts[INDICATORS], "question_code"
        ),
        "categories": join_selections_to_mart(
            selections, marts[CATEGORIES], "category_code"
        ),
        "distribution": build_last_period_panel(
            DISTRIBUTION, "question_code", combined_distribution
        ),
        "drivers": _with_question_metadata(drivers, marts),
        "freshness": selection_keys.hint("merge").join(marts[FRESHNESS], "trust_id"),
    }
    return {
        name: enforce_schema(df, f"selection_id string, {PANEL_SCHEMAS[name]}")
        for name, df in panels.items()
    }


def _with_question_metadata(drivers: DataFrame, marts: TableProvider) -> DataFrame:
    return join_question_texts(
        drivers, marts[DIMENSION], "category_label", "interpretation_note"
    )


def _explode_by_scope(mart: DataFrame) -> DataFrame:
    """Emit each row twice: once for school-level selections and once for trust-wide selections.

    This allows an equi-join, so a school-level selection is never compared with other schools' rows.
    """
    return mart.withColumn(
        "chosen_school", F.explode(F.array("school_id", F.lit(None)))
    )


def _with_sort_position(panel: DataFrame) -> DataFrame:
    value_cols = panel.drop("school_id", "survey_period").columns
    numbered = with_row_number(panel, [], [period_sort_key(), "school_id"])
    return numbered.select("school_id", "survey_period", "sort_position", *value_cols)
