"""Export each trust's opening dashboard page as one JSON file that a browser can render without further requests.

A page is a JSON object with one array per section: ``selection``, ``options`` and the five panels. Each entry takes
one line and includes its trust, section and position, so pages of any size can be written and validated line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortwise.dashboard.options import (
    FILTER_PATTERNS,
    build_filter_options,
    resolve_requests,
)
from cohortwise.dashboard.panels import PANEL_SCHEMAS, build_selection_panels
from cohortwise.errors import DataQualityError
from cohortwise.functions.rules import first_matching_rule
from cohortwise.models.graph import INDICATORS, TableProvider
from cohortwise.models.privacy import tenant_folder
from cohortwise.operators.compare import union_by_name
from cohortwise.operators.ordered import with_row_number
from cohortwise.sources.manifests import manifest_json
from cohortwise.sources.text_files import find_files, unpack_lines
from cohortwise.storage.objects import to_file_lines, replace_files
from cohortwise.storage.scratch import staged

PAGE_FILENAME = "page.json"
SECTION_SCHEMAS = {
    "selection": """
        school_id string, category_code string not null, question_code string not null,
        period_from string not null, period_to string not null""",
    "options": "option_kind string not null, option_value string not null, option_label string, parent_category string",
    **PANEL_SCHEMAS,
}
# Union of all panel fields, in reporting order.
PANEL_FIELDS = """
    school_id school_classification survey_period category_code category_label question_code indicator_label
    interpretation_note eligible_submission_count answered_response_count missing_response_count is_suppressed
    adverse_response_count adverse_response_rate missing_response_rate previous_adverse_response_rate
    period_change_pp trust_adverse_response_rate trust_gap_pp coverage_status movement_status indicator_count
    answered_question_response_count adverse_question_response_rate missing_question_response_rate
    previous_adverse_question_response_rate trust_adverse_question_response_rate indicator_change_pp
    category_change_pp category_change_contribution_pp driver_rank answer_value answer_display_order response_count
    response_rate last_loaded_at latest_source_updated_at logical_event_count""".split()

_ENTRY_SCHEMA = (
    "trust_id string not null, panel string not null, sort_position int not null"
)
_LINES_PER_SECTION = 2**32


def write_opening_pages(marts: TableProvider, folder: str) -> DataFrame:
    """Write ``<trust folder>/page.json`` for every trust with indicators, then read back and return the entries.

    The opening page shows the default selection for an unfiltered request. Existing pages are overwritten.
    """
    indicators = marts[INDICATORS]
    default_request = {
        "request_id": F.lit(0),
        **dict.fromkeys(FILTER_PATTERNS, F.lit(None).cast("string")),
    }
    requests = indicators.select("trust_id").distinct().withColumns(default_request)
    selections = staged(
        resolve_requests(requests, indicators).select("trust_id", *FILTER_PATTERNS)
    )

    panels = build_selection_panels(
        selections.withColumn("selection_id", F.col("trust_id")), marts
    )
    sections = {"selection": selections, "options": build_filter_options(indicators)}
    sections |= {
        name: df.withColumnRenamed("selection_id", "trust_id")
        for name, df in panels.items()
    }
    entries = staged(
        union_by_name(
            df.withColumn("panel", F.lit(name)) for name, df in sections.items()
        )
    )
    # Each section populates only a subset of these columns, which determines its sort order.
    sort_cols = [
        "option_kind",
        "ranked",
        "survey_period",
        "school_id",
        "answer_display_order",
        "answer_value",
    ]
    entries = with_row_number(
        entries.withColumnRenamed("sort_position", "ranked"),
        ["trust_id", "panel"],
        sort_cols,
    )

    replace_files(_build_page_lines(selections, entries), folder)
    return read_pages(indicators.sparkSession, folder)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored page entries, raising ``DataQualityError`` on a schema mismatch or missing required field."""
    schemas = {
        name: StructType.fromDDL(f"{_ENTRY_SCHEMA}, {fields}")
        for name, fields in SECTION_SCHEMAS.items()
    }
    lines = unpack_lines(find_files(spark, folder, PAGE_FILENAME), folder).select(
        F.col("line_text").alias("value")
    )
    read_schema = _build_merged_schema().add("unreadable", "string")
    entry = F.from_json(
        F.ltrim("value", F.lit(",")),
        read_schema,
        {"columnNameOfCorruptRecord": "unreadable"},
    )
    entries = staged(
        lines.filter(~F.col("value").isin(_build_section_delimiters())).select(
            F.inline(F.array(entry))
        )
    )

    missing_field_rules = {
        name: (F.col("panel") == name)
        & F.greatest(*(F.isnull(field.name) for field in fields if not field.nullable))
        for name, fields in schemas.items()
    }
    is_malformed = F.isnotnull("unreadable") | ~F.col("panel").isin(
        *SECTION_SCHEMAS
    ).eqNullSafe(True)
    if invalid := entries.filter(
        is_malformed | F.isnotnull(first_matching_rule(missing_field_rules))
    ).first():
        raise DataQualityError(
            f"Entry {invalid.sort_position} of {invalid.panel} for {invalid.trust_id} is not as declared"
        )
    return entries.drop("unreadable")


def _build_merged_schema() -> StructType:
    fields = StructType.fromDDL(
        ", ".join([_ENTRY_SCHEMA, *SECTION_SCHEMAS.values()])
    ).toNullable()
    return StructType(list({field.name: field for field in fields}.values()))


def _build_section_delimiters() -> list[str]:
    """Return the opening line of each section, followed by the page's closing line."""
    first, *rest = SECTION_SCHEMAS
    return [f'{{"{first}":[', *(f'],"{name}":[' for name in rest), "]}"]


def _build_page_lines(selections: DataFrame, entries: DataFrame) -> DataFrame:
    delimiters = selections.select(
        "trust_id",
        F.posexplode(F.lit(_build_section_delimiters())).alias("section", "text"),
    )
    separator = F.when(F.col("sort_position") > 1, ",").otherwise("")
    lines = entries.select(
        "trust_id",
        (F.array_position(F.lit(list(SECTION_SCHEMAS)), F.col("panel")) - 1).alias(
            "section"
        ),
        F.concat(separator, manifest_json(*_build_merged_schema().names)).alias("text"),
        "sort_position",
    )
    key = F.concat(tenant_folder(F.col("trust_id")), F.lit(f"/{PAGE_FILENAME}"))
    position = F.col("section") * _LINES_PER_SECTION + F.zeroifnull("sort_position")
    return to_file_lines(
        union_by_name([delimiters, lines]), key, position, F.col("text")
    )
