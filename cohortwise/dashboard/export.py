"""Export privacy-protected trends as CSV files that are safe to open in a spreadsheet.

Exports use one folder per trust and one file per question and selection. Re-exporting replaces the file
atomically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.dashboard.panels import join_selections_to_mart, with_selection_id
from cohortwise.functions.csv import to_safe_csv_record
from cohortwise.models.privacy import tenant_folder
from cohortwise.operators.ordered import with_row_number
from cohortwise.operators.sizing import as_lookup
from cohortwise.storage.objects import to_file_lines, replace_files
from cohortwise.storage.scratch import staged

RECORD_TERMINATOR = "\r\n"
# Export columns, in output order.
EXPORT_COLUMNS = (
    "school_id",
    "school_classification",
    "survey_period",
    "category_code",
    "question_code",
    "indicator_label",
    "eligible_submission_count",
    "answered_response_count",
    "missing_response_count",
    "is_suppressed",
    "adverse_response_count",
    "adverse_response_rate",
    "previous_adverse_response_rate",
    "period_change_pp",
    "trust_adverse_response_rate",
    "trust_gap_pp",
    "coverage_status",
    "movement_status",
    "interpretation_note",
)


def write_exports(indicators: DataFrame, folder: str) -> DataFrame:
    """Write a file for every trust and question in the given mart rows, and return the records written."""
    with_path = indicators.withColumn(
        "file", F.concat_ws("/", tenant_folder(F.col("trust_id")), _download_filename())
    )
    records = staged(_number_records(_to_csv_records(with_path), ["file", "trust_id"]))
    _write(records, folder)
    return records.drop("file")


def export_selections(
    resolved: DataFrame, indicators: DataFrame, folder: str
) -> DataFrame:
    """Export the selected trend for each accepted request, and return every request with its ``file`` metadata.

    ``resolved`` is the output of ``resolve_requests``. Rejected requests keep their ``outcome`` and get no file.
    Requests for the same selection share a file. An empty selection produces a header and a blank line.
    """
    filename = F.when(F.col("outcome") == "ok", _download_filename())
    file_path = F.concat(
        tenant_folder(F.col("trust_id")),
        F.lit("/"),
        "selection_id",
        F.lit("/"),
        filename,
    )
    requests = staged(
        with_selection_id(resolved).withColumns(
            {"download_name": filename, "file": file_path}
        )
    )
    selections = (
        requests.filter(F.isnotnull("file"))
        .withColumn("selection_id", F.col("file"))
        .drop("request_id")
    )

    matched = join_selections_to_mart(
        selections.distinct(), _build_positioned_records(indicators), "question_code"
    )
    position = F.when(F.isnull("chosen_school"), F.col("place_in_trust")).otherwise(
        F.col("place_in_school")
    )
    rows = staged(
        matched.select(
            F.col("selection_id").alias("file"),
            position.alias("record_number"),
            "csv_record",
        )
    )
    row_stats = rows.groupBy("file").agg(
        F.count("*").alias("row_count"),
        F.sum(F.octet_length("csv_record") + len(RECORD_TERMINATOR)).alias("row_bytes"),
    )
    header = F.concat(
        F.lit(",".join(EXPORT_COLUMNS)),
        F.when(F.isnull("row_count"), RECORD_TERMINATOR).otherwise(""),
    )
    header_rows = (
        selections.select("file")
        .distinct()
        .join(row_stats.hint("merge"), "file", "left")
    )
    header_rows = staged(
        header_rows.withColumns({"record_number": F.lit(0), "csv_record": header})
    )
    byte_count = (
        F.octet_length("csv_record")
        + len(RECORD_TERMINATOR)
        + F.zeroifnull("row_bytes")
    )
    sizes = header_rows.select(
        "file",
        F.zeroifnull("row_count").alias("row_count"),
        byte_count.alias("byte_count"),
    )
    written = _write(rows.union(header_rows.select(*rows.columns)), folder)
    file_metadata = sizes.hint("merge").join(
        written.selectExpr("key as file", "sha256 as file_sha256"), "file"
    )
    results = requests.join(as_lookup(file_metadata), "file", "left")
    return results.select(
        "request_id",
        "trust_id",
        "outcome",
        "download_name",
        *file_metadata.columns[1:],
        "file",
    )


def _download_filename() -> Column:
    return F.concat(F.lit("survey-"), "question_code", F.lit(".csv"))


def _to_csv_records(indicators: DataFrame) -> DataFrame:
    record = to_safe_csv_record(indicators.schema[name] for name in EXPORT_COLUMNS)
    return indicators.select(
        "file", "trust_id", "survey_period", "school_id", record.alias("record")
    )


def _build_positioned_records(indicators: DataFrame) -> DataFrame:
    """Convert each mart row to a CSV record with its sort positions in trust-level and school-level exports.

    Filtering by period range preserves relative order, so records are sorted once rather than per selection.
    """
    record = to_safe_csv_record(indicators.schema[name] for name in EXPORT_COLUMNS)
    rows = indicators.select(
        "trust_id",
        "question_code",
        "survey_period",
        "school_id",
        record.alias("csv_record"),
    )
    rows = with_row_number(
        rows,
        ["trust_id", "question_code"],
        ["survey_period", "school_id"],
        "place_in_trust",
    )
    school_window = Window.partitionBy(
        "trust_id", "question_code", "school_id"
    ).orderBy("survey_period")
    return staged(
        rows.withColumn("place_in_school", F.row_number().over(school_window))
    )


def _number_records(records: DataFrame, file_keys: list[str]) -> DataFrame:
    """Number each file's records by period and school, and prepend a header."""
    rows = with_row_number(records, file_keys, ["survey_period", "school_id"])
    position = F.col("sort_position").cast("bigint")
    record = F.struct(
        (position + 1).alias("record_number"),
        F.coalesce("record", F.lit("")).alias("csv_record"),
    )
    header = F.struct(
        position.alias("record_number"),
        F.lit(",".join(EXPORT_COLUMNS)).alias("csv_record"),
    )
    return rows.select(
        *file_keys,
        F.inline(
            F.when(position == 1, F.array(header, record)).otherwise(F.array(record))
        ),
    )


def _write(records: DataFrame, folder: str) -> DataFrame:
    lines = to_file_lines(
        records,
        F.col("file"),
        F.col("record_number"),
        F.col("csv_record"),
        RECORD_TERMINATOR,
    )
    return replace_files(lines, folder)
