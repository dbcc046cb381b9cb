"""Wide CSV exports of the questionnaire: two header records, then one record per respondent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cohortwise.functions.csv import split_record, unquoted
from cohortwise.functions.rules import first_matching_rule
from cohortwise.functions.text import empty_to_null, snake_case, trimmed
from cohortwise.operators.ordered import RunningAggregate, with_running_aggregates
from cohortwise.operators.projection import with_columns_evaluated_once
from cohortwise.operators.sizing import as_lookup, repartition_small_input
from cohortwise.operators.skew import join_lookup
from cohortwise.sources.text_files import with_line_numbers, scan_text
from cohortwise.storage.objects import to_file_lines, summarise_files

# Export layout: the field count and the positions of the respondent metadata fields.
EXPECTED_FIELD_COUNT = 569
HEADER_RECORD_COUNT = 2
FORM_NUMBER = 1
CLASSIFICATION = 2
LOCAL_AUTHORITY = 3
YEAR_GROUP = 4
RECORD_TERMINATOR = "\r\n"
BYTE_ORDER_MARK = "\ufeff"


def read_export_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the CSV files under ``root`` into the ``survey_exports`` schema.

    Spark's multi-line CSV reader uses a single task per file. This reader keeps files splittable by treating a
    line as a continuation of the previous record if an odd number of quotes precede it.
    """
    lines = with_line_numbers(
        scan_text(spark.read, root, "*.csv", RECORD_TERMINATOR), root
    )
    line_text = F.col("line_text")
    window_keys = (["data_file"], ["line_number"])
    quote_count = F.octet_length(line_text) - F.octet_length(
        F.replace(line_text, F.lit('"'))
    )
    lines = with_running_aggregates(
        lines, *window_keys, quotes_before=RunningAggregate.total(quote_count)
    )
    ends_record = ((F.col("quotes_before") + quote_count) % 2 == 0).cast("int")
    lines = with_running_aggregates(
        lines, *window_keys, records_before=RunningAggregate.total(ends_record)
    )
    record_lines = F.sort_array(
        F.collect_list(F.struct("line_number", "line_text"))
    ).line_text
    records = lines.groupBy("data_file", "records_before").agg(
        F.array_join(record_lines, RECORD_TERMINATOR).alias("record")
    )

    # The scan strips the byte-order mark (BOM), but the checksum includes it. Detect it by comparing the file size
    # with the total size of its lines.
    extra_bytes = F.max("file_bytes") - F.sum(
        F.octet_length(line_text) + len(RECORD_TERMINATOR)
    )
    bom_flags = lines.groupBy("data_file").agg((extra_bytes > 0).alias("has_mark"))
    bom_prefix = F.when(
        F.col("has_mark") & (F.col("records_before") == 0), BYTE_ORDER_MARK
    ).otherwise("")
    return records.join(as_lookup(bom_flags), "data_file").select(
        F.col("data_file").alias("export_file"),
        (F.col("records_before") + 1).alias("record_number"),
        F.concat(bom_prefix, "record").alias("csv_record"),
    )


def with_fields(records: DataFrame) -> DataFrame:
    """Replace ``csv_record`` with a ``fields`` array, for use with :func:`get_field`."""
    record = F.col("csv_record")
    has_bom = (F.col("record_number") == 1) & record.startswith(BYTE_ORDER_MARK)
    fields = split_record(F.when(has_bom, F.substr(record, F.lit(2))).otherwise(record))
    return with_columns_evaluated_once(
        repartition_small_input(records), fields=fields
    ).drop("csv_record")


def get_field(position: Column | int, fields_column: str = "fields") -> Column:
    """Return the trimmed field at a zero-based position, or an empty string if the record is too short."""
    return F.coalesce(trimmed(unquoted(F.get(fields_column, position))), F.lit(""))


def as_file_lines(records: DataFrame) -> DataFrame:
    """Convert export records to file lines for checksumming."""
    return to_file_lines(
        records,
        F.col("export_file"),
        F.col("record_number"),
        F.col("csv_record"),
        RECORD_TERMINATOR,
    )


def explode_non_empty_cells(records: DataFrame) -> DataFrame:
    """Return one row per non-empty field, with its untrimmed value and its record's field count."""
    return (
        with_fields(records)
        .withColumn("field_count", F.size("fields"))
        .select("*", F.posexplode("fields").alias("field_position", "cell"))
        .filter(~F.col("cell").isin("", '""'))
        .select(
            "export_file",
            "record_number",
            "field_position",
            unquoted(F.col("cell")).alias("cell_value"),
            "field_count",
        )
    )


def validate_exports(records: DataFrame, register: DataFrame) -> DataFrame:
    """Validate each export against its register entry. ``status`` is the first failed check, or ``ok``.

    Questions are looked up by position, so any deviation from the registered file could silently swap answers. An
    export must therefore be registered and present, match the expected checksum and record count, have the expected
    field count in every record, have a unique form number per response, and come from a single local authority.
    """
    is_response = F.col("record_number") > HEADER_RECORD_COUNT
    record_metadata = with_fields(records).select(
        "export_file",
        "record_number",
        (F.size("fields") != EXPECTED_FIELD_COUNT).alias("wrong_width"),
        F.when(is_response, empty_to_null(get_field(FORM_NUMBER))).alias("form_number"),
        F.when(is_response, get_field(LOCAL_AUTHORITY)).alias("authority"),
    )
    enriched_records = join_lookup(
        record_metadata,
        register.select("export_file", "local_authority"),
        ["export_file"],
        "record_number",
    )
    export_stats = enriched_records.groupBy("export_file").agg(
        F.count("*").alias("record_count"),
        F.count_if(is_response).alias("response_count"),
        F.count_if("wrong_width").alias("wrong_width_records"),
        F.count_distinct("form_number").alias("distinct_ids"),
        F.count_if(F.col("authority") != F.col("local_authority")).alias(
            "foreign_responses"
        ),
    )
    checksums = summarise_files(as_file_lines(records)).select(
        F.col("key").alias("export_file"), "sha256"
    )
    failure_rules = {
        "unregistered": F.isnull("file_sha256"),
        "missing": F.isnull("record_count"),
        "checksum": F.col("sha256") != F.col("file_sha256"),
        "row_count": F.col("record_count") - HEADER_RECORD_COUNT
        != F.col("expected_responses"),
        "width": F.col("wrong_width_records") > 0,
        "ids": F.col("distinct_ids") != F.col("response_count"),
        "authority": F.col("foreign_responses") > 0,
    }
    return (
        export_stats.join(checksums, "export_file")
        .join(register, "export_file", "full")
        .select(
            "export_file",
            first_matching_rule(failure_rules, otherwise="ok").alias("status"),
            *(
                F.zeroifnull(c).alias(c)
                for c in ("response_count", "wrong_width_records", "distinct_ids")
            ),
            F.when(F.isnotnull("file_sha256"), F.zeroifnull("foreign_responses")).alias(
                "foreign_responses"
            ),
            "file_sha256",
        )
    )


def filter_accepted_exports(validation_results: DataFrame) -> DataFrame:
    """Return the name and checksum of each export that passed validation."""
    return validation_results.filter(F.col("status") == "ok").select(
        "export_file", "file_sha256"
    )


def extract_responses(records: DataFrame, exports: DataFrame) -> DataFrame:
    """Split the response records into fields and inner-join them to the given exports."""
    responses = with_fields(
        records.filter(F.col("record_number") > HEADER_RECORD_COUNT)
    )
    return responses.join(as_lookup(exports), "export_file")


def header_dictionary(records: DataFrame) -> DataFrame:
    """Derive a normalised name for every field from the two header records.

    A broad label appears only on the first field of its group, so it is forward-filled. Each window spans only
    the fields of a single record, regardless of the export's size.
    """
    record_number = F.col("record_number")
    headers = (
        with_fields(records.filter(record_number <= HEADER_RECORD_COUNT))
        .groupBy("export_file")
        .agg(
            F.first(
                F.when(record_number == 1, F.col("fields")), ignorenulls=True
            ).alias("broad_fields"),
            F.first(
                F.when(record_number == 2, F.col("fields")), ignorenulls=True
            ).alias("item_fields"),
        )
    )
    cell = unquoted(F.col("cell"))
    explicit_label = F.when(~cell.startswith("Unnamed:"), empty_to_null(trimmed(cell)))
    labelled_fields = (
        headers.select(
            "*", F.posexplode("broad_fields").alias("field_position", "cell")
        )
        .select(
            "export_file",
            "field_position",
            explicit_label.alias("broad_label"),
            get_field(F.col("field_position"), "item_fields").alias("item_label"),
        )
        .withColumn(
            "broad_label",
            F.last("broad_label", ignorenulls=True).over(
                _field_position_window("export_file")
            ),
        )
        .withColumn("name", snake_case(F.concat_ws(" ", "broad_label", "item_label")))
    )
    name = F.col("name")
    occurrence = F.row_number().over(_field_position_window("export_file", "name"))
    return (
        labelled_fields.withColumn(
            "name",
            F.when(
                name == "", F.format_string("column_%d", "field_position")
            ).otherwise(name),
        )
        .withColumn(
            "normalized_field_name",
            F.concat_ws("_", name, F.when(occurrence > 1, occurrence)),
        )
        .drop("name")
    )


def profile_columns(responses: DataFrame) -> DataFrame:
    """Profile the completeness and cardinality of every field, without returning any cell values.

    Responses must have the same field count. Most fields are checkboxes that pupils skipped due to survey routing;
    the profile shows which are worth curating. Cells are aggregated before trimming, so that the blank majority is
    reduced on the map side.
    """
    value = F.col("value")
    occurrences = F.col("occurrences")
    value_counts = (
        responses.select(F.posexplode("fields").alias("field_position", "cell"))
        .groupBy("field_position", "cell")
        .agg(F.count("*").alias("occurrences"))
        .groupBy("field_position", trimmed(unquoted(F.col("cell"))).alias("value"))
        .agg(F.sum(occurrences).alias("occurrences"))
    )
    non_empty_count = F.when(value != "", occurrences).otherwise(0)
    return value_counts.groupBy("field_position").agg(
        F.sum(non_empty_count).alias("filled_count"),
        F.sum(occurrences - non_empty_count).alias("blank_count"),
        F.count_if(value != "").alias("distinct_values"),
        F.max(F.length(value)).alias("longest_value"),
        F.max(non_empty_count).alias("top_value_count"),
    )


def _field_position_window(*partition_columns: str) -> WindowSpec:
    return Window.partitionBy(*partition_columns).orderBy("field_position")
