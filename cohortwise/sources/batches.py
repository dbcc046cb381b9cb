"""Batch files: gzipped NDJSON with one change envelope per line. Each file is accepted or rejected as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.json import is_json_object
from cohortwise.functions.rules import first_matching_rule
from cohortwise.operators.ordered import RunningAggregate, with_running_aggregates
from cohortwise.operators.sizing import as_lookup, repartition_small_input
from cohortwise.sources.text_files import CORRUPTION_COLUMN
from cohortwise.storage.objects import create_files, to_file_lines

BATCH_SUFFIX = ".ndjson.gz"
NEW = "new"
REJECTED = "rejected"
UNREADABLE = "unreadable"


def as_file_lines(lines: DataFrame, key: str = "data_file") -> DataFrame:
    """Convert batch lines to file lines for checksumming or writing. ``key`` is the file name column."""
    return to_file_lines(lines, F.col(key), F.col("line_number"), F.col("line_text"))


def write_batch_files(lines: DataFrame, root: str) -> DataFrame:
    """Write ``batch_lines`` rows back to files, preserving the original line numbers."""
    return create_files(as_file_lines(_fill_line_gaps(lines)), root)


def validate_files(lines: DataFrame) -> DataFrame:
    """Per file, count the non-empty lines and those that are not a strict JSON object, and report any corruption."""
    corruption_error = (
        F.col(CORRUPTION_COLUMN)
        if CORRUPTION_COLUMN in lines.columns
        else F.lit(None).cast("string")
    )
    is_non_empty = F.col("line_text") != ""
    bad_line_number = F.when(
        is_non_empty & ~is_json_object("line_text"), F.col("line_number")
    )
    return (
        repartition_small_input(lines)
        .select(
            "data_file",
            is_non_empty.alias("filled"),
            bad_line_number.alias("bad_line"),
            corruption_error.alias(CORRUPTION_COLUMN),
        )
        .groupBy("data_file")
        .agg(
            F.count_if("filled").alias("line_count"),
            F.count("bad_line").alias("bad_line_count"),
            F.min("bad_line").alias("first_bad_line"),
            F.max(CORRUPTION_COLUMN).alias(CORRUPTION_COLUMN),
        )
    )


def with_loaded_flag(files: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``was_loaded``, which is true if the ``data_file`` appears as a ``source_file`` in the history."""
    loaded_files = history.select(
        F.col("source_file").alias("data_file"), F.lit(True).alias("was_loaded")
    ).distinct()
    return files.join(loaded_files, "data_file", "left").fillna({"was_loaded": False})


def triage_files(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Classify each landed file for automatic ingestion.

    ``status`` is ``ignored`` if the name lacks the batch suffix, ``already_loaded`` if the name is in the history,
    ``unreadable`` if the archive is corrupt, ``rejected`` if any non-empty line is not a strict JSON object, and
    ``new`` otherwise.
    """
    status = first_matching_rule(
        {
            "ignored": ~F.col("data_file").endswith(BATCH_SUFFIX),
            "already_loaded": F.col("was_loaded"),
            UNREADABLE: F.isnotnull(CORRUPTION_COLUMN),
            REJECTED: F.col("bad_line_count") > 0,
        },
        otherwise=NEW,
    )
    return with_loaded_flag(validate_files(lines), history).select(
        "data_file",
        status.alias("status"),
        "line_count",
        "bad_line_count",
        "first_bad_line",
        CORRUPTION_COLUMN,
    )


def as_deliveries(lines: DataFrame, loads: DataFrame) -> DataFrame:
    """Convert the non-empty lines of the files in ``loads`` to raw history rows tagged with their ``load_run_id``."""
    return (
        lines.filter(F.col("line_text") != "")
        .join(as_lookup(loads.select("data_file", "load_run_id")), "data_file")
        .select(
            F.col("line_text").alias("envelope"),
            F.col("data_file").alias("source_file"),
            F.col("line_number").alias("source_file_row_number"),
            F.col("landed_at").alias("loaded_at"),
            "load_run_id",
        )
    )


def as_per_file_deliveries(
    lines: DataFrame, files: DataFrame, run_prefix: str
) -> DataFrame:
    """Build raw history rows with one load run per file, identified by ``run_prefix`` plus the file name."""
    return as_deliveries(
        lines, files.withColumn("load_run_id", F.concat(F.lit(run_prefix), "data_file"))
    )


def _fill_line_gaps(lines: DataFrame) -> DataFrame:
    """Pad gaps in each file's line numbers with empty lines."""
    line_number = F.col("line_number")
    files = lines.groupBy("data_file").agg(
        (F.max(line_number) > F.count("*")).alias("has_gap")
    )
    if files.filter("has_gap").isEmpty():
        return lines
    line_numbers = lines.select("data_file", "line_number")
    line_numbers = with_running_aggregates(
        line_numbers,
        ["data_file"],
        ["line_number"],
        line_before=RunningAggregate.greatest(line_number),
    )
    gap_size = (line_number - F.zeroifnull("line_before") - 1).cast("int")
    padding_lines = line_numbers.filter(gap_size > 0).select(
        "data_file",
        (line_number - 1).alias("line_number"),
        F.repeat(F.lit("\n"), gap_size - 1).alias("line_text"),
    )
    return lines.unionByName(padding_lines, allowMissingColumns=True)
