"""Landing zone layout: ``region=R/collection=C/date=D/batch_id=B/`` contains a batch and its manifest."""

from __future__ import annotations

from datetime import date
from os.path import commonprefix

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.json import parse_json_object
from cohortwise.models.changes import UPSERT, WITHDRAWAL
from cohortwise.sources.text_files import (
    BINARY_FILE_SCHEMA,
    CORRUPTION_COLUMN,
    select_file_metadata,
    unpack_lines,
)

# Naming conventions shared by producers and loaders.
REGION = "uk"
COLLECTION = "survey_submissions"
DATA_FILE_NAME = "submissions.ndjson.gz"
PART_FILE_TEMPLATE = "submissions-%s.ndjson.gz"
MANIFEST_FILE_NAME = "manifest.json"
PARTITION_VALUE_PATTERN = "[a-z0-9_-]+"

_PARTITION_COLUMNS = ("region", "collection", "date", "batch_id")


def batch_folder(
    region: Column, collection: Column, landing_date: Column, batch_id: Column
) -> Column:
    """Return the batch's partition path relative to the landing root, or null if any partition value is null."""
    parts = (
        "region=",
        region,
        "/collection=",
        collection,
        "/date=",
        landing_date,
        "/batch_id=",
        batch_id,
    )
    return F.concat(*map(F.lit, parts))


def read_landing_date_range(
    spark: SparkSession, root: str, start_date: date, end_date: date
) -> DataFrame:
    """Read batch lines and their partition values for an inclusive range of landing dates.

    A batch is a single file or several part files. The dates' common prefix narrows the file listing, and partition
    pruning skips the remaining out-of-range dates. A corrupt file within the range fails the read.
    """
    date_bounds = start_date.isoformat(), end_date.isoformat()
    partition_glob = f"{root}/region=?*/collection=?*/date={commonprefix(date_bounds)[:9]}?*/batch_id=?*"
    partition_schema = ", ".join(f"{name} string" for name in _PARTITION_COLUMNS)
    try:
        reader = (
            spark.read.format("binaryFile")
            .schema(f"{BINARY_FILE_SCHEMA}, {partition_schema}")
            .option("basePath", root)
        )
        files = select_file_metadata(
            reader.load(
                f"{partition_glob}/{{{DATA_FILE_NAME},{PART_FILE_TEMPLATE % '*'}}}"
            ),
            root,
            *_PARTITION_COLUMNS,
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        files = spark.createDataFrame(
            [], f"path string, data_file string, {partition_schema}"
        )
    corruption_error = F.raise_error(F.concat_ws(": ", "data_file", CORRUPTION_COLUMN))
    line_text = (
        F.when(F.isnull(CORRUPTION_COLUMN), F.col("line_text"))
        .otherwise(corruption_error)
        .alias("line_text")
    )
    lines = unpack_lines(
        files.filter(F.col("date").between(*date_bounds)), root
    ).select(line_text, *_PARTITION_COLUMNS)
    return lines.withColumnsRenamed(
        {"collection": "collection_name", "date": "landing_date"}
    )


def count_operations(landed_lines: DataFrame) -> DataFrame:
    """Count the non-empty lines, upserts and withdrawals per landed batch. Malformed lines count only as lines."""
    batch_keys = ("region", "collection_name", "landing_date", "batch_id")
    operation = parse_json_object("line_text", "operation string").operation
    return (
        landed_lines.select(
            *batch_keys,
            (F.col("line_text") != "").alias("filled"),
            operation.alias("operation"),
        )
        .groupBy(*batch_keys)
        .agg(
            F.count_if("filled").alias("line_count"),
            F.count_if(F.col("operation") == UPSERT).alias("upsert_lines"),
            F.count_if(F.col("operation") == WITHDRAWAL).alias("delete_lines"),
        )
    )
