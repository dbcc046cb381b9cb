"""CSV I/O for manually maintained reference tables, such as the question catalogue and the answer scales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.sources.tables import SCHEMAS

CATALOG_TABLES = ("indicator_catalog", "answer_scales")

# RFC 4180 with whitespace preserved. These tables do not allow nulls, so an empty cell is read as an empty string.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_catalog_csv(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a reference table with its declared schema, failing on a header or type mismatch."""
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return (
        spark.read.schema(SCHEMAS[table_name])
        .options(**_CSV_OPTIONS, **strict_options)
        .csv(path)
        .fillna("")
    )


def write_catalog_csv(df: DataFrame, path: str) -> None:
    """Write a reference table as CSV that round-trips through :func:`read_catalog_csv`."""
    df.write.options(**_CSV_OPTIONS, quoteAll=True).csv(path)
