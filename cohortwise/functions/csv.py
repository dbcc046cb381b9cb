"""Column expressions for parsing and formatting RFC 4180 CSV records.

Spark's CSV reader pads or truncates records to fit the schema, and its writer does not protect against
formula injection. Validation needs the actual field count, and exports need formulas escaped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

# Matches one field and its trailing comma. Possessive quantifiers avoid a stack overflow on very long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_record(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Call :func:`unquoted` on the fields you need."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN))


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def to_safe_csv_record(fields: Iterable[StructField]) -> Column:
    """Format the given columns as a CSV record, escaping cells to prevent formula injection."""
    return F.concat_ws(
        ",", F.transform(F.array(*map(_format_cell, fields)), _escape_cell)
    )


def _format_cell(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, DoubleType):
        value = F.regexp_replace(
            value.cast("decimal(20,4)").cast("string"), r"\.?0+\z", ""
        )
    return F.coalesce(value.cast("string"), F.lit(""))


def _escape_cell(text: Column) -> Column:
    escaped = F.when(text.rlike(r"\A[=+@-]"), F.concat(F.lit("'"), text)).otherwise(
        text
    )
    quoted = F.concat(
        F.lit('"'), F.replace(escaped, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(escaped)
