"""Projections that guarantee single evaluation or enforce a schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cohortwise.errors import DataQualityError


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Predicate pushdown inlines a regular projection into every filter that references it, which would parse the same
    JSON repeatedly. A generator acts as an optimization barrier, and a single-row generator has negligible overhead.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def enforce_schema(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Select the columns of a DDL schema and validate their types and nullability.

    A missing column or type mismatch fails immediately. A null in a ``not null`` column fails when it is evaluated.
    """
    schema = StructType.fromDDL(schema_ddl)
    actual_types = dict(df.dtypes)
    invalid_cols = [
        field.name
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if invalid_cols:
        raise DataQualityError(
            f"Columns missing or not of their declared type: {', '.join(invalid_cols)}"
        )
    return df.select(*map(_enforce_not_null, schema))


def _enforce_not_null(field: StructField) -> Column:
    if field.nullable:
        return F.col(field.name)
    return F.coalesce(
        field.name, F.raise_error(f"Required column {field.name} is null")
    ).alias(field.name)
