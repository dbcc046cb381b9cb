"""Helpers for building small synthetic inputs and collecting results."""

from __future__ import annotations

import csv
import gzip
import hashlib
import io
import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.sources.exports import EXPECTED_FIELD_COUNT
from cohortwise.sources.tables import SCHEMAS

BAD, FINE = "Very often", "Not once"
QUESTIONS = [
    (
        "feels_low",
        "Low spirits",
        "mood",
        "Mood",
        "often",
        "higher_is_worse",
        'A "note", with\na break',
        293,
    ),
    (
        "feels_on_edge",
        "On edge",
        "mood",
        "Mood",
        "often",
        "higher_is_worse",
        "- Starts with a hyphen",
        294,
    ),
    (
        "meal_choice",
        "Weak meals",
        "meals",
        "Canteen",
        "marks",
        "higher_is_worse",
        "",
        530,
    ),
]
SCALES = [
    ("often", FINE, 1, False),
    ("often", BAD, 2, True),
    ("marks", "Weak", 1, True),
    ("marks", "Decent", 2, False),
]


def day(offset: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def create_arrow_table(rows, schema: str) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    return create_df(spark, rows, SCHEMAS[name])


def make_envelope(
    event: str, document: str, version=1, *, head: dict | None = None, **payload
) -> str:
    """Build an upsert envelope with one non-adverse answer. ``head`` and ``payload`` override the defaults."""
    default_payload = {
        "trust_id": "north",
        "school_id": "school_001",
        "school_classification": "Junior",
        "year_group": "year_5",
        "survey_period": "2025_spring",
        "submitted_at": "2025-01-01T09:00:00Z",
        "answers": {"feels_low": FINE},
    }
    fields = {
        "event_id": event,
        "collection": "survey_submissions",
        "document_id": document,
        "operation": "upsert",
        "source_version": version,
        "source_updated_at": "2025-01-01T10:00:00Z",
        "batch_id": "batch_1",
        "region": "uk",
        "payload": default_payload | payload,
    }
    return json.dumps(fields | (head or {}))


def make_delete_envelope(event: str, document: str, version: int) -> str:
    return make_envelope(
        event,
        document,
        version,
        head={"operation": "delete", "payload": {"trust_id": "north"}},
    )


def make_cohort_envelopes(
    name: str,
    size: int,
    adverse: int = 0,
    missing: int = 0,
    question="feels_low",
    **payload,
) -> list[str]:
    """Build envelopes for a cohort of single-question submissions."""
    answers = [BAD] * adverse + [None] * missing + [FINE] * (size - adverse - missing)
    return [
        make_envelope(
            f"e{name}{n}", f"{name}{n}", answers={question: answer}, **payload
        )
        for n, answer in enumerate(answers)
    ]


def create_deliveries_df(
    spark: SparkSession, envelopes, load_day: float = 0
) -> DataFrame:
    """Create a ``raw_deliveries`` DataFrame for a single file loaded on the given day."""
    rows = [
        (text, f"day_{load_day}.ndjson.gz", n, day(load_day), None)
        for n, text in enumerate(envelopes, 1)
    ]
    return table(spark, "raw_deliveries", rows)


def batch_lines(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    rows = [
        (name, n, line, day(0))
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return table(spark, "batch_lines", rows)


def make_manifest_row(
    name: str, batch_id: str, data_file: str, lines: list[str], /, **overrides
) -> tuple:
    """Build a ``batch_manifests`` row with the checksum and row count of ``lines``, then apply ``overrides``."""
    defaults = {
        "manifest_file": name,
        "batch_id": batch_id,
        "schema_version": "1.0.0",
        "data_file": data_file,
        "data_file_sha256": sha256(lines),
        "row_count": len(lines),
        "landing_key": None,
        "uploaded_at": day(0),
    }
    return tuple((defaults | overrides).values())


def csv_record(values_by_position: dict[int, str]) -> str:
    """Build a full-width CSV export record that is blank except at the given positions."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        values_by_position.get(position, "") for position in range(EXPECTED_FIELD_COUNT)
    )
    return buffer.getvalue().removesuffix("\r\n")


def make_export_lines(*responses: str) -> list[str]:
    return [
        "\ufeff" + csv_record({1: "About you", 2: "Unnamed: 2"}),
        csv_record({1: "Form", 2: "School"}),
        *responses,
    ]


def make_response_record(form_id: str, authority: str = "Vale") -> str:
    return csv_record(
        {
            1: form_id,
            2: " Upper ",
            3: authority,
            4: "Année 7",
            293: BAD,
            568: 'private "text"\r\nhere',
        }
    )


def sha256(lines, line_ending: str = "\n") -> str:
    return hashlib.sha256(
        "".join(line + line_ending for line in lines).encode()
    ).hexdigest()


def write_gzip(path: Path, lines) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))


def read_gzip(path: Path) -> list[str]:
    return gzip.decompress(path.read_bytes()).decode().split("\n")[:-1]


def snapshot_directory(root: Path) -> dict[str, tuple[bytes, int]]:
    files = (path for path in root.rglob("*") if path.is_file())
    return {
        str(path.relative_to(root)): (path.read_bytes(), path.stat().st_mtime_ns)
        for path in files
    }


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(
        tuple(row.values())
        for row in df.select(*(columns or df.columns)).toArrow().to_pylist()
    )


def collect_by_key(df: DataFrame, key_column: str, *value_columns: str) -> dict:
    """Map each key to its value, or to a tuple for multiple value columns. Keys must be unique."""
    rows = list(collect_multiset(df, key_column, *value_columns).elements())
    values_by_key = {
        row[0]: row[1] if len(value_columns) == 1 else row[1:] for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key_column} is not unique"
    return values_by_key
