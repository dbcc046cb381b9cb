"""Generate small versions of all input tables with nulls, ties, duplicates, hot keys and malformed text.

All data is synthetic, including the corrupted lines and the malicious filter values.
"""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from cohortwise.sources.tables import SCHEMAS, table_path
from tests.rows import (
    BAD,
    FINE,
    QUESTIONS,
    SCALES,
    create_arrow_table,
    csv_record,
    day,
    make_manifest_row,
    sha256,
)

ABSENT = object()
TODAY = 212

CATALOGUE = [
    *QUESTIONS,
    (
        "has_fun",
        "=Little fun",
        "mood",
        "Mood",
        "seldom",
        "higher_is_better",
        "@note",
        295,
    ),
    (
        "no_scale",
        "Has no scale",
        "meals",
        "Canteen",
        "unknown",
        "higher_is_worse",
        "",
        900,
    ),
]
ANSWER_SCALES = [
    *SCALES,
    ("seldom", FINE, 1, True),
    ("seldom", BAD, 2, False),
    ("unused", "Élevé", 1, True),
]

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_NAMES = [None, ABSENT, "", " ", 7, "a/../b", "\uff5e", "\U0001f3eb"]
EDGE_CASE_PERIODS = [
    None,
    "",
    "pilot",
    "2024_Spring",
    "2025_summer_b",
    "_autumn",
    "99999999999_winter",
    "2024",
]
EDGE_CASE_ANSWERS = [
    None,
    None,
    ABSENT,
    "null",
    "NULL",
    "",
    BAD.upper(),
    f"{BAD} ",
    3,
    2.5,
    True,
    [BAD],
    {"a": None},
]
EDGE_CASE_TIMESTAMPS = [
    None,
    ABSENT,
    "2025-02-30T00:00:00Z",
    "2025-01-01",
    5,
    "2025-01-01T23:30:00-02:00",
    "2025-01-01T10:00:00",
]
MALFORMED_LINES = [
    "[]",
    "null",
    " ",
    "text",
    '{"event_id": "cut',
    '{"a": 1, "a": 1}',
    "{} {}",
    '{"x": [{"b":1,"b":2}]}',
]
WAREHOUSES = ["LOAD_WH", "APP_WH", "app_wh", "OTHER_WH"]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    rng = Random(seed)
    files = _generate_batch_files(rng)
    exports = _generate_exports(rng)
    tables = {
        "indicator_catalog": CATALOGUE,
        "answer_scales": ANSWER_SCALES,
        "raw_deliveries": _generate_raw_deliveries(rng),
        "batch_lines": _generate_batch_lines(rng, files),
        "batch_manifests": _generate_manifests(rng, files),
        "survey_exports": [
            (name, n, text)
            for name, records in exports.items()
            for n, text in enumerate(records, 1)
        ],
        "export_register": _build_export_register(exports),
        "load_runs": [_random_load_run(rng, i) for i in range(60)],
        "copy_history": [_random_copy_history_row(rng) for _ in range(80)] * 2,
        "query_history": [_random_query_history_row(rng, i) for i in range(200)],
        "warehouse_metering": _generate_metering_rows(rng),
        "dashboard_requests": [_random_request(rng, i) for i in range(200)],
    }
    write_tables(
        output_dir, {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            table_path(str(output_dir), name),
        )


def _choose_with_edge_cases(
    rng: Random, typical_values: list, edge_cases: list, edge_case_rate: float = 0.06
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _drop_absent_fields(**fields) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}


def _random_timestamp(rng: Random):
    """Return a random timestamp, often exactly at the start of a build or reporting window."""
    return day(
        rng.choice(
            [
                -400,
                -122,
                20,
                73,
                150,
                TODAY - 30,
                TODAY - 14,
                TODAY - 7,
                TODAY - 1,
                TODAY - 0.01,
                213,
            ]
        )
    )


def _random_file_name(rng: Random) -> str:
    return f"batch_{rng.choice([0, rng.randrange(14), rng.randrange(14)])}.ndjson.gz"


def _random_payload(rng: Random) -> dict:
    common_answers = {
        code: _choose_with_edge_cases(rng, [BAD, FINE], EDGE_CASE_ANSWERS, 0.25)
        for code in ("feels_low", "feels_on_edge", "has_fun")
    }
    rare_answers = {
        code: _choose_with_edge_cases(rng, [ABSENT], ["Weak", None, BAD], 0.3)
        for code in ("meal_choice", "no_scale", "feels_x")
    }
    return _drop_absent_fields(
        trust_id=_choose_with_edge_cases(
            rng, ["trust_north"] * 5 + ["Trust_North"], EDGE_CASE_NAMES
        ),
        school_id=_choose_with_edge_cases(
            rng,
            ["school_001"] * 4 + ["school_002"] * 2 + ["school_003"],
            EDGE_CASE_NAMES,
        ),
        school_classification=_choose_with_edge_cases(
            rng, ["Junior"], [None, "junior", '-"Upper", 16+'], 0.02
        ),
        year_group=_choose_with_edge_cases(rng, ["year_5", "year_6"], EDGE_CASE_NAMES),
        survey_period=_choose_with_edge_cases(
            rng, ["2024_spring", "2024_autumn", "2025_summer"], EDGE_CASE_PERIODS
        ),
        submitted_at=_choose_with_edge_cases(
            rng, ["2025-01-01T09:00:00.123Z"], EDGE_CASE_TIMESTAMPS, 0.03
        ),
        answers=_choose_with_edge_cases(
            rng,
            [_drop_absent_fields(**common_answers, **rare_answers)],
            [None, ABSENT, {}, [], "", 1],
            0.03,
        ),
    )


def _random_envelope(rng: Random, batch_id: str) -> str:
    def choose(*typical_values, edge_cases):
        return _choose_with_edge_cases(rng, list(typical_values), edge_cases, 0.02)

    fields = _drop_absent_fields(
        event_id=choose(
            *[f"e{rng.randrange(2500)}"] * 9, "hot", edge_cases=EDGE_CASE_NAMES
        ),
        document_id=choose(
            *[f"d{rng.randrange(900)}"] * 9, "hot", edge_cases=EDGE_CASE_NAMES
        ),
        operation=choose(*["upsert"] * 12, "delete", edge_cases=[None, "UPSERT", 1]),
        source_version=choose(
            1, 1, "2", 9, 10, edge_cases=[None, -1, 2**63 - 1, 2**63, 1.5, "", True]
        ),
        source_updated_at=choose(
            "2025-07-01T00:00:00Z",
            "2025-07-31T00:30:00+01:00",
            edge_cases=EDGE_CASE_TIMESTAMPS,
        ),
        extracted_at=choose(ABSENT, edge_cases=EDGE_CASE_TIMESTAMPS),
        batch_id=choose(batch_id, edge_cases=EDGE_CASE_NAMES),
        region=choose("uk", edge_cases=[*EDGE_CASE_NAMES, "eu", "uk\n"]),
        collection=choose("survey_submissions", edge_cases=EDGE_CASE_NAMES),
        producer_metadata=choose(
            ABSENT,
            {"contract_revision": rng.choice(["1.1", 1.1, "2", None])},
            edge_cases=["1.1", []],
        ),
        payload=choose(_random_payload(rng), edge_cases=[None, ABSENT, "", [1]]),
    )
    return json.dumps(
        fields, sort_keys=rng.random() < 0.3, ensure_ascii=rng.random() < 0.5
    )


def _generate_raw_deliveries(rng: Random) -> list[tuple]:
    rows = []
    for line_number in range(1, 1200):
        name = _random_file_name(rng)
        text = _choose_with_edge_cases(
            rng, [_random_envelope(rng, name.split(".")[0])], MALFORMED_LINES, 0.02
        )
        rows.append(
            (text, name, line_number, _random_timestamp(rng), rng.choice([None, "run"]))
        )
    well_formed_rows = [row for row in rows[:40] if row[0] not in MALFORMED_LINES]
    reformatted_rows = [
        (json.dumps(json.loads(text), indent=1), "replay", n, day(TODAY), None)
        for text, _, n, *_ in well_formed_rows
    ]
    return [*rows, *reformatted_rows, *[well_formed_rows[0]] * 600]


def _generate_batch_files(rng: Random) -> dict[str, list[str]]:
    names = [
        *(f"batch_{n}.ndjson.gz" for n in range(12, 24)),
        "batch_24.NDJSON.GZ",
        "_é x.ndjson.gz",
        "a/b.ndjson.gz",
    ]
    files = {
        name: [
            _choose_with_edge_cases(
                rng, [_random_envelope(rng, name.split(".")[0])], [""]
            )
            for _ in range(rng.randrange(1, 15))
        ]
        for name in names
    }
    malformed_files = {
        f"broken_{n}.ndjson.gz": [_random_envelope(rng, "broken"), line]
        for n, line in enumerate(MALFORMED_LINES)
    }
    return files | malformed_files | {"blank.ndjson.gz": ["", ""]}


def _generate_batch_lines(rng: Random, files: dict[str, list[str]]) -> list[tuple]:
    """Generate ``batch_lines`` rows, leaving gaps in the line numbers of every third file."""
    return [
        (name, line_number * (1 if file_index % 3 else 3), text, landed_at)
        for file_index, (name, lines) in enumerate(files.items())
        for landed_at in [_random_timestamp(rng)]
        for line_number, text in enumerate(lines, 1)
    ]


def _generate_manifests(rng: Random, files: dict[str, list[str]]) -> list[tuple]:
    shared_key = "region=uk/collection=survey_submissions/date=2025-07-30/batch_id=007/submissions.ndjson.gz"
    edge_case_overrides = [
        *[{"batch_id": "007", "landing_key": shared_key}] * 4,
        {
            "batch_id": "007",
            "landing_key": shared_key.replace("/date", "/extra=1/date"),
        },
        *(
            {name: None}
            for name in (
                "schema_version",
                "data_file",
                "data_file_sha256",
                "row_count",
                "batch_id",
            )
        ),
        {"row_count": 0},
        {"landing_key": ""},
        {"data_file": "never_sent"},
    ]
    return [
        make_manifest_row(
            f"{i}.manifest.json",
            name.split(".")[0],
            name,
            files[name],
            **_choose_with_edge_cases(rng, [{}], edge_case_overrides, 0.5),
        )
        for i, name in enumerate(rng.choices(list(files), k=70))
    ]


def _generate_exports(rng: Random) -> dict[str, list[str]]:
    def make_response(form_id: str, authority: str = " Vale") -> str:
        answers = {
            position: rng.choice([BAD, FINE, "", " null ", "\t", '"x",\r\ny'])
            for position in (293, 294, 295)
        }
        return csv_record(
            {
                1: form_id,
                2: rng.choice(["", "Upper, 16+"]),
                3: authority,
                4: "Année 7",
                **answers,
            }
        )

    headers = [
        "\ufeff" + csv_record({0: "a, b", 1: "Unnamed: 1"}),
        csv_record({1: "Form"}),
    ]
    valid_records = [*headers, *(make_response(f" F{i}") for i in range(40))]
    return {
        "sound.csv": valid_records,
        "copy.csv": valid_records,
        "short.csv": valid_records[:5],
        "no_responses.csv": headers,
        "one_header.csv": headers[:1],
        "narrow.csv": [*valid_records[:4], ""],
        "repeated.csv": [*valid_records[:4], make_response("F0")],
        "stray.csv": [*valid_records[:4], make_response("G", "")],
        "unregistered.csv": valid_records[:3],
    }


def _build_export_register(exports: dict[str, list[str]]) -> list[tuple]:
    entries = [
        (name, sha256(records, "\r\n"), len(records) - 2, "Vale")
        for name, records in exports.items()
    ]
    return [*entries[:-1], ("missing.csv", "0" * 64, 1, "Vale")]


def _random_load_run(rng: Random, run_number: int) -> tuple:
    name = _choose_with_edge_cases(rng, [_random_file_name(rng)], ["lost"])
    status = rng.choice(["RUNNING", "SUCCEEDED", "FAILED"])
    counts = rng.choice([-1, 0, 50]), rng.choice([None, 0, 50])
    completion_fields = rng.choice([None, _random_timestamp(rng)]), rng.choice(
        [None, 0, 1]
    )
    return (
        f"run{run_number}",
        name.split(".")[0],
        name,
        status,
        *counts,
        _random_timestamp(rng),
        *completion_fields,
    )


def _random_copy_history_row(rng: Random) -> tuple:
    status = rng.choice(
        ["Loaded", "Load failed", "LOAD_FAILED", "Partially loaded", "load skipped"]
    )
    table_name = _choose_with_edge_cases(rng, ["raw_deliveries"], ["RAW_DELIVERIES"])
    error_count = rng.choice([None, 0, 2])
    timestamps = (
        _choose_with_edge_cases(rng, [_random_timestamp(rng)], [None], 0.2)
        for _ in range(2)
    )
    return (
        _choose_with_edge_cases(rng, [_random_file_name(rng)], ["batchX"]),
        table_name,
        status,
        None,
        error_count,
        None,
        *timestamps,
    )


def _random_query_history_row(rng: Random, query_id: int) -> tuple:
    tag = rng.choice([None, "", "build", "expected_failure", "(idle)"])
    return (
        query_id,
        rng.choice([None, *WAREHOUSES]),
        rng.choice(["SUCCESS", "FAIL", "success"]),
        tag,
        _random_timestamp(rng),
    )


def _generate_metering_rows(rng: Random) -> list[tuple]:
    warehouse_hours = sorted(
        {(rng.choice(WAREHOUSES), _random_timestamp(rng)) for _ in range(50)}
    )
    return [
        (*key, Decimal(rng.randrange(10**5)) / 20_000)
        for key in [*warehouse_hours, ("APP_WH", day(TODAY - 0.02))]
    ]


def _random_request(rng: Random, request_id: int) -> tuple:
    def choose_filter(*values):
        return _choose_with_edge_cases(
            rng, [None] * 3 + list(values), ["", "' or 1=1 --", f"{values[0]}\n"], 0.02
        )

    periods = "2024_spring", "2024_autumn", "2025_summer", "2030_winter"
    indicator_filters = choose_filter("mood", "meals", "other"), choose_filter(
        "has_fun", "meal_choice", "no_scale"
    )
    trust_id = _choose_with_edge_cases(
        rng, ["trust_north"], ["Trust_North", "", "nobody"], 0.3
    )
    return (
        request_id,
        trust_id,
        choose_filter("school_001", "school_003", "school_999"),
        *indicator_filters,
        choose_filter(*periods),
        choose_filter(*periods),
    )
