from __future__ import annotations

import csv
import json
import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq

from cohortwise.plans.adapt import convert_exports_to_batches
from cohortwise.queries import exports as export_queries
from cohortwise.sources import exports
from cohortwise.sources.catalog_files import read_catalog_csv, write_catalog_csv
from cohortwise.sources.tables import table_path
from tests.definitions import run_sql_definition
from tests.rows import (
    BAD,
    collect_multiset,
    collect_by_key,
    make_export_lines,
    snapshot_directory,
    read_gzip,
    make_response_record,
    sha256,
    table,
)


def create_export_tables(spark, files: dict[str, list[str]]):
    rows = [
        (name, n, text)
        for name, records in files.items()
        for n, text in enumerate(records, 1)
    ]
    register = {
        name: (name, sha256(records, "\r\n"), len(records) - 2, "Vale")
        for name, records in files.items()
    }
    return table(spark, "survey_exports", rows), register


def reference_normalize_label(label: str) -> str:
    return "_".join(
        re.findall("[A-Za-z0-9]+", unicodedata.normalize("NFKD", label))
    ).lower()


def test_export_validation_reports_each_failure_type(spark):
    valid_lines = make_export_lines(
        make_response_record("F1"), make_response_record("F2")
    )
    files = dict.fromkeys(
        ["ok", "unregistered", "checksum", "row_count"], valid_lines
    ) | {
        "width": make_export_lines(make_response_record("F1") + ","),
        "ids": make_export_lines(
            make_response_record("F1"), make_response_record(" F1")
        ),
        "authority": make_export_lines(make_response_record("F1", "vale")),
    }
    records, register = create_export_tables(spark, files)
    del register["unregistered"]
    register |= {name: (name, "0" * 64, 2, "Vale") for name in ("missing", "checksum")}
    register["row_count"] = ("row_count", sha256(valid_lines, "\r\n"), 3, "Vale")
    validation = exports.validate_exports(
        records, table(spark, "export_register", register.values())
    )
    assert collect_by_key(validation, "export_file", "status") == {
        name: name for name in [*files, "missing"]
    }


def test_batch_conversion_is_idempotent_deduplicates_exports_and_removes_pii(
    spark, catalog, tmp_path
):
    valid_lines = make_export_lines(
        make_response_record("F77001"), make_response_record("F77002")
    )
    records, register = create_export_tables(
        spark,
        {
            "one": valid_lines,
            "copy": valid_lines,
            "refused": make_export_lines(make_response_record("")),
        },
    )
    inputs = (
        records,
        table(spark, "export_register", register.values()),
        catalog[0],
        str(tmp_path),
    )
    convert_exports_to_batches(*inputs)
    output_files = snapshot_directory(tmp_path)
    convert_exports_to_batches(*inputs)
    assert snapshot_directory(tmp_path) == output_files

    batch_id = f"batch_m1_{register['one'][1][:12]}"
    assert set(output_files) == {f"{batch_id}.ndjson.gz", f"{batch_id}.manifest.json"}
    lines = read_gzip(tmp_path / f"{batch_id}.ndjson.gz")
    manifest = json.loads(output_files[f"{batch_id}.manifest.json"][0])
    assert (manifest["row_count"], manifest["data_file_sha256"]) == (2, sha256(lines))
    assert (
        manifest["header_dictionary"][2]["normalized_field_name"] == "about_you_school"
    )
    payload = json.loads(lines[0])["payload"]
    assert payload["answers"] == {
        "feels_low": BAD,
        "feels_on_edge": None,
        "meal_choice": None,
    }
    assert (payload["school_classification"], payload["year_group"]) == (
        "Upper",
        "anne_e_7",
    )
    assert payload["provenance"]["school_id"] == "generated"
    assert not re.search("F7700|private", "".join(lines))


def test_read_export_files_preserves_records_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    files = {
        "marked.csv": make_export_lines(
            *(make_response_record(f"F{n}") for n in range(30))
        ),
        "plain.csv": ["a,b", '"\r\n\r\n",""""', ""],
    }
    for name, records in files.items():
        (tmp_path / name).write_bytes(
            "".join(f"{text}\r\n" for text in records).encode()
        )
    assert collect_multiset(
        exports.read_export_files(session, str(tmp_path))
    ) == collect_multiset(create_export_tables(spark, files)[0])


def test_catalog_csv_round_trip(spark, tmp_path):
    notes = [
        'a "b", c',
        "line\nbreak",
        "crlf\r\nbreak",
        " padded ",
        "",
        "back\\slash\\",
        "#hash",
        "null",
        "é",
    ]
    questions = [
        (f"#q{n}", "l", "c", "c", "s", "d", note, n) for n, note in enumerate(notes)
    ]
    catalog_df = table(spark, "indicator_catalog", questions)
    write_catalog_csv(catalog_df, str(tmp_path / "catalog"))
    assert collect_multiset(
        read_catalog_csv(spark, str(tmp_path / "catalog"), "indicator_catalog")
    ) == collect_multiset(catalog_df)


def test_header_dictionary_matches_reference_implementation(spark, each_dir):
    records = pq.read_table(
        table_path(each_dir, "survey_exports"), filters=[("record_number", "<", 3)]
    )
    headers = {
        (row["export_file"], row["record_number"]): next(
            csv.reader([row["csv_record"].removeprefix("\ufeff")])
        )
        for row in records.to_pylist()
    }
    expected = Counter()
    for export_file in {name for name, _ in headers}:
        group_headers, item_headers, names = (
            headers[export_file, 1],
            dict(enumerate(headers.get((export_file, 2), []))),
            [],
        )
        for position in range(len(group_headers)):
            labels = [
                cell.strip()
                for cell in group_headers[: position + 1]
                if cell.strip() and cell[:8] != "Unnamed:"
            ]
            item = item_headers.get(position, "").strip()
            names.append(
                reference_normalize_label(" ".join([*labels[-1:], item]))
                or f"column_{position}"
            )
            suffix = f"_{names.count(names[-1])}" if names[-1] in names[:-1] else ""
            expected[
                export_file,
                position,
                labels[-1] if labels else None,
                item,
                names[-1] + suffix,
            ] += 1
    assert (
        collect_multiset(export_queries.export_header_dictionary(spark, each_dir))
        == expected
    )


def test_output_envelopes_contain_every_accepted_response(spark, each_dir):
    questions = pq.read_table(table_path(each_dir, "indicator_catalog")).to_pylist()
    identities = run_sql_definition("export_identity_assignment", each_dir).to_pylist()
    event_ids = {
        (row["export_file"], row["record_number"]): row["event_id"]
        for row in identities
    }
    expected = Counter(
        (
            row["export_file"],
            event_ids[row["export_file"], row["record_number"]],
            reference_normalize_label(row["trimmed"][4]) or None,
            question["question_code"],
            dict(enumerate(row["trimmed"])).get(question["source_position"]) or None,
        )
        for row in run_sql_definition("accepted_responses", each_dir).to_pylist()
        for question in questions
    )
    actual_df = export_queries.survey_export_to_batches(spark, each_dir)
    assert (
        collect_multiset(
            actual_df,
            "export_file",
            "event_id",
            "year_group",
            "question_code",
            "answer_value",
        )
        == expected
    )
