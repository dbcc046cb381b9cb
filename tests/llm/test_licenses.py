from __future__ import annotations

import hashlib
import textwrap

import pytest

from cohortwise.llm.known_licenses import load_known_licenses, build_license_texts
from cohortwise.llm.licenses import compute_license_digests, scan_licenses
from cohortwise.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_sample_rows,
)


def get_full_license_text(license_id: str) -> str:
    return max(
        (text for name, text in build_license_texts() if name == license_id), key=len
    )


@pytest.fixture(scope="module")
def catalogue(spark):
    return load_known_licenses(spark)


def test_matching_ignores_formatting_holder_and_spelling_but_not_wording(
    spark, catalogue
):
    mit = get_full_license_text("MIT")
    bsd = get_full_license_text("BSD-3-Clause")
    body = mit[mit.index("Permission") :]
    cases = [
        (mit.replace("<year> <copyright holders>", "2031 Made-up Ltd"), ["MIT"]),
        (
            mit.upper()
            .replace("LICENSE", "LICENCE")
            .replace("SUBLIC", "SUB-LIC")
            .replace("\n", "\r\n"),
            ["MIT"],
        ),
        (
            "# © 2031 Nobody\n"
            + textwrap.indent(textwrap.fill(body, 9, break_long_words=False), "# "),
            ["MIT"],
        ),
        (bsd.replace("holders>", "holders>\nAll rights reserved."), ["BSD-3-Clause"]),
        (bsd.replace("HOLDER OR", "\nOWNER OR"), ["BSD-3-Clause"]),
        (
            bsd.replace("1. ", " * ").replace("2. ", "(b) ").replace(" and ", " & "),
            ["BSD-3-Clause"],
        ),
        (mit.replace("without restriction", "with restriction"), []),
        (mit + "The Software shall not be used on Sundays.", []),
    ]
    actual = collect_by_id(
        scan_licenses(
            create_documents_df(spark, [text for text, _ in cases]), catalogue
        )
    )
    assert [actual[doc_id].licenses for doc_id in range(len(cases))] == [
        names for _, names in cases
    ]
    assert all(row.is_license_text == bool(row.licenses) for row in actual.values())


def test_detects_long_licenses_with_and_without_appendix(spark, catalogue):
    clauses = {
        "Apache-2.0": "Grant of Patent License",
        "CC-BY-3.0": "Limitation on Liability",
        "CC-BY-SA-3.0": "Limitation on Liability",
        "CC-BY-SA-4.0": "Sui Generis Database Rights",
        "CC0-1.0": "Public License Fallback",
        "GPL-2.0-only": "NO WARRANTY",
        "GPL-3.0-only": "Conveying Non-Source Forms",
        "LGPL-2.1-only": "work that uses the Library",
        "LGPL-3.0-only": "Combined Libraries",
        "MPL-2.0": "Distribution of a Larger Work",
        "Unlicense": "free and unencumbered software",
    }
    assert [
        name
        for name, clause in clauses.items()
        if clause not in get_full_license_text(name)
    ] == []
    cases = [(name, get_full_license_text(name)) for name in clauses]
    cases += [(name, text.partition("END OF TERMS")[0].upper()) for name, text in cases]
    apache = get_full_license_text("Apache-2.0")
    cases.append(("Apache-2.0", apache.partition("APPENDIX")[0]))
    cases.append(
        (
            "Apache-2.0",
            apache.replace("[yyyy] [name of copyright owner]", "2031 Made-up Ltd"),
        )
    )
    # Synthetic change to the license terms, for this test only.
    altered = apache.replace("irrevocable", "revocable")
    actual = collect_by_id(
        scan_licenses(
            create_documents_df(spark, [*(text for _, text in cases), altered]),
            catalogue,
        )
    )
    assert not actual.pop(len(cases)).is_license_text
    assert all(row.is_license_text for row in actual.values())
    assert [actual[doc_id].licenses for doc_id in range(len(cases))] == [
        [name] for name, _ in cases
    ]


def test_notices_match_only_whole_lines_and_paragraphs(spark, catalogue):
    long_text = f"{generate_text(1, 200_000)}\n// SPDX-License-Identifier: ISC\n\nLicenced under\nCC BY-SA 4.0\n\nMore."
    mention = "It was never released under the MIT License."
    actual = collect_by_id(
        scan_licenses(create_documents_df(spark, [long_text, mention]), catalogue)
    )
    assert (actual[0].licenses, actual[0].is_license_text, actual[1].licenses) == (
        ["CC-BY-SA-4.0", "ISC"],
        False,
        [],
    )


def test_catalogue_digests_are_unique(catalogue):
    assert (
        compute_license_digests(catalogue)
        .groupBy("digest")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_edge_case_rows(spark):
    license_rows = [
        ("A", "One"),
        ("B", "one!"),
        ("A", "One"),
        ("C", "..."),
        ("D", None),
        (None, "x"),
    ]
    catalogue = spark.createDataFrame(license_rows, "license_id string, text string")
    actual = collect_by_id(
        scan_licenses(
            create_documents_df(
                spark, [*EDGE_CASE_TEXTS, "One", "x"], [0, 1, 2, 3, 4, 3, None]
            ),
            catalogue,
        )
    )
    assert {doc_id: row.licenses for doc_id, row in actual.items()} == {
        0: [],
        1: [],
        2: [],
        3: ["A", "B"],
        4: [],
        None: [],
    }
    assert {actual[doc_id].digest for doc_id in (0, 1, 2)} == {
        hashlib.sha256().hexdigest()
    }
    assert scan_licenses(create_documents_df(spark, []), catalogue).isEmpty()
    assert (
        scan_licenses(create_documents_df(spark, ["One"]), catalogue.limit(0))
        .first()
        .licenses
        == []
    )


def test_query_detects_license_notices_in_sample_documents(spark, data_dir):
    notices = {
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    }
    expected = {
        row["doc_id"]: sorted(
            {notices[line] for line in row["text"].split("\n") if line in notices}
        )
        for row in read_sample_rows(data_dir, "documents")
    }
    assert any(expected.values())
    assert {
        doc_id: row.licenses
        for doc_id, row in collect_by_id(document_licenses(spark, data_dir)).items()
    } == expected
