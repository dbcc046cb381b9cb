"""Built-in catalogue of public licenses: full texts, standard headers and common one-line notices."""

from __future__ import annotations

from itertools import product
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# License names used in notices, keyed by SPDX identifier. GNU and Creative Commons names are generated below.
_LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "New BSD License"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "ISC": [],
    "MIT": [],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
}
_GNU_FAMILIES = {
    "GPL": ("General Public License", ["2.0", "3.0"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("Affero General Public License", ["3.0"]),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

# Notices follow the template "<subject> <verb> under <article> <name>".
_SUBJECTS = ["", "This work is", "This project is", "This software is"]
_VERBS = ["licensed", "released", "distributed"]
_ARTICLES = ["", "a", "the", "the terms of the"]
_RIGHTS_RESERVED_NOTICES = [
    "All rights reserved",
    "Alle Rechte vorbehalten",
    "Todos los derechos reservados",
    "Tous droits réservés",
]
# Text after this marker only explains how to apply the license and is often omitted from copies.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def build_license_texts() -> list[tuple[str, str]]:
    """Return an (SPDX identifier, text) pair for every known variant of each license."""
    entries = [
        ("LicenseRef-All-Rights-Reserved", notice)
        for notice in _RIGHTS_RESERVED_NOTICES
    ]
    license_dir = Path(__file__).with_name("license_texts")
    for path in sorted(license_dir.glob("*.txt")):
        text_with_title = path.read_text(encoding="utf-8")
        entries += [
            (path.stem, text_with_title),
            (path.stem, text_with_title.partition("\n")[2]),
        ]
    for path in sorted(license_dir.glob("verbatim/*.txt")):
        full_text = path.read_text(encoding="utf-8")
        terms, end_marker, _ = full_text.partition(_END_OF_TERMS)
        entries += [
            (path.stem, text)
            for text in dict.fromkeys([full_text, terms + end_marker, terms])
        ]
    for license_id, names in _build_license_names().items():
        entries.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        notice_parts = product(
            _SUBJECTS,
            _VERBS,
            ["under"],
            _ARTICLES,
            [license_id, f"{license_id} License", *names],
        )
        entries += [
            (license_id, " ".join(filter(None, words))) for words in notice_parts
        ]
    return entries


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Load the catalogue as a DataFrame of ``license_id`` and ``text``. Union in additional variants as needed."""
    license_ids, texts = zip(*build_license_texts())
    return spark.createDataFrame(pa.table({"license_id": license_ids, "text": texts}))


def _build_license_names() -> dict[str, list[str]]:
    names = dict(_LICENSE_NAMES)
    for family, (title, versions) in _GNU_FAMILIES.items():
        prefixes = [f"GNU {title}, version ", f"GNU {title} v", f"GNU {family} v"]
        prefixes += [family + separator for separator in (" v", "v", " ")]
        for version in versions:
            aliases = [
                prefix + number
                for prefix in prefixes
                for number in sorted({version, version.removesuffix(".0")})
            ]
            names[f"{family}-{version}-only"] = aliases
            names[f"{family}-{version}-or-later"] = [
                f"{name} or later" for name in aliases
            ]
    for variant, (version, jurisdiction) in product(
        _CC_VARIANTS, [("3.0", "Unported"), ("4.0", "International")]
    ):
        title = f"Creative Commons {'-'.join(map(_CC_TERMS.get, variant.split('-')))} {version}"
        names[f"CC-{variant}-{version}"] = [
            title,
            f"{title} License",
            f"{title} {jurisdiction} License",
        ]
    return names
