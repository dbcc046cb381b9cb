"""Tests for PII detection and redaction. All addresses, numbers and account names are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from cohortwise.llm.bootstrap import BootstrapConfig
from cohortwise.llm.personal_data import (
    find_personal_data,
    redact,
    collect_spans_by_document,
)
from cohortwise.llm.queries import personal_data_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_sample_rows,
)


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_seeds(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_discovered_identifiers(spark, texts, **options) -> set[tuple[str, str]]:
    docs = create_documents_df(spark, texts)
    rows = collect_spans_by_document(
        docs, find_personal_data(docs, **options)
    ).collect()
    spans = [
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in rows
        for span in row.spans
    ]
    return {(kind, value) for kind, value in spans if kind not in REFERENCE_RULES}


def test_seed_spans_match_reference_rules_on_fuzzed_texts(spark):
    fragments = [
        "a@b.c",
        "_x@y.z",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "1",
        "25",
        "256",
        "007",
        "é",
        "\U0001f600",
        "\n",
    ]
    fragments += [
        "10.0.0.1",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-0100",
        "word",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    docs = create_documents_df(spark, texts)
    actual = collect_by_id(
        collect_spans_by_document(
            docs, find_personal_data(docs, settings=BootstrapConfig(steps=0))
        )
    )
    assert [
        [span[:3] for span in actual[doc_id].spans] for doc_id in range(len(texts))
    ] == list(map(plain_seeds, texts))


def test_bootstrapping_iteratively_discovers_identifiers_from_context(spark):
    def build_sentence(seed: int, phrase: str) -> str:
        return f"{generate_text(seed, 3)} {phrase} {generate_text(-seed - 1, 3)} the cat and the dog sat at the door"

    local_numbers = [f"555-010{i}" for i in range(4)]
    phrases = [
        f"{context} +44 20 7946 00{i:02}"
        for i in range(12)
        for context in ("ring me on", "the")
    ]
    phrases += [f"ring me on {value}" for value in local_numbers] + [
        f"Pager: {value}" for value in local_numbers * 3
    ]
    phrases += [
        "pager 77 88 99",
        "seen nowhere else 555-0100",
        "the 1234567",
        "order 2024-0001",
    ]
    texts = [build_sentence(1000 * i, phrase) for i, phrase in enumerate(phrases)]
    expected_first_step = {("likely_phone", value) for value in local_numbers}
    assert (
        collect_discovered_identifiers(spark, texts, settings=BootstrapConfig(steps=1))
        == expected_first_step
    )
    assert collect_discovered_identifiers(spark, texts) == expected_first_step | {
        ("likely_phone", "77 88 99")
    }


def test_known_entities_seed_a_custom_entity_type(spark):
    accounts = [f"user_{i}" for i in range(5)]
    texts = [
        f"{generate_text(i, 4)} signed in as {name}." for i, name in enumerate(accounts)
    ] + ["see file_1"]
    known_entities = spark.createDataFrame(
        [(name, "account") for name in accounts[:4]], "value string, kind string"
    )
    assert collect_discovered_identifiers(spark, texts, known=known_entities) == {
        ("likely_account", name) for name in accounts
    }


def test_redaction_handles_edge_case_rows(spark):
    pathological_text = f"{'1 ' * 100_000}{'a' * 200_000} {'b.' * 100_000}"
    cases = [
        *((text, text) for text in EDGE_CASE_TEXTS),
        (
            "\ufeff\U0001f600 a@b.example,\ufeff10.0.0.1",
            "\ufeff\U0001f600 [EMAIL],\ufeff[IP]",
        ),
        *[("to root@10.0.0.1 or +1 555 010 0100.", "to [EMAIL] or [PHONE].")] * 2,
        (f"{pathological_text} a@b.example", f"{pathological_text} [EMAIL]"),
        ("é 10.0.0.1, " * 20_000, "é [IP], " * 20_000),
    ]
    docs = create_documents_df(
        spark, [text for text, _ in cases], [0, 1, 2, 3, 4, None, 6, 6, 7, 8]
    )
    redacted = redact(docs, find_personal_data(docs))
    rows = redacted.collect()
    assert redacted.columns == docs.columns and {row.cuts for row in rows} == {"own"}
    assert sorted((row.text for row in rows), key=str) == sorted(
        (text for _, text in cases), key=str
    )


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert redact(docs, find_personal_data(docs)).isEmpty()


def test_query_reports_all_seed_spans_and_learns_no_patterns_from_random_contexts(
    spark, data_dir
):
    expected = []
    for row in read_sample_rows(data_dir, "documents"):
        seeds = plain_seeds(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in seeds
        )
        counts = (sum(seed[0] == kind for seed in seeds) for kind in REFERENCE_RULES)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sorted(personal_data_spans(spark, data_dir).collect()) == sorted(expected)
