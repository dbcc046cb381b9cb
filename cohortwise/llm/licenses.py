"""License detection by matching digests of canonicalized text.

Canonicalization follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, comment markers,
list numbers, copyright lines and spelling variants. Any other difference changes the digest, so a license with
even one added word never matches the original. The corpus is scanned once, and only digests are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.tables import stored
from cohortwise.operators.projection import with_columns_evaluated_once
from cohortwise.operators.sizing import as_lookup, repartition_small_input

# Maps variant spellings of word stems found in licenses to their canonical spelling.
SPELLING_VARIANTS = {
    "&": " and ",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LEADING_PUNCTUATION = r"[^\p{L}\p{N}\n]*?"
# Matches "copyright" followed by a symbol, year or placeholder, the copyright symbol itself, or "(c)" with a year.
# A wrapped line that starts with "copyright notice" does not match.
_COPYRIGHT = r"(?:copyright[ \t:]*(?:©|\(c\)|[0-9]{4}|[<\[{])|©|\(c\)[ \t]*[0-9]{4})"
_COPYRIGHT_LINE = rf"(?m)^{_LEADING_PUNCTUATION}{_COPYRIGHT}[^\n]*(?:\n{_LEADING_PUNCTUATION}all rights reserved[^\p{{L}}\p{{N}}\n]*$)?"
_LIST_NUMBER = (
    rf"(?m)^{_LEADING_PUNCTUATION}(?:[0-9]{{1,2}}[.)]|[a-z]\)|[ivx]{{2,4}}\))[ \t]"
)
_COPYRIGHT_OWNER = r"copyright[^\p{L}\p{N}]+owner"
_SPLIT_COMPOUND = r"\b(sub|non|per)[^\p{L}\p{N}]+(licen|commercial|infring|cent)"
_WORD_BREAK = r"[^\p{L}\p{N}\n]+"


def canonicalize_lines(text: Column) -> Column:
    """Convert text to canonical form, preserving line breaks. Null becomes an empty string."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\r\n?", "\n")
    text = F.regexp_replace(
        F.regexp_replace(text, _COPYRIGHT_LINE, ""), _LIST_NUMBER, ""
    )
    text = F.regexp_replace(
        F.regexp_replace(text, _COPYRIGHT_OWNER, "copyright holder"),
        _SPLIT_COMPOUND,
        "$1$2",
    )
    for variant, canonical in SPELLING_VARIANTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    text = F.regexp_replace(text, _WORD_BREAK, " ")
    return F.replace(
        F.replace(text, F.lit(" \n"), F.lit("\n")), F.lit("\n "), F.lit("\n")
    )


def compute_license_digests(licenses: DataFrame) -> DataFrame:
    """Return distinct ``license_id`` and ``digest`` pairs, skipping rows with a null ID or empty canonical text."""
    digests = repartition_small_input(licenses).select(
        "license_id", _digest(canonicalize_lines(F.col("text"))).alias("digest")
    )
    return (
        stored(digests)
        .dropna()
        .filter(F.col("digest") != _digest(F.lit("")))
        .distinct()
    )


def scan_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, canonical SHA-256 ``digest``, sorted ``licenses`` and ``is_license_text``.

    ``licenses`` has ``license_id`` and ``text`` columns, as returned by ``load_known_licenses``. A match on the full
    text sets ``is_license_text``. Each whole paragraph and line is also looked up, to detect notices embedded in
    longer documents. If several licenses share the matched text, all of them are reported.

    Null and empty texts get the digest of the empty string and no licenses. Rows with the same ID, including null,
    are merged into one row with the union of their licenses and the minimum digest. Other columns are ignored.
    """
    license_lookup = as_lookup(stored(compute_license_digests(licenses)))
    canonical = with_columns_evaluated_once(
        repartition_small_input(docs.select("doc_id", "text")),
        lines=canonicalize_lines(F.col("text")),
    )
    segment_array = F.concat(
        F.array("lines"), F.split("lines", r"\n\n+"), F.split("lines", "\n")
    )
    segments = canonical.select(
        "doc_id", F.posexplode(F.array_distinct(segment_array)).alias("unit", "lines")
    )
    segments = segments.select(
        "doc_id",
        (F.col("unit") == 0).alias("entire"),
        _digest(F.col("lines")).alias("digest"),
    )
    joined = segments.join(license_lookup, "digest", "left").filter(
        "entire or license_id is not null"
    )
    return joined.groupBy("doc_id").agg(
        F.min(F.when(F.col("entire"), F.col("digest"))).alias("digest"),
        F.sort_array(F.collect_set("license_id")).alias("licenses"),
        F.bool_or(F.col("entire") & F.col("license_id").isNotNull()).alias(
            "is_license_text"
        ),
    )


def _digest(lines: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(lines, r"\n+", " ")), 256)
