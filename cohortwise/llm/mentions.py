"""Detection of text spans that contain, or may contain, PII. Uses only Spark SQL expressions.

All patterns use possessive quantifiers and lookbehinds where these do not change the matches, so very long runs
of digits or letters are processed in linear time without overflowing the stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_TOKEN_CHAR = r"[\p{L}\p{N}_@.+-]"

# PII types that can be identified by format alone, in reporting order.
SEED_PATTERNS = {
    "email": rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Potential PII: a word of at least five characters containing a digit, @ or _, or a sequence of at least six digits.
CANDIDATE_PATTERN = (
    rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}*?[0-9@_])(?={_TOKEN_CHAR}*?\p{{L}}){_TOKEN_CHAR}{{4,}}[\p{{L}}\p{{N}}]"
    r"|\+?\(?[0-9](?:[ ().-]{0,2}+[0-9]){5,}+"
)
CANDIDATE = "candidate"

_PREFILTER_PATTERN = "[0-9@_]"
_CONTEXT_CHARACTERS = 64


def text_key() -> Column:
    """Return a content hash of ``text``. Mentions depend only on the text, so duplicates share the same results."""
    return F.unhex(F.md5("text"))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Find the valid seed matches in each distinct text, plus the candidates that do not overlap them.

    Each row has the ``text_key``, the number of ``copies`` of that text, the ``kind``, the ``value``, its ``start``
    and ``end`` offsets in code points, and the context ``before`` and ``after`` it. Each kind is matched independently,
    left to right and without overlaps. A match that fails validation is dropped, and its substrings are not retried.
    """
    text = F.col("text")
    match_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all(text, F.lit(pattern), 0).alias("values"),
            F.when(text.rlike(pattern), F.split(text, pattern)).alias("gaps"),
        )
        for kind, pattern in {**SEED_PATTERNS, CANDIDATE: CANDIDATE_PATTERN}.items()
    ]
    gap_before = F.get("gaps", "number")
    gap_after = F.get("gaps", F.col("number") + 1)
    matches = (
        docs.filter(text.rlike(_PREFILTER_PATTERN))
        .select(text_key().alias("text_key"), "text")
        .select("text_key", F.inline(F.array(*match_structs)))
        .select(
            "text_key", "kind", "gaps", F.posexplode("values").alias("number", "value")
        )
        .groupBy(
            "text_key",
            "kind",
            "number",
            "value",
            F.length(gap_before).alias("skipped"),
            F.right(gap_before, F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left(gap_after, F.lit(_CONTEXT_CHARACTERS)).alias("after"),
        )
        .agg(F.count("*").alias("copies"))
        .repartition("text_key")
    )
    end = F.sum(F.col("skipped") + F.length("value")).over(
        Window.partitionBy("text_key", "kind").orderBy("number")
    )
    valid_spans = (
        matches.withColumn("end", end)
        .withColumn("start", F.col("end") - F.length("value"))
        .filter(_is_valid())
    )

    is_seed = F.col("kind") != CANDIDATE
    text_window = Window.partitionBy("text_key")
    overlaps_prev_seed = F.max(F.when(is_seed, F.col("end"))).over(
        text_window.orderBy("start")
    ) > F.col("start")
    overlaps_next_seed = F.min(F.when(is_seed, F.col("start"))).over(
        text_window.orderBy(F.desc("start"))
    ) < F.col("end")
    flagged_spans = valid_spans.withColumn(
        "covered", ~is_seed & (overlaps_prev_seed | overlaps_next_seed).eqNullSafe(True)
    )
    return flagged_spans.filter("not covered").drop("number", "skipped", "covered")


def _is_valid() -> Column:
    kind = F.col("kind")
    digits = F.regexp_replace("value", "[^0-9]+", "")
    has_valid_octets = F.forall(
        F.split("value", r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )
    return (
        F.when(kind == "ip", has_valid_octets)
        .when(
            kind == "card",
            F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(
                False
            ),
        )
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = F.transform(
        F.split(F.reverse(digits), "").cast("array<int>"), compute_luhn_term
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
