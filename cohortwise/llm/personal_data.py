"""PII detection and redaction. No Python code runs on executors.

Email addresses, IP addresses, card numbers and phone numbers are detected by pattern matching (``mentions``). These
matches seed a search for identifiers that can only be detected from their context (``bootstrap``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.bootstrap import BootstrapConfig, discover_identifiers
from cohortwise.llm.mentions import CANDIDATE, SEED_PATTERNS, find_mentions, text_key
from cohortwise.llm.tables import stored
from cohortwise.operators.projection import with_columns_evaluated_once
from cohortwise.operators.sizing import as_lookup, repartition_small_input

DISCOVERED_PREFIX = "likely_"

_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return PII spans per distinct text: ``text_key``, ``kind``, ``start``, exclusive ``end`` and ``confidence``.

    Offsets are zero-based code points. Seed matches have confidence 1. Every occurrence of a discovered value is
    labelled ``likely_`` followed by the kind whose contexts it shares. Seed spans of different kinds may overlap.
    Null and empty texts have no spans, texts are never truncated, and only the ``text`` column is read.
    """
    texts = repartition_small_input(docs.select("text"))
    mentions = stored(find_mentions(texts))
    identifiers = as_lookup(discover_identifiers(texts, mentions, known, settings))
    is_candidate = F.col("kind") == CANDIDATE
    span_cols = ["text_key", "start", "end"]
    seeds = mentions.filter(~is_candidate).select(
        *span_cols, "kind", F.lit(1.0).alias("confidence")
    )
    discovered = (
        mentions.filter(is_candidate)
        .select(*span_cols, "value")
        .join(identifiers, "value")
    )
    return seeds.union(
        discovered.select(
            *span_cols, F.concat(F.lit(DISCOVERED_PREFIX), "kind"), "belief"
        )
    )


def collect_spans_by_document(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``spans`` array for every input row, including duplicates.

    Spans are sorted by kind (seed kinds first), then by start offset.
    """
    seed_kinds = list(SEED_PATTERNS)
    kind_order = F.pmod(
        F.array_position(F.lit(seed_kinds), F.col("kind")) - 1,
        F.lit(len(seed_kinds) + 1),
    )
    sortable_span = F.struct(
        kind_order, F.struct("kind", "start", "end", "confidence").alias("span")
    )
    spans_by_text = spans.groupBy("text_key").agg(
        F.sort_array(F.collect_list(sortable_span))["span"].alias("spans")
    )
    joined = docs.select("doc_id", text_key().alias("text_key")).join(
        as_lookup(stored(spans_by_text)), "text_key", "left"
    )
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the earliest span, with ties going to the longest. All rows
    and other columns are preserved, and null texts stay null.
    """
    df = docs.select(text_key().alias("text_key"), F.struct("*").alias("row"))
    df = df.join(as_lookup(stored(_merge_spans(spans))), "text_key", "left")
    # UTF-32 allows constant-time indexing, whereas UTF-8 would be rescanned from the start for every span.
    df = with_columns_evaluated_once(
        df, wide=F.when(F.col("cuts").isNotNull(), F.encode("row.text", "UTF-32"))
    )

    def slice_text(start: Column, end: Column) -> Column:
        utf32_bytes = F.substring(
            "wide", (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return F.decode(F.concat(F.lit(_UTF32_BOM), utf32_bytes), "UTF-32")

    segments = F.transform(
        "cuts",
        lambda span: F.concat(slice_text(span["resume"], span["start"]), span["label"]),
    )
    tail = slice_text(F.element_at("cuts", -1)["end"], F.length("row.text"))
    redacted = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(
        F.concat(F.array_join(segments, ""), tail)
    )
    return df.select(F.col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans into a sorted array per text. ``resume`` is the previous span's end offset, or 0."""
    window = Window.partitionBy("text_key").orderBy("start", F.desc("end"), "kind")
    prev_end = F.zeroifnull(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    label = F.concat(F.lit("["), F.upper("kind"), F.lit("]")).alias("label")
    group_start = F.when(
        F.col("start") >= F.col("resume"), F.struct("start", "resume", label)
    )
    grouped = spans.withColumn("resume", prev_end).withColumn(
        "first", F.last(group_start, ignorenulls=True).over(window)
    )
    merged = grouped.groupBy("text_key", "first").agg(F.max("end").alias("end"))
    return merged.groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct("first.*", "end"))).alias("cuts")
    )
