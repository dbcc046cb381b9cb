"""The question catalog's answer dimension and its lookup joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.sizing import as_lookup

QUESTION_TEXT_COLUMNS = (
    "indicator_label",
    "category_code",
    "category_label",
    "direction",
    "interpretation_note",
)


def answer_dimension(questions: DataFrame, scales: DataFrame) -> DataFrame:
    """Build one row per question and scale answer. A question is "catalogued" if it appears in this dimension."""
    return questions.join(scales, "scale_code").select(
        "question_code",
        "answer_value",
        *QUESTION_TEXT_COLUMNS,
        "answer_display_order",
        "is_adverse_answer",
    )


def join_question_texts(
    df: DataFrame, dimension: DataFrame, *text_columns: str
) -> DataFrame:
    """Filter to catalogued questions and add the given text columns from the dimension."""
    return df.join(
        as_lookup(dimension.select("question_code", *text_columns).distinct()),
        "question_code",
    )


def join_scale_answer(df: DataFrame, dimension: DataFrame, *columns: str) -> DataFrame:
    """Left join dimension columns on question and case-insensitive ``answer_value``; off-scale answers get nulls."""
    answer_key = F.lower("answer_value").alias("_folded")
    answer_lookup = as_lookup(dimension.select("question_code", answer_key, *columns))
    return (
        df.select("*", answer_key)
        .join(answer_lookup, ["question_code", "_folded"], "left")
        .drop("_folded")
    )
