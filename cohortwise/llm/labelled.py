"""Choosing the documents that a model learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.sizing import repartition_small_input


def in_fold(fold: int, folds: int) -> Column:
    """Whether the CRC-32 of ``doc_id``, written as text, leaves that remainder. Any tool can repeat this split."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` for at most ``max_labels`` distinct rows of ``labels``.

    The labels are chosen by a hash of their id, so the sample is the same in every run. Their bound is what
    allows them to be broadcast, and no text outside the sample moves.
    """
    usable = labels.select("doc_id", "label").dropna().distinct()
    chosen = usable.orderBy(F.xxhash64("doc_id"), "label").limit(max_labels)
    texts = repartition_small_input(docs.select(F.col("doc_id").cast("long"), "text"))
    return texts.join(F.broadcast(chosen), "doc_id")
