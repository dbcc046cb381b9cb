"""Text quality classification with gradient-boosted trees over document-level statistics.

The features describe structure rather than content (character classes, repetition, line structure), so one model
works for all languages. Training reads a bounded sample of labelled documents. Scoring is a single scan without a
shuffle.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrays import (
    iter_bounded_slices,
    binary_array_to_buffer,
    matrix_to_list_array,
)
from cohortwise.llm.boosted_trees import BoostingConfig, TreeEnsemble, fit_boosted_trees
from cohortwise.llm.labelled import sample_labelled_docs
from cohortwise.llm.words import (
    SLICE_BYTES,
    TokenizedTexts,
    byte_lengths,
    count_owner_code_pairs,
    iter_text_slices,
)

# Leading UTF-8 bytes for each character class. Each class's share of the text is a feature.
_CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "line_break": b"\n\r",
    "punctuation": b".,;:?'\"()-",
    "exclamation": b"!",
    "separator": b"|/\\",
    "symbol": b"#$%&*+<=>@[]^_`{}~",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
STATISTICS = (
    "characters",
    *(f"{name}_share" for name in _CHARACTER_CLASSES),
    "words",
    "word_length",
    "one_letter_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "words_per_line",
    "repeated_line_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Null and empty texts produce all zeros."""
    texts, num_texts = texts.fill_null(""), len(texts)
    text_bytes, offsets = binary_array_to_buffer(texts, np.uint8)
    bin_indices = np.repeat(np.arange(num_texts) * 256, np.diff(offsets)) + text_bytes
    byte_counts = np.bincount(bin_indices, minlength=num_texts * 256).reshape(
        num_texts, 256
    )
    char_counts = np.diff(offsets) - byte_counts[:, 0x80:0xC0].sum(axis=1)
    class_totals = [
        byte_counts[:, list(lead_bytes)].sum(axis=1)
        for lead_bytes in _CHARACTER_CLASSES.values()
    ]

    words = TokenizedTexts.of(texts)
    lengths = byte_lengths(words.vocabulary)[words.codes]
    text_indices, _, term_counts = count_owner_code_pairs(words.owners, words.codes)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, text_indices, term_counts - 1)
    is_doubled = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    distinct_words = np.bincount(text_indices, minlength=num_texts)
    word_totals = [
        words.totals(lengths),
        words.totals(lengths == 1),
        distinct_words,
        max_repeats,
        words.totals(is_doubled),
    ]

    lines = TokenizedTexts.of_pieces(pc.split_pattern(texts, "\n"))
    distinct_lines = np.bincount(
        count_owner_code_pairs(lines.owners, lines.codes)[0], minlength=num_texts
    )
    line_totals = [words.counts, lines.counts - distinct_lines]

    return np.column_stack(
        [
            char_counts,
            *(total / np.maximum(char_counts, 1) for total in class_totals),
            words.counts,
            *(total / np.maximum(words.counts, 1) for total in word_totals),
            *(total / np.maximum(lines.counts, 1) for total in line_totals),
        ]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    config: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Train a classifier on up to ``max_examples`` documents using ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Null labels, other values and labels for unknown documents are ignored. If no valid labels remain, the model
    scores every text 0.5.
    """

    def extract_features(batches):
        for batch in iter_text_slices(batches):
            yield batch.drop_columns("text").append_column(
                "statistics",
                matrix_to_list_array(compute_text_statistics(batch["text"])),
            )

    valid_labels = labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    sample = sample_labelled_docs(docs, valid_labels, max_examples)
    features_df = sample.mapInArrow(
        extract_features, "doc_id bigint, label int, statistics array<double>"
    )
    # Duplicate documents can inflate the sample, so apply the limit again.
    examples = (
        features_df.orderBy(F.xxhash64("doc_id"), "label", "statistics")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        pc.list_flatten(examples["statistics"]).to_numpy().reshape(-1, len(STATISTICS))
    )
    return fit_boosted_trees(features, examples["label"].to_numpy(), config)


def quality_score(model: TreeEnsemble, text_col: Column | str = "text") -> Column:
    """Return the probability that a text is high quality, based on the text alone. Null is treated as empty."""

    @F.arrow_udf("double")
    def boosted_quality(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for batch_slice in iter_bounded_slices(byte_lengths(texts), SLICE_BYTES):
            scores[batch_slice] = model.probabilities(
                compute_text_statistics(texts[batch_slice])
            )
        return pa.array(scores)

    return boosted_quality(text_col)


def keep_good_documents(
    docs: DataFrame, model: TreeEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows with a quality score of at least ``min_score``, preserving all columns and duplicates."""
    return docs.filter(quality_score(model) >= min_score)
