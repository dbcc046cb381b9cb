"""Executor-side word tokenization and shingling of text batches, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortwise.llm.arrays import (
    iter_bounded_slices,
    mix64,
    sizes_to_offsets,
    find_run_boundaries,
)

SLICE_BYTES = 2 * 2**20


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about ``target_bytes`` of ``text`` to bound memory use. Individual texts are never split."""
    for batch in batches:
        for batch_slice in iter_bounded_slices(
            byte_lengths(batch["text"]), target_bytes
        ):
            yield batch[batch_slice]


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts, flattened in text order as ``codes`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = True) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, lowercasing ASCII letters if ``fold_case`` is set. Null texts have no words."""
        texts = texts.fill_null("")
        return cls.of_pieces(
            pc.ascii_split_whitespace(pc.ascii_lower(texts) if fold_case else texts)
        )

    @classmethod
    def of_pieces(cls, token_lists: pa.ListArray) -> TokenizedTexts:
        """Encode pre-tokenized texts, dropping empty tokens."""
        tokens = token_lists.flatten()
        is_nonempty = byte_lengths(tokens) > 0
        text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_nonempty]
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            np.bincount(text_indices, minlength=len(token_lists)),
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word. Hashes are deterministic across tasks."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, word_values, len(self.counts)).astype(
            np.float64
        )


def count_owner_code_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, code) pairs and their counts as three parallel arrays."""
    pairs = np.sort(text_indices << 32 | codes)
    run_boundaries = find_run_boundaries(pairs)
    pairs = pairs[run_boundaries[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF, np.diff(run_boundaries)


@dataclass(frozen=True)
class ShingleSets:
    """Distinct 64-bit shingle hashes for each text in a batch. Hashes for text ``i`` start at offset ``bounds[i]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build shingle sets. A text shorter than ``shingle_words`` becomes one shingle, or none if it has no words."""
        words = TokenizedTexts.of(texts)
        word_hashes = words.vocabulary_hashes()[words.codes]
        remaining_words = sizes_to_offsets(words.counts)[1:][words.owners] - np.arange(
            len(word_hashes)
        )
        hashes = word_hashes
        for offset in range(1, shingle_words):
            hashes = mix64(hashes) + np.roll(word_hashes, -offset) * (
                remaining_words > offset
            )
        is_shingle_start = (
            remaining_words >= np.minimum(words.counts, shingle_words)[words.owners]
        )
        encoded = pa.array(mix64(hashes[is_shingle_start])).dictionary_encode()
        text_indices, codes, _ = count_owner_code_pairs(
            words.owners[is_shingle_start], encoded.indices.to_numpy()
        )
        return cls(
            encoded.dictionary.to_numpy()[codes],
            sizes_to_offsets(np.bincount(text_indices, minlength=len(texts))),
        )
