"""Distributed computation and lookup of corpus-wide n-gram counts.

The count table of a large corpus is about as large as the corpus, so it cannot be broadcast or collected, and a
join on n-gram would be heavily skewed by hot keys such as "the". Instead, the corpus is split into blocks. Each block
sends its *distinct* n-grams and their local counts to the shards that own their hash ranges. Each shard sums the
counts and returns the totals to each block in request order, so keys are shuffled only once. However frequent an
n-gram is, it is sent to its shard at most once per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrays import (
    buffer_to_binary_array,
    iter_bounded_slices,
    min_byte_width,
    factorize_hashes,
    binary_array_to_buffer,
    mix64,
    narrow_integers,
    sizes_to_offsets,
    pack_integers,
    find_run_boundaries,
    unpack_integers,
    widen_integers,
)
from cohortwise.llm.tables import stored
from cohortwise.llm.words import TokenizedTexts, iter_text_slices

_START_HASH = np.uint64(1)
_END_HASH = np.uint64(2)
# Keys only need to be unique among the roughly one million in a shard, so six bytes give a collision rate of about
# four per billion regardless of corpus size. Unigram keys keep all eight bytes.
_PHRASE_KEY_BYTES = 6


@dataclass(frozen=True)
class TokenBlock:
    """A block of tokenized documents, stored as word hashes with an end token after each document."""

    doc_ids: list[int | None]
    training: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, row: dict) -> TokenBlock:
        tokens = np.frombuffer(row["hashes"], np.uint64)[unpack_integers(row["codes"])]
        return cls(
            row["doc_ids"],
            np.array(row["training"], bool),
            unpack_integers(row["lengths"]),
            tokens,
        )

    @property
    def starts(self) -> np.ndarray:
        return sizes_to_offsets(self.lengths)[:-1]

    def parts(self, target_tokens: int) -> Iterator[tuple[TokenBlock, slice]]:
        """Yield sub-blocks of about ``target_tokens`` tokens, split between documents, each with its token slice."""
        offsets = sizes_to_offsets(self.lengths)
        for doc_slice in iter_bounded_slices(self.lengths, target_tokens):
            span = slice(offsets[doc_slice.start], offsets[doc_slice.stop])
            yield TokenBlock(
                self.doc_ids[doc_slice],
                self.training[doc_slice],
                self.lengths[doc_slice],
                self.tokens[span],
            ), span

    def per_token(self, doc_values: np.ndarray) -> np.ndarray:
        return np.repeat(doc_values, self.lengths)

    def preceding(
        self, values: np.ndarray, fill_value: np.ndarray | np.number
    ) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit keys of the distinct n-grams and the index of the n-gram ending at each token."""
        keys = self.tokens
        for _ in range(1, order):
            keys = mix64(self.preceding(keys, _START_HASH)) + self.tokens
        return factorize_hashes(keys)


def iter_block_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield block rows as dicts, decoding one row at a time."""
    for batch in batches:
        for index in range(len(batch)):
            yield batch.slice(index, 1).to_pylist()[0]


def build_token_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Store rows of ``doc_id``, ``text`` and ``training`` as compact blocks of about ``block_bytes`` of text each."""

    def encode_blocks(batches):
        for batch in iter_text_slices(batches, block_bytes):
            tokenized = TokenizedTexts.of(batch["text"])
            codes = np.insert(tokenized.codes + 1, np.cumsum(tokenized.counts), 0)
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "training": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["training"]
                    ),
                    "lengths": [pack_integers(tokenized.counts + 1)],
                    "hashes": [
                        np.insert(tokenized.vocabulary_hashes(), 0, _END_HASH).tobytes()
                    ],
                    "codes": [pack_integers(codes)],
                    "n_tokens": [len(codes)],
                }
            )

    schema = """
        doc_ids array<bigint>, training array<boolean>, lengths binary, hashes binary, codes binary, n_tokens bigint"""
    return stored(
        texts.mapInArrow(encode_blocks, schema).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )


def compute_ngram_totals(blocks: DataFrame, order: int) -> DataFrame:
    """Return each ``block`` with packed ``totals``, the counts of its ``TokenBlock.ngrams`` in all training documents.

    Summing ``distinct_ngrams`` and ``all_ngrams`` over all rows gives the training set's distinct and total counts.
    """
    total_tokens, max_block_tokens = blocks.agg(
        F.sum("n_tokens"), F.max("n_tokens")
    ).first()
    n_shards = math.ceil(total_tokens / max_block_tokens) if total_tokens else 1
    key_bytes = 8 if order == 1 else _PHRASE_KEY_BYTES
    count_bytes = min_byte_width(total_tokens or 0)

    def build_requests(batches):
        for row in iter_block_rows(batches):
            block = TokenBlock.of(row)
            keys, ngram_indices = block.ngrams(order)
            counts = np.bincount(
                ngram_indices[block.per_token(block.training)], minlength=len(keys)
            )
            shard_ids = ((keys >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)
            bounds = find_run_boundaries(shard_ids)
            yield pa.record_batch(
                {
                    "shard": shard_ids[bounds[:-1]],
                    "block": np.full(len(bounds) - 1, row["block"]),
                    "keys": buffer_to_binary_array(
                        narrow_integers(keys, key_bytes), bounds
                    ),
                    "counts": buffer_to_binary_array(counts.astype(np.uint32), bounds),
                }
            )

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        keys, bounds = binary_array_to_buffer(requests["keys"], f"V{key_bytes}")
        ngram_indices = factorize_hashes(mix64(widen_integers(keys).view(np.uint64)))[1]
        totals = np.bincount(
            ngram_indices, binary_array_to_buffer(requests["counts"], np.uint32)[0]
        ).astype(np.int64)
        is_first = np.arange(len(requests)) == 0
        return pa.table(
            {
                "shard": requests["shard"],
                "block": requests["block"],
                "totals": buffer_to_binary_array(
                    narrow_integers(totals[ngram_indices], count_bytes), bounds
                ),
                "distinct_ngrams": is_first * np.count_nonzero(totals),
                "all_ngrams": is_first * totals.sum(),
            }
        )

    def merge_responses(responses: pa.Table) -> pa.Table:
        totals, _ = binary_array_to_buffer(
            responses.sort_by("shard")["totals"], f"V{count_bytes}"
        )
        sums = {
            name: [responses[name].to_numpy().sum()]
            for name in ("distinct_ngrams", "all_ngrams")
        }
        return pa.table(
            {
                "block": responses["block"][:1],
                "totals": [pack_integers(widen_integers(totals))],
                **sums,
            }
        )

    stats_schema = "distinct_ngrams bigint, all_ngrams bigint"
    requests = blocks.mapInArrow(
        build_requests, "shard bigint, block bigint, keys binary, counts binary"
    )
    responses = requests.groupBy("shard").applyInArrow(
        aggregate_shard, f"shard bigint, block bigint, totals binary, {stats_schema}"
    )
    return stored(
        responses.groupBy("block").applyInArrow(
            merge_responses, f"block bigint, totals binary, {stats_schema}"
        )
    )
