"""Bloom filter key lookups that avoid a full shuffle of a large table.

A key set too large to broadcast still fits in a fixed-size Bloom filter. The filter has no false negatives and few
false positives, so the exact join that follows shuffles about as much data as the key set itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.keyed import null_safe_join
from cohortwise.operators.sizing import estimate_size_bytes, prepare_lookup

# Maximum number of 64-bit words in the filter table, which bounds its broadcast size. The false positive rate is
# about 1 in 80 at 10 million keys; at 100 million or more, the filter provides little benefit.
BLOOM_FILTER_WORDS = 2**21
_BITS_PER_KEY = 3


def with_bloom_filter_flag(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, which is false only if the row definitely has no match in ``keys``, compared on its columns."""
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 32), F.lit(BLOOM_FILTER_WORDS)).alias(
        "_word"
    )
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask: Column = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = keys.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    probed = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word", "left")
    return probed.select(
        *df.columns, (F.zeroifnull("_bits").bitwiseAND(mask) == mask).alias(flag_col)
    )


def filter_matching_keys(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``stored`` whose key appears in ``incoming``, using a null-safe semi join."""
    if not estimate_size_bytes(stored):
        return stored
    keys, is_broadcast = prepare_lookup(incoming.select(*key))
    if not is_broadcast:
        keys = keys.distinct().hint("merge")
        stored = (
            with_bloom_filter_flag(stored, keys, "_may_match")
            .filter("_may_match")
            .drop("_may_match")
        )
    return null_safe_join(stored, keys, key, "semi")
