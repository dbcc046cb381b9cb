"""SimHash fingerprinting and multi-index hashing of sliding word windows, implemented as Spark SQL expressions.

Each of a fingerprint's 64 bits is a majority vote over the window's word hashes (Charikar, 2002). Vote counters
are packed eight to a bigint, one per byte. The index follows Norouzi, Punjani and Fleet (2012).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRIDE = 4
# Lengths are odd to avoid tied votes, and below 64 so that each vote counter fits in a byte.
WINDOW_LENGTHS = tuple(range(STRIDE - 1, 64, STRIDE))

_BLOCKS, _BLOCK_BITS = 4, 16
_BYTE_LSB_MASK = 0x0101010101010101
_LANES = range(8)


def compute_window_fingerprints(
    df: DataFrame, lengths: Sequence[int], stride: int, shingle_words: int = 0
) -> DataFrame:
    """Explode each row into one row per window over ``words``, adding ``start``, ``size_class`` and ``fingerprint``.

    Windows start every ``stride`` words from offset 0, and ``size_class`` is an index into the ascending
    ``lengths``. Each length reuses the vote counts of the previous one, so a word is read once per start offset.
    Positions past the end of the text contribute a zero hash.

    If ``shingle_words`` is set, an extra size class holds the ``shingle_hash`` at every word, regardless of stride.
    Its ``start`` is that of the last window beginning at or before the shingle.
    """
    base_cols = [*df.columns, "start"]
    df = df.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    last_start = F.size("hashes") - min(lengths[0], shingle_words or lengths[0])
    df = df.withColumn(
        "start",
        F.explode(
            F.when(last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(stride)))
        ),
    )
    df = df.selectExpr("*", *(f"0L as votes_{lane}" for lane in _LANES))
    fingerprint_cols: list[str] = []
    for length in range(WINDOW_LENGTHS[0], lengths[-1] + 1, STRIDE):
        new_offsets = range(max(length - STRIDE, 0), length)
        df = df.selectExpr(
            "*",
            *(
                f"coalesce(get(hashes, start + {n}), 0L) as word_{n}"
                for n in new_offsets
            ),
        )
        df = df.selectExpr(
            *base_cols,
            "hashes",
            *fingerprint_cols,
            *(_bit_counts_sql(new_offsets, lane) for lane in _LANES),
        )
        if length in lengths:
            fingerprint_cols.append(f"fingerprint_{length}")
            df = df.selectExpr(
                "*", f"{_majority_bits_sql(length)} as {fingerprint_cols[-1]}"
            )
        # A generator makes codegen start a new method. A single method would be too large to JIT-compile.
        df = df.selectExpr("*", "explode(array(0)) as unused")
    shingle_offsets = range(stride if shingle_words else 0)
    shingles = [
        shingle_hash(F.col("hashes"), F.col("start") + offset, shingle_words)
        for offset in shingle_offsets
    ]
    windows = df.select(
        *base_cols,
        F.posexplode(F.array(*fingerprint_cols, *shingles)).alias(
            "size_class", "fingerprint"
        ),
    )
    return windows.withColumn("size_class", F.least("size_class", F.lit(len(lengths))))


def shingle_hash(hashes: Column, start: Column, size: int) -> Column:
    """Return an order-sensitive hash of ``size`` consecutive word hashes from the zero-based offset ``start``."""
    return F.xxhash64(*(F.get(hashes, start + n) for n in range(size)))


def _bit_counts_sql(word_offsets: range, lane: int) -> str:
    """Build SQL to update a lane's counters. Byte ``b`` of lane ``l`` counts the hashes with bit ``8b + l`` set."""
    votes = " + ".join(
        f"(shiftrightunsigned(word_{n}, {lane}) & {_BYTE_LSB_MASK}L)"
        for n in word_offsets
    )
    return f"votes_{lane} + {votes} as votes_{lane}"


def _majority_bits_sql(length: int) -> str:
    """Build SQL for the per-bit majority vote. The bias sets bit 6 of a counter exactly when it holds a majority."""
    bias = (64 - (length + 1) // 2) * _BYTE_LSB_MASK
    return " | ".join(
        f"shiftleft(shiftright(votes_{lane} + {bias}L, 6) & {_BYTE_LSB_MASK}L, {lane})"
        for lane in _LANES
    )


def enumerate_flip_masks(radius: int) -> list[tuple[int, int]]:
    """Return (block, XOR mask) pairs such that fingerprints within Hamming distance ``radius`` differ by one of them.

    By the pigeonhole principle, if every block ``b`` differed in more than ``(radius - b) // 4`` bits, the total
    distance would exceed ``radius``.
    """
    return [
        (block, sum(1 << bit for bit in bits))
        for block in range(_BLOCKS)
        for num_flips in range((radius - block) // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), num_flips)
    ]


def with_index_keys(windows: DataFrame, radius: int) -> DataFrame:
    """Explode each window into every ``key`` needed to match fingerprints within Hamming distance ``radius``."""
    masks_sql = ", ".join(
        f"struct({block} as block, {mask}L as mask)"
        for block, mask in enumerate_flip_masks(radius)
    )
    exploded = windows.selectExpr("*", f"inline(array({masks_sql}))")
    return exploded.withColumn("key", _block_key().bitwiseXOR(F.col("mask"))).drop(
        "block", "mask"
    )


def with_probe_keys(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per fingerprint block, adding the ``key`` used to probe the index."""
    blocks = windows.withColumn("block", F.explode(F.lit(list(range(_BLOCKS)))))
    return blocks.withColumn("key", _block_key()).drop("block")


def _block_key() -> Column:
    bits_sql = (
        f"shiftrightunsigned(fingerprint, block * {_BLOCK_BITS}) & {2**_BLOCK_BITS - 1}"
    )
    return F.expr(
        f"shiftleft(size_class * {_BLOCKS} + block, {_BLOCK_BITS}) | ({bits_sql})"
    )
