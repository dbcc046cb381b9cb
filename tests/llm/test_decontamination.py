from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
import xxhash

from cohortwise.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    drop_contaminated,
)
from cohortwise.llm.queries import contaminated_documents
from cohortwise.llm.simhash import (
    compute_window_fingerprints,
    with_index_keys,
    with_probe_keys,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)


def items(spark, texts, ids=None):
    return create_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def make_perturbed_copies(words: list[str]) -> list[list[str]]:
    """Return synthetic variants of ``words`` with truncations, reordering, substitutions, insertions or deletions."""
    truncated_length = math.ceil(0.85 * len(words))
    half = len(words) // 2
    copies = [
        words[:truncated_length],
        words[-truncated_length:],
        words[:half],
        words[half:] + words[:half],
    ]
    for position in (1, half, len(words) - 4):
        copies += [
            words[:position] + ["other"] * count + words[position + count :]
            for count in (1, 2, 3)
        ]
        copies += [
            words[:position] + ["other"] * count + words[position:]
            for count in (1, 8, 30)
        ]
        copies.append(words[:position] + words[position + 2 :])
    return copies


def brute_force_matches(
    texts: list[str], benchmark: list[str], config: MatchConfig
) -> dict:
    """Find matches by comparing each benchmark item with every document window eight words longer than the item."""

    def extract_shingles(words: list[str]) -> set:
        return set(zip(*(words[shift:] for shift in range(config.shingle_words))))

    counts = Counter(
        shingle for item in benchmark for shingle in extract_shingles(item.split())
    )
    similarities = {}
    for item_id, item in enumerate(map(str.split, benchmark)):
        weights = {
            shingle: math.log1p(len(benchmark) / counts[shingle])
            for shingle in extract_shingles(item)
        }
        for doc_id, words in enumerate(map(str.split, texts)):
            windows = (
                extract_shingles(words[start : start + len(item) + 8])
                for start in range(len(words))
            )
            max_overlap = max(
                sum(map(weights.get, window & weights.keys())) for window in windows
            )
            similarities[doc_id, item_id] = round(
                max_overlap / sum(weights.values()), 9
            )
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= config.similarity
    }


def test_fingerprints_are_bitwise_majority_of_word_hashes(spark):
    words = generate_text(1, 90, vocabulary=30).split() + ["same"] * 70
    lengths = [3, 15, 63]
    hashes = [xxhash.xxh64_intdigest(word.encode(), seed=42) for word in words]
    windows = compute_window_fingerprints(
        spark.createDataFrame([(words,)], "words array<string>"), lengths, 4
    ).collect()
    assert len(windows) == 40 * len(lengths)
    for window in windows:
        length = lengths[window.size_class]
        bit_counts = [
            sum(
                word_hash >> bit & 1
                for word_hash in hashes[window.start : window.start + length]
            )
            for bit in range(64)
        ]
        assert window.fingerprint == to_signed_int64(
            sum((2 * count > length) << bit for bit, count in enumerate(bit_counts))
        )


@pytest.mark.parametrize("radius", [0, 2, 7, 9])
def test_index_finds_all_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    originals = [rng.getrandbits(64) for _ in range(300)]
    evenly_spread_bits = [16 * (i % 4) + i // 4 for i in range(radius)]
    bit_flips = [
        evenly_spread_bits,
        *(rng.sample(range(64), radius) for _ in originals[1:]),
    ]
    perturbed = [
        value ^ sum(1 << bit for bit in bits)
        for value, bits in zip(originals, bit_flips)
    ]
    schema = "n int, size_class int, fingerprint long"
    index_df, probe_df = (
        spark.createDataFrame(
            [(n, 1, to_signed_int64(value)) for n, value in enumerate(fingerprints)],
            schema,
        )
        for fingerprints in (originals, perturbed)
    )
    matches = with_probe_keys(probe_df).join(
        with_index_keys(index_df, radius), ["key", "n"]
    )
    assert matches.select("n").distinct().count() == len(originals)


def test_finds_copies_of_any_length_and_offset_across_multiple_scans(spark):
    sizes = [*range(8, 20), 41, 66, 67, 200]
    benchmark = [generate_text(size, size) for size in sizes]
    cases = [(item_id, offset) for item_id in range(len(sizes)) for offset in range(5)]
    copies = [text.upper().replace(" ", ", ") for text in benchmark]
    texts = [
        f"{generate_text(1000, offset)} {copies[item_id]}! {generate_text(1001, offset % 2)}"
        for item_id, offset in cases
    ]
    docs = create_documents_df(
        spark, texts + [generate_text(seed, 300) for seed in range(2000, 2050)]
    )
    matches = find_benchmark_matches(
        docs, items(spark, benchmark), MatchConfig(max_index_rows=5000)
    )
    assert sorted(matches.collect()) == [
        (doc_id, item_id, 1.0, 0, offset)
        for doc_id, (item_id, offset) in enumerate(cases)
    ]


@pytest.mark.parametrize(
    "sizes, matching",
    [
        ([8, 13, 30, 51, 66], MatchConfig()),
        ([60], MatchConfig(shingle_words=3, similarity=0.45)),
    ],
)
def test_perturbed_copy_detection_matches_brute_force_at_every_alignment(
    spark, sizes, matching
):
    benchmark = [generate_text(size, size) for size in sizes] + [
        f"{generate_text(1, 30)} {generate_text(seed, 25)}" for seed in (2, 3)
    ]
    copies = [
        " ".join(copy)
        for item in benchmark
        for copy in make_perturbed_copies(item.split())
    ]
    paddings = [
        *((left_pad, 0) for left_pad in range(4)),
        *((left_pad, 20) for left_pad in range(69, 73)),
    ]
    texts = [
        f"{generate_text(1000, left_pad)} {copy} {generate_text(1001, right_pad)}"
        for copy in copies
        for left_pad, right_pad in paddings
    ]
    expected = brute_force_matches(texts, benchmark, matching)
    matches = find_benchmark_matches(
        create_documents_df(spark, texts), items(spark, benchmark), matching
    ).collect()
    actual = {(row.doc_id, row.item_id): row.similarity for row in matches}
    assert len(actual) == len(expected)
    assert actual == pytest.approx(expected)
    assert {row.hamming_distance is None for row in matches} == {True, False}
    prefix_matches = [
        row
        for row in matches
        if benchmark[row.item_id].startswith(copies[row.doc_id // len(paddings)])
    ]
    unaligned = [row for row in prefix_matches if row.hamming_distance is None]
    assert unaligned and all(
        row.start_word == paddings[row.doc_id % len(paddings)][0] for row in unaligned
    )


def test_fingerprint_candidates_are_verified_by_exact_similarity(spark):
    words = generate_text(1, 60).split()
    preamble = generate_text(2, 50)
    benchmark = [
        " ".join(words),
        *(f"{preamble} {generate_text(seed, 6)}" for seed in range(10, 40)),
    ]
    one_word_changed = " ".join([*words[:30], "other", *words[31:]])
    reordered = " ".join(word for pair in zip(words[1::2], words[::2]) for word in pair)
    docs = create_documents_df(
        spark, [one_word_changed, reordered, f"{preamble} {generate_text(99, 6)}"]
    )
    (match,) = find_benchmark_matches(docs, items(spark, benchmark)).collect()
    assert (match.doc_id, match.item_id, match.similarity) == (
        0,
        0,
        pytest.approx(51 / 56),
    )
    assert match.hamming_distance > 0


def test_edge_case_rows(spark):
    item = f"Straße {generate_text(1, 11)}"
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(2, 300_000)} {item}",
        item.upper(),
        item.upper(),
        item,
    ]
    docs = create_documents_df(spark, texts, [0, 1, 2, 3, 4, 5, 6, 6, None])
    matches = find_benchmark_matches(
        docs,
        items(spark, [*EDGE_CASE_TEXTS, item, item, item], [0, 1, 2, 3, 4, 5, 5, None]),
    )
    actual = [
        (row.doc_id, row.item_id, row.start_word)
        for row in matches.orderBy("doc_id", "item_id").collect()
    ]
    assert actual == [
        (doc_id, item_id, 300_000 * (doc_id == 5))
        for doc_id in (None, 5, 6)
        for item_id in (None, 5)
    ]
    clean_docs = drop_contaminated(docs, matches)
    assert clean_docs.columns == docs.columns and sorted(
        row.doc_id for row in clean_docs.collect()
    ) == [0, 1, 2, 3, 4]


def test_empty_tables(spark):
    assert find_benchmark_matches(
        create_documents_df(spark, [generate_text(1, 9)]), items(spark, [])
    ).isEmpty()
    assert find_benchmark_matches(
        create_documents_df(spark, []), items(spark, [generate_text(1, 9)])
    ).isEmpty()


def test_query_returns_exactly_the_documents_containing_benchmark_items(
    spark, data_dir
):
    def read_normalized_texts(table: str, id_col: str) -> dict:
        return {
            row[id_col]: re.sub(r"[\W_]+", " ", f" {row['text'].casefold()} ")
            for row in read_sample_rows(data_dir, table)
        }

    docs = read_normalized_texts("documents", "doc_id")
    benchmark = read_normalized_texts("benchmark", "item_id")
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs.items()
        for item_id, item in benchmark.items()
        if item in text
    }
    assert (
        expected
        and {row[:2] for row in contaminated_documents(spark, data_dir).collect()}
        == expected
    )
