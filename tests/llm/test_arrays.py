from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwise.llm.arrays import (
    factorize_hashes,
    pack_integers,
    label_components_from_adjacency,
    unpack_integers,
    rebatch_by_group,
)
from cohortwise.llm.words import ShingleSets, TokenizedTexts
from tests.llm.corpus import plain_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
texts_strategy = st.lists(
    st.none() | st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=30), min_size=1, max_size=8
)


@hypothesis_settings
@given(texts_strategy)
def test_tokenizer_splits_on_ascii_whitespace(batch):
    tokenized = TokenizedTexts.of(pa.array(["sliced off", *batch], pa.string())[1:])
    assert tokenized.vocabulary.take(tokenized.codes).to_pylist() == [
        word for text in batch for word in plain_words(text)
    ]
    assert tokenized.counts.tolist() == [len(plain_words(text)) for text in batch]


@hypothesis_settings
@given(texts_strategy, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(batch, shingle_size):
    shingle_sets = ShingleSets.of(pa.array(batch, pa.string()), shingle_size)
    hashed = [
        set(part) for part in np.split(shingle_sets.hashes, shingle_sets.bounds[1:-1])
    ]
    unhashed = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in map(plain_words, batch)
    ]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 2**63 - 1), min_size=1))
def test_pack_integers_round_trips(values):
    assert unpack_integers(pack_integers(np.array(values))).tolist() == values


@hypothesis_settings
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_factorize_hashes_matches_numpy_unique(values):
    hashes = np.array(values, np.uint64)
    assert all(
        map(
            np.array_equal,
            factorize_hashes(hashes),
            np.unique(hashes, return_inverse=True),
        )
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatch_keeps_each_group_in_one_batch(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert [key for batch in rebatched for key in batch] == sorted(keys)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=14))
def test_component_label_is_minimum_reachable_vertex(edges):
    adjacency = np.eye(12, dtype=bool)
    for left, right in edges:
        adjacency[left, right] = adjacency[right, left] = True
    assert (
        label_components_from_adjacency(adjacency)
        == np.linalg.matrix_power(adjacency, 12).argmax(axis=1)
    ).all()
