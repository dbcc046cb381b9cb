from __future__ import annotations

import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from cohortwise.llm.queries import DEFAULT_VOCABULARY, document_token_counts
from cohortwise.llm.token_counts import (
    WORD_START,
    PrefixTrie,
    UnigramScorer,
    count_tokens,
    read_pieces,
)
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    plain_words,
    read_sample_rows,
)

PIECES = {
    WORD_START: -1.0,
    "a": -2.0,
    "b": -2.0,
    "ab": -4.0,
    "bab": -5.0,
    f"{WORD_START}a": -3.5,
    "aé": -9.0,
}


def enumerate_segmentations(text: str):
    """Yield the negative log probability and token count of every segmentation of the text."""
    if not text:
        yield 0.0, 0
    for end in range(1, len(text) + 1):
        prefix = text[:end]
        if prefix in PIECES or end == 1:
            cost, tokens = (
                (-PIECES[prefix], 1)
                if prefix in PIECES
                else (19.0 * len(prefix.encode()), len(prefix.encode()))
            )
            yield from (
                (cost + suffix_cost, tokens + suffix_tokens)
                for suffix_cost, suffix_tokens in enumerate_segmentations(text[end:])
            )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("abé", min_size=1, max_size=8), unique=True))
def test_scorer_finds_optimal_segmentation_for_each_word(words):
    token_counts, scores = UnigramScorer(PIECES).score(PrefixTrie.of(words))
    assert list(zip(-scores, token_counts)) == [
        min(enumerate_segmentations(WORD_START + word)) for word in words
    ]


def test_trie_stores_shared_prefixes_once():
    words = ["team", "tea", "to", "teams", "ten", "a"]
    prefixes = {word[:end] for word in words for end in range(1, len(word) + 1)}
    assert sum(map(len, PrefixTrie.of(words).labels)) == len(prefixes)


def test_count_tokens_handles_edge_cases(spark):
    docs_df = create_documents_df(
        spark,
        [None, "", " \n", "ab é", "ab é", "ab" * 200_000, "a"],
        [0, 1, 2, 3, 3, 4, None],
    )
    assert count_tokens(docs_df, PIECES).orderBy("doc_id").collect() == [
        (None, 1, 2, -3.0),
        *((doc_id, 0, 0, 0.0) for doc_id in (0, 1, 2)),
        *[(3, 2, 5, -44.0)] * 2,
        (4, 1, 200_001, -700_001.0),
    ]
    assert count_tokens(create_documents_df(spark, []), PIECES).isEmpty()


def test_query_matches_reference_unigram_tokenizer(spark, data_dir):
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    assert sum(map(math.exp, pieces.values())) == pytest.approx(1)
    tokenizer = Unigram([("<unk>", 0.0), *pieces.items()], 0, False)
    expected = {
        row["doc_id"]: sum(
            len(tokenizer.tokenize(WORD_START + word))
            for word in plain_words(row["text"], False)
        )
        for row in read_sample_rows(data_dir, "documents")
    }
    assert {
        doc_id: row.n_tokens
        for doc_id, row in collect_by_id(document_token_counts(spark, data_dir)).items()
    } == expected
