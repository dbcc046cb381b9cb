"""Token counting with a unigram tokenizer, sharing dynamic programming state across a trie of pre-tokens.

The best segmentation of a prefix does not depend on what follows it. Each task therefore builds a trie of the
distinct pre-tokens in a slice of documents, runs one Viterbi step per trie node instead of one per input character,
and stores the token count at each terminal. A document's count is then a sum of lookups. Nothing is shuffled, so
frequent words cannot cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.words import TokenizedTexts, iter_text_slices
from cohortwise.operators.sizing import repartition_small_input

WORD_START = "▁"
# Limit the vocabulary size because it is serialized and sent to every task.
MAX_PIECES = 1_000_000

_TRIE_TEXT_BYTES = 12 * 2**20
_UNKNOWN_PENALTY = 10.0
# A path's cost is packed into one integer: millionths of a nat in the high bits, token count in the low bits. This
# keeps sums exact and breaks ties between equally likely segmentations in favor of fewer tokens.
_UNITS_PER_NAT = 10**6
_TOKEN_BITS = 32
_PIECE_COST_KEY = ""

# One entry per partial piece match at the end of a prefix: its vocabulary trie node and the best cost up to the
# start of the match. The last entry is the root, paired with the best cost of the whole prefix.
_ForwardState = list[tuple[dict, int]]


def read_pieces(model_path: str) -> dict[str, float]:
    """Load the non-special pieces of a SentencePiece model with their natural log probabilities.

    BPE models store merge ranks instead of probabilities, so their ranks are converted using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id) for piece_id in piece_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(ranked, 1)
    }


@dataclass(frozen=True)
class PrefixTrie:
    """A path-compressed trie stored in depth-first order.

    Branch ``i`` diverges from the previous path at ``fork_depths[i]``, has edge label ``labels[i]``, and ends at the
    terminal node for the word at index ``terminals[i]``.
    """

    fork_depths: list[int]
    labels: list[str]
    terminals: list[int]

    @classmethod
    def of(cls, words: Sequence[str]) -> PrefixTrie:
        """Build a trie by inserting words in sorted order, so each can only branch from the previous word's path."""
        trie = cls([], [], sorted(range(len(words)), key=words.__getitem__))
        prev_word = ""
        for word in map(words.__getitem__, trie.terminals):
            depth = 0
            max_depth = min(len(word), len(prev_word))
            while depth < max_depth and word[depth] == prev_word[depth]:
                depth += 1
            trie.fork_depths.append(depth)
            trie.labels.append(word[depth:])
            prev_word = word
        return trie


class UnigramScorer:
    """Viterbi scorer for a unigram model, with byte fallback for out-of-vocabulary characters."""

    def __init__(self, pieces: Mapping[str, float]):
        self._root: dict = {}
        for piece, log_probability in pieces.items():
            node = self._root
            for character in piece:
                node = node.setdefault(character, {})
            node[_PIECE_COST_KEY] = _token_cost(log_probability)
        self._characters = {piece for piece in pieces if len(piece) == 1}
        self._byte_cost = _token_cost(
            min(pieces.values(), default=0.0) - _UNKNOWN_PENALTY
        )

    def score(self, trie: PrefixTrie) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and log probability of each word's best segmentation, visiting each trie node once."""
        token_counts = [0] * len(trie.terminals)
        costs = [0] * len(trie.terminals)
        state_by_depth = dict.fromkeys(
            trie.fork_depths, self._step([(self._root, 0)], WORD_START)
        )
        for fork_depth, label, terminal in zip(
            trie.fork_depths, trie.labels, trie.terminals
        ):
            state = state_by_depth[fork_depth]
            for depth, character in enumerate(label, fork_depth + 1):
                state = self._step(state, character)
                if depth in state_by_depth:
                    state_by_depth[depth] = state
            costs[terminal], token_counts[terminal] = divmod(
                state[-1][1], 1 << _TOKEN_BITS
            )
        return (
            np.array(token_counts, np.int64),
            np.array(costs, np.float64) / -_UNITS_PER_NAT,
        )

    def _step(self, state: _ForwardState, character: str) -> _ForwardState:
        best_cost = math.inf
        if character not in self._characters:
            best_cost = state[-1][1] + self._byte_cost * len(character.encode())
        next_state = []
        for node, cost in state:
            if character in node:
                node = node[character]
                next_state.append((node, cost))
                if _PIECE_COST_KEY in node and cost + node[_PIECE_COST_KEY] < best_cost:
                    best_cost = cost + node[_PIECE_COST_KEY]
        next_state.append((self._root, best_cost))
        return next_state


def count_tokens(docs: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and the best segmentation's ``log_probability`` for each row.

    Texts are pre-tokenized on ASCII whitespace, preserving case, and each word is prefixed with ``WORD_START``.
    Ties go to fewer tokens. Null and empty texts get 0 for all three metrics. Texts and words are never truncated,
    duplicate rows are counted separately, and other columns are ignored.
    """
    if len(pieces) > MAX_PIECES:
        raise ValueError(f"A vocabulary may have at most {MAX_PIECES} pieces")

    def count_partition_tokens(batches):
        scorer = None
        for batch in iter_text_slices(batches, _TRIE_TEXT_BYTES):
            scorer = scorer or UnigramScorer(pieces)
            words = TokenizedTexts.of(batch["text"], fold_case=False)
            vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
                zero_copy_only=False
            )
            token_counts, log_probs = scorer.score(
                PrefixTrie.of([word.decode(errors="replace") for word in vocabulary])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "n_tokens": words.totals(token_counts[words.codes]).astype(
                        np.int64
                    ),
                    "log_probability": words.totals(log_probs[words.codes]),
                }
            )

    texts = repartition_small_input(docs.select(F.col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(
        count_partition_tokens,
        "doc_id bigint, n_words bigint, n_tokens bigint, log_probability double",
    )


def _token_cost(log_probability: float) -> int:
    return (round(-log_probability * _UNITS_PER_NAT) << _TOKEN_BITS) + 1
