"""A word-level linear-chain conditional random field (CRF), vectorised across sequences."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from wagemill.llm import batches

_NUM_HASHED_FEATURES = 1 << 18
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_NGRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@cache
def _casefold_code_point(code_point: int) -> int:
    """Lowercase a letter, leave a combining mark unchanged, and map any other code point to 0."""
    character = chr(code_point)
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


class Tokens:
    """A batch of texts tokenised into words: lowercased runs of letters and combining marks.

    Text ``t`` has ``counts[t]`` tokens. Token ``i`` spans ``starts[i]`` to ``stops[i]`` in its text, and has the
    word type (vocabulary index) ``types[i]``. ``spellings`` holds the 0-terminated code points of each word type.
    """

    def __init__(self, texts: Sequence[str]):
        code_points = batches.to_code_points(" ".join(texts) + " ")
        casefold_table = np.bincount(code_points).astype(np.uint32)
        distinct_code_points = np.flatnonzero(casefold_table)
        casefold_table[distinct_code_points] = [
            _casefold_code_point(cp) for cp in distinct_code_points.tolist()
        ]
        folded = casefold_table[code_points]
        token_mask = folded > 0
        starts, stops = (
            np.flatnonzero(np.diff(token_mask, prepend=False)).reshape(-1, 2).T
        )
        text_starts = batches.sizes_to_offsets([len(text) + 1 for text in texts])
        self.counts = np.diff(np.searchsorted(starts, text_starts))
        base_offsets = np.repeat(text_starts[:-1], self.counts)
        self.starts = starts - base_offsets
        self.stops = stops - base_offsets

        token_mask[stops] = True
        buffers = [
            None,
            pa.py_buffer(4 * batches.sizes_to_offsets(stops - starts + 1)),
            pa.py_buffer(folded[token_mask]),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        self.types = encoded.indices.to_numpy()
        self.spellings = np.frombuffer(
            b"".join(encoded.dictionary.to_numpy(zero_copy_only=False)), np.uint32
        )


class Features:
    """Sparse features of each word type, stored as pairs of type index (``owners``) and feature index (``rows``).

    Character n-grams, prefixes, suffixes and the whole word use feature hashing. The hashed features are followed
    by one membership feature per lexicon.
    """

    def __init__(self, spellings: np.ndarray, lexicons: Sequence[np.ndarray] = ()):
        ends = np.flatnonzero(spellings == 0)
        lengths = np.diff(ends, prepend=-1) - 1
        starts = ends - lengths
        char_type_ids = batches.owners(lengths + 1)
        remaining_chars = ends[char_type_ids] - np.arange(len(spellings))
        self.n_types = len(ends)
        self.word_hashes = np.add.reduceat(
            batches.mix64(remaining_chars << 21 | spellings), starts
        )

        feature_groups = [(np.arange(self.n_types), self.word_hashes)]
        ngrams = spellings.astype(np.uint64)
        for n in range(1, _MAX_AFFIX_LENGTH + 1):
            long_enough = np.flatnonzero(lengths >= n)
            feature_groups += [
                (long_enough, ngrams[starts[long_enough]]),
                (long_enough, ngrams[ends[long_enough] - n]),
            ]
            if n <= _MAX_NGRAM_LENGTH:
                ngram_starts = np.flatnonzero(remaining_chars >= n)
                feature_groups.append(
                    (char_type_ids[ngram_starts], ngrams[ngram_starts])
                )
            ngrams = ngrams[:-1] * _NGRAM_HASH_BASE + spellings[n:]
        type_ids = [types for types, _ in feature_groups]
        feature_ids = [
            self._hashed(values, group_id)
            for group_id, (_, values) in enumerate(feature_groups)
        ]
        for lexicon_id, lexicon in enumerate(lexicons):
            type_ids.append(
                np.flatnonzero(np.isin(self.word_hashes, lexicon, assume_unique=True))
            )
            feature_ids.append(
                np.full(len(type_ids[-1]), _NUM_HASHED_FEATURES + lexicon_id)
            )
        self.owners = np.concatenate(type_ids)
        self.rows = np.concatenate(feature_ids)

    @staticmethod
    def _hashed(values: np.ndarray, group_id: int) -> np.ndarray:
        hashes = batches.mix64(values + np.uint64(group_id << 56))
        return (hashes & np.uint64(_NUM_HASHED_FEATURES - 1)).astype(np.intp)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of the feature weights for each label and word type."""
        return np.stack(
            [
                np.bincount(self.owners, label_weights[self.rows], self.n_types)
                for label_weights in weights
            ]
        )


class PackedSequences:
    """Concatenated sequences in time-major order, so that each time step is one vectorised operation."""

    def __init__(self, lengths: np.ndarray):
        longest_first = np.argsort(-lengths, kind="stable")
        n_active = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        sequence_starts = batches.sizes_to_offsets(lengths)[longest_first]
        self._order = sequence_starts[
            batches.concat_ranges(0, n_active)
        ] + batches.owners(n_active)
        step_offsets = batches.sizes_to_offsets(n_active).tolist()
        self._steps = [
            (slice(prev_start, prev_start + stop - start), slice(start, stop))
            for prev_start, start, stop in zip(
                step_offsets, step_offsets[1:], step_offsets[2:]
            )
        ]

    def forward_backward(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probabilities (labels by tokens) and the expected count of each transition."""
        emissions = np.exp(scores - scores.max(axis=0)).take(self._order, axis=1)
        transition_potentials = np.exp(transitions - transitions.max())
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for prev_step, step in self._steps:
            forward[:, step] *= transition_potentials.T @ forward[:, prev_step]
            forward[:, step] /= forward[:, step].sum(axis=0)
        pair_counts = np.zeros_like(transition_potentials)
        for prev_step, step in reversed(self._steps):
            weighted_backward = emissions[:, step] * backward[:, step]
            message = transition_potentials @ weighted_backward
            normaliser = (forward[:, prev_step] * message).sum(axis=0)
            backward[:, prev_step] = message / normaliser
            pair_counts += (forward[:, prev_step] / normaliser) @ weighted_backward.T
        forward *= backward
        marginals = np.empty_like(forward)
        marginals[:, self._order] = forward / forward.sum(axis=0)
        return marginals, pair_counts * transition_potentials


@dataclass(frozen=True)
class LinearChainCRF:
    """A trained CRF: per-label feature weights, transition weights, and a lexicon of frequent words per label."""

    weights: np.ndarray
    transitions: np.ndarray
    lexicons: Sequence[np.ndarray]

    def marginals(self, tokens: Tokens, sequences: PackedSequences) -> np.ndarray:
        """Return the marginal probability of each label (rows) for each token (columns)."""
        scores = Features(tokens.spellings, self.lexicons).scores(self.weights)
        return sequences.forward_backward(
            scores.take(tokens.types, axis=1), self.transitions
        )[0]


def fit_crf(
    tokens: Tokens,
    labels: np.ndarray,
    n_labels: int,
    lengths: np.ndarray,
    lexicon_size: int = 300,
    n_epochs: int = 40,
    learning_rate: float = 0.3,
    l2_penalty: float = 1.0,
) -> LinearChainCRF:
    """Train a CRF by maximising the L2-regularised conditional log-likelihood with full-batch AdaGrad."""
    lexicons = _build_lexicons(tokens, labels, n_labels, lexicon_size)
    features = Features(tokens.spellings, lexicons)
    sequences = PackedSequences(lengths)
    active_features, features.rows = np.unique(features.rows, return_inverse=True)
    one_hot_labels = np.arange(n_labels)[:, None] == labels
    non_initial_positions = np.flatnonzero(batches.concat_ranges(0, lengths))
    observed_pairs = np.zeros((n_labels, n_labels))
    np.add.at(
        observed_pairs,
        (labels[non_initial_positions - 1], labels[non_initial_positions]),
        1,
    )

    weights = np.zeros((n_labels, len(active_features)))
    transitions = np.log(
        (observed_pairs + 1) / (observed_pairs + 1).sum(axis=1, keepdims=True)
    )
    squared_grad_sums = [np.ones_like(weights), np.ones_like(transitions)]
    for _ in range(n_epochs):
        marginals, expected_pairs = sequences.forward_backward(
            features.scores(weights).take(tokens.types, axis=1), transitions
        )
        type_grads = [
            np.bincount(tokens.types, error, features.n_types)
            for error in one_hot_labels - marginals
        ]
        feature_grads = np.stack(
            [
                np.bincount(features.rows, error[features.owners], len(active_features))
                for error in type_grads
            ]
        )
        grads = (feature_grads - l2_penalty * weights, observed_pairs - expected_pairs)
        for params, grad, squared_grad_sum in zip(
            (weights, transitions), grads, squared_grad_sums
        ):
            squared_grad_sum += grad**2
            params += learning_rate * grad / np.sqrt(squared_grad_sum)
    all_weights = np.zeros((n_labels, _NUM_HASHED_FEATURES + n_labels), np.float32)
    all_weights[:, active_features] = weights
    return LinearChainCRF(all_weights, transitions, lexicons)


def _build_lexicons(
    tokens: Tokens, labels: np.ndarray, n_labels: int, max_size: int
) -> list[np.ndarray]:
    """Build a lexicon per label. Rare words are excluded: they would always match in training, causing overfitting."""
    word_hashes = Features(tokens.spellings).word_hashes
    lexicons = []
    for label in range(n_labels):
        counts = np.bincount(tokens.types[labels == label], minlength=len(word_hashes))
        top_types = np.argsort(-counts, kind="stable")[:max_size]
        lexicons.append(np.unique(word_hashes[top_types[counts[top_types] >= 3]]))
    return lexicons
