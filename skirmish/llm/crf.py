"""A linear-chain conditional random field (CRF) that tags text spans using word shape features.

A token's features are its shape (such as `Xx` or `d.d.d.d`), length, digit count and, if frequent in the
training data, the word itself. Emission scores use a context window of two tokens on each side. States
follow the BIO scheme: state 0 is outside any span, and each span label has a begin and an inside state.
"""

import re
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skirmish.llm import arrays
from skirmish.llm.descent import minimize
from skirmish.llm.viterbi import best_paths

Span = tuple[str, int, int]

_CONTEXT_RADIUS = 2
_CONTEXT_OFFSETS = range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
_MIN_WORD_COUNT = 8
_TOKENS_PER_BATCH = 2**13
_BYTE_CLASSES = bytes(
    1 if byte >= 128 or chr(byte).isalnum() else 2 if 32 < byte < 127 else 0
    for byte in range(256)
)
_IS_JOINER_BYTE = bytes(chr(byte) in "._@+-/%" for byte in range(256))
_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_letters + string.digits).encode(), b"x" * 26 + b"X" * 26 + b"d" * 10
)


@dataclass(frozen=True)
class Tagger:
    """A trained CRF. `weights` is indexed by (offset, feature, state) and `transitions` by (from state, to state)."""

    kinds: list[str]
    words: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray


class _TokenSequence:
    """A batch of texts as one token sequence, with padding around each text that is never part of a span.

    Tokens with identical features share a `type`. Type 0 is padding.
    """

    def __init__(self, texts: pa.Array, vocabulary: list[str]):
        self.data, self.bounds = arrays.to_utf8_buffer(
            pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM]", " ")
        )
        byte_classes = arrays.translate(self.data, _BYTE_CLASSES)
        byte_classes[1:-1][
            arrays.translate(self.data, _IS_JOINER_BYTE)[1:-1]
            & byte_classes[:-2]
            & byte_classes[2:]
            == 1
        ] = 1
        self.tokens = tokens = arrays.tokenize(
            self.data, self.bounds, self._unjoined_at_borders(byte_classes)
        )
        shapes = _word_shapes(tokens.distinct).dictionary_encode()
        word_ids = pc.index_in(
            pc.utf8_lower(tokens.distinct), pa.array(vocabulary, pa.large_string())
        ).fill_null(len(vocabulary))
        pairs, pair_indices = np.unique(
            shapes.indices.to_numpy() * np.int64(len(vocabulary) + 1) + word_ids,
            return_inverse=True,
        )
        shape_names = shapes.dictionary.to_pylist()
        word_names = [*vocabulary, ""]
        self.type_features = [["blank"]] + [
            _extract_features(shape_names[shape_id], word_names[word_id])
            for shape_id, word_id in zip(*divmod(pairs, len(vocabulary) + 1))
        ]
        self.place = np.arange(len(tokens.row)) + _CONTEXT_RADIUS * (tokens.row + 1)
        self.type = np.zeros(
            len(tokens.row) + _CONTEXT_RADIUS * (len(texts) + 1), np.int64
        )
        self.type[self.place] = (pair_indices + 1)[tokens.code]

    def _unjoined_at_borders(self, byte_classes: np.ndarray) -> np.ndarray:
        """Reclassify joiners at the start or end of a text as punctuation, regardless of the adjacent text."""
        edge_offsets = np.concatenate(
            [
                self.bounds[self.bounds < len(byte_classes)],
                self.bounds[self.bounds > 0] - 1,
            ]
        )
        byte_classes[edge_offsets] = arrays.translate(
            self.data[edge_offsets], _BYTE_CLASSES
        )
        return byte_classes

    def indicators(
        self, feature_index: dict[str, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of type IDs and their feature IDs, skipping unknown features."""
        pairs = (
            (type_id, name)
            for type_id, names in enumerate(self.type_features)
            for name in names
        )
        return tuple(
            np.array(
                [
                    (type_id, feature_index[name])
                    for type_id, name in pairs
                    if name in feature_index
                ]
            ).T
        )

    def scores(self, type_scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute emission scores at `positions` from `type_scores`, which is indexed by (offset, type, state)."""
        return sum(
            table.take(self.type[positions + offset], axis=0)
            for table, offset in zip(type_scores, _CONTEXT_OFFSETS)
        )

    def code_points(self, first: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
        """Return the start and stop code point offsets of each token range within its text."""
        origins = self.bounds[self.tokens.row[first]]
        return arrays.code_points(
            self.data, origins, self.tokens.start[first], self.tokens.stop[last]
        )


def _word_shapes(words: pa.Array) -> pa.Array:
    ascii_words = pc.replace_substring_regex(
        pc.replace_substring_regex(words, r"[^\P{Lu}A-Z]", "X"), r"[^\x00-\x7f]", "x"
    )
    data, offsets = arrays.to_utf8_buffer(ascii_words)
    return arrays.from_utf8_buffer(arrays.translate(data, _SHAPE_TABLE), offsets).cast(
        pa.large_string()
    )


def _extract_features(shape: str, word: str) -> list[str]:
    short_shape = re.sub(r"(.)\1+", r"\1", shape)
    char_classes = "".join(sorted(set(shape) & set("Xxd@")))
    return [
        f"word={word}",
        f"shape={short_shape if len(short_shape) <= 9 else 'long'}",
        f"length={char_classes}:{min(len(shape) // 4, 6) if 'd' in char_classes else len(shape) > 1}",
        f"digits={char_classes}:{min(shape.count('d'), 20 if char_classes == 'd' else 3)}",
        f"changes={char_classes}:{min(len(short_shape) // 4, 3)}",
    ]


def _sum_weights_by_type(
    weights: np.ndarray, type_ids: np.ndarray, feature_ids: np.ndarray, n_types: int
) -> np.ndarray:
    type_scores = np.zeros(
        (n_types, len(_CONTEXT_OFFSETS), weights.shape[2]), weights.dtype
    )
    starts = np.flatnonzero(np.diff(type_ids, prepend=-1))
    type_scores[type_ids[starts]] = np.add.reduceat(
        weights.swapaxes(0, 1)[feature_ids], starts
    )
    return np.ascontiguousarray(type_scores.swapaxes(0, 1))


def tag(texts: pa.Array, tagger: Tagger) -> list[tuple[int, Span]]:
    """Run Viterbi decoding and return a (row, span) pair for each predicted span, with offsets in code points."""
    if not tagger.kinds:
        return []
    sequence = _TokenSequence(texts, tagger.words)
    transitions = tagger.transitions
    type_scores = _sum_weights_by_type(
        tagger.weights,
        *sequence.indicators(tagger.features),
        len(sequence.type_features),
    )
    type_scores -= type_scores[:, :, :1].copy()
    candidates = _contested(sequence, type_scores, transitions)
    positions = sequence.place[candidates]
    is_run_start = np.diff(positions, prepend=-1) != 1
    is_run_end = np.diff(positions, append=-1) != 1
    scores = sequence.scores(type_scores, positions)
    scores[is_run_start] += transitions[0]
    scores[is_run_end] += transitions[:, 0]
    states = best_paths(
        scores,
        np.diff(np.flatnonzero(is_run_start), append=len(positions)),
        transitions,
    )

    label_ids = (states + 1) // 2
    is_boundary = (
        is_run_start | (states % 2 == 1) | (label_ids != np.roll(label_ids, 1))
    )
    first = np.flatnonzero(is_boundary & (label_ids > 0))
    last = np.flatnonzero(np.roll(is_boundary, -1) & (label_ids > 0))
    starts, stops = (
        offsets.tolist()
        for offsets in sequence.code_points(candidates[first], candidates[last])
    )
    labels = [tagger.kinds[label_id - 1] for label_id in label_ids[first]]
    return list(
        zip(sequence.tokens.row[candidates[first]].tolist(), zip(labels, starts, stops))
    )


def _contested(
    sequence: _TokenSequence, type_scores: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the indices of candidate span tokens. The Viterbi path is guaranteed to tag all others as outside.

    A run of span tokens must score at least as high as tagging it all as outside. Each token's contribution
    to that gain has an upper bound, so a token is pruned if no run containing it has a high enough total bound.
    """
    transitions = transitions - transitions[0, 0]
    max_in_span_scores = transitions[1:, 1:].max(axis=0)
    max_entry_exit_score = (
        transitions[0, 1:] - max_in_span_scores
    ).max() + transitions[1:, 0].max()
    max_gain = np.zeros(len(sequence.place) + 1)
    for start in range(0, len(sequence.place), _TOKENS_PER_BATCH):
        scores = sequence.scores(
            type_scores, sequence.place[start : start + _TOKENS_PER_BATCH]
        )
        max_gain[start + 1 : start + 1 + len(scores)] = np.add(
            scores.T[1:], max_in_span_scores[:, None], order="C"
        ).max(axis=0)
    cumulative_gain = np.cumsum(max_gain)
    best_run_gain = (
        np.maximum.accumulate(cumulative_gain[::-1])[-2::-1]
        - np.minimum.accumulate(cumulative_gain)[:-1]
    )
    return np.flatnonzero(best_run_gain + max_entry_exit_score >= 0)


def train(texts: pa.Array, spans: list[list[Span]], steps: int = 50) -> Tagger:
    """Fit a tagger to the given spans by maximum likelihood with light L2 regularization."""
    doc_frequencies = Counter(
        word
        for text in texts.to_pylist()
        for word in set(re.findall(r"[^\W\d]+", text.lower()))
    )
    vocabulary = sorted(
        word for word, count in doc_frequencies.items() if count >= _MIN_WORD_COUNT
    )
    labels = sorted({label for doc_spans in spans for label, _, _ in doc_spans})
    sequence = _TokenSequence(texts, vocabulary)
    n_states = 2 * len(labels) + 1
    feature_index = {
        name: index
        for index, name in enumerate(
            sorted({n for names in sequence.type_features for n in names})
        )
    }
    weights = np.zeros(
        (len(_CONTEXT_OFFSETS), len(feature_index), n_states), np.float32
    )
    transitions = np.zeros((n_states, n_states))

    gold_states = np.zeros(len(sequence.type), np.int64)
    gold_states[sequence.place] = _spans_to_states(sequence, spans, labels)
    transition_mask = (sequence.type[:-1] > 0) | (sequence.type[1:] > 0)
    gold_transitions = np.bincount(
        (gold_states[:-1] * n_states + gold_states[1:])[transition_mask],
        minlength=n_states**2,
    ).reshape(transitions.shape)
    (type_ids, feature_ids), n_types = sequence.indicators(feature_index), len(
        sequence.type_features
    )
    has_feature = np.zeros((len(feature_index), n_types))
    has_feature[feature_ids, type_ids] = 1
    context_types = [
        sequence.type[sequence.place + offset] for offset in _CONTEXT_OFFSETS
    ]

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        scores = sequence.scores(
            _sum_weights_by_type(weights, type_ids, feature_ids, n_types),
            sequence.place,
        )
        residuals, expected_transitions = _forward_backward(
            scores, np.bincount(sequence.tokens.row), transitions
        )
        residuals[np.arange(len(residuals)), gold_states[sequence.place]] -= 1
        residuals_by_state = np.ascontiguousarray(residuals.T)
        type_gradients = np.array(
            [
                [
                    np.bincount(types, state_residuals, n_types)
                    for state_residuals in residuals_by_state
                ]
                for types in context_types
            ]
        )
        return (
            has_feature @ type_gradients.swapaxes(1, 2) + 0.1 * weights,
            expected_transitions - gold_transitions + 0.1 * transitions,
        )

    if len(sequence.place):
        minimize((weights, transitions), compute_gradients, steps, rate=0.3, decay=0.0)
    return Tagger(
        labels, vocabulary, feature_index, weights, transitions.astype(np.float32)
    )


def _spans_to_states(
    sequence: _TokenSequence, spans: list[list[Span]], labels: list[str]
) -> np.ndarray:
    token_indices = np.arange(len(sequence.place))
    starts, stops = sequence.code_points(token_indices, token_indices)
    doc_offsets = np.searchsorted(sequence.tokens.row, np.arange(len(spans) + 1))
    states = np.zeros(len(token_indices), np.int64)
    for doc_start, doc_stop, doc_spans in zip(doc_offsets, doc_offsets[1:], spans):
        for label, start, stop in doc_spans:
            span_tokens = doc_start + np.flatnonzero(
                (starts[doc_start:doc_stop] < stop)
                & (stops[doc_start:doc_stop] > start)
            )
            states[span_tokens] = 2 * labels.index(label) + 2
            states[span_tokens[:1]] -= 1
    return states


def _forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token state marginals and expected transition counts with the forward-backward algorithm."""
    positions = arrays.concat_ranges(np.zeros_like(lengths), lengths)
    remaining = -arrays.concat_ranges(1 - lengths, lengths)
    emission_potentials = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(
        np.float64
    )
    transition_potentials = np.exp(transitions)
    forward = emission_potentials * transition_potentials[0]
    backward = np.tile(transition_potentials[:, 0], (len(scores), 1))
    for distance in range(1, lengths.max()):
        indices = np.flatnonzero(positions == distance)
        forward[indices] = emission_potentials[indices] * _normalise_rows(
            forward[indices - 1] @ transition_potentials
        )
        indices = np.flatnonzero(remaining == distance)
        backward[indices] = _normalise_rows(
            (emission_potentials[indices + 1] * backward[indices + 1])
            @ transition_potentials.T
        )

    marginals = _normalise_rows(forward * backward)
    prev_forward = forward[remaining > 0]
    next_backward = (emission_potentials * backward)[positions > 0]
    expected_transitions = transition_potentials * (
        prev_forward.T
        @ (
            next_backward
            / (prev_forward @ transition_potentials * next_backward).sum(
                axis=1, keepdims=True
            )
        )
    )
    expected_transitions[0] += marginals[positions == 0].sum(axis=0)
    expected_transitions[:, 0] += marginals[remaining == 0].sum(axis=0)
    return marginals, expected_transitions


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
