"""Viterbi decoding, vectorized over a batch of sequences."""

import numpy as np

from skirmish.llm import arrays


def best_paths(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray | float
) -> np.ndarray:
    """Return the state at each step of each sequence's best path. Ties resolve to the lower state index.

    `scores` has one row per step, with the sequences concatenated, and one column per state. `transitions`
    is either a score matrix indexed by (source state, target state) or a scalar score for any state
    change. The scalar form runs in time linear in the number of states.
    """
    n_states = scores.shape[1]
    is_uniform = np.isscalar(transitions)
    transition_matrix = (
        transitions * (1 - np.eye(n_states)) if is_uniform else transitions
    ).astype(scores.dtype)

    # Order sequences by descending length so that those active at each step form a contiguous slice.
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    step = arrays.concat_ranges(np.zeros_like(lengths), lengths)
    step_offsets = arrays.lengths_to_offsets(np.bincount(step))
    packed_idx = step_offsets[step] + np.repeat(length_rank, lengths)
    trellis = np.empty((n_states, len(scores)), scores.dtype)
    trellis[:, packed_idx] = scores.T
    offsets = step_offsets.tolist()

    for prev_start, start, stop in zip(offsets, offsets[1:], offsets[2:]):
        prev_scores = trellis[:, prev_start : prev_start + stop - start]
        prev_scores -= prev_scores.max(axis=0)
        if is_uniform:
            trellis[:, start:stop] += np.maximum(prev_scores, transitions)
        else:
            trellis[:, start:stop] += (
                prev_scores[:, None] + transition_matrix[:, :, None]
            ).max(axis=0)

    path = np.empty(len(scores), np.int64)
    next_states = np.empty(0, np.int64)
    for start, stop in zip(offsets[-2::-1], offsets[::-1]):
        trellis[:, start : start + len(next_states)] += transition_matrix.take(
            next_states, axis=1
        )
        path[start:stop] = next_states = trellis[:, start:stop].argmax(axis=0)
    return path[packed_idx]
