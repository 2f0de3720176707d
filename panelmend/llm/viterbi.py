"""Viterbi decoding of word sequences with a constant penalty for switching labels."""

from itertools import pairwise

import numpy as np

from panelmend.llm.arrays import lengths_to_offsets, ranges

_CHUNK_WORDS = 32


def viterbi_decode(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> np.ndarray:
    """Return the Viterbi path of each sequence, given integer `scores` with one row per word and one column per label.

    Ties are broken by keeping the current label, then by choosing the lowest label.
    """
    gaps = _forward_score_gaps(scores, offsets, penalty)
    # A path switches to a label right after a word where that label trails the best score by more than the penalty.
    switch_positions = np.where(gaps.T < -penalty, np.arange(1, len(scores) + 1), 0)
    latest_switch = np.maximum.accumulate(switch_positions, axis=1)

    labels = np.zeros(len(scores), np.int64)
    for sequence_start, end in pairwise(offsets.tolist()):
        while sequence_start < end:
            best_label = gaps[end - 1].argmax()
            start = max(latest_switch.item(best_label, end - 1), sequence_start)
            labels[start:end], end = best_label, start
    return labels


def _forward_score_gaps(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> np.ndarray:
    """Return, for each word and label, the score of the best path ending in that label minus the overall best score.

    The forward pass is vectorized across all chunks of all sequences. A chunk is recomputed until its entry gaps match
    the previous chunk's exit gaps, which converges quickly because gaps are clipped at the penalty. Chunks that score
    all labels equally (e.g. a script that no language uses) would propagate a gap indefinitely, so gaps skip over them.
    """
    lengths = np.diff(offsets)
    n_labels = scores.shape[1]
    chunk_offsets = lengths_to_offsets(-(-lengths // _CHUNK_WORDS))
    n_chunks = chunk_offsets[-1]
    positions = ranges(chunk_offsets[:-1] * _CHUNK_WORDS, lengths)
    padded = np.zeros((n_chunks, _CHUNK_WORDS, n_labels), np.int64)
    padded.reshape(-1, n_labels)[positions] = scores

    gaps = np.zeros_like(padded)
    entry_gaps = np.zeros((n_chunks, n_labels), np.int64)
    stale_chunks = np.arange(n_chunks)
    is_first = np.isin(stale_chunks, chunk_offsets)
    affects_gaps = is_first | (padded != padded[:, :, :1]).any(axis=(1, 2))
    continuation_chunks = np.flatnonzero(~is_first)
    source_chunks = np.maximum.accumulate(np.where(affects_gaps, stale_chunks, 0))[
        continuation_chunks - 1
    ]
    while len(stale_chunks):
        steps = padded[stale_chunks].transpose(1, 2, 0).copy()
        previous_gaps = entry_gaps[stale_chunks].T
        for step in steps:
            step += np.maximum(previous_gaps, -penalty)
            step -= step.max(axis=0)
            previous_gaps = step
        gaps[stale_chunks] = steps.transpose(2, 0, 1)
        exit_gaps = np.maximum(gaps[source_chunks, -1], -penalty)
        stale_chunks = continuation_chunks[
            (exit_gaps != entry_gaps[continuation_chunks]).any(axis=1)
        ]
        entry_gaps[continuation_chunks] = exit_gaps
    return gaps.reshape(-1, n_labels)[positions]
