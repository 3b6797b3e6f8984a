"""A hidden Markov model whose observations are several independent categorical features."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Sentinel state: the sequence has no previous state, or its final state is unspecified.
UNCONSTRAINED = -1


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / np.maximum(
        weights.sum(axis=-1, keepdims=True), np.finfo(float).tiny
    )


def decode_boundary_states(segment_scores: np.ndarray) -> list[tuple[int, int]]:
    """Return the previous and final state of each consecutive segment on the best overall path."""
    best_scores = segment_scores[0][UNCONSTRAINED]
    backpointers = []
    for scores in segment_scores[1:]:
        path_scores = best_scores[:, None] + scores[:UNCONSTRAINED]
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0)
    final_states = [int(best_scores.argmax())]
    for prev_states in reversed(backpointers):
        final_states.append(int(prev_states[final_states[-1]]))
    return list(pairwise([UNCONSTRAINED, *reversed(final_states)]))


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by its initial, transition and per-feature emission probability tables."""

    tables: tuple[np.ndarray, ...]

    @classmethod
    def from_weights(cls, *tables: Sequence) -> "HiddenMarkovModel":
        """Build a model from tables of unnormalized weights."""
        return cls(
            tuple(_normalize_weights(np.array(table, float)) for table in tables)
        )

    def _log_chances(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the transition log probabilities and each row's emission log probabilities.

        The ``UNCONSTRAINED`` row of the transition matrix holds the initial state distribution.
        """
        with np.errstate(divide="ignore"):
            start, transition, *emissions = map(np.log, self.tables)
        scores = sum(
            table.T[values] for table, values in zip(emissions, features.T, strict=True)
        )
        return np.vstack([transition, start]), scores

    def crossing(self, features: np.ndarray) -> np.ndarray:
        """Return a sequence's best path scores, indexed by previous state and final state."""
        log_transitions, scores = self._log_chances(features)
        best_scores = log_transitions + scores[0]
        for score in scores[1:]:
            best_scores = (
                best_scores[:, :, None] + log_transitions[:UNCONSTRAINED]
            ).max(axis=1) + score
        return best_scores

    def viterbi(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        boundary_states: np.ndarray | None = None,
    ) -> np.ndarray:
        """Decode the most likely states for ``features``, whose sequences start at ``offsets``.

        ``boundary_states`` optionally fixes each sequence's previous and final state; see
        ``decode_boundary_states``. Decoding is vectorized across sequences, so a batch takes one
        step per row of its longest sequence.
        """
        log_transitions, scores = self._log_chances(features)
        boundary_states = (
            np.full((len(offsets) - 1, 2), UNCONSTRAINED)
            if boundary_states is None
            else boundary_states
        )
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        starts = offsets[longest_first]
        lengths = lengths[longest_first]
        num_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        prev_states, final_states = boundary_states[longest_first].T

        backpointers = np.zeros(scores.shape, np.int8)
        scores[starts] += log_transitions[prev_states]
        for step in range(1, len(num_active)):
            rows = starts[: num_active[step]] + step
            path_scores = scores[rows - 1, :, None] + log_transitions[:UNCONSTRAINED]
            backpointers[rows] = path_scores.argmax(axis=1)
            scores[rows] += path_scores.max(axis=1)
        states = scores.argmax(axis=1)
        states[(starts + lengths - 1)[final_states != UNCONSTRAINED]] = final_states[
            final_states != UNCONSTRAINED
        ]
        for step in range(len(num_active) - 1, 0, -1):
            rows = starts[: num_active[step]] + step
            states[rows - 1] = backpointers[rows, states[rows]]
        return states

    def counts(
        self, features: np.ndarray, offsets: np.ndarray, boundary_states: np.ndarray
    ) -> np.ndarray:
        """Return the Viterbi paths' initial, transition and emission counts as one flat array."""
        states = self.viterbi(features, offsets, boundary_states)
        prev_states = np.roll(states, 1)
        non_empty = np.flatnonzero(np.diff(offsets))
        prev_states[offsets[non_empty]] = boundary_states[non_empty, 0]
        is_initial = prev_states == UNCONSTRAINED
        events = [
            (states[is_initial],),
            (prev_states[~is_initial], states[~is_initial]),
        ]
        events += [(states, values) for values in features.T]
        return np.concatenate(
            [
                np.bincount(
                    np.ravel_multi_index(indices, table.shape), minlength=table.size
                )
                for table, indices in zip(self.tables, events, strict=True)
            ]
        )

    def adapted(self, counts: np.ndarray, weight: float) -> "HiddenMarkovModel":
        """Interpolate this model with the normalized ``counts``, giving the counts ``weight``."""
        counts_by_table = np.split(
            counts, np.cumsum([table.size for table in self.tables])[:-1]
        )
        return self.from_weights(
            *(
                weight * _normalize_weights(table_counts.reshape(table.shape))
                + (1 - weight) * table
                for table, table_counts in zip(
                    self.tables, counts_by_table, strict=True
                )
            )
        )
