"""The scaled forward-backward algorithm for Markov chains, vectorized across sequences.

Sequences are packed in time-major order, longest first, so each time step is a single matrix
product. See Rabiner, "A Tutorial on Hidden Markov Models", Proc. IEEE 1989.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from plenaria.llm import batches


class ChainParams(NamedTuple):
    """Positive initial-state, transition and emission (code by state) weights."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


class Trellis:
    """The forward pass over sequences given as concatenated ``codes`` and their ``lengths``."""

    def __init__(self, params: ChainParams, codes: np.ndarray, lengths: np.ndarray):
        self._chain, self._lengths = params, lengths
        self._widths = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        offsets = batches.lengths_to_offsets(self._widths)
        self._steps = list(pairwise(offsets.tolist()))
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self._slots = offsets[batches.concat_ranges(0, lengths)] + np.repeat(
            ranks, lengths
        )
        packed_codes = np.empty(len(codes), np.intp)
        packed_codes[self._slots] = codes

        # To avoid underflow, normalize each step to sum to 1 and scale its emissions to match.
        self._emitted = params.emissions.take(packed_codes, axis=0)
        self._forward = np.empty_like(self._emitted)
        self._scales = np.empty(len(codes))
        ones = np.ones_like(params.transitions)
        prior = params.initial[None]
        for start, stop in self._steps:
            emissions = self._emitted[start:stop]
            alpha = np.multiply(
                prior[: stop - start], emissions, out=self._forward[start:stop]
            )
            totals = alpha.dot(ones)
            alpha /= totals
            emissions /= totals
            self._scales[start:stop] = totals[:, 0]
            prior = alpha.dot(params.transitions)

    def log_weights(self) -> np.ndarray:
        """Return the natural log of each sequence's total weight over all state paths."""
        log_scales = np.log(self._scales)[self._slots]
        return np.bincount(
            batches.lengths_to_parent_indices(self._lengths),
            log_scales,
            len(self._lengths),
        )

    def posteriors(self) -> np.ndarray:
        """Return the probability of each state at each position, given the whole sequence."""
        return (self._forward * self._backward()).take(self._slots, axis=0)

    def expected_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the expected initial-state counts, expected transition counts and posteriors."""
        beta = self._backward()
        n_initial = self._widths[:1].sum()
        prev_slots = np.arange(n_initial, len(beta)) - np.repeat(
            self._widths[:-1], self._widths[1:]
        )
        weighted_beta = beta[n_initial:] * self._emitted[n_initial:]
        transition_counts = self._chain.transitions * (
            self._forward.take(prev_slots, axis=0).T @ weighted_beta
        )
        beta *= self._forward
        return (
            beta[:n_initial].sum(axis=0),
            transition_counts,
            beta.take(self._slots, axis=0),
        )

    def _backward(self) -> np.ndarray:
        beta = np.ones_like(self._forward)
        transitions_t = self._chain.transitions.T.copy()
        for (start, stop), (prev_start, _) in pairwise(reversed(self._steps)):
            weighted_beta = beta[start:stop] * self._emitted[start:stop]
            weighted_beta.dot(
                transitions_t, out=beta[prev_start : prev_start + stop - start]
            )
        return beta


def sum_by_code(codes: np.ndarray, values: np.ndarray, n_codes: int) -> np.ndarray:
    """Sum the rows of ``values``, grouped by code."""
    codes = codes.astype(np.intp, copy=False)
    return np.column_stack([np.bincount(codes, column, n_codes) for column in values.T])
