"""Combining labelers that vote or abstain, without labelled data.

A pattern is one item's votes as a string with a digit per labeler: ``0`` for the
first class, ``1`` for the second, ``2`` for an abstention.  All functions work on
counted patterns, of which there are at most 3 ** (number of labelers).
"""

from __future__ import annotations

import numpy as np

ABSTAIN = 2
#: The constraint on labelers can make estimates alternate for ever, by then in small steps.
MOST_STEPS = 500


def as_votes(patterns: list[str], labelers: int) -> np.ndarray:
    return np.array([[int(v) for v in p] for p in patterns], int).reshape(-1, labelers)


def estimate(seen: np.ndarray, weight: np.ndarray, start: np.ndarray, tolerance: float = 1e-7) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over vote patterns, each counted ``weight`` times.

    Returns the share of the first class and, per labeler, the probability of each vote
    in either class (labelers x 2 x 3).  Votes are taken as independent given the class.
    ``start`` is a first guess at each pattern's probability of the first class.  A
    labeler can't come out as voting for the second class more often in the first.
    """
    labelers = seen.shape[1]
    if not len(seen):
        return 0.5, np.full((labelers, 2, 3), 1 / 3)
    is_vote = np.stack([seen == v for v in range(3)], axis=2).astype(float)
    first = start
    for _ in range(MOST_STEPS):
        share = (weight @ first + 1) / (weight.sum() + 2)
        rates = np.stack([np.einsum("p,prv->rv", weight * q, is_vote) + [1, 0.1, 1] for q in (first, 1 - first)], axis=1)
        rates /= rates.sum(axis=2, keepdims=True)
        upside_down = rates[:, 0, 1] > rates[:, 1, 1]
        rates[upside_down] = rates[upside_down].mean(axis=1, keepdims=True)
        new = posterior(seen, share, rates)
        if np.abs(new - first).max() < tolerance:
            break
        first = new
    return float(share), rates


def posterior(seen: np.ndarray, share: float, rates: np.ndarray) -> np.ndarray:
    """Probability of the first class for each row of votes."""
    log = np.log(rates)
    each = [sum(log[r, c, seen[:, r]] for r in range(seen.shape[1])) for c in (0, 1)]
    return 1 / (1 + np.exp(np.clip(each[1] - each[0], -500, 500)) * (1 - share) / share)
