"""Unsupervised estimation of per-field match weights for record linkage.

Fits a Fellegi-Sunter model by expectation-maximisation, with extra latent classes for relatives and
twins. Without them, a shared surname, address and phone would produce a false match. Fitting uses
only agreement pattern counts, and the number of patterns does not grow with the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np

# Agreement levels for a field: null in either record, different, or agreeing (higher is stricter).
MISSING, DIFFERS, AGREES = 0, 1, 2

PAIR_CLASSES = ("same_person", "twins", "relatives", "unrelated")

# Per field scope, the agreement group of each pair class: 0 for same person, 1 for relatives and
# 2 for chance. Twins share their parameters with relatives on every field except birth date.
AGREEMENT_GROUPS = {
    "personal": [0, 1, 1, 2],
    "birth": [0, 0, 1, 2],
    "household": [0, 1, 1, 2],
}

# Initial agreement probability for each of the three groups.
INITIAL_AGREEMENT_RATES = {
    "personal": (0.9, 0.01, 0.001),
    "birth": (0.9, 0.001, 0.001),
    "household": (0.7, 0.7, 0.001),
}

# Additive smoothing, so that no level has zero probability.
SMOOTHING = 0.01

type Pattern = tuple[int, ...]


@dataclass(frozen=True)
class MatchModel:
    """Class priors (``shares``) and a (class, level) likelihood table per field (``levels``)."""

    shares: np.ndarray
    levels: Sequence[np.ndarray]

    def posteriors(self) -> np.ndarray:
        """Return P(class | pattern), with the class on the first axis and one axis per field."""
        joint = np.stack(
            [
                reduce(
                    np.multiply.outer,
                    [table[pair_class] for table in self.levels],
                    prior,
                )
                for pair_class, prior in enumerate(self.shares)
            ]
        )
        return joint / joint.sum(axis=0)

    def weights(self) -> list[np.ndarray]:
        """Return the log2 likelihood ratio of match to non-match for each field and level."""
        non_match_priors = self.shares[1:] / self.shares[1:].sum()
        return [
            np.log2(table[0] / (non_match_priors @ table[1:])) for table in self.levels
        ]

    def sufficient_patterns(
        self, threshold: float, counts: np.ndarray
    ) -> list[Pattern]:
        """Return the minimal patterns that, along with all stronger ones, reach ``threshold``.

        When used as a match rule, a pattern places no constraint on its ``DIFFERS`` fields. Rules
        that cover no additional pairs in ``counts`` are omitted.
        """
        accepted = self.posteriors()[0] >= threshold
        for axis, size in enumerate(accepted.shape):
            by_level = np.moveaxis(accepted, axis, 0)
            for stronger, weaker in pairwise(
                [*reversed(range(AGREES, size)), MISSING, DIFFERS]
            ):
                by_level[weaker] &= by_level[stronger]
        patterns = np.argwhere(accepted)
        patterns = patterns[(patterns >= AGREES).any(axis=1)]
        minimal = [
            pattern
            for pattern in patterns
            if _matches_rule(pattern, patterns).sum() == 1
        ]

        rules, unmatched = [], np.argwhere(counts > 0)
        for rule in sorted(minimal, key=lambda pattern: (pattern == MISSING).sum()):
            matched = _matches_rule(unmatched, rule)
            if matched.any():
                rules.append(tuple(rule.tolist()))
                unmatched = unmatched[~matched]
        return rules


def cumulative_to_exact_counts(counts: np.ndarray) -> np.ndarray:
    """Convert counts of pairs at or above each agreement pattern to exact per-pattern counts."""
    for axis in range(counts.ndim):
        counts = -np.diff(counts, axis=axis, append=0)
    return counts


def fit_match_model(
    counts: np.ndarray, scopes: Sequence[str], iterations: int = 500
) -> MatchModel:
    """Fit the model to pair counts with one axis per field.

    ``scopes`` gives each field's key in ``INITIAL_AGREEMENT_RATES``. Missing values are treated as
    equally likely in every class, so they are not evidence for or against a match.
    """
    counts = np.maximum(counts.astype(float), 0)
    initial_rates = [
        np.array(
            [
                [1 - rate, *[rate / num_keys] * num_keys]
                for rate in INITIAL_AGREEMENT_RATES[scope]
            ]
        )
        for scope, num_keys in zip(
            scopes, [size - AGREES for size in counts.shape], strict=True
        )
    ]
    field_groups = [AGREEMENT_GROUPS[scope] for scope in scopes]
    # Related pairs grow linearly with the record count, while total pairs grow quadratically.
    priors = np.append(np.array([0.05, 0.01, 1]) / np.sqrt(2 * counts.sum() + 4), 1)
    model = MatchModel(
        priors,
        [
            _likelihoods(rates)[groups]
            for rates, groups in zip(initial_rates, field_groups)
        ],
    )

    for _ in range(iterations):
        expected = model.posteriors() * counts
        likelihoods = []
        for axis, (rates, groups, size) in enumerate(
            zip(initial_rates, field_groups, counts.shape)
        ):
            by_level = np.moveaxis(expected, axis + 1, 1).reshape(
                len(PAIR_CLASSES), size, -1
            )
            pooled = SMOOTHING * rates
            np.add.at(pooled, groups, by_level.sum(axis=2)[:, DIFFERS:])
            likelihoods.append(_likelihoods(pooled)[groups])
        class_counts = (
            expected.reshape(len(PAIR_CLASSES), -1).sum(axis=1) + SMOOTHING * priors
        )
        model = MatchModel(class_counts / class_counts.sum(), likelihoods)
    return model


def _likelihoods(counts: np.ndarray) -> np.ndarray:
    """Normalise each row of non-missing level counts and insert a 1 for the ``MISSING`` level."""
    return np.insert(counts / counts.sum(axis=1, keepdims=True), MISSING, 1, axis=1)


def _matches_rule(pattern: np.ndarray, rule: np.ndarray) -> np.ndarray:
    meets_level = (rule >= AGREES) & (pattern >= rule)
    return ((rule == DIFFERS) | (rule == pattern) | meets_level).all(axis=-1)
