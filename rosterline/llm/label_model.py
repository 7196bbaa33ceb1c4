"""Estimate voter accuracies without ground-truth labels, using expectation-maximisation (EM).

Each item has a latent label, good or bad, and votes are conditionally independent given that label.
Abstentions carry no information. The input is a count per vote pattern, so with R voters it has at
most 3^R entries.

Based on Dawid and Skene, "Maximum likelihood estimation of observer error-rates", 1979.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

GOOD, ABSTAIN, BAD = 1, 0, -1

# The priors assume that a voter accepts nearly all good items but detects only one kind of bad
# item. PRIOR_ITEMS is the strength of the priors, as a pseudo-count.
PRIOR_ON_GOOD = 0.98
PRIOR_ON_BAD = 0.4
PRIOR_GOOD_SHARE = 0.8
PRIOR_ITEMS = 10

MAX_ITERATIONS = 200
TOLERANCE = 1e-7

type Votes = tuple[int, ...]


@dataclass(frozen=True)
class VoterAccuracy:
    """A voter's accuracy on good items and on bad items."""

    on_good: float = PRIOR_ON_GOOD
    on_bad: float = PRIOR_ON_BAD

    def evidence(self, vote: int) -> float:
        """Return a vote's log-likelihood ratio for good, or 0 for a voter no better than chance."""
        if vote == ABSTAIN or self.on_good + self.on_bad <= 1:
            return 0.0
        if vote == GOOD:
            return math.log(self.on_good / (1 - self.on_bad))
        return math.log((1 - self.on_good) / self.on_bad)


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the fraction of good items and each voter's accuracy."""

    good_share: float
    accuracies: tuple[VoterAccuracy, ...]

    @property
    def prior(self) -> float:
        """The prior log odds that an item is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Votes) -> float:
        """Return the probability that an item is good, given its votes."""
        log_odds = self.prior + sum(map(VoterAccuracy.evidence, self.accuracies, votes))
        return (1 + math.tanh(log_odds / 2)) / 2


def fit_label_model(counts: Mapping[Votes, int], n_voters: int) -> LabelModel:
    """Fit the model to the item counts per vote pattern. Empty input returns the priors."""
    model = LabelModel(PRIOR_GOOD_SHARE, (VoterAccuracy(),) * n_voters)
    posteriors = dict.fromkeys(counts, math.inf)
    for _ in range(MAX_ITERATIONS):
        previous, posteriors = posteriors, {
            votes: model.posterior(votes) for votes in counts
        }
        if all(
            abs(posteriors[votes] - previous[votes]) < TOLERANCE for votes in counts
        ):
            break
        good_counts = {
            votes: count * posteriors[votes] for votes, count in counts.items()
        }
        bad_counts = {
            votes: count - good_counts[votes] for votes, count in counts.items()
        }
        accuracies = tuple(
            VoterAccuracy(
                _smoothed_rate(
                    _vote_mass(good_counts, voter, GOOD),
                    _vote_mass(good_counts, voter, BAD),
                    PRIOR_ON_GOOD,
                ),
                _smoothed_rate(
                    _vote_mass(bad_counts, voter, BAD),
                    _vote_mass(bad_counts, voter, GOOD),
                    PRIOR_ON_BAD,
                ),
            )
            for voter in range(n_voters)
        )
        good_share = _smoothed_rate(
            math.fsum(good_counts.values()),
            math.fsum(bad_counts.values()),
            PRIOR_GOOD_SHARE,
        )
        model = LabelModel(good_share, accuracies)
    return model


def _vote_mass(expected_counts: Mapping[Votes, float], voter: int, vote: int) -> float:
    return math.fsum(
        count for votes, count in expected_counts.items() if votes[voter] == vote
    )


def _smoothed_rate(hits: float, misses: float, prior: float) -> float:
    return (hits + prior * PRIOR_ITEMS) / (hits + misses + PRIOR_ITEMS)
