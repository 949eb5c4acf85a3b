"""Weak supervision label model that estimates rule accuracies without labels (Dawid and Skene, 1979)."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exp, lit

BAD, ABSTAIN, GOOD = -1, 0, 1

Votes = tuple[int, ...]

# Pseudo-counts per rule and class, keyed by vote * class. The prior assumes rules are better than
# chance, which breaks the symmetry between the classes and provides a fallback for small corpora.
_PRIOR_VOTES = {1: 4.0, 0: 1.0, -1: 1.0}


@dataclass(frozen=True)
class LabelModel:
    """The class prior P(good) and each rule's P(vote | class), indexed by class and then vote."""

    good_share: float
    rules: list[dict[int, dict[int, float]]]

    def accuracies(self) -> list[float]:
        """Return each rule's accuracy, excluding abstentions."""
        priors = {GOOD: self.good_share, BAD: 1 - self.good_share}
        return [
            sum(prior * rule[label][label] for label, prior in priors.items())
            / sum(prior * (1 - rule[label][ABSTAIN]) for label, prior in priors.items())
            for rule in self.rules
        ]

    def evidence(self) -> list[list[float]]:
        """Return each rule's log-likelihood ratios for BAD, ABSTAIN and GOOD votes."""
        votes = (BAD, ABSTAIN, GOOD)
        return [
            [math.log(rule[GOOD][v] / rule[BAD][v]) for v in votes]
            for rule in self.rules
        ]

    def prior_log_odds(self) -> float:
        """Return the prior log odds that a document is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        terms = (
            lit(log_ratios)[votes[i] - BAD]
            for i, log_ratios in enumerate(self.evidence())
        )
        return 1 / (1 + exp(-sum(terms, lit(self.prior_log_odds()))))


def fit_label_model(
    pattern_counts: Mapping[Votes, int],
    rule_count: int,
    tolerance: float = 1e-7,
    max_steps: int = 200,
) -> LabelModel:
    """Fit the model by expectation-maximisation on document counts per vote pattern.

    Posteriors are initialised so that each BAD vote halves the probability that a document is good.
    """
    pattern_counts = dict(sorted(pattern_counts.items()))
    posteriors = {votes: 0.5 ** votes.count(BAD) for votes in pattern_counts}
    for _ in range(max_steps):
        model = _m_step(pattern_counts, posteriors, rule_count)
        previous, posteriors = posteriors, _e_step(pattern_counts, model)
        if all(
            abs(posteriors[votes] - previous[votes]) < tolerance
            for votes in pattern_counts
        ):
            break
    return model


def _e_step(
    pattern_counts: Mapping[Votes, int], model: LabelModel
) -> dict[Votes, float]:
    prior = model.prior_log_odds()
    evidence = model.evidence()
    log_odds = (
        sum((e[v - BAD] for e, v in zip(evidence, votes)), prior)
        for votes in pattern_counts
    )
    return {
        votes: 0.5 + 0.5 * math.tanh(logit / 2)
        for votes, logit in zip(pattern_counts, log_odds)
    }


def _m_step(
    pattern_counts: Mapping[Votes, int],
    posteriors: Mapping[Votes, float],
    rule_count: int,
) -> LabelModel:
    good_counts = {
        votes: count * posteriors[votes] for votes, count in pattern_counts.items()
    }
    class_counts = {
        GOOD: good_counts,
        BAD: {
            votes: pattern_counts[votes] - good_counts[votes]
            for votes in pattern_counts
        },
    }

    def estimate_vote_probs(rule: int, label: int) -> dict[int, float]:
        vote_counts = {
            vote: _PRIOR_VOTES[vote * label] for vote in (BAD, ABSTAIN, GOOD)
        }
        for votes, count in class_counts[label].items():
            vote_counts[votes[rule]] += count
        return {
            vote: count / sum(vote_counts.values())
            for vote, count in vote_counts.items()
        }

    rules = [
        {label: estimate_vote_probs(rule, label) for label in class_counts}
        for rule in range(rule_count)
    ]
    return LabelModel(
        (sum(good_counts.values()) + 1) / (sum(pattern_counts.values()) + 2), rules
    )
