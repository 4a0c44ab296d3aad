"""Label model that weights weak labelers without ground truth (Dawid and Skene, 1979).

Labelers are assumed to be conditionally independent given whether a span is PII. Each has its own
per-class probabilities of voting negative, abstaining and voting positive. Abstentions therefore
count as evidence, and a labeler that only ever votes one way can be weighted like any other.
"""

from typing import NamedTuple

import numpy as np

from millrace.llm.network import sigmoid

# Priors for the fraction of candidates that are PII, the fraction that each labeler votes on
# (coverage), and the fraction of its votes that are correct (accuracy).
PRIOR_SHARE = 0.45
PRIOR_COVERAGE = 0.1
PRIOR_RELIABILITY = 0.8
# Prior strengths as pseudo-counts. The prior that wrong votes are rare is much stronger than the
# prior on the correct vote rate, which resolves the ambiguity where only one labeler ever votes.
_SHARE_WEIGHT = 20
_WRONG_WEIGHT = 50
_RIGHT_WEIGHT = 5
# Minimum ratio of a vote's likelihood when it is correct to its likelihood when it is wrong.
_MIN_LIKELIHOOD_RATIO = 1.2


class LabelModel(NamedTuple):
    """PII class prior ``share`` and vote probabilities ``chances[class, labeler, vote + 1]``."""

    share: float
    chances: np.ndarray

    @property
    def reliabilities(self) -> np.ndarray:
        """Each labeler's accuracy when it does not abstain, assuming balanced classes."""
        correct = self.chances[0, :, 0] + self.chances[1, :, 2]
        return correct / (correct + self.chances[0, :, 2] + self.chances[1, :, 0])

    @property
    def weights(self) -> np.ndarray:
        """Log-odds contribution of each labeler's votes, relative to abstaining."""
        log_ratios = np.log(self.chances[1] / self.chances[0])
        return log_ratios - log_ratios[:, 1:2]

    @property
    def silence(self) -> float:
        """Log odds that a candidate is PII when all labelers abstain."""
        non_pii_prob, pii_prob = self.chances[:, :, 1].prod(axis=1) * [
            1 - self.share,
            self.share,
        ]
        return float(np.log(pii_prob / non_pii_prob))

    def probabilities(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of PII for each row of votes."""
        labelers = np.arange(votes.shape[1])
        return sigmoid(self.silence + self.weights[labelers, votes + 1].sum(axis=1))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 5000
) -> LabelModel:
    """Fit the model by expectation-maximisation on vote patterns (-1, 0, 1) and their counts."""
    model = _maximisation_step(votes, np.zeros((2, len(votes))))
    for _ in range(max_iter):
        posteriors = model.probabilities(votes)
        model = _maximisation_step(
            votes, counts * np.stack([1 - posteriors, posteriors])
        )
        if np.allclose(posteriors, model.probabilities(votes), rtol=0, atol=1e-7):
            break
    return model


def _maximisation_step(votes: np.ndarray, class_counts: np.ndarray) -> LabelModel:
    """Estimate the model from the expected non-PII and PII counts of each vote pattern."""
    totals = class_counts.sum(axis=1, keepdims=True)
    n_neg = class_counts @ (votes < 0)
    n_pos = class_counts @ (votes > 0)
    n_correct = np.stack([n_neg[0], n_pos[1]])
    n_wrong = np.stack([n_pos[0], n_neg[1]])
    prior_wrong = PRIOR_COVERAGE * (1 - PRIOR_RELIABILITY)
    prior_correct = PRIOR_COVERAGE * PRIOR_RELIABILITY / (1 - prior_wrong)
    wrong = _smoothed_rate(n_wrong, totals, prior_wrong, _WRONG_WEIGHT)
    correct = (1 - wrong) * _smoothed_rate(
        n_correct, totals - n_wrong, prior_correct, _RIGHT_WEIGHT
    )
    wrong = np.minimum(wrong, correct[::-1] / _MIN_LIKELIHOOD_RATIO)
    non_pii_probs, pii_probs = np.stack([correct, 1 - correct - wrong, wrong], axis=2)
    pii_rate = _smoothed_rate(totals[1, 0], totals.sum(), PRIOR_SHARE, _SHARE_WEIGHT)
    return LabelModel(pii_rate, np.stack([non_pii_probs, pii_probs[:, ::-1]]))


def _smoothed_rate(
    count: np.ndarray, total: np.ndarray, prior: float, weight: float
) -> np.ndarray:
    return (count + prior * weight) / (total + weight)
