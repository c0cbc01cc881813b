"""A generative weak-supervision model, fitted by expectation-maximisation (after Ratner et al., NeurIPS 2016).

Given the latent label, each labelling function (LF) fires at a rate that may depend on whether one other LF fired.
These dependencies form a Chow-Liu forest over the strong correlations, so correlated LFs are not double-counted.
"""

from dataclasses import dataclass

import numpy as np

# Treat the LFs as independent at first; otherwise dependencies would absorb agreement that the label should explain.
_INDEPENDENT_ITERATIONS = 3
_ITERATIONS = 40
_STRONG_CORRELATION = 0.1
# Smooth the dependency estimates with this many pseudo-examples per label, on which the LFs are independent.
_PRIOR_PSEUDOCOUNT = 10
# Cap on the total weight of unlabelled texts relative to labelled ones. Without it, the latent label drifts
# to whatever else best separates the corpus (Nigam et al., Machine Learning 2000).
_UNLABELLED_WEIGHT = 0.5


@dataclass(frozen=True)
class LabelModel:
    """A model in which LF v fires with probability ``rates[label, v, s]``, where s is whether LF ``parents[v]`` fired.

    An LF with no dependency is its own parent. ``precisions[v]`` is the probability of label 1 given that v fires.
    ``correlations[v, w]`` is the normalised mutual information of two LFs given the label: 0 if they are conditionally
    independent, and close to 1 if one's vote determines the other's.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    precisions: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a boolean matrix indicating which LFs fired."""
        rates = self.rates[
            :, np.arange(votes.shape[1]), votes[:, self.parents].astype(int)
        ]
        log_lik_neg, log_lik_pos = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return logistic(
            log_lik_pos - log_lik_neg + np.log(self.prior / (1 - self.prior))
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _maximum_spanning_forest(weights: np.ndarray, min_weight: float) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree, or the node itself if that edge is below ``min_weight``."""
    parents = np.arange(len(weights))
    visited = parents == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = (
            parent if weights[parent, child] >= min_weight else child
        ), True
    return parents


def _m_step(
    votes: np.ndarray,
    counts: np.ndarray,
    positive_probs: np.ndarray,
    min_correlation: float,
) -> LabelModel:
    lf_indices = np.arange(votes.shape[1])
    weights = np.stack([1 - positive_probs, positive_probs]) * counts
    states = np.stack([~votes, votes], axis=2).astype(float)
    class_totals = weights.sum(axis=1) + 1
    marginal_counts = np.einsum("cp,pva->cva", weights, states) + 0.5
    marginals = marginal_counts / class_totals[:, None, None]
    independent = np.einsum("cva,cwb->cvwab", marginals, marginals)
    joint = (
        np.einsum("cp,pva,pwb->cvwab", weights, states, states, optimize=True)
        + _PRIOR_PSEUDOCOUNT * independent
    )
    joint /= joint.sum(axis=(3, 4), keepdims=True)
    mutual_info = np.einsum(
        "c,cvwab->vw", class_totals, joint * np.log(joint / independent)
    )
    entropies = -np.einsum("c,cva->v", class_totals, marginals * np.log(marginals))
    correlations = mutual_info / np.minimum.outer(entropies, entropies)
    parents = _maximum_spanning_forest(correlations, min_correlation)
    joint[:, lf_indices, lf_indices] = independent[:, lf_indices, lf_indices]
    parent_joint = joint[:, lf_indices, parents]
    rates = (parent_joint[:, :, 1] / parent_joint.sum(axis=2)).clip(1e-12, 1 - 1e-12)
    precisions = marginal_counts[1, :, 1] / marginal_counts[:, :, 1].sum(axis=0)
    return LabelModel(
        class_totals[1] / class_totals.sum(), parents, rates, precisions, correlations
    )


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    is_positive_lf: np.ndarray,
) -> LabelModel:
    """Fit the model to distinct rows of ``votes``, weighted by their text ``counts``. ``labels`` is NaN if unknown.

    Unlabelled rows are initialised by majority vote, with ``is_positive_lf`` giving each LF's polarity.
    """
    positive_votes = votes[:, is_positive_lf].sum(axis=1)
    negative_votes = votes[:, ~is_positive_lf].sum(axis=1)
    positive_probs = positive_votes / (positive_votes + negative_votes + 1)
    unlabelled = np.isnan(labels)
    if unlabelled.any() and not unlabelled.all():
        discount = min(
            _UNLABELLED_WEIGHT * counts[~unlabelled].sum() / counts[unlabelled].sum(), 1
        )
        counts = np.where(unlabelled, discount * counts, counts)
    for min_correlation in [np.inf] * _INDEPENDENT_ITERATIONS + [
        _STRONG_CORRELATION
    ] * _ITERATIONS:
        model = _m_step(
            votes, counts, np.where(unlabelled, positive_probs, labels), min_correlation
        )
        positive_probs = model.posterior(votes)
    return model
