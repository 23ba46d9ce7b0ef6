"""A generative label model for noisy, correlated labelling functions (LFs).

Given the latent label, the LFs form dependency trees in which each has one parent (Chow and Liu, 1968).
Expectation-maximisation learns the tree structure and its probabilities jointly, so correlated LFs
are not double-counted.
"""

from dataclasses import dataclass

import numpy as np

from marketfeed.llm.logistic import logit, sigmoid

# Prior firing rates of an LF on the label it votes for and on the other label, and the prior's weight in rows.
PRIOR_HIT_RATE = 0.3
PRIOR_FALSE_RATE = 0.005
PRIOR_ROWS = 2.0
PRIOR_POSITIVE_SHARE = 0.1
# Minimum correlation for a dependency between two LFs, in the first and last iteration. Adding
# dependencies too early would explain away the agreement that identifies the label.
LINKING_CORRELATIONS = (0.95, 0.2)


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    `firing[label, lf, parent_fired]` is the probability that an LF fires, given the label and its parent's
    state. A root is its own parent and ignores that state. `accuracies` is how often each LF is correct
    when it fires, and `correlations` holds the correlations between LFs conditional on the label.
    """

    positive_share: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of `fired`, a binary matrix with one column per LF."""
        firing_probs = self.firing[
            :, np.arange(len(self.parents)), fired[:, self.parents].astype(int)
        ]
        negative_loglik, positive_loglik = np.log(
            np.where(fired, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        return sigmoid(positive_loglik - negative_loglik + logit(self.positive_share))


def fit_label_model(
    fired: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    polarities: np.ndarray,
    initial_labels: np.ndarray,
    iterations: int = 200,
) -> LabelModel:
    """Fit a label model by expectation-maximisation.

    Row i of `fired` occurred `counts[i]` times with the label `labels[i]`, which is NaN if unknown.
    `polarities` holds the label each LF votes for, and `initial_labels` the starting label for each row.
    """
    posteriors = np.where(initial_labels, 0.7, 0.05)
    for min_correlation in np.linspace(*LINKING_CORRELATIONS, iterations):
        posteriors = np.where(np.isnan(labels), posteriors, labels)
        model = _estimate_parameters(
            fired.astype(int),
            np.stack([1 - posteriors, posteriors]) * counts,
            polarities,
            min_correlation,
        )
        posteriors = model.posterior(fired)
    return model


def _estimate_parameters(
    fired: np.ndarray,
    weights: np.ndarray,
    polarities: np.ndarray,
    min_correlation: float,
) -> LabelModel:
    """Estimate the model parameters from per-label row weights (the M-step)."""
    lf_indices = np.arange(fired.shape[1])
    states = np.eye(2)[fired]
    prior = np.where(
        polarities == np.arange(2)[:, None], PRIOR_HIT_RATE, PRIOR_FALSE_RATE
    )
    prior_states = np.stack([1 - prior, prior], axis=2)
    # Axes: label, first LF, its state, second LF, its state.
    joint_counts = np.einsum(
        "yr,ris,rjt->yisjt", weights, states, states, optimize=True
    )
    joint_counts += PRIOR_ROWS * np.einsum("yis,yjt->yisjt", prior_states, prior_states)
    marginal_counts = joint_counts[:, :, :, 0].sum(axis=3)
    label_counts = weights.sum(axis=1) + PRIOR_ROWS
    expected_counts = np.einsum(
        "yis,yjt,y->yisjt", marginal_counts, marginal_counts, 1 / label_counts
    )

    variances = (marginal_counts.prod(axis=2) / label_counts[:, None]).sum(axis=0)
    correlations = (joint_counts - expected_counts)[:, :, 1, :, 1].sum(
        axis=0
    ) / np.sqrt(np.outer(variances, variances))
    np.fill_diagonal(correlations, 1)

    parents = _maximum_spanning_tree(correlations)
    parents = np.where(
        correlations[lf_indices, parents] >= min_correlation, parents, lf_indices
    )
    parent_joint_counts = joint_counts.transpose(0, 1, 3, 2, 4)[:, lf_indices, parents]
    firing_probs = parent_joint_counts[:, :, 1] / parent_joint_counts.sum(axis=2)
    firing_probs[:, parents == lf_indices] = (
        marginal_counts[:, parents == lf_indices, 1] / label_counts[:, None]
    )[:, :, None]
    accuracies = marginal_counts[polarities, lf_indices, 1] / marginal_counts[
        :, :, 1
    ].sum(axis=0)
    positive_share = (weights[1].sum() + PRIOR_POSITIVE_SHARE * PRIOR_ROWS) / (
        weights.sum() + PRIOR_ROWS
    )
    return LabelModel(positive_share, parents, firing_probs, accuracies, correlations)


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
