"""A generative model of noisy, correlated labelling functions (LFs) given a latent binary label.

Given the label, each LF depends on at most one other: the LFs form the tree that maximises conditional mutual
information (Chow and Liu, 1968). Two redundant LFs therefore count roughly as one. The tree and its probabilities
are fitted by expectation maximisation on the counts of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 25

# Prior probabilities that an LF fires on its target label and on the opposite label.
_PRIOR_HIT_RATE, _PRIOR_MISS_RATE = 0.3, 0.01


@dataclass(frozen=True)
class LabelModel:
    """``joint[y, i, a, j, b]`` is the probability that the label is y, LF i outputs a and LF j outputs b."""

    joint: np.ndarray
    parents: np.ndarray
    votes_for: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        votes_for: np.ndarray,
        label_probs: np.ndarray,
    ) -> LabelModel:
        """Fit the model to rows of 0/1 ``votes`` weighted by ``counts``, with ``label_probs`` as initial estimates.

        ``labels`` is NaN for unlabelled rows; known labels anchor the fit. ``votes_for`` holds the target label of
        each LF.
        """
        for _ in range(_ITERATIONS):
            joint = _estimate_joint(
                votes,
                counts,
                np.where(np.isnan(labels), label_probs, labels),
                votes_for,
            )
            model = cls(joint, _maximum_spanning_tree(joint), votes_for)
            label_probs = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        lf_indices = np.arange(len(self.parents))
        marginals = np.einsum("yiaia->yia", self.joint)
        joint_with_parent = self.joint[
            :, lf_indices, votes, self.parents, votes[:, self.parents]
        ]
        conditionals = (
            joint_with_parent / marginals[:, self.parents, votes[:, self.parents]]
        )
        unnormalised = marginals[:, 0, votes[:, 0]] * conditionals.prod(axis=2)
        return unnormalised[1] / unnormalised.sum(axis=0)

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each LF is correct when it fires."""
        fire_probs = np.einsum("yii->iy", self.joint[:, :, 1, :, 1])
        return fire_probs[np.arange(len(fire_probs)), self.votes_for] / fire_probs.sum(
            axis=1
        )

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs, after controlling for the label."""
        cofire_probs = self.joint[:, :, 1, :, 1]
        class_priors = np.einsum("yaa->y", self.joint[:, 0, :, 0, :])
        fire_probs = np.einsum("yii->yi", cofire_probs)
        covariance = cofire_probs.sum(axis=0) - np.einsum(
            "yi,yj,y->ij", fire_probs, fire_probs, 1 / class_priors
        )
        std = np.sqrt(np.diag(covariance))
        return covariance / np.outer(std, std)


def _estimate_joint(
    votes: np.ndarray,
    counts: np.ndarray,
    label_probs: np.ndarray,
    votes_for: np.ndarray,
) -> np.ndarray:
    """Estimate the pairwise joint from expected counts, adding one pseudo-count per label with independent LFs."""
    n_lfs, count_tables = len(votes_for), []
    one_hot = np.eye(2)[votes].reshape(len(votes), 2 * n_lfs)
    for label, weights in enumerate((counts * (1 - label_probs), counts * label_probs)):
        fire_probs = np.where(votes_for == label, _PRIOR_HIT_RATE, _PRIOR_MISS_RATE)
        vote_priors = np.stack([1 - fire_probs, fire_probs], axis=1)
        pseudo_counts = np.einsum("ia,jb->iajb", vote_priors, vote_priors)
        pseudo_counts[np.arange(n_lfs), :, np.arange(n_lfs), :] = vote_priors[
            :, :, None
        ] * np.eye(2)
        count_tables.append(
            pseudo_counts
            + ((one_hot.T * weights) @ one_hot).reshape(pseudo_counts.shape)
        )
    return np.array(count_tables) / (counts.sum() + 2)


def _maximum_spanning_tree(joint: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree. LF 0 is the root and its own parent."""
    marginals = np.einsum("yiaia->yia", joint)
    independent_joint = np.einsum(
        "yia,yjb,y->yiajb", marginals, marginals, 1 / marginals[:, 0].sum(axis=1)
    )
    mutual_info = np.einsum(
        "yiajb->ij", joint * np.log(np.where(joint > 0, joint / independent_joint, 1))
    )
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        candidate_edges = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(
            candidate_edges.argmax(), candidate_edges.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents
