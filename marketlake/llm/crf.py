"""A linear-chain conditional random field for BIO (begin, inside, outside) tagging.

Tokens from all texts are flattened into one array, and ``offsets`` marks where each text starts.
Each token has one feature per template. The initial state of every text is ``OUTSIDE``.
"""

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

# Added to every token's scores, so that tokens with only unseen features default to OUTSIDE.
_PRIOR = np.array([4, 0, 0], np.float32)


@dataclass(frozen=True)
class ChainCrf:
    """A fitted CRF: ``weights[template, feature, tag]`` and ``transitions[previous tag, tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequence for ``features[template, token]``."""
        emissions = sum(
            table.take(row, axis=0) for table, row in zip(self.weights, features)
        )
        return viterbi(emissions + _PRIOR, self.transitions, offsets)


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the tags that exactly maximize the sum of ``emissions[token, tag]`` and transitions.

    The Viterbi recursion is a matrix product in max-plus algebra. A pairwise tree reduction takes
    a logarithmic number of array operations, whereas a sequential pass would take one per token
    of the longest text. Backtracking splits each segment at its best midpoint tag.
    """
    num_tokens = len(emissions)
    if not num_tokens:
        return np.zeros(0, np.int64)
    # Compute scores relative to the all-OUTSIDE sequence to keep their sums small.
    relative_emissions = (emissions - emissions[:, [OUTSIDE]]).T - transitions[
        OUTSIDE, OUTSIDE
    ]
    scores = transitions[:, :, None] + np.ascontiguousarray(relative_emissions)
    text_starts = offsets[offsets < num_tokens]
    scores[:, :, text_starts] = scores[OUTSIDE][:, text_starts]

    identity = np.where(np.eye(len(TAGS)), 0, -np.inf)[:, :, None]
    levels = []
    while scores.shape[2] > 1:
        if scores.shape[2] % 2:
            scores = np.concatenate([scores, identity], axis=2)
        left = scores[:, :, ::2].copy()
        right = scores[:, :, 1::2].copy()
        levels.append((left, right))
        scores = left[:, OUTSIDE, None] + right[OUTSIDE]
        for mid_tag in (BEGIN, INSIDE):
            np.maximum(scores, left[:, mid_tag, None] + right[mid_tag], out=scores)

    end_tags = scores[OUTSIDE].argmax(axis=0)
    for left, right in reversed(levels):
        segments = np.arange(left.shape[2])
        end_tags = end_tags[: len(segments)]
        start_tags = np.concatenate([[OUTSIDE], end_tags[:-1]])
        mid_tags = (
            left[start_tags, :, segments] + right[:, end_tags, segments].T
        ).argmax(axis=1)
        end_tags = np.stack([mid_tags, end_tags], axis=1).ravel()
    return end_tags[:num_tokens]


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    table_size: int,
    epochs: int = 6,
    batch_size: int = 128,
    learning_rate: float = 0.3,
) -> ChainCrf:
    """Maximize the conditional likelihood of ``tags`` with AdaGrad, batching texts by length."""
    feature_ids = features + table_size * np.arange(len(features))[:, None]
    seen_features, feature_ids = np.unique(feature_ids, return_inverse=True)
    feature_ids = feature_ids.reshape(features.shape)
    lengths = np.diff(offsets)
    by_length = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
    batches = [
        by_length[i : i + batch_size] for i in range(0, len(by_length), batch_size)
    ]

    # The last rows of the parameter matrix hold the transition weights.
    parameters, squared_grad_sum = np.zeros(
        (2, len(seen_features) + len(TAGS), len(TAGS))
    )
    transitions = parameters[len(seen_features) :]
    for batch_index in np.random.default_rng(0).permutation(epochs * len(batches)):
        batch = batches[batch_index % len(batches)]
        positions = np.arange(lengths[batch].max())[:, None]
        token_mask = positions < lengths[batch]
        tokens = (offsets[batch] + positions)[token_mask]
        emissions = np.zeros((*token_mask.shape, len(TAGS)))
        emissions[token_mask] = parameters[feature_ids[:, tokens]].sum(axis=0) + _PRIOR

        errors = _compute_pair_marginals(emissions, transitions, token_mask)[token_mask]
        previous_tags = np.where(
            np.nonzero(token_mask)[0] == 0, OUTSIDE, tags[tokens - 1]
        )
        errors[np.arange(len(tokens)), previous_tags, tags[tokens]] -= 1
        flat_ids, tag_errors = feature_ids[:, tokens].ravel(), np.tile(
            errors.sum(axis=1).T, len(feature_ids)
        )
        gradient = np.stack(
            [np.bincount(flat_ids, row, len(parameters)) for row in tag_errors], axis=1
        )
        gradient[len(seen_features) :] = errors.sum(axis=0)
        squared_grad_sum += gradient**2
        parameters -= learning_rate * gradient / np.sqrt(squared_grad_sum + 1e-2)

    weights = np.zeros((len(features) * table_size, len(TAGS)), np.float32)
    weights[seen_features] = parameters[: len(seen_features)]
    return ChainCrf(weights.reshape(len(features), table_size, -1), transitions.copy())


def _compute_pair_marginals(
    emissions: np.ndarray, transitions: np.ndarray, token_mask: np.ndarray
) -> np.ndarray:
    """Compute P(previous tag, tag) at each position of each padded text by forward-backward."""
    scores = transitions + emissions[:, :, None, :]
    potentials = np.exp(scores - scores.max(axis=(2, 3), keepdims=True))
    potentials[~token_mask] = np.eye(len(TAGS))
    forward = np.zeros_like(emissions)
    backward = np.ones_like(emissions)
    forward[0, :, OUTSIDE] = 1
    for pos in range(1, len(potentials)):
        forward[pos] = np.einsum("ta,tab->tb", forward[pos - 1], potentials[pos - 1])
        backward[-pos - 1] = np.einsum("tab,tb->ta", potentials[-pos], backward[-pos])
        forward[pos] /= forward[pos].sum(axis=1, keepdims=True)
        backward[-pos - 1] /= backward[-pos - 1].sum(axis=1, keepdims=True)
    joint = forward[:, :, :, None] * potentials * backward[:, :, None, :]
    return joint / joint.sum(axis=(2, 3), keepdims=True)
