"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001).

A label sequence's score sums a bias and the feature weights for each positive token, plus a
transition weight for each pair of adjacent positive tokens. Multiple texts are concatenated into
one chain, with transitions disabled at text boundaries.
"""

from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9


class ChainCrf(NamedTuple):
    """CRF model parameters. ``weights`` is indexed by feature id."""

    weights: np.ndarray
    bias: float
    transition: float

    def marginals(
        self, features: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unary marginals ``P(y[i] = 1)`` and pairwise marginals ``P(y[i-1] = y[i] = 1)``.

        ``features`` is a matrix of feature ids with one row per feature type and one column per
        token. ``is_start`` marks the first token of each text.
        """
        scores = self.bias + sum(self.weights[row].astype(float) for row in features)
        odds = np.exp(np.clip(scores, -50, 50))
        edge_potentials = np.where(is_start, 1.0, np.exp(self.transition))
        forward = _compute_forward_messages(odds, edge_potentials)
        backward = _compute_forward_messages(
            odds[::-1].copy(), np.roll(edge_potentials[::-1], 1)
        )[::-1]
        belief = forward * odds * backward
        token_probs = belief / (1 + belief)
        previous_odds = np.roll(forward * odds, 1) * edge_potentials
        return (
            token_probs,
            token_probs * previous_odds / (1 + previous_odds) * ~is_start,
        )


def _compute_forward_messages(
    odds: np.ndarray, edge_potentials: np.ndarray
) -> np.ndarray:
    """Compute each token's forward message: the factor by which preceding tokens scale its odds.

    The recurrence is vectorised over all tokens, then reapplied wherever its input has changed.
    A token's influence decays quickly, so a few iterations replace a loop over the longest text.
    """
    messages = np.ones(len(odds))
    stale = np.arange(1, len(odds))
    while len(stale):
        belief = odds[stale - 1] * messages[stale - 1]
        updated = (1 + edge_potentials[stale] * belief) / (1 + belief)
        changed = np.abs(updated - messages[stale]) > _TOLERANCE * updated
        messages[stale] = updated
        stale = stale[changed & (stale < len(odds) - 1)] + 1
    return messages


def fit_chain_crf(
    features: np.ndarray,
    is_start: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    l2: float = 0.1,
    n_steps: int = 40,
) -> ChainCrf:
    """Fit a CRF by maximising the L2-regularised log-likelihood of ``labels`` with Rprop."""
    is_used = np.zeros(n_features, bool)
    is_used[features] = True
    dense_ids = (np.cumsum(is_used, dtype=np.int32) - 1)[features]
    n_used = is_used.sum()
    n_positive_pairs = (labels & np.roll(labels, 1) & ~is_start).sum()
    parameters = np.zeros(n_used + 2)
    parameters[-2] = np.log((labels.sum() + 1) / (len(labels) + 1))
    step_sizes = np.full(len(parameters), 0.1)
    last_signs = np.zeros(len(parameters))
    for _ in range(n_steps):
        model = ChainCrf(parameters[:-2], *parameters[-2:])
        token_probs, pair_probs = model.marginals(dense_ids, is_start)
        residuals = labels - token_probs
        weight_grad = (
            sum(np.bincount(row, residuals, n_used) for row in dense_ids)
            - l2 * model.weights
        )
        transition_grad = n_positive_pairs - pair_probs.sum() - l2 * model.transition
        signs = np.sign(np.append(weight_grad, [residuals.sum(), transition_grad]))
        sign_flipped = signs * last_signs < 0
        step_sizes = np.minimum(
            step_sizes * np.where(sign_flipped, 0.5, 1 + 0.2 * signs * last_signs), 1.0
        )
        last_signs = signs * ~sign_flipped
        parameters += step_sizes * last_signs
    weights = np.zeros(n_features, np.float32)
    weights[is_used] = parameters[:-2]
    return ChainCrf(weights, float(parameters[-2]), float(parameters[-1]))
