"""Logistic mixing of bit predictions with gated weights, followed by an adaptive probability map.

Each *packed logits* integer holds one predictor's log-odds for the eight observed bits of a byte,
as signed bytes. Weights are indexed by predictor, gate and bit position.
"""

from collections.abc import Callable

import numpy as np

from funnelhouse.llm.texts import start_offsets

BLOCK_BYTES = 128
NUM_WORD_GATES = 4
MIXER_LEARNING_RATE = 0.004
MAP_LEARNING_RATE = 0.01
# The map has one entry per integer logit up to this magnitude.
MAP_LOGIT_LIMIT = 12
# Predictions are quantised to signed bytes with this many steps per nat.
STEPS_PER_NAT = 12
# L2 penalty, in nats, for moving a weight 1 away from its prior.
_PRIOR_NATS = 20
_NEWTON_STEPS = 10


def compute_newton_terms(
    packed_logits: np.ndarray,
    gates: np.ndarray,
    counts: np.ndarray,
    weights: np.ndarray,
    is_active: np.ndarray,
) -> np.ndarray:
    """Compute the log loss and its derivatives at `weights`, weighting each byte by `counts`.

    Returns a matrix for each active gate and bit. The first row holds the loss in nats and the
    negative gradient, with the Hessian below the gradient. Terms are additive across partitions.
    """
    terms = np.zeros(
        (NUM_WORD_GATES, 8, len(packed_logits) + 1, len(packed_logits) + 1)
    )
    for gate in np.flatnonzero(is_active.any(axis=1)):
        logits = packed_logits.compress(gates == gate, axis=1)[..., None].view(np.int8)
        gate_counts = counts[gates == gate].astype(float)
        for bit in np.flatnonzero(is_active[gate]):
            inputs = logits[..., bit] / STEPS_PER_NAT
            bit_terms = terms[gate, bit]
            inverse_odds = np.exp(np.minimum(-weights[:, gate, bit] @ inputs, 500))
            errors = gate_counts * (inverse_odds / (1 + inverse_odds))
            bit_terms[0] = gate_counts @ np.log1p(inverse_odds), *(inputs @ errors)
            bit_terms[1:, 1:] = inputs * (errors / (1 + inverse_odds)) @ inputs.T
    return terms


def fit_weights(
    compute_terms: Callable[..., np.ndarray], prior: np.ndarray
) -> np.ndarray:
    """Fit static weights by Newton's method, using the terms from `compute_newton_terms`.

    A gate with no training bytes keeps its prior.
    """
    best = initial = np.moveaxis(prior, 0, -1)
    best_loss = np.inf
    step = 0
    is_active = np.ones((NUM_WORD_GATES, 8, 1), bool)
    for _ in range(_NEWTON_STEPS):
        candidate = best + step
        terms = compute_terms(np.moveaxis(candidate, -1, 0), is_active[..., 0])
        loss = terms[..., 0, :1] + _PRIOR_NATS * ((candidate - initial) ** 2).sum(
            -1, keepdims=True
        )
        neg_gradient = terms[..., 0, 1:] - 2 * _PRIOR_NATS * (candidate - initial)
        hessian = terms[..., 1:, 1:] + 2 * _PRIOR_NATS * np.eye(len(prior))
        # The tolerance and final rounding absorb floating-point differences from summation order.
        is_better = is_active & (loss < best_loss * (1 + 1e-9))
        best = np.where(is_better, candidate, best)
        best_loss = np.minimum(loss, best_loss)
        # Backtrack if needed, since a full step can overshoot far from the optimum.
        step = np.where(
            is_better,
            np.linalg.solve(hessian, neg_gradient[..., None])[..., 0],
            step / 4,
        )
        is_active = np.abs(step).max(-1, keepdims=True) > 1e-5
        if not is_active.any():
            break
    return np.moveaxis(best + step * ~is_active, -1, 0).round(6)


def mix_predictions(
    packed_logits: np.ndarray,
    gates: np.ndarray,
    block_counts: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Return each text's code length in bits, processing one block of every text per step.

    Texts must be sorted longest first.
    """
    text_count = len(block_counts)
    map_size = 2 * MAP_LOGIT_LIMIT + 1
    weights = np.empty((len(packed_logits), text_count, NUM_WORD_GATES, 8), np.float32)
    weights[:] = initial_weights[:, None] / STEPS_PER_NAT
    corrections = np.zeros((text_count, map_size), np.float32)
    weight_rows = (
        np.repeat(np.arange(text_count) * NUM_WORD_GATES, block_counts)[:, None] + gates
    )
    gate_mask = gates[:, None] == np.arange(NUM_WORD_GATES, dtype=np.uint8)[:, None]
    map_centres = np.arange(MAP_LOGIT_LIMIT, corrections.size, map_size, np.float32)[
        :, None, None
    ]
    first_blocks = start_offsets(block_counts)
    code_lengths = np.zeros(text_count)
    for step in range(block_counts[0]):
        blocks = first_blocks[block_counts > step] + step
        active_count = len(blocks)
        inputs = (
            packed_logits.take(blocks, axis=1)[..., None]
            .view(np.int8)
            .astype(np.float32)
        )
        gated_weights = weights.reshape(len(packed_logits), -1, 8).take(
            weight_rows[blocks], axis=1
        )
        mixed_logits = np.einsum("ptbi,ptbi->tbi", gated_weights, inputs).clip(
            -MAP_LOGIT_LIMIT, MAP_LOGIT_LIMIT
        )
        map_idx = (np.rint(mixed_logits) + map_centres[:active_count]).astype(np.intp)
        odds = np.exp(mixed_logits)
        refined_odds = odds * np.exp(corrections).take(map_idx, mode="clip")
        refined_error = 1 / (1 + refined_odds)
        code_lengths[:active_count] -= (
            np.log2(refined_odds * refined_error).reshape(active_count, -1).sum(axis=1)
        )

        inputs *= np.float32(MIXER_LEARNING_RATE / STEPS_PER_NAT**2) / (1 + odds)
        weights[:, :active_count] += gate_mask[blocks].astype(np.float32) @ inputs
        map_errors = np.zeros_like(corrections)
        np.add.at(map_errors.ravel(), map_idx.ravel(), refined_error.ravel())
        # Opposite logits get opposite corrections, so the probabilities of 0 and 1 sum to 1.
        corrections += MAP_LEARNING_RATE * (map_errors - map_errors[:, ::-1])
    return code_lengths
