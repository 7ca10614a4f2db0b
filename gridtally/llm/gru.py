"""A gated recurrent unit (GRU) language model over token ids, with a class-factored softmax.

Token id ``i`` is member ``i % NUM_CLASSES`` of class ``i // NUM_CLASSES``. Its probability is
P(class) * P(member | class), which needs two softmaxes of ``NUM_CLASSES`` terms instead of one over
the full vocabulary. ``EOS_ID`` terminates every text and, as an input, resets the hidden state.
"""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from gridtally.llm.arrays import sizes_to_offsets

NUM_CLASSES = 48
VOCAB_SIZE = NUM_CLASSES * NUM_CLASSES
EOS_ID = 0

# Sequences per training batch, and steps of truncated backpropagation through time (BPTT).
_BATCH_SIZE = 384
_BPTT_STEPS = 16

_SCORING_BATCH_SIZE = 4096
_MAX_LOGIT = 60


class Network(NamedTuple):
    """Model weights. Gates are stacked as update, reset, candidate; output biases are the last row."""

    embedding: np.ndarray
    from_input: np.ndarray
    gate_bias: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    to_member: np.ndarray


def init_network(frequencies: np.ndarray, hidden_size: int, seed: int) -> Network:
    """Initialize a network to predict the given unigram frequencies regardless of context."""
    rng = np.random.default_rng(seed)
    unigram_probs = frequencies.reshape(NUM_CLASSES, NUM_CLASSES) / frequencies.sum()
    to_class = np.zeros((hidden_size + 1, NUM_CLASSES))
    to_member = np.zeros((NUM_CLASSES, hidden_size + 1, NUM_CLASSES))
    to_class[-1] = np.log(unigram_probs.sum(axis=1))
    to_member[:, -1] = np.log(unigram_probs / unigram_probs.sum(axis=1, keepdims=True))
    gate_bias = np.zeros((3 * hidden_size, 1))
    gate_bias[:hidden_size, 0] = np.linspace(-1, 4, hidden_size)
    from_input, from_state = rng.normal(
        0, hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
    )
    embedding = rng.normal(0, 0.3, (VOCAB_SIZE, hidden_size))
    weights = (embedding, from_input, gate_bias, from_state / 2, to_class, to_member)
    return Network(*(param.astype(np.float32) for param in weights))


def log_likelihoods(
    network: Network, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's natural log probability, carrying its hidden state across windows."""
    order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[order]
    lengths = np.diff(offsets)[order]
    inputs = np.roll(ids, 1)
    totals = np.zeros(len(order))
    state = np.zeros(
        (network.from_state.shape[1], len(order)), network.from_state.dtype
    )
    start_step = 0
    while batch_size := np.count_nonzero(lengths > start_step):
        steps = np.arange(
            start_step,
            min(
                start_step + _SCORING_BATCH_SIZE // batch_size + 1,
                lengths[batch_size // 2],
            ),
        )
        positions = starts[:batch_size] + np.minimum(
            steps[:, None], lengths[:batch_size] - 1
        )
        states, _ = _forward_pass(network, inputs[positions], state[:, :batch_size])
        log_probs = _HierarchicalSoftmax(
            network, states, ids[positions]
        ).log_probabilities()
        totals[order[:batch_size]] += (
            log_probs * (steps[:, None] < lengths[:batch_size])
        ).sum(axis=0)
        state = states[-1]
        start_step = start_step + len(steps)
    return totals


def gradients(
    network: Network, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[Network, np.ndarray]:
    """Return the gradients of the mean loss on a (steps, batch) window, and the final hidden state."""
    hidden_size = len(state)
    states, cache = _forward_pass(network, inputs, state)
    d_states, d_to_class, d_to_member = _HierarchicalSoftmax(
        network, states, targets
    ).gradients()
    d_gates = np.empty((len(inputs), 3 * hidden_size, state.shape[1]), state.dtype)
    d_from_state = np.zeros_like(network.from_state)
    d_carry = 0
    for step in reversed(range(len(inputs))):
        prev_state, update, reset, candidate_proj, candidate = cache[step]
        d_state = d_states[step] + d_carry
        d_gate = d_gates[step]
        d_candidate = d_state * (1 - update)
        d_gate[2 * hidden_size :] = d_preactivation = d_candidate * (
            1 - candidate * candidate
        )
        d_candidate_proj = d_preactivation * reset
        d_gate[:hidden_size] = d_candidate * update * (prev_state - candidate)
        d_gate[hidden_size : 2 * hidden_size] = (
            d_candidate_proj * (1 - reset) * candidate_proj
        )
        d_state_proj = np.concatenate((d_gate[: 2 * hidden_size], d_candidate_proj))
        d_from_state += d_state_proj @ prev_state.T
        d_carry = (d_state * update + network.from_state.T @ d_state_proj) * (
            inputs[step] != EOS_ID
        )

    d_embedded = d_gates.transpose(0, 2, 1) @ network.from_input
    flat_indices = inputs[:, :, None].astype(np.int64) * hidden_size + np.arange(
        hidden_size
    )
    d_embedding = np.bincount(
        flat_indices.ravel(), d_embedded.ravel(), VOCAB_SIZE * hidden_size
    ).astype(state.dtype)
    grads = Network(
        embedding=d_embedding.reshape(VOCAB_SIZE, hidden_size),
        from_input=(d_gates @ network.embedding.take(inputs, axis=0)).sum(axis=0),
        gate_bias=d_gates.sum(axis=0).sum(axis=1, keepdims=True),
        from_state=d_from_state,
        to_class=d_to_class,
        to_member=d_to_member,
    )
    return grads, states[-1]


def train(
    network: Network, streams: Iterable[np.ndarray], learning_rate: float
) -> tuple[Network, int]:
    """Train a copy of the network for one epoch with Adam; return it and the number of tokens read."""
    network = Network(*(param.copy() for param in network))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    num_updates = num_tokens = 0
    for ids in streams:
        num_tokens += len(ids)
        batch_size = min(_BATCH_SIZE, len(ids) // (8 * _BPTT_STEPS) + 1)
        shape = (batch_size, -(-len(ids) // batch_size))
        inputs = np.resize(np.roll(ids, 1), shape).T
        targets = np.resize(ids, shape).T
        state = np.zeros((network.from_state.shape[1], batch_size), np.float32)
        for start in range(0, len(inputs), _BPTT_STEPS):
            window = slice(start, start + _BPTT_STEPS)
            grads, state = gradients(network, inputs[window], targets[window], state)
            num_updates += 1
            step_size = (
                learning_rate
                * ((1 - 0.99**num_updates) / (1 + num_updates / 100)) ** 0.5
                / (1 - 0.9**num_updates)
            )
            for param, grad, exp_avg, exp_avg_sq in zip(
                network, grads, first_moments, second_moments, strict=True
            ):
                # The epsilons keep the moments of unused weights out of the slow denormal range.
                exp_avg += 0.1 * (grad + 1e-20 - exp_avg)
                exp_avg_sq += 0.01 * (grad * grad + 1e-10 - exp_avg_sq)
                param -= step_size * exp_avg / np.sqrt(exp_avg_sq)
    return network, num_tokens


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def _forward_pass(
    network: Network, inputs: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return hidden states of shape (steps, hidden, batch) and activations for the backward pass."""
    hidden_size = len(state)
    input_projs = network.from_input @ network.embedding.take(inputs, axis=0).transpose(
        0, 2, 1
    )
    input_projs += network.gate_bias
    state_mask = (inputs != EOS_ID).astype(state.dtype)
    states = np.empty((len(inputs), *state.shape), state.dtype)
    cache = []
    for step, input_proj in enumerate(input_projs):
        prev_state = state * state_mask[step]
        state_proj = network.from_state @ prev_state
        gates = _sigmoid(input_proj[: 2 * hidden_size] + state_proj[: 2 * hidden_size])
        update = gates[:hidden_size]
        reset = gates[hidden_size:]
        candidate_proj = state_proj[2 * hidden_size :]
        # Equivalent to np.tanh, at half the cost.
        candidate = (
            2 * _sigmoid(2 * (input_proj[2 * hidden_size :] + reset * candidate_proj))
            - 1
        )
        states[step] = state = candidate + update * (prev_state - candidate)
        cache.append((prev_state, update, reset, candidate_proj, candidate))
    return states, cache


class _HierarchicalSoftmax:
    """Class and within-class softmaxes for a window's targets, which are stored sorted by class."""

    def __init__(self, network: Network, states: np.ndarray, targets: np.ndarray):
        self._network = network
        self._shape = targets.shape
        self._order = np.argsort(
            (targets.ravel() // NUM_CLASSES).astype(np.uint8), kind="stable"
        )
        class_ids, member_ids = np.divmod(targets.ravel()[self._order], NUM_CLASSES)
        bounds = pairwise(sizes_to_offsets(np.bincount(class_ids)).tolist())
        self._classes = [
            (class_id, slice(start, end))
            for class_id, (start, end) in enumerate(bounds)
            if start < end
        ]

        token_states = states.transpose(0, 2, 1).reshape(targets.size, -1)
        self._features = np.ones((targets.size, states.shape[1] + 1), states.dtype)
        self._features[:, :-1] = token_states.take(self._order, axis=0)
        scores = np.empty((2, targets.size, NUM_CLASSES), states.dtype)
        np.matmul(self._features, network.to_class, out=scores[0])
        for class_id, rows in self._classes:
            np.matmul(
                self._features[rows], network.to_member[class_id], out=scores[1, rows]
            )
        self._odds = np.exp(
            scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores
        )
        self._sums = scores @ np.ones(NUM_CLASSES, states.dtype)
        self._hits = np.arange(0, scores.size, NUM_CLASSES) + np.concatenate(
            (class_ids, member_ids)
        )

    def log_probabilities(self) -> np.ndarray:
        """Return the log probability of each target."""
        probs = self._odds.take(self._hits).reshape(2, -1).astype(float) / self._sums
        return self._unsorted(np.log(probs[0] * probs[1]))

    def gradients(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the mean loss for the states, class weights and member weights."""
        network = self._network
        features = self._features
        d_logits = self._odds
        d_logits *= (1 / (self._sums * len(features)))[:, :, None]
        d_logits.ravel()[self._hits] -= 1 / len(features)
        d_features = d_logits[0] @ network.to_class[:-1].T
        d_to_member = 0 * network.to_member
        for class_id, rows in self._classes:
            d_features[rows] += d_logits[1, rows] @ network.to_member[class_id, :-1].T
            d_to_member[class_id] = features[rows].T @ d_logits[1, rows]
        d_states = np.ascontiguousarray(self._unsorted(d_features).transpose(0, 2, 1))
        return d_states, features.T @ d_logits[0], d_to_member

    def _unsorted(self, values: np.ndarray) -> np.ndarray:
        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        return values.take(inverse_order.reshape(self._shape), axis=0)
