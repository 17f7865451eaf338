"""A small GRU language model over token ids, with a class-factored softmax.

A token's probability is P(class) * P(token | class), which needs at most 149 logits instead of
4,096. Token ids are assigned by descending frequency, and the first few tokens each have their own
class. All parameters are stored in one flat vector so they can be averaged across tasks.
"""

from collections.abc import Iterator
from math import log, prod

import numpy as np

from tickloom.llm.arrays import lengths_to_offsets, lengths_to_sequence_ids

_CLASS_SIZES = np.array([1] * 16 + [85] * 48)
_CLASS_STARTS = lengths_to_offsets(_CLASS_SIZES)
_CLASS_OF = lengths_to_sequence_ids(_CLASS_SIZES)
VOCABULARY_SIZE = len(_CLASS_OF)
# The end-of-document token is also the next document's start token, and resets the hidden state.
END_TOKEN = 0

_EMBEDDING, _HIDDEN = 16, 24
_PARAMETER_SHAPES = {
    "embedding": (VOCABULARY_SIZE, _EMBEDDING),
    "input": (3 * _HIDDEN, _EMBEDDING),
    # A constant 1 is appended to the hidden state, so the last column of these matrices is the bias.
    "recurrent": (3 * _HIDDEN, _HIDDEN + 1),
    # One row per token, followed by one per class. Logits are in base 2.
    "output": (VOCABULARY_SIZE + len(_CLASS_SIZES), _HIDDEN + 1),
}
_GATES = slice(0, 2 * _HIDDEN)
_CANDIDATE = slice(2 * _HIDDEN, None)
_UPDATE = slice(0, _HIDDEN)
_RESET = slice(_HIDDEN, 2 * _HIDDEN)
# Hidden states are in [-1, 1], so these limits on output weights and biases prevent exp2 overflow.
_MAX_WEIGHT, _MAX_BIAS = 3, 45

# Truncation length, in tokens, for backpropagation through time (BPTT).
_BPTT_STEPS = 16
_WINDOW_TOKENS = 2**13
_MIN_UPDATES = 48
# Tokens per softmax chunk, sized so that the logits fit in the CPU cache.
_SOFTMAX_ROWS = 1024
_LN_2 = log(2)


def _unpack_parameters(vector: np.ndarray) -> dict[str, np.ndarray]:
    parts = np.split(
        vector, np.cumsum([prod(shape) for shape in _PARAMETER_SHAPES.values()])[:-1]
    )
    return {
        name: part.reshape(shape)
        for (name, shape), part in zip(_PARAMETER_SHAPES.items(), parts)
    }


def initialize_parameters(frequencies: np.ndarray) -> np.ndarray:
    """Return initial parameters that predict the unigram distribution given by ``frequencies``."""
    parameters = np.zeros(sum(map(prod, _PARAMETER_SHAPES.values())), np.float32)
    weights = _unpack_parameters(parameters)
    rng = np.random.default_rng(0)
    for name, scale in (("embedding", 0.1), ("input", 0.3), ("recurrent", 0.1)):
        weights[name][:] = rng.normal(0, scale, _PARAMETER_SHAPES[name])
    weights["recurrent"][_UPDATE, -1] = -1
    unigram_probs = np.maximum(frequencies / frequencies.sum(), 2.0**-_MAX_BIAS)
    weights["output"][:, -1] = np.log2(
        np.concatenate([unigram_probs, np.bincount(_CLASS_OF, unigram_probs)])
    )
    return parameters


def _softmax_layers(targets: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield the weight rows, target rows and labels of each softmax. ``targets`` must be sorted."""
    classes = _CLASS_OF[targets]
    bounds = np.searchsorted(targets, _CLASS_STARTS)
    for start in range(0, len(targets), _SOFTMAX_ROWS):
        rows = slice(start, start + _SOFTMAX_ROWS)
        yield slice(VOCABULARY_SIZE, None), rows, classes[rows]
    for class_id in np.flatnonzero((np.diff(bounds) > 0) & (_CLASS_SIZES > 1)):
        layer, rows = (
            slice(*offsets[class_id : class_id + 2])
            for offsets in (_CLASS_STARTS, bounds)
        )
        yield layer, rows, targets[rows] - layer.start


class Gru:
    """A GRU language model. Training updates the given ``parameters`` in place."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters
        self._weights = _unpack_parameters(parameters)
        self._momentum, self._variance = np.zeros(
            (2, len(parameters)), parameters.dtype
        )
        self._updates = 0
        self._limits = np.full_like(self._weights["output"], _MAX_WEIGHT)
        self._limits[:, -1] = _MAX_BIAS

    def initial_state(self, batch_size: int) -> np.ndarray:
        """Return a zero hidden state for ``batch_size`` sequences."""
        return np.zeros((_HIDDEN, batch_size), self.parameters.dtype)

    def log_likelihoods(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document. Each must end with ``END_TOKEN``.

        Documents are batched in descending length order, and hidden state carries across windows.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)[order]
        lengths = lengths[order]
        totals = np.zeros(len(order))
        state = self.initial_state(len(order))
        position = 0
        while batch_size := np.count_nonzero(lengths > position):
            stop = min(position + max(1, 2 * _WINDOW_TOKENS // batch_size), lengths[0])
            steps = np.arange(position, stop)[:, None]
            is_valid = steps < lengths[:batch_size]
            indices = np.where(is_valid, starts[:batch_size] + steps, 0)
            outputs, state = self._unroll(tokens[indices - 1], state[:, :batch_size])
            log_probs, _ = self._predict(outputs, tokens[indices].ravel())
            totals[order[:batch_size]] += (
                log_probs.reshape(indices.shape) * is_valid
            ).sum(axis=0)
            position = stop
        return totals

    def train(self, tokens: np.ndarray, rate: float) -> None:
        """Train for one epoch on concatenated documents, using truncated BPTT and Adam."""
        batch_size = (
            np.clip(len(tokens) // _MIN_UPDATES, _BPTT_STEPS, _WINDOW_TOKENS)
            // _BPTT_STEPS
        )
        shape = (batch_size, -(-len(tokens) // batch_size))
        inputs = np.resize(np.roll(tokens, 1), shape).T
        targets = np.resize(tokens, shape).T
        state = self.initial_state(batch_size)
        for start in range(0, len(targets), _BPTT_STEPS):
            window = slice(start, start + _BPTT_STEPS)
            _, grad, state = self.loss(inputs[window], targets[window], state)
            self._updates += 1
            self._momentum += max(0.1, 1 / self._updates) * (grad - self._momentum)
            self._variance += max(0.01, 1 / self._updates) * (
                grad**2 + 1e-8 - self._variance
            )
            self.parameters -= rate * self._momentum / np.sqrt(self._variance)
            output_weights = self._weights["output"]
            np.maximum(
                np.minimum(output_weights, self._limits),
                -self._limits,
                out=output_weights,
            )

    def loss(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss, its gradient and the final state for a (steps, batch_size) window."""
        flat_grad = np.zeros_like(self.parameters)
        weights = self._weights
        grads = _unpack_parameters(flat_grad)
        outputs, state = self._unroll(inputs, state, cache := [])
        log_probs, grad_outputs = self._predict(
            outputs, targets.ravel(), grads["output"]
        )
        grad_outputs = grad_outputs.reshape(*inputs.shape, _HIDDEN)

        grad_state = np.zeros_like(state)
        grad_preact = np.empty_like(cache[0][2])
        grad_embedded = np.empty((*inputs.shape, _EMBEDDING), flat_grad.dtype)
        for step in reversed(range(len(inputs))):
            embedded, prev_state, recurrent_proj, candidate = cache[step]
            gates = recurrent_proj[_GATES]
            prev_hidden = prev_state[:_HIDDEN]
            grad_state += grad_outputs[step].T
            np.multiply(grad_state, candidate - prev_hidden, out=grad_preact[_UPDATE])
            grad_candidate = grad_state * gates[_UPDATE]
            grad_state -= grad_candidate
            np.multiply(
                grad_candidate, 1 - candidate * candidate, out=grad_preact[_CANDIDATE]
            )
            np.multiply(
                grad_preact[_CANDIDATE],
                recurrent_proj[_CANDIDATE],
                out=grad_preact[_RESET],
            )
            grad_preact[_GATES] *= 2 * (gates - gates * gates)
            grads["input"] += grad_preact @ embedded
            np.matmul(grad_preact.T, weights["input"], out=grad_embedded[step])
            grad_preact[_CANDIDATE] *= gates[_RESET]
            grads["recurrent"] += grad_preact @ prev_state.T
            grad_state += weights["recurrent"][:, :_HIDDEN].T @ grad_preact
            grad_state[:, inputs[step] == END_TOKEN] = 0

        flat_indices = inputs.astype(np.intp)[:, :, None] * _EMBEDDING + np.arange(
            _EMBEDDING
        )
        np.add.at(
            grads["embedding"].ravel(), flat_indices.ravel(), grad_embedded.ravel()
        )
        return -log_probs.mean(), flat_grad / targets.size, state

    def _unroll(
        self, inputs: np.ndarray, state: np.ndarray, cache: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return the hidden states (one row per token) and the final state.

        If ``cache`` is given, the activations needed for backpropagation are appended to it.
        """
        weights = self._weights
        outputs = np.empty((*inputs.shape, _HIDDEN + 1), state.dtype)
        state = np.vstack([state, np.ones_like(state[:1])])
        has_end_token = (inputs == END_TOKEN).any(axis=1).tolist()
        for step, embedded in enumerate(weights["embedding"].take(inputs, axis=0)):
            if has_end_token[step]:
                state[:_HIDDEN, inputs[step] == END_TOKEN] = 0
            input_proj = weights["input"] @ embedded.T
            recurrent_proj = weights["recurrent"] @ state
            gates = recurrent_proj[_GATES]
            candidate = input_proj[_CANDIDATE]
            gates += input_proj[_GATES]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[_RESET] * recurrent_proj[_CANDIDATE]
            candidate = np.tanh(candidate)
            if cache is not None:
                cache.append((embedded, state.copy(), recurrent_proj, candidate))
            state[:_HIDDEN] += gates[_UPDATE] * (candidate - state[:_HIDDEN])
            outputs[step] = state.T
        return outputs.reshape(inputs.size, -1), state[:_HIDDEN]

    def _predict(
        self,
        outputs: np.ndarray,
        targets: np.ndarray,
        grad_weights: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability and, optionally, the hidden state gradients.

        Gradients are computed only if ``grad_weights`` is given; the output layer's gradient is
        accumulated into it in place.
        """
        order = np.argsort(targets, kind="stable")
        outputs = outputs.take(order, axis=0)
        targets = targets[order].astype(np.intp)
        probs = np.ones(len(order))
        grad_outputs = (
            None if grad_weights is None else np.zeros_like(outputs[:, :_HIDDEN])
        )
        for layer, rows, labels in _softmax_layers(targets):
            weights = self._weights["output"][layer]
            states = outputs[rows]
            scores = weights @ states.T
            np.exp2(scores, out=scores)
            label_indices = labels * len(labels) + np.arange(len(labels))
            normalizer = scores.sum(axis=0)
            probs[rows] *= scores.take(label_indices) / normalizer.astype(float)
            if grad_weights is not None:
                scores *= _LN_2 / normalizer
                scores.ravel()[label_indices] -= _LN_2
                grad_weights[layer] += scores @ states
                grad_outputs[rows] += scores.T @ weights[:, :_HIDDEN]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return np.log(probs[inverse_order]), (
            grad_outputs
            if grad_outputs is None
            else grad_outputs.take(inverse_order, axis=0)
        )
