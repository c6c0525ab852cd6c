"""Gated recurrent unit (GRU) language model with a class-factored softmax, trained and evaluated locally by each
task on its own documents.

Sequences are processed in batches. Symbol windows have shape (steps, batch_size) and hidden states have shape
(hidden, batch_size), so each time step takes only a few NumPy calls on contiguous memory.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from barmill.llm.arrays import sizes_to_offsets, owners, concat_ranges

# End-of-document marker. It resets the hidden state, so multiple documents can be packed into one batch slot.
END_SYMBOL = 0
SCORING_LANES = 512
SCORING_WINDOW_SYMBOLS = 16_384


class Layers(NamedTuple):
    """Per-layer views of a flat parameter vector. The last column of `input`, `classes` and `members` is the bias."""

    embedding: np.ndarray
    input: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    members: np.ndarray


class Gru:
    """GRU language model, initialized to the unigram distribution of `counts`, which should be sorted descending.

    Symbols are binned into classes of about equal total square-root frequency, so frequent symbols have small classes.
    P(symbol) = P(class) * P(symbol | class), and the within-class softmax is only computed for the target's class.
    """

    def __init__(
        self,
        counts: np.ndarray,
        hidden: int,
        n_classes: int,
        seed: int = 0,
        dtype: type = np.float32,
    ):
        cum_sqrt_counts = np.cumsum(np.sqrt(counts))
        class_starts = np.searchsorted(
            cum_sqrt_counts, cum_sqrt_counts[-1] * np.arange(n_classes) / n_classes
        )
        self.class_bounds = np.append(np.unique(class_starts), len(counts))
        self.class_of = owners(np.diff(self.class_bounds)).astype(np.uint16)
        self.hidden = hidden
        self.shapes = [
            (len(counts), hidden),
            (3 * hidden, hidden + 1),
            (3 * hidden, hidden),
            (len(self.class_bounds) - 1, hidden + 1),
            (len(counts), hidden + 1),
        ]
        self.weights = np.zeros(sum(map(math.prod, self.shapes)), dtype)

        layers = self.layers(self.weights)
        rng = np.random.default_rng(seed)
        for matrix in (layers.embedding, layers.input[:, :-1], layers.recurrent):
            matrix[:] = rng.normal(0, 0.5 / math.sqrt(hidden), matrix.shape)
        # Spread the update gate biases from short to long timescales, so that some units track a document's topic.
        layers.input[:hidden, -1] = np.linspace(-1, 4, hidden)
        layers.classes[:, -1] = np.log(
            np.add.reduceat(counts, self.class_bounds[:-1]) / counts.sum()
        )
        layers.members[:, -1] = np.log(counts / counts.sum())

    def layers(self, vector: np.ndarray) -> Layers:
        """Return per-layer matrix views of a flat weight or gradient vector."""
        parts = np.split(
            vector, np.cumsum([math.prod(shape) for shape in self.shapes])[:-1]
        )
        return Layers(*[part.reshape(shape) for part, shape in zip(parts, self.shapes)])

    def blank_state(self, batch_size: int) -> np.ndarray:
        """Return the all-zero initial hidden state."""
        return np.zeros((self.hidden, batch_size), self.weights.dtype)

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural-log likelihood of each document. Every document must end with `END_SYMBOL`.

        Each document stays in one batch slot and its hidden state is carried across windows, regardless of length.
        """
        lengths = np.diff(offsets)
        if not len(lengths):
            return np.zeros(0)
        batch_size = min(SCORING_LANES, -(-len(symbols) // lengths.max()))
        slots, start_steps = _pack_sequences(lengths, batch_size)
        flat_idx = concat_ranges(start_steps, lengths) * batch_size + np.repeat(
            slots, lengths
        )
        batch = np.full(
            ((start_steps + lengths).max() + 1, batch_size), END_SYMBOL, symbols.dtype
        )
        batch[1:].reshape(-1)[flat_idx] = symbols

        layers = self.layers(self.weights)
        state = self.blank_state(batch_size)
        log_probs = []
        for inputs, targets in iter_bptt_windows(
            batch, SCORING_WINDOW_SYMBOLS // batch_size
        ):
            states = self._recur(
                layers, self._embed(layers, inputs), inputs != END_SYMBOL, state
            )
            log_probs.append(
                self._predict(layers, _with_bias(states), targets.reshape(-1))[0]
            )
            state = states[-1]
        return np.add.reduceat(
            np.concatenate(log_probs)[flat_idx], offsets[:-1], dtype=np.float64
        )

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through one window and return its negative log-likelihood gradient and final hidden state."""
        layers = self.layers(self.weights)
        flat_grad = np.zeros_like(self.weights)
        grads = self.layers(flat_grad)
        hidden = self.hidden
        tape = []
        embedded = self._embed(layers, inputs)
        state_mask = inputs != END_SYMBOL
        states = self._recur(layers, embedded, state_mask, state, tape)
        _, d_features = self._predict(
            layers, _with_bias(states), targets.reshape(-1), grads
        )
        d_outputs = d_features.reshape(*inputs.shape, -1)[:, :, :hidden].transpose(
            0, 2, 1
        )

        d_state = np.zeros_like(state)
        d_embedded = np.empty((hidden, *inputs.shape), state.dtype)
        d_preactivations = np.empty((3 * hidden, inputs.shape[1]), state.dtype)
        d_update, d_reset, d_candidate = np.split(d_preactivations, 3)
        for step in reversed(range(len(inputs))):
            prev_state, gates, hidden_proj, candidate = tape[step]
            d_state += d_outputs[step]
            d_carry = d_state * gates[:hidden]
            np.multiply(d_state - d_carry, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_state, prev_state - candidate, out=d_update)
            np.multiply(d_candidate, hidden_proj, out=d_reset)
            d_preactivations[: 2 * hidden] *= gates - gates * gates
            grads.input[:] += d_preactivations @ embedded[step]
            d_embedded[:, step] = layers.input[:, :hidden].T @ d_preactivations
            d_candidate *= gates[hidden:]
            grads.recurrent[:] += d_preactivations @ prev_state.T
            d_state = (d_carry + layers.recurrent.T @ d_preactivations) * state_mask[
                step
            ]

        input_ids = inputs.reshape(-1).astype(np.intp)
        for unit in range(hidden):
            grads.embedding[:, unit] = np.bincount(
                input_ids, d_embedded[unit].reshape(-1), len(grads.embedding)
            )
        return flat_grad, states[-1]

    def _embed(self, layers: Layers, inputs: np.ndarray) -> np.ndarray:
        ones = np.ones((len(layers.embedding), 1), layers.embedding.dtype)
        return np.hstack([layers.embedding, ones]).take(inputs, axis=0)

    def _recur(
        self,
        layers: Layers,
        embedded: np.ndarray,
        state_mask: np.ndarray,
        state: np.ndarray,
        tape: list | None = None,
    ) -> np.ndarray:
        """Return the hidden state after each step. If `tape` is given, record activations in it for backpropagation."""
        hidden = self.hidden
        states = np.empty((len(embedded), *state.shape), state.dtype)
        for step, step_mask in enumerate(state_mask.astype(state.dtype)):
            prev_state = state * step_mask
            input_proj = layers.input @ embedded[step].T
            hidden_proj = layers.recurrent @ prev_state
            gates = input_proj[: 2 * hidden]
            candidate = input_proj[2 * hidden :]
            gates += hidden_proj[: 2 * hidden]
            _sigmoid(gates)
            candidate += gates[hidden:] * hidden_proj[2 * hidden :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate, gates[:hidden] * (prev_state - candidate), out=states[step]
            )
            if tape is not None:
                tape.append((prev_state, gates, hidden_proj[2 * hidden :], candidate))
        return states

    def _predict(
        self,
        layers: Layers,
        features: np.ndarray,
        targets: np.ndarray,
        grads: Layers | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. With `grads`, also fill its output layers and return feature gradients."""
        classes = self.class_of.take(targets)
        order = np.argsort(classes, kind="stable")
        features = features.take(order, axis=0)
        targets = targets[order]
        classes = classes[order]
        log_probs, d_features = _softmax(
            layers.classes, features, classes, grads and grads.classes
        )

        row_offsets = sizes_to_offsets(np.bincount(classes)).tolist()
        for i in np.flatnonzero(np.diff(row_offsets)).tolist():
            rows = slice(*row_offsets[i : i + 2])
            members = slice(*self.class_bounds[i : i + 2])
            labels = targets[rows] - members.start
            d_weights = grads and grads.members[members]
            member_log_probs, d_member_features = _softmax(
                layers.members[members], features[rows], labels, d_weights
            )
            log_probs[rows] += member_log_probs
            if grads:
                d_features[rows] += d_member_features

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], grads and d_features.take(
            inverse_order, axis=0
        )


class Trainer:
    """Trains a model in place using truncated backpropagation through time (BPTT) and Adam."""

    def __init__(self, network: Gru, learning_rate: float):
        self.network = network
        self.learning_rate = learning_rate
        self.updates = 0
        self.mean = np.zeros_like(network.weights)
        self.square = np.zeros_like(network.weights)

    def learn(self, symbols: np.ndarray, batch_size: int, bptt_steps: int) -> None:
        """Train for one epoch on concatenated documents. Hidden states carry across windows; gradients do not."""
        steps = -(-len(symbols) // batch_size)
        # Wrapping pads the last batch slot with the start of the data and puts `END_SYMBOL` before the first symbol.
        batch = symbols.take(
            np.arange(-1, steps)[:, None] + steps * np.arange(batch_size), mode="wrap"
        )
        state = self.network.blank_state(batch_size)
        for inputs, targets in iter_bptt_windows(batch, bptt_steps):
            gradient, state = self.network.gradient(inputs, targets, state)
            self._update(
                gradient / max(batch_size * bptt_steps, float(np.linalg.norm(gradient)))
            )

    def _update(self, gradient: np.ndarray) -> None:
        self.updates += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        step_size = (
            self.learning_rate
            * math.sqrt(1 - 0.99**self.updates)
            / (1 - 0.9**self.updates)
        )
        self.network.weights -= step_size * self.mean / (np.sqrt(self.square) + 1e-5)


def iter_bptt_windows(
    batch: np.ndarray, steps: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (inputs, targets) windows of up to `steps` time steps, with targets shifted one step ahead."""
    for start in range(0, len(batch) - 1, steps):
        window = batch[start : start + steps + 1]
        yield window[:-1], window[1:]


def _pack_sequences(
    lengths: np.ndarray, batch_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign documents, longest first, to the least-loaded batch slot and return their slots and start steps."""
    slots = np.empty_like(lengths)
    start_steps = np.empty_like(lengths)
    slot_heap = [(0, slot) for slot in range(batch_size)]
    for doc_idx in np.argsort(-lengths, kind="stable").tolist():
        start_steps[doc_idx], slots[doc_idx] = steps, slot = slot_heap[0]
        heapq.heapreplace(slot_heap, (steps + int(lengths[doc_idx]), slot))
    return slots, start_steps


def _sigmoid(values: np.ndarray) -> None:
    with np.errstate(over="ignore"):
        np.exp(np.negative(values, out=values), out=values)
    values += 1
    np.divide(1, values, out=values)


def _with_bias(states: np.ndarray) -> np.ndarray:
    """Flatten hidden states to one row per time step and batch slot, and append a bias column of ones."""
    steps, hidden, batch_size = states.shape
    features = np.ones((steps, batch_size, hidden + 1), states.dtype)
    features[:, :, :hidden] = states.transpose(0, 2, 1)
    return features.reshape(-1, hidden + 1)


def _softmax(
    weights: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    d_weights: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each label's log probability. If `d_weights` is given, fill it and also return feature gradients."""
    logits = weights @ features.T
    logits -= logits.max(axis=0)
    flat_idx = labels.astype(np.intp) * len(labels) + np.arange(len(labels))
    log_probs = logits.take(flat_idx)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    log_probs -= np.log(sum_exp)
    if d_weights is None:
        return log_probs, None
    logits *= 1 / sum_exp
    logits.reshape(-1)[flat_idx] -= 1
    np.matmul(logits, features, out=d_weights)
    return log_probs, logits.T @ weights
