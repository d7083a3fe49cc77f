"""A bidirectional gated recurrent network over bytes, in numpy.

Labels every byte of fixed-length windows. Trained by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np


@dataclass
class Network:
    """Per direction: a row of gate inputs for each byte (update, reset, state), and recurrent weights."""

    inputs: np.ndarray      # 2 x 256 x 3H
    gates: np.ndarray       # 2 x H x 2H
    states: np.ndarray      # 2 x H x H
    output: np.ndarray      # 2 x H x labels
    bias: np.ndarray        # labels

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.gates, self.states, self.output, self.bias]


def new_network(labels: int, size: int, seed: int) -> Network:
    draw = np.random.default_rng(seed)

    def weights(*shape):
        return draw.normal(0, 0.3, shape).astype(np.float32)

    return Network(weights(2, 256, 3 * size), weights(2, size, 2 * size), weights(2, size, size),
                   weights(2, size, labels), np.zeros(labels, np.float32))


def softmax(x: np.ndarray, axis: int) -> np.ndarray:
    x = np.exp(x - x.max(axis=axis, keepdims=True))
    return x / x.sum(axis=axis, keepdims=True)


def gradients(net: Network, data: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over all positions of ``data`` (time x batch), and its gradients."""
    steps, batch = data.shape
    size = net.states.shape[1]
    runs, logits = [], np.zeros((steps, batch, len(net.bias)), np.float32) + net.bias
    for way in range(2):
        hidden, run = np.zeros((batch, size), np.float32), []
        for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
            x = net.inputs[way][data[t]]
            gate = 0.5 * np.tanh(0.5 * (x[:, :2 * size] + hidden @ net.gates[way])) + 0.5
            inner = hidden @ net.states[way]
            new = np.tanh(x[:, 2 * size:] + gate[:, size:] * inner)
            run.append((t, hidden, gate, inner, new))
            hidden = new + gate[:, :size] * (hidden - new)
            logits[t] += hidden @ net.output[way]
        runs.append((run, hidden))
    chance = softmax(logits, 2)
    own = np.take_along_axis(chance, labels[None, :, None], 2)
    loss = float(-np.log(own + 1e-9).mean())
    chance[:, np.arange(batch), labels] -= 1
    error = chance / (steps * batch)
    grads = [np.zeros_like(p) for p in net.parameters()]
    grads[4] = error.sum((0, 1))
    for way, (run, after) in enumerate(runs):
        back, byte_error = np.zeros((batch, size), np.float32), np.zeros((steps, batch, 3 * size), np.float32)
        for t, hidden, gate, inner, new in reversed(run):
            grads[3][way] += after.T @ error[t]
            back = back + error[t] @ net.output[way].T
            keep, reset = gate[:, :size], gate[:, size:]
            to_new = back * (1 - keep) * (1 - new * new)
            to_gate = np.concatenate([back * (hidden - new), to_new * inner], 1) * gate * (1 - gate)
            to_inner = to_new * reset
            grads[1][way] += hidden.T @ to_gate
            grads[2][way] += hidden.T @ to_inner
            byte_error[t] = np.concatenate([to_gate, to_new], 1)
            back = back * keep + to_gate @ net.gates[way].T + to_inner @ net.states[way].T
            after = hidden
        flat = byte_error.reshape(-1, 3 * size)
        for column in range(3 * size):
            grads[0][way][:, column] = np.bincount(data.ravel(), flat[:, column], 256)
    return loss, grads


def descend(net: Network, batches: Iterable[tuple[np.ndarray, np.ndarray, float]]) -> Network:
    """Take an Adam step for each batch of windows of bytes (windows x time), their labels and a pace."""
    mean = [np.zeros_like(p) for p in net.parameters()]
    square = [np.zeros_like(p) for p in net.parameters()]
    for step, (windows, labels, pace) in enumerate(batches, 1):
        _, grads = gradients(net, windows.T, labels)
        for p, g, m, s in zip(net.parameters(), grads, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
    return net


def train(windows: np.ndarray, labels: np.ndarray, count: int, size: int = 4, rounds: int = 300,
          batch: int = 256, rate: float = 0.02, seed: int = 1) -> Network:
    """Fit a new network with ``count`` labels to batches drawn from windows of bytes (windows x time)."""
    draw = np.random.default_rng(seed)

    def drawn() -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        for step in range(1, rounds + 1):
            pick = draw.integers(0, len(windows), batch)
            yield windows[pick], labels[pick], rate * min(1.0, 2 * (1 - step / (rounds + 1)))
    return descend(new_network(count, size, seed), drawn())


def label_positions(net: Network, data: np.ndarray) -> np.ndarray:
    """Label probabilities of every byte of ``data`` (time x batch), as time x labels x batch."""
    steps, batch = data.shape
    size = net.states.shape[1]
    logits = np.empty((steps, len(net.bias), batch), np.float32)
    logits[:] = net.bias[:, None]
    half = np.concatenate([np.full(2 * size, 0.5), np.ones(size)]).astype(np.float32)
    for way in range(2):
        rows = np.ascontiguousarray((net.inputs[way] * half).T)
        recurrent = np.ascontiguousarray((np.concatenate([net.gates[way], net.states[way]], 1) * half).T)
        output, hidden = np.ascontiguousarray(net.output[way].T), np.zeros((size, batch), np.float32)
        x, inner = np.empty((3 * size, batch), np.float32), np.empty((3 * size, batch), np.float32)
        for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
            np.take(rows, data[t], axis=1, out=x, mode="clip")
            np.matmul(recurrent, hidden, out=inner)
            gate, new = x[:2 * size], x[2 * size:]
            gate += inner[:2 * size]
            np.tanh(gate, out=gate)
            gate *= 0.5
            gate += 0.5
            inner[2 * size:] *= gate[size:]
            new += inner[2 * size:]
            np.tanh(new, out=new)
            hidden -= new
            hidden *= gate[:size]
            hidden += new
            logits[t] += output @ hidden
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits
