"""A small bidirectional gated recurrent network over bytes, in numpy.

Each position of a byte sequence gets label probabilities from the states of a
forward and a backward recurrence. Training is by backpropagation through time
with Adam. Sequences are columns of a (time, batch) byte array; a false entry
in ``valid`` is padding, which neither changes the state nor counts.
"""

from __future__ import annotations

import numpy as np

FLOAT = np.float32


def _sigmoid(x: np.ndarray) -> None:
    """In place, through tanh."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5


class ByteGRU:
    """Weights by direction: ``byte`` (gate, byte, unit), ``state`` (gate, unit, unit); gates are update, reset, new."""

    def __init__(self, labels: int, units: int = 12, seed: int = 1):
        rng = np.random.default_rng(seed)
        shapes = {"byte": (2, 3, 256, units), "state": (2, 3, units, units), "out": (2, units, labels), "bias": (labels,)}
        self.weights = {
            k: (rng.standard_normal(s) * (0 if k == "bias" else 0.5 / np.sqrt(units))).astype(FLOAT)
            for k, s in shapes.items()
        }

    def _states(self, way: int, data: np.ndarray, valid: np.ndarray, keep: list | None = None):
        """Yields (time, state) in the order of a direction; ``keep`` collects what the gradient needs."""
        byte, state = self.weights["byte"][way], self.weights["state"][way]
        steps, batch = data.shape
        h = np.zeros((batch, byte.shape[2]), FLOAT)
        update, reset, new, part = (np.empty_like(h) for _ in range(4))
        for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
            if keep is not None:
                update, reset, new = (np.empty_like(h) for _ in range(3))
            for gate, out in enumerate((update, reset)):
                np.matmul(h, state[gate], out=out)
                np.take(byte[gate], data[t], axis=0, out=part, mode="clip")
                out += part
                _sigmoid(out)
            np.matmul(h, state[2], out=new)
            pre = new.copy() if keep is not None else None
            new *= reset
            np.take(byte[2], data[t], axis=0, out=part, mode="clip")
            new += part
            np.tanh(new, out=new)
            before = h.copy() if keep is not None else None
            h -= new
            h *= update
            h += new
            if not valid[t].all():
                h *= valid[t][:, None]  # padding lies at a sequence's end: the backward state starts after it
            if keep is not None:
                keep.append((t, before, update, reset, new, pre))
            yield t, h

    def label_positions(self, data: np.ndarray, valid: np.ndarray) -> np.ndarray:
        """Label probabilities of every position: (time, batch, label)."""
        out = np.empty((*data.shape, len(self.weights["bias"])), FLOAT)
        for t, h in self._states(0, data, valid):
            np.matmul(h, self.weights["out"][0], out=out[t])
        for t, h in self._states(1, data, valid):
            out[t] += h @ self.weights["out"][1]
        for p in out:
            p += self.weights["bias"]
            np.exp(p, out=p)
            p /= p.sum(axis=1, keepdims=True)
        return out

    def gradient(self, data: np.ndarray, valid: np.ndarray, label: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross entropy over valid positions, and its gradient by every weight."""
        w = self.weights
        kept: tuple[list, list] = ([], [])
        states = np.zeros((2, *data.shape, w["out"].shape[1]), FLOAT)
        for way in (0, 1):
            for t, h in self._states(way, data, valid, kept[way]):
                states[way, t] = h
        scores = states[0] @ w["out"][0] + states[1] @ w["out"][1] + w["bias"]
        scores -= scores.max(axis=2, keepdims=True)
        p = np.exp(scores)
        p /= p.sum(axis=2, keepdims=True)
        columns, total = np.arange(len(label)), max(1, int(valid.sum()))
        loss = -float((np.log(p[:, columns, label] + 1e-9) * valid).sum()) / total
        p[:, columns, label] -= 1
        p *= valid[:, :, None] / FLOAT(total)
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["bias"] = p.sum(axis=(0, 1))
        for way in (0, 1):
            grad["out"][way] = np.tensordot(states[way], p, axes=([0, 1], [0, 1]))
            into, state = p @ w["out"][way].T, w["state"][way]
            back = np.zeros(into.shape[1:], FLOAT)
            by_gate = np.empty((3, *into.shape), FLOAT)
            for t, before, update, reset, new, pre in reversed(kept[way]):
                back = (back + into[t]) * valid[t][:, None]
                d_new = back * (1 - update) * (1 - new * new)
                d_update = back * (before - new) * update * (1 - update)
                d_reset = d_new * pre * reset * (1 - reset)
                back = back * update
                for gate, (d, s) in enumerate(((d_update, d_update), (d_reset, d_reset), (d_new, d_new * reset))):
                    by_gate[gate, t] = d
                    grad["state"][way, gate] += before.T @ s
                    back += s @ state[gate].T
            flat = data.ravel()
            for gate in range(3):
                for unit in range(back.shape[1]):
                    grad["byte"][way, gate, :, unit] = np.bincount(flat, by_gate[gate, :, :, unit].ravel(), 256)
        return loss, grad

    def fit(self, data: np.ndarray, valid: np.ndarray, label: np.ndarray, steps: int, batch: int, rate: float, seed: int = 2) -> None:
        """Adam with a linearly falling rate over random batches."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(label), min(batch, len(label)))
            _, grad = self.gradient(data[:, chosen], valid[:, chosen], label[chosen])
            for k, g in grad.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                now = rate * (1 - (step - 1) / steps)
                self.weights[k] -= (now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(FLOAT)
