"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Inputs are word positions in a table of word vectors. The network reads a
window of words in both directions, weighs its states by attention and gives
one score. Gradients are written out for :func:`train`.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 12


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_parameters(inputs: int, seed: int = 11) -> dict[str, np.ndarray]:
    """Starting weights; the first axis of recurrent weights is the direction."""
    r = np.random.default_rng(seed)
    h = HIDDEN

    def normal(*shape, scale):
        return (r.normal(size=shape) * scale).astype(np.float32)

    return {
        "input": normal(2, inputs, 3 * h, scale=inputs**-0.5),
        "bias": np.zeros((2, 1, 3 * h), dtype=np.float32),
        "state": normal(2, h, 3 * h, scale=h**-0.5),
        "attention": normal(2 * h, scale=0.3),
        "out": normal(2 * h, scale=0.3),
        "out_bias": np.zeros(1, dtype=np.float32),
    }


def project(p: dict, vectors: np.ndarray) -> np.ndarray:
    """What each word adds to the gates in both directions, worked out once per distinct word."""
    return np.matmul(vectors, p["input"]) + p["bias"]


def run(p: dict, projected: np.ndarray, windows: np.ndarray, real: np.ndarray, keep: bool = False):
    """Score of each window. ``real`` is false for filling at a window's end."""
    n, steps = windows.shape
    h = HIDDEN
    state = np.zeros((2, n, h), dtype=np.float32)
    states = np.empty((steps, 2, n, h), dtype=np.float32)
    trace = []
    for t in range(steps):
        x = np.stack([projected[0][windows[:, t]], projected[1][windows[:, steps - 1 - t]]])
        u = np.matmul(state, p["state"])
        gates = sigmoid(x[..., : 2 * h] + u[..., : 2 * h])
        update, reset = gates[..., :h], gates[..., h:]
        new = np.tanh(x[..., 2 * h :] + reset * u[..., 2 * h :])
        if keep:
            trace.append((state, update, reset, new, u[..., 2 * h :]))
        state = new + update * (state - new)
        states[t] = state
    both = np.concatenate([states[:, 0], states[::-1, 1]], axis=-1)  # steps, windows, 2 h
    weight = both @ p["attention"] + np.where(real.T, 0, -1e9).astype(np.float32)
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", weight, both)
    score = pooled @ p["out"] + p["out_bias"][0]
    return (score, (trace, both, weight, pooled)) if keep else score


def gradients(p: dict, vectors: np.ndarray, windows: np.ndarray, real: np.ndarray, error_of) -> dict[str, np.ndarray]:
    """Gradients of all parameters and of the word vectors; ``error_of(scores)`` gives each score's gradient."""
    h = HIDDEN
    steps = windows.shape[1]
    projected = project(p, vectors)
    score, (trace, both, weight, pooled) = run(p, projected, windows, real, keep=True)
    e = error_of(score).astype(np.float32)
    g = {"out": e @ pooled, "out_bias": e.sum(keepdims=True)}
    d_pooled = e[:, None] * p["out"]
    d_weight = weight * np.einsum("nh,tnh->tn", d_pooled, both - pooled)
    g["attention"] = np.einsum("tn,tnh->h", d_weight, both)
    d_both = weight[..., None] * d_pooled + d_weight[..., None] * p["attention"]
    d_states = np.stack([d_both[..., :h], d_both[::-1, :, h:]], axis=1)
    g["state"] = np.zeros_like(p["state"])
    d_projected = np.zeros_like(projected)
    d_state = np.zeros_like(trace[0][0])
    for t in reversed(range(steps)):
        before, update, reset, new, inner = trace[t]
        d = d_state + d_states[t]
        d_new = d * (1 - update) * (1 - new * new)
        d_update = d * (before - new) * update * (1 - update)
        d_reset = d_new * inner * reset * (1 - reset)
        d_x = np.concatenate([d_update, d_reset, d_new], axis=-1)
        d_u = np.concatenate([d_update, d_reset, d_new * reset], axis=-1)
        g["state"] += np.matmul(before.transpose(0, 2, 1), d_u)
        d_state = d * update + np.matmul(d_u, p["state"].transpose(0, 2, 1))
        np.add.at(d_projected[0], windows[:, t], d_x[0])
        np.add.at(d_projected[1], windows[:, steps - 1 - t], d_x[1])
    g["bias"] = d_projected.sum(axis=1, keepdims=True)
    g["input"] = np.matmul(vectors.T, d_projected)
    g["vectors"] = np.matmul(d_projected, p["input"].transpose(0, 2, 1)).sum(axis=0)
    return g


class Adam:
    """Adaptive gradient steps over named parameters."""

    def __init__(self, rate: float):
        self.rate, self.step, self.moments = rate, 0, {}

    def apply(self, parameters: dict, g: dict) -> None:
        self.step += 1
        for name, d in g.items():
            if name not in parameters:
                continue
            m, v = self.moments.setdefault(name, (np.zeros_like(d), np.zeros_like(d)))
            m += 0.1 * (d - m)
            v += 0.001 * (d * d - v)
            scale = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
            parameters[name] -= scale * m / (np.sqrt(v) + 1e-8)
