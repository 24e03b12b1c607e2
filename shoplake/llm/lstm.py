"""A small bidirectional LSTM that labels every element of a sequence, in numpy."""

from __future__ import annotations

import numpy as np

HIDDEN = 16
Weights = dict[str, np.ndarray]


def new_weights(width: int, seed: int) -> Weights:
    random = np.random.default_rng(seed)
    out = {"out": random.normal(0, 0.1, 2 * HIDDEN), "bias": np.zeros(1)}
    for way in "fb":
        out[f"{way}x"] = random.normal(0, width**-0.5, (width, 4 * HIDDEN))
        out[f"{way}h"] = random.normal(0, HIDDEN**-0.5, (HIDDEN, 4 * HIDDEN))
        out[f"{way}0"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)  # the forget gates start open
    return {name: values.astype(np.float32) for name, values in out.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(x: np.ndarray, mask: np.ndarray, w: Weights, way: str, keep: list | None = None) -> np.ndarray:
    """Hidden states of one direction; ``x`` is (steps, sequences, width). Padding leaves the state as it is."""
    steps = range(len(x)) if way == "f" else range(len(x) - 1, -1, -1)
    h = c = np.zeros((x.shape[1], HIDDEN), x.dtype)
    inputs = x @ w[f"{way}x"] + w[f"{way}0"]
    out = np.empty((*x.shape[:2], HIDDEN), x.dtype)
    for t in steps:
        gates = inputs[t] + h @ w[f"{way}h"]
        i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
        g, m = np.tanh(gates[:, 3 * HIDDEN :]), mask[t][:, None]
        new = f * c + i * g
        squashed = np.tanh(new)
        if keep is not None:
            keep.append((t, h, c, i, f, o, g, squashed, m))
        h, c = np.where(m, o * squashed, h), np.where(m, new, c)
        out[t] = h
    return out


def predict(x: np.ndarray, mask: np.ndarray, w: Weights) -> np.ndarray:
    """The probability of label 1 for every element."""
    both = np.concatenate([_run(x, mask, w, way) for way in "fb"], axis=2)
    return _sigmoid(both @ w["out"] + w["bias"])


def gradients(x: np.ndarray, mask: np.ndarray, labels: np.ndarray, w: Weights) -> Weights:
    """Gradients of the mean log loss, by backpropagation through time."""
    kept: dict[str, list] = {"f": [], "b": []}
    both = np.concatenate([_run(x, mask, w, way, kept[way]) for way in "fb"], axis=2)
    error = (_sigmoid(both @ w["out"] + w["bias"]) - labels) * mask / int(mask.sum())
    out = {"out": np.einsum("tb,tbh->h", error, both), "bias": np.array([error.sum()])}
    for k, way in enumerate("fb"):
        from_above = error[:, :, None] * w["out"][k * HIDDEN : (k + 1) * HIDDEN]
        dh = dc = np.zeros((x.shape[1], HIDDEN), x.dtype)
        into_gates, into_h = np.zeros((*x.shape[:2], 4 * HIDDEN), x.dtype), np.zeros_like(w[f"{way}h"])
        for t, h, c, i, f, o, g, squashed, m in reversed(kept[way]):
            dh = dh + from_above[t]
            inner = np.where(m, dc + dh * o * (1 - squashed**2), 0)
            gates = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), np.where(m, dh * squashed * o * (1 - o), 0), inner * i * (1 - g**2)], axis=1)
            into_gates[t] = gates
            into_h += h.T @ gates
            dh, dc = np.where(m, gates @ w[f"{way}h"].T, dh), np.where(m, inner * f, dc)
        out[f"{way}x"], out[f"{way}h"], out[f"{way}0"] = np.einsum("tbd,tbg->dg", x, into_gates, optimize=True), into_h, into_gates.sum(axis=(0, 1))
    return out


def fit(sequences: list[np.ndarray], labels: list[np.ndarray], epochs: int = 10, batch: int = 64, rate: float = 0.01, seed: int = 3) -> Weights:
    """Weights learned with Adam from feature sequences and their 0/1 labels."""
    w, random = new_weights(sequences[0].shape[1], seed), np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        # Sequences of like length go together, to save steps over padding.
        order = sorted(random.permutation(len(sequences)), key=lambda i: len(sequences[i]))
        for at in random.permutation(range(0, len(order), batch)):
            chosen = order[at : at + batch]
            x, mask = padded([sequences[i] for i in chosen])
            y = np.zeros(mask.shape, x.dtype)
            for k, i in enumerate(chosen):
                y[: len(labels[i]), k] = labels[i]
            step += 1
            for k, gradient in gradients(x, mask, y, w).items():
                mean[k] = 0.9 * mean[k] + 0.1 * gradient
                square[k] = 0.999 * square[k] + 0.001 * gradient**2
                w[k] = w[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return w


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side as (steps, sequences, width), and which places are filled."""
    x = np.zeros((max(map(len, sequences)), len(sequences), sequences[0].shape[1]), sequences[0].dtype)
    mask = np.zeros(x.shape[:2], dtype=bool)
    for k, sequence in enumerate(sequences):
        x[: len(sequence), k], mask[: len(sequence), k] = sequence, True
    return x, mask
