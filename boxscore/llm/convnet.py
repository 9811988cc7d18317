"""A small convolutional text classifier in numpy.

Rows of an embedding table stand for words or characters.  Filters of several
widths slide over a text, the largest response of each is kept, and a
logistic layer turns these into a score.  Row 0 stands for everything unknown
and stays zero, so only windows that touch another row need computing.
"""

from __future__ import annotations

import numpy as np


def windows_of(rows: np.ndarray, width: int) -> np.ndarray:
    """The text's different kinds of window: all that touch a known row, and
    one of unknown rows only."""
    padded = np.zeros(len(rows) + 2 * width - 2, np.int32)
    padded[width - 1:width - 1 + len(rows)] = rows
    known, count = padded > 0, len(rows) + width - 1
    starts = np.flatnonzero(np.logical_or.reduce([known[i:i + count] for i in range(width)]))
    return np.concatenate([padded[starts[:, None] + np.arange(width)], np.zeros((1, width), np.int32)])


class ConvNet:
    def __init__(self, embeddings: np.ndarray, widths: tuple[int, ...] = (1, 2, 3), filters: int = 8, seed: int = 1):
        random, size = np.random.default_rng(seed), embeddings.shape[1]
        self.widths, self.filters = widths, filters
        self.weights = {"embeddings": embeddings.astype(np.float32), "out": random.normal(0, 0.3, len(widths) * filters), "bias": np.zeros(1)}
        for width in widths:
            self.weights[f"filter{width}"] = random.normal(0, (width * size) ** -0.5, (width * size, filters))
            self.weights[f"shift{width}"] = np.zeros(filters)
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def flat(self) -> np.ndarray:
        """All weights in one row, as ``load`` takes them."""
        return np.concatenate([x.ravel() for x in self.weights.values()])

    def load(self, flat: np.ndarray) -> None:
        ends = np.cumsum([x.size for x in self.weights.values()])[:-1]
        self.weights = {k: part.reshape(x.shape).astype(np.float32) for (k, x), part in zip(self.weights.items(), np.split(flat, ends))}

    def _responses(self, windows: np.ndarray, width: int) -> np.ndarray:
        return self.weights["embeddings"][windows].reshape(len(windows), -1) @ self.weights[f"filter{width}"]

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        pooled = []
        for width in self.widths:
            windows = [windows_of(x, width) for x in texts]
            starts = np.cumsum([0, *(len(x) for x in windows[:-1])])
            response = np.maximum.reduceat(self._responses(np.concatenate(windows), width), starts)
            pooled.append(np.maximum(response + self.weights[f"shift{width}"], 0))
        return (np.concatenate(pooled, axis=1) @ self.weights["out"] + self.weights["bias"]).astype(float)

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, epochs: int = 20, rate: float = 0.01, decay: float = 1e-4, seed: int = 2, batch: int = 64) -> None:
        """Minimise the weighted log loss with Adam.  The gradient of a
        maximum runs through one window, so texts may be long."""
        random, step = np.random.default_rng(seed), 0
        windows = {width: [windows_of(x, width) for x in texts] for width in self.widths}
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for at in range(0, len(order), batch):
                step += 1
                for name, gradient in self._gradients(windows, order[at:at + batch], labels, weights).items():
                    gradient += decay * self.weights[name]
                    first[name] += 0.1 * (gradient - first[name])
                    second[name] += 0.001 * (gradient ** 2 - second[name])
                    self.weights[name] -= rate * (first[name] / (1 - 0.9 ** step)) / (np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-6)
                self.weights["embeddings"][0] = 0

    def _gradients(self, windows: dict, batch: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        own, best, pooled = self.weights, {}, []
        for width in self.widths:
            every = [windows[width][i] for i in batch]
            response, at, top, chosen = self._responses(np.concatenate(every), width), 0, [], []
            for x in every:
                i = response[at:at + len(x)].argmax(axis=0)
                top.append(response[at + i, np.arange(self.filters)])
                chosen.append(x[i])
                at += len(x)
            best[width] = np.stack(chosen)  # text, filter, place in the window
            pooled.append(np.maximum(np.stack(top) + own[f"shift{width}"], 0))
        hidden = np.concatenate(pooled, axis=1)
        score = 1 / (1 + np.exp(-np.clip(hidden @ own["out"] + own["bias"], -30, 30)))
        error = ((score - labels[batch]) * weights[batch] / len(batch)).astype(np.float32)
        out = {"out": hidden.T @ error, "bias": error.sum(keepdims=True), "embeddings": np.zeros_like(own["embeddings"])}
        back = error[:, None] * own["out"] * (hidden > 0)
        for n, width in enumerate(self.widths):
            mine = back[:, n * self.filters:(n + 1) * self.filters]
            seen = own["embeddings"][best[width]].reshape(len(batch), self.filters, -1)
            out[f"filter{width}"] = np.einsum("bfk,bf->kf", seen, mine)
            out[f"shift{width}"] = mine.sum(axis=0)
            to_rows = mine[:, :, None] * own[f"filter{width}"].T
            np.add.at(out["embeddings"], best[width].ravel(), to_rows.reshape(best[width].size, -1))
        return out


def calibrated(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray, texts: np.ndarray | float = 1) -> tuple[float, float]:
    """Slope and offset that make logits probabilities (Platt's method).
    ``texts`` says how many texts each logit stands for."""
    inside, outside = (labels * texts).sum(), ((1 - labels) * texts).sum()
    target = np.where(labels > 0, (inside + 1) / (inside + 2), 1 / (outside + 2))
    slope, offset = 1.0, 0.0
    for _ in range(50):
        score = 1 / (1 + np.exp(-np.clip(slope * logits + offset, -30, 30)))
        error, spread = weights * (score - target), weights * score * (1 - score) + 1e-9
        gradient = np.array([(error * logits).sum() + 0.01 * (slope - 1), error.sum()])
        hessian = np.array([[(spread * logits ** 2).sum() + 0.01, (spread * logits).sum()], [(spread * logits).sum(), spread.sum() + 1e-3]])
        move = np.clip(np.linalg.solve(hessian, gradient), -1, 1)
        slope, offset = slope - move[0], offset - move[1]
    return max(slope, 0.05), offset
