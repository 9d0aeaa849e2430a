"""A character tagger in numpy: bidirectional LSTM with CRF transitions, trained by Adam."""

from __future__ import annotations

import numpy as np

from motionkit.llm.common import send_with_tasks

send_with_tasks(__name__)

#: Characters are read as one of these; 0 stands for all others and for padding.
ALPHABET = 128


def encode_characters(texts: list[str], width: int) -> np.ndarray:
    codes = np.zeros((len(texts), width), np.int64)
    for row, text in enumerate(texts):
        points = np.frombuffer(text[:width].encode("utf-32-le"), np.uint32)
        codes[row, : len(points)] = np.where(points < ALPHABET, points, 1)
    return codes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class BiLstmCrf:
    """Weights live in the dict ``w``: for each direction the gate inputs by character (``x``),
    recurrent weights (``h``) and bias (``b``); then tag scores and tag transitions."""

    def __init__(self, tags: int, hidden: int = 24, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.w = {}
        for side in "fb":
            self.w[f"x{side}"] = rng.normal(0, 0.1, (ALPHABET, 4 * hidden))
            self.w[f"h{side}"] = rng.normal(0, hidden**-0.5, (hidden, 4 * hidden))
            self.w[f"b{side}"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)
        self.w["out"] = rng.normal(0, 0.1, (2 * hidden, tags))
        self.w["bias"] = np.zeros(tags)
        self.w["next"] = np.zeros((tags, tags))

    def _run(self, codes: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        n, width = codes.shape
        h, c = np.zeros((n, self.hidden)), np.zeros((n, self.hidden))
        states, trace = np.empty((n, width, self.hidden)), []
        for t in range(width) if side == "f" else range(width - 1, -1, -1):
            gates = self.w[f"x{side}"][codes[:, t]] + h @ self.w[f"h{side}"] + self.w[f"b{side}"]
            i, f, o, g = np.split(gates, 4, axis=1)
            i, f, o, g = _sigmoid(i), _sigmoid(f), _sigmoid(o), np.tanh(g)
            before_h, before_c = h, c
            c = f * c + i * g
            h = o * np.tanh(c)
            states[:, t] = h
            trace.append((t, i, f, o, g, before_h, before_c, c))
        return states, trace

    def _run_back(self, codes: np.ndarray, side: str, trace: list, d_states: np.ndarray, grads: dict) -> None:
        d_h = d_c = np.zeros((len(codes), self.hidden))
        one_hot = np.eye(ALPHABET)[codes]
        for t, i, f, o, g, before_h, before_c, c in reversed(trace):
            d_h = d_h + d_states[:, t]
            squashed = np.tanh(c)
            d_c = d_c + d_h * o * (1 - squashed**2)
            d_gates = np.hstack([d_c * g * i * (1 - i), d_c * before_c * f * (1 - f),
                                 d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)])
            grads[f"x{side}"] += one_hot[:, t].T @ d_gates
            grads[f"h{side}"] += before_h.T @ d_gates
            grads[f"b{side}"] += d_gates.sum(axis=0)
            d_h, d_c = d_gates @ self.w[f"h{side}"].T, d_c * f

    def loss_and_gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of the tag sequences."""
        n, width = codes.shape
        (forward, trace_f), (backward, trace_b) = self._run(codes, "f"), self._run(codes, "b")
        states = np.concatenate([forward, backward], axis=2)
        scores, move = states @ self.w["out"] + self.w["bias"], self.w["next"]
        alpha, beta = scores.copy(), np.zeros_like(scores)
        for t in range(1, width):
            alpha[:, t] += _log_sum(alpha[:, t - 1, :, None] + move, 1)
        for t in range(width - 2, -1, -1):
            beta[:, t] = _log_sum(move + (scores[:, t + 1] + beta[:, t + 1])[:, None, :], 2)
        total = _log_sum(alpha[:, -1], 1)
        rows, at = np.arange(n)[:, None], np.arange(width)
        gold = scores[rows, at, tags].sum() + move[tags[:, :-1], tags[:, 1:]].sum()
        d_scores = np.exp(alpha + beta - total[:, None, None])
        d_scores[rows, at, tags] -= 1
        pairs = alpha[:, :-1, :, None] + move + (scores[:, 1:] + beta[:, 1:])[:, :, None, :] - total[:, None, None, None]
        grads = {k: np.zeros_like(v) for k, v in self.w.items()}
        grads["next"] = np.exp(pairs).sum(axis=(0, 1))
        np.add.at(grads["next"], (tags[:, :-1], tags[:, 1:]), -1)
        grads["out"] = np.tensordot(states, d_scores, ([0, 1], [0, 1]))
        grads["bias"] = d_scores.sum(axis=(0, 1))
        d_states = d_scores @ self.w["out"].T
        self._run_back(codes, "f", trace_f, d_states[:, :, : self.hidden], grads)
        self._run_back(codes, "b", trace_b, d_states[:, :, self.hidden :], grads)
        return float(total.sum() - gold) / n, {k: v / n for k, v in grads.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 64, rate: float = 0.02, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(codes), batch)
            _, grads = self.loss_and_gradients(codes[rows], tags[rows])
            for k, grad in grads.items():
                grad = np.clip(grad, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * grad
                square[k] = 0.99 * square[k] + 0.01 * grad**2
                self.w[k] -= rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (
                    np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each row."""
        states = np.concatenate([self._run(codes, "f")[0], self._run(codes, "b")[0]], axis=2)
        scores = states @ self.w["out"] + self.w["bias"]
        best, back = scores[:, 0], []
        for t in range(1, codes.shape[1]):
            options = best[:, :, None] + self.w["next"]
            back.append(options.argmax(axis=1))
            best = options.max(axis=1) + scores[:, t]
        path = [best.argmax(axis=1)]
        for choice in reversed(back):
            path.append(choice[np.arange(len(codes)), path[-1]])
        return np.stack(path[::-1], axis=1)
