"""A small gated recurrent language model in numpy, with class-factored output.

A token's probability is that of its class times that of the token within the
class, so a step costs two softmaxes over about the square root of the
vocabulary. Training goes through parallel streams of tokens in windows: the
state is carried from window to window, gradients stay within one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 16
STREAMS = 512
UPDATES = 96  # of the weights in a pass, at least; fewer tokens go through fewer streams
FLUSH = 1 << 15  # states whose output is computed at once


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


@dataclass
class Recurrent:
    """``p`` holds the weights; a token's class is its id divided by ``width``."""

    p: dict[str, np.ndarray]
    width: int

    @classmethod
    def start(cls, shares: np.ndarray, hidden: int = 16, seed: int = 1) -> Recurrent:
        """Untrained weights whose output is the tokens' ``shares`` in the corpus."""
        rng, width = np.random.default_rng(seed), int(np.ceil(np.sqrt(len(shares))))
        classes = -(-len(shares) // width)
        filled = np.zeros(classes * width)
        filled[: len(shares)] = shares
        by_class = filled.reshape(classes, width)
        total = by_class.sum(axis=1, keepdims=True)

        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)

        p = {
            "of_token": draw(classes * width, 3 * hidden), "back": draw(hidden, 3 * hidden),
            "to_class": draw(hidden, classes) * 0.1, "class_bias": np.log(total[:, 0] + 1e-12).astype(np.float32),
            "to_word": draw(classes, hidden, width) * 0.1,
            "word_bias": np.where(by_class > 0, np.log(by_class / total + 1e-12), -1e4).astype(np.float32),
        }
        return cls(p, width)

    def step(self, tokens: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The next state of each row, and what its gradient needs."""
        n = h.shape[1]
        x, u = self.p["of_token"][tokens], h @ self.p["back"]
        gates = _sigmoid(x[:, : 2 * n] + u[:, : 2 * n])
        keep, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n :] + reset * u[:, 2 * n :])
        return new + keep * (h - new), (tokens, h, keep, reset, new, u[:, 2 * n :])

    def output(self, h: np.ndarray, tokens: np.ndarray, grads: dict | None = None, real: np.ndarray | None = None) -> np.ndarray:
        """Natural log-probability of each row's next token. With ``grads``, adds
        the weights' gradients of the rows that are ``real`` to it and returns that of the states instead."""
        p, of_class, word = self.p, tokens // self.width, tokens % self.width
        rows = np.arange(len(tokens))
        log_class = _log_softmax(h @ p["to_class"] + p["class_bias"])
        found = log_class[rows, of_class]
        if grads is not None:
            error = -np.exp(log_class)
            error[rows, of_class] += 1
            error *= real[:, None]
            grads["to_class"] += h.T @ error
            grads["class_bias"] += error.sum(axis=0)
            found = error @ p["to_class"].T
        order = np.argsort(of_class, kind="stable")
        ends = np.searchsorted(of_class[order], np.arange(len(p["class_bias"]) + 1))
        for c in np.flatnonzero(np.diff(ends)).tolist():
            at = order[ends[c] : ends[c + 1]]
            log_word = _log_softmax(h[at] @ p["to_word"][c] + p["word_bias"][c])
            if grads is None:
                found[at] += log_word[rows[: len(at)], word[at]]
            else:
                error = -np.exp(log_word)
                error[rows[: len(at)], word[at]] += 1
                error *= real[at, None]
                grads["to_word"][c] += h[at].T @ error
                grads["word_bias"][c] += error.sum(axis=0)
                found[at] += error @ p["to_word"][c].T
        return found

    def train(self, texts: list[np.ndarray], rate: float = 0.01, last: float = 0.001) -> None:
        """One pass over ``texts``, each a row of token ids that ends in the end token 0; the rate falls to ``last``."""
        if not texts:
            return
        line = np.concatenate([np.zeros(1, np.int64), *texts])
        streams = max(1, min(STREAMS, len(line) // (UPDATES * WINDOW)))
        steps = -(-(len(line) - 1) // streams)
        # What fills up the last stream isn't learned from.
        real = (np.arange(streams * steps) < len(line) - 1).astype(np.float32).reshape(streams, steps)
        line = np.pad(line, (0, streams * steps + 1 - len(line)))
        before, after = (line[i : i + streams * steps].reshape(streams, steps) for i in (0, 1))
        h = np.zeros((streams, len(self.p["back"])), np.float32)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        n = h.shape[1]
        windows = range(0, steps, WINDOW)
        for turn, at in enumerate(windows, 1):
            states, kept = [], []
            for t in range(at, min(at + WINDOW, steps)):
                h, needs = self.step(before[:, t], h)
                states.append(h)
                kept.append(needs)
            grads = {k: np.zeros_like(v) for k, v in self.p.items()}
            of_states = self.output(np.concatenate(states), after[:, at : at + WINDOW].T.ravel(), grads, real[:, at : at + WINDOW].T.ravel())
            of_states = of_states.reshape(len(states), streams, n)
            back, of_tokens = np.zeros_like(h), []
            for i in range(len(states) - 1, -1, -1):
                tokens, old, keep, reset, new, u = kept[i]
                g = of_states[i] + back
                g_new = g * (1 - keep) * (1 - new * new)
                g_keep = g * (old - new) * keep * (1 - keep)
                g_reset = g_new * u * reset * (1 - reset)
                of_tokens.append((tokens, np.concatenate([g_keep, g_reset, g_new], axis=1)))
                g_u = np.concatenate([g_keep, g_reset, g_new * reset], axis=1)
                grads["back"] += old.T @ g_u
                back = g * keep + g_u @ self.p["back"].T
            tokens, rows = map(np.concatenate, zip(*of_tokens))
            order = np.argsort(tokens, kind="stable")
            present, starts = np.unique(tokens[order], return_index=True)
            grads["of_token"][present] = np.add.reduceat(rows[order], starts)
            scale = rate + (last - rate) * turn / len(windows)
            for k, g in grads.items():
                g /= streams * len(states)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.p[k] += scale * (first[k] / (1 - 0.9**turn)) / (np.sqrt(second[k] / (1 - 0.99**turn)) + 1e-6)

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each whole text, a row of ids that ends in 0.

        All texts advance together; a text's state is carried to its end.
        """
        total = np.zeros(len(texts))
        if not texts:
            return total
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        line, starts = np.concatenate([texts[i] for i in order]), np.cumsum(lengths) - lengths
        live = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        h = np.zeros((len(texts), len(self.p["back"])), np.float32)
        before = np.zeros(len(texts), np.int64)
        states, wanted, owners, waiting = [], [], [], 0
        for t, n in enumerate(live.tolist()):
            h, _ = self.step(before[:n], h[:n])
            before = line[starts[:n] + t]
            states.append(h)
            wanted.append(before)
            owners.append(order[:n])
            waiting += n
            if waiting >= FLUSH or t == len(live) - 1:
                found = self.output(np.concatenate(states), np.concatenate(wanted))
                total += np.bincount(np.concatenate(owners), found, len(texts))
                states, wanted, owners, waiting = [], [], [], 0
        return total
