"""A linear-chain conditional random field over categorical features, in NumPy."""

from __future__ import annotations

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)


class ChainField:
    """Tag weights per feature value, and weights of neighbouring tags.

    ``features`` arrays hold one row per token and one column per feature; a
    chain starts after, and is followed by, an OUTSIDE tag.
    """

    def __init__(self, sizes: list[int]):
        self.tables = [np.zeros((size, 3)) for size in sizes]
        self.steps = np.zeros((3, 3))

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(table[features[..., j]] for j, table in enumerate(self.tables))

    def fit(self, features: np.ndarray, tags: np.ndarray, rounds: int = 80, rate: float = 0.3, l2: float = 1e-3) -> None:
        """Maximise the likelihood of ``tags`` (chains x tokens) by gradient steps scaled per weight."""
        chains, length = tags.shape
        weights = [*self.tables, self.steps]
        squares = [np.full_like(w, 1e-8) for w in weights]
        path = np.concatenate([np.zeros((chains, 1), int), tags, np.zeros((chains, 1), int)], axis=1)
        true_steps = np.bincount((path[:, :-1] * 3 + path[:, 1:]).ravel(), minlength=9).reshape(3, 3)
        for _ in range(rounds):
            e = np.exp(self.scores(features))
            move = np.exp(self.steps)
            ahead, behind = np.empty((length, chains, 3)), np.empty((length, chains, 3))
            a = np.tile(move[OUTSIDE], (chains, 1))
            for t in range(length):
                a = a * e[:, t] if t == 0 else (a @ move) * e[:, t]
                a /= a.sum(axis=1, keepdims=True)
                ahead[t] = a
            b = np.tile(move[:, OUTSIDE], (chains, 1))
            for t in reversed(range(length)):
                behind[t] = b
                b = (b * e[:, t]) @ move.T
                b /= b.sum(axis=1, keepdims=True)
            tag = ahead * behind
            tag /= tag.sum(axis=2, keepdims=True)
            pair = np.einsum("tci,ij,tcj->tcij", ahead[:-1], move, e.transpose(1, 0, 2)[1:] * behind[1:])
            pair /= pair.sum(axis=(2, 3), keepdims=True)
            expected = pair.sum(axis=(0, 1))
            expected[OUTSIDE] += tag[0].sum(axis=0)
            expected[:, OUTSIDE] += tag[-1].sum(axis=0)
            error = np.eye(3)[tags] - tag.transpose(1, 0, 2)
            grads = [
                np.stack([np.bincount(features[..., j].ravel(), error[..., k].ravel(), len(table)) for k in range(3)], axis=1)
                for j, table in enumerate(self.tables)
            ] + [true_steps - expected]
            for w, g, s in zip(weights, grads, squares):
                g = g / chains - l2 * w
                s += g * g
                w += rate * g / np.sqrt(s)

    def viterbi(self, scores: np.ndarray) -> np.ndarray:
        """The best tags of one chain."""
        best, back = self.steps[OUTSIDE] + scores[0], []
        for row in scores[1:]:
            options = best[:, None] + self.steps
            back.append(options.argmax(axis=0))
            best = options.max(axis=0) + row
        tag = int((best + self.steps[:, OUTSIDE]).argmax())
        path = [tag]
        for step in reversed(back):
            tag = int(step[tag])
            path.append(tag)
        return np.array(path[::-1])

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The best tags of a long chain.

        Where OUTSIDE leads by more than neighbouring tags can ever make up
        for, the best path is OUTSIDE. Such tokens cut the chain into short
        ones, which are decoded one by one; the result is that of the whole.
        """
        scores = self.scores(features)
        tags = np.zeros(len(scores), np.int8)
        swing = 2 * (self.steps.max() - self.steps.min())
        open_at = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= swing)
        for run in np.split(open_at, np.flatnonzero(np.diff(open_at) > 1) + 1):
            if len(run):
                tags[run] = self.viterbi(scores[run])
        return tags
