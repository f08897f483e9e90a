"""A gated recurrent language model in NumPy with a class-factored output.

Word 0 ends a text; the last word number stands for all words outside the
vocabulary. A word's probability is that of its class given the state, times
its own within the class, so that only one class is normalised per word.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np

STATE = 24
# Classes of words; they grow with the words' rank, as frequent words are looked up most.
CLASSES = 48
LANES = 512
WINDOW = 16


@dataclass
class Recurrent:
    """Weights by name, and the number of words (the last one means "any other")."""

    words: int
    weights: dict[str, np.ndarray]

    @cached_property
    def starts(self) -> np.ndarray:
        """The first word of each class, then the last class's end; that class is the other words' own."""
        known = self.words - 1
        return np.r_[np.unique((np.arange(CLASSES) / CLASSES) ** 2 * known // 1).astype(np.int64), known, self.words]

    @property
    def classes(self) -> int:
        return len(self.starts) - 1

    def class_of(self, tokens: np.ndarray) -> np.ndarray:
        return np.repeat(np.arange(self.classes), np.diff(self.starts))[tokens]

    def to_vector(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def with_vector(self, vector: np.ndarray) -> "Recurrent":
        """A model of the same form with other weights."""
        ends = np.cumsum([w.size for w in self.weights.values()])
        parts = np.split(vector.astype(np.float32), ends[:-1])
        return Recurrent(self.words, {k: p.reshape(w.shape) for (k, w), p in zip(self.weights.items(), parts)})


def new_model(counts: np.ndarray, seed: int = 7) -> Recurrent:
    """A model to be fitted, that starts from how often each word occurs."""
    words, draw, h = len(counts), np.random.default_rng(seed), STATE
    model = Recurrent(words, {})
    small = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
    model.weights = {
        "input": small(words, 3 * h), "state": small(h, 3 * h), "class": small(h, model.classes),
        "word": small(h, words),
    }
    counts = counts + 0.1
    model.weights["word_bias"] = np.log(counts / counts.sum()).astype(np.float32)
    of = np.bincount(model.class_of(np.arange(words)), counts, minlength=model.classes)
    model.weights["class_bias"] = np.log(of / of.sum()).astype(np.float32)
    return model


def _step(w: dict[str, np.ndarray], x: np.ndarray, h: np.ndarray):
    """One GRU step: the new state, and what its gradient needs."""
    n = h.shape[1]
    g = h @ w["state"]
    gates = np.tanh((x[:, :2 * n] + g[:, :2 * n]) * 0.5) * 0.5 + 0.5
    reset, keep = gates[:, :n], gates[:, n:]
    new = np.tanh(x[:, 2 * n:] + reset * g[:, 2 * n:])
    return new + keep * (h - new), (reset, keep, new, g[:, 2 * n:])


def _output(model: Recurrent, h: np.ndarray, tokens: np.ndarray, valid: np.ndarray | None = None, grads: dict | None = None):
    """Natural log-probability of each token after its state; with ``grads`` also the states' gradient."""
    w, rows = model.weights, np.arange(len(tokens))
    classes = model.class_of(tokens)
    # In the order of classes, each class is a slice.
    order = np.argsort(classes.astype(np.int16), kind="stable")
    h, tokens, classes = h[order], tokens[order], classes[order]
    valid = None if valid is None else valid[order]
    p, dh = np.ones(len(tokens), np.float32), np.zeros_like(h)

    def softmax(at: slice, own: np.ndarray, weight: np.ndarray, bias: np.ndarray, d_weight, d_bias) -> None:
        """Multiply ``p`` by the probabilities of ``own`` and add the gradients, for the rows ``at``."""
        e = h[at] @ weight
        e += bias
        np.exp(e, out=e)
        inner, total = rows[:len(own)], e.sum(axis=1)
        p[at] *= e[inner, own] / total
        if grads is not None:
            e *= (valid[at] / total)[:, None]
            e[inner, own] -= valid[at]
            d_weight += h[at].T @ e
            d_bias += e.sum(axis=0)
            dh[at] += e @ weight.T

    some = grads or w
    softmax(slice(None), classes, w["class"], w["class_bias"], some["class"], some["class_bias"])
    cuts = np.searchsorted(classes, np.arange(model.classes)).tolist()
    for i, j, low, high in zip(cuts, cuts[1:], model.starts.tolist(), model.starts[1:].tolist()):
        if i < j:
            softmax(slice(i, j), tokens[i:j] - low, w["word"][:, low:high], w["word_bias"][low:high],
                    some["word"][:, low:high], some["word_bias"][low:high])
    found, d_states = np.empty_like(p), np.empty_like(dh)
    found[order], d_states[order] = np.log(np.maximum(p, 1e-30)), dh
    return found, d_states


def _lanes(lengths: np.ndarray, count: int) -> list[list[int]]:
    """Texts dealt to lanes of about equal length, longest first."""
    heap = [(0, i) for i in range(max(1, min(count, len(lengths))))]
    lanes: list[list[int]] = [[] for _ in heap]
    for i in np.argsort(-lengths, kind="stable").tolist():
        size, lane = heapq.heappop(heap)
        lanes[lane].append(i)
        heapq.heappush(heap, (size + int(lengths[i]), lane))
    return sorted(lanes, key=lambda lane: -int(lengths[lane].sum()))


def _lay_out(texts: list[np.ndarray], count: int):
    """All tokens lane by lane, which of them start a text, the texts' order, and the lanes' bounds."""
    lengths = np.array([len(t) for t in texts], np.int64)
    lanes = _lanes(lengths, count)
    order = [i for lane in lanes for i in lane]
    starts = np.cumsum(lengths[order]) - lengths[order]
    sizes = np.array([int(lengths[lane].sum()) for lane in lanes])
    flat = np.concatenate([texts[i] for i in order])
    first = np.zeros(len(flat), bool)
    first[starts] = True
    return flat, first, order, starts, np.cumsum(sizes) - sizes, sizes


def log_probabilities(model: Recurrent, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log-probability of each text (none is empty), the state carried through all of it."""
    if not texts:
        return np.zeros(0)
    flat, first, order, starts, lane_start, sizes = _lay_out(texts, LANES)
    found = np.zeros(len(flat), np.float32)
    h = np.zeros((len(sizes), STATE), np.float32)
    states = np.empty((WINDOW, len(sizes), STATE), np.float32)
    for at in range(0, int(sizes[0]), WINDOW):
        active = int(np.searchsorted(-sizes, -at, side="left"))
        steps = min(WINDOW, int(sizes[0]) - at)
        place = lane_start[:active] + at + np.arange(steps)[:, None]
        inside = at + np.arange(steps)[:, None] < sizes[:active]
        place = np.where(inside, place, 0)
        tokens, fresh = flat[place], ~first[place]
        h = h[:active]
        for t in range(steps):
            h = h * fresh[t][:, None]
            states[t, :active] = h
            h, _ = _step(model.weights, model.weights["input"][tokens[t]], h)
        lp, _ = _output(model, states[:steps, :active][inside], tokens[inside])
        found[place[inside]] = lp
    out = np.empty(len(texts))
    out[order] = np.add.reduceat(found.astype(np.float64), starts)
    return out


class Fitter:
    """Fits a model by truncated backpropagation, one batch of texts after the other.

    Gradients stop at a window's start, the state does not.
    """

    def __init__(self, model: Recurrent):
        self.model, self.updates = model, 0
        self.mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in model.weights.items()}

    def fit(self, texts: list[np.ndarray], lanes: int = 32, window: int = 16, rate: float = 0.01) -> None:
        """One pass over ``texts`` (none is empty)."""
        model, w, n = self.model, self.model.weights, STATE
        flat, first, _, _, lane_start, sizes = _lay_out(texts, lanes)
        h = np.zeros((len(sizes), n), np.float32)
        for at in range(0, int(sizes[0]), window):
            # Lanes are sorted by length: those that have ended are the last ones.
            active = int(np.searchsorted(-sizes, -at, side="left"))
            h, lane_start, sizes = h[:active], lane_start[:active], sizes[:active]
            inside = at + np.arange(window)[:, None] < sizes
            place = np.where(inside, lane_start + at + np.arange(window)[:, None], 0)
            tokens, fresh = flat[place], (~first[place]).astype(np.float32)
            before = np.empty((window, active, n), np.float32)
            reset, keep, new, g_new = (np.empty_like(before) for _ in range(4))
            for t in range(window):
                before[t] = h = h * fresh[t][:, None]
                h, (reset[t], keep[t], new[t], g_new[t]) = _step(w, w["input"][tokens[t]], h)
            grads = {k: np.zeros_like(v) for k, v in w.items()}
            states = before.reshape(-1, n)
            _, d_out = _output(model, states, tokens.ravel(), inside.ravel().astype(np.float32), grads)
            d_out = d_out.reshape(window, active, n)
            # How much each gate's input changes the new state.
            by_new = (1 - keep) * (1 - new * new)
            by_keep = (before - new) * keep * (1 - keep)
            by_reset = g_new * reset * (1 - reset)
            dh = np.zeros_like(h)
            d_input, d_state = (np.empty((window, active, 3 * n), np.float32) for _ in range(2))
            for t in reversed(range(window)):
                d_new = dh * by_new[t]
                d_input[t, :, :n] = d_new * by_reset[t]
                d_input[t, :, n:2 * n] = dh * by_keep[t]
                d_input[t, :, 2 * n:] = d_new
                d_state[t, :, :2 * n] = d_input[t, :, :2 * n]
                d_state[t, :, 2 * n:] = d_new * reset[t]
                dh *= keep[t]
                dh += d_state[t] @ w["state"].T
                dh += d_out[t]
                dh *= fresh[t][:, None]
            grads["state"] += states.T @ d_state.reshape(-1, 3 * n)
            order = np.argsort(tokens.ravel(), kind="stable")
            found, starts = np.unique(tokens.ravel()[order], return_index=True)
            grads["input"][found] = np.add.reduceat(d_input.reshape(-1, 3 * n)[order], starts, axis=0)
            self._update(grads, 1 / max(int(inside.sum()), 1), rate)

    def _update(self, grads: dict[str, np.ndarray], scale: float, rate: float) -> None:
        self.updates += 1
        for k, g in grads.items():
            mean, square = self.mean[k], self.square[k]
            g *= np.float32(scale)
            mean *= 0.9
            mean += 0.1 * g
            g *= g
            g *= 0.001
            square *= 0.999
            square += g
            np.sqrt(square, out=g)
            g *= (1 - 0.999 ** self.updates) ** -0.5
            g += 1e-6
            np.divide(mean, g, out=g)
            g *= rate / (1 - 0.9 ** self.updates)
            self.model.weights[k] -= g


def train(texts: list[np.ndarray], words: int, epochs: int = 3) -> Recurrent:
    """A model fitted to ``texts`` in this process."""
    model = new_model(np.bincount(np.concatenate(texts), minlength=words))
    fitter = Fitter(model)
    for _ in range(epochs):
        fitter.fit(texts)
    return model
