"""Re-Pair grammar compression of token ids, one grammar per shard.

Each pass replaces the most frequent pairs of neighbouring symbols by new
symbols (nonterminals). Pairs never cross the end of a document, and the
shard stores for every nonterminal its pair and how many ids it expands to, so
one document can be found and decoded without the rest of its shard.
"""

from __future__ import annotations

import io

import numpy as np

PASSES = 4
PAIRS_PER_PASS = 3000
_SLOTS = 20  # bits of the table in which pairs are counted before the exact count


def _slots(keys: np.ndarray) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)).view(np.int64)


def _frequent_pairs(keys: np.ndarray, slots: np.ndarray, count: int) -> np.ndarray:
    """The most frequent values of ``keys``, each found at least four times."""
    sizes = np.bincount(slots, minlength=1 << _SLOTS)
    least = max(4, int(np.partition(sizes, -count)[-count]))
    values, found = np.unique(keys[(sizes >= least)[slots]], return_counts=True)
    order = np.argsort(-found, kind="stable")[:count]
    return np.sort(values[order[found[order] >= 4]])


def compress(ids: np.ndarray, lengths: np.ndarray) -> dict[str, np.ndarray]:
    """A shard of documents: ``ids`` one after the other, ``lengths`` ids each (none is empty).

    Returns ``symbols``, ``doc_symbols`` (symbols per document), ``terminals``
    (the first nonterminal), and ``left``, ``right`` and ``expansion`` per nonterminal.
    """
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(ids), bool)
    last[np.cumsum(lengths) - 1] = True
    first = next_symbol = int(ids.max(initial=0)) + 1
    rules = []
    for _ in range(PASSES):
        if len(symbols) < 2:
            break
        keys = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        inside = np.flatnonzero(~last[:-1])
        keys = keys[inside]
        slots = _slots(keys)
        pairs = _frequent_pairs(keys, slots, PAIRS_PER_PASS) if len(keys) else keys
        if not len(pairs):
            break
        # Each pair is found by its slot; of pairs that share one, the others wait for the next pass.
        pairs = pairs[np.sort(np.unique(_slots(pairs), return_index=True)[1])]
        rule_of = np.zeros(1 << _SLOTS, np.uint16)
        rule_of[_slots(pairs)] = np.arange(len(pairs))
        rule = rule_of[slots]
        hit = np.flatnonzero(pairs[rule] == keys)
        at, rule = inside[hit], rule[hit]
        # In a run of overlapping matches every other one is replaced, from its start.
        starts = np.r_[True, np.diff(at) > 1]
        run = np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
        free = (np.arange(len(at)) - run) % 2 == 0
        at, rule = at[free], rule[free]
        symbols[at] = next_symbol + rule
        last[at] = last[at + 1]
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, last = symbols[stay], last[stay]
        rules.append(pairs)
        next_symbol += len(pairs)
    pairs = np.concatenate(rules) if rules else np.zeros(0, np.uint64)
    left, right = (pairs >> np.uint64(32)).astype(np.uint32), pairs.astype(np.uint32)
    expansion = np.ones(next_symbol, np.uint32)
    done = first
    for some in rules:
        a, b = (some >> np.uint64(32)).astype(np.int64), (some & np.uint64(0xFFFFFFFF)).astype(np.int64)
        expansion[done:done + len(some)] = expansion[a] + expansion[b]
        done += len(some)
    return {
        "symbols": symbols.astype(np.uint16 if next_symbol <= 1 << 16 else np.uint32),
        "doc_symbols": np.diff(np.r_[-1, np.flatnonzero(last)]),
        "terminals": np.array(first), "left": left, "right": right, "expansion": expansion[first:],
    }


class Grammar:
    """The rules of a shard, expanded once for decoding."""

    def __init__(self, shard: dict[str, np.ndarray]):
        first = int(shard["terminals"])
        self.size = np.r_[np.ones(first, np.int64), shard["expansion"].astype(np.int64)]
        self.start = np.cumsum(self.size) - self.size
        self.ids = np.arange(int(self.size.sum()), dtype=np.uint32)
        for k, (a, b) in enumerate(zip(shard["left"].tolist(), shard["right"].tolist()), first):
            at, n = self.start[k], self.size[a]
            self.ids[at:at + n] = self.ids[self.start[a]:self.start[a] + n]
            self.ids[at + n:at + self.size[k]] = self.ids[self.start[b]:self.start[b] + self.size[b]]

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for."""
        size = self.size[symbols]
        ends = np.cumsum(size)
        return self.ids[np.repeat(self.start[symbols] - (ends - size), size) + np.arange(int(size.sum()))]


def to_bytes(shard: dict[str, np.ndarray]) -> bytes:
    out = io.BytesIO()
    np.savez(out, **shard)
    return out.getvalue()


def from_bytes(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as arrays:
        return {name: arrays[name] for name in arrays.files}
