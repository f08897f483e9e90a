"""Finding secrets in texts: fixed patterns, and a chain tagger that adds what they miss.

The tagger labels each word as the begin or inside of a secret or as outside
of any, from the shapes of the word and its neighbours, secret-like names just
before it, and how much code-like text the file holds. It learns from the
patterns' own finds in a bounded sample of documents.

Odd input: a NULL text is empty; repeated rows are scanned alike; where the
sample holds no secret, only the patterns are applied.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from solarcast.llm.tagger import BEGIN, INSIDE, OUTSIDE, ChainField
from solarcast.llm.texts import annotate, sample_filter

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
MIN_ASSIGN, MIN_ACCESS, MIN_HEX = 12, 18, 16
KINDS = ("assign", "access", "hex", "model")

# Documents whose words and pattern finds train the tagger, about.
SAMPLE = 8000
# Words per training chain.
CHAIN = 24

_NAMES = (b"pass", b"secret", b"token", b"key", b"pwd", b"credential", b"auth")
_SPACE, _UPPER, _LOWER, _DIGIT, _LINK, _HEX = (
    np.isin(np.arange(256), list(chars)) for chars in
    (b" \t\n\x0b\x0c\r", bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b"=:_/+-", b"0123456789abcdef")
)
_LENGTHS = np.array([4, 8, 12, 16, 24])
_SHAPES = 6 * 3 * 2 * 2 * 2 + 1
SIZES = [_SHAPES, _SHAPES, _SHAPES, 16, 4 * 3]


def base_spans(text: str, assign: bool = True, access: bool = True, hexadecimal: bool = True) -> list[tuple[int, int, int]]:
    """What the patterns find, as (start, kind, end) in code points, in order."""
    found = []
    if assign:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGN]
    if access:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    if hexadecimal:
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= MIN_HEX]
    return sorted(found)


class Words:
    """The words of several texts as byte ranges of one buffer, with their features."""

    def __init__(self, texts: list[str]):
        self.texts = texts
        raws = [t.encode() for t in texts]
        self.buffer = b"\n".join(raws) + b"\n"
        sizes = np.array([len(r) + 1 for r in raws], np.int64)
        self.text_start = np.cumsum(sizes) - sizes
        data = np.frombuffer(self.buffer, np.uint8)
        edges = np.flatnonzero(np.diff(np.r_[True, _SPACE[data]].astype(np.int8)))
        self.start, self.end = edges[::2], edges[1::2]
        self.text = np.searchsorted(self.text_start, self.start, side="right") - 1
        # Where each character starts in the buffer, and how many start in all texts before a text.
        self.characters = np.flatnonzero((data & 0xC0) != 0x80)
        self.text_character = np.searchsorted(self.characters, self.text_start)
        self.hex = self._count(data, _HEX)
        self._features(data)

    def _count(self, data: np.ndarray, kind: np.ndarray) -> np.ndarray:
        sums = np.r_[np.int32(0), np.cumsum(kind[data], dtype=np.int32)]
        return sums[self.end] - sums[self.start]

    def _features(self, data: np.ndarray) -> None:
        n, length = len(self.start), self.end - self.start
        digits = self.digits = self._count(data, _DIGIT)
        some = [self._count(data, kind) > 0 for kind in (_UPPER, _LOWER, _LINK)]
        much = (digits > 0).astype(int) + (digits * 4 >= length)
        shape = np.searchsorted(_LENGTHS, length, side="right") * 3 + much
        for flag in some:
            shape = shape * 2 + flag
        shape += 1
        self.features = np.zeros((n, len(SIZES)), np.int32)
        if not n:
            self.named = np.zeros(0, bool)
            return
        same = self.text[1:] == self.text[:-1]
        self.features[:, 0] = shape
        self.features[1:, 1] = np.where(same, shape[:-1], 0)
        self.features[:-1, 2] = np.where(same, shape[1:], 0)
        self.named = np.zeros(n, bool)
        lowered = self.buffer.lower()
        for name in _NAMES:
            at = lowered.find(name)
            while at >= 0:
                self.named[np.searchsorted(self.start, at, side="right") - 1] = True
                at = lowered.find(name, at + 1)
        for back in range(4):
            self.features[back:, 3] += (self.named[:n - back] & (self.text[back:] == self.text[:n - back])) << back
        # File feature: the share of words with digits or linking marks, with the word's own digits.
        code = np.bincount(self.text, (digits > 0) | some[2], len(self.texts)) / np.maximum(np.bincount(self.text, minlength=len(self.texts)), 1)
        self.features[:, 4] = np.searchsorted([0.01, 0.05, 0.2], code)[self.text] * 3 + much

    def patterns(self) -> list[list[tuple[int, int, int]]]:
        """The patterns' finds per text; each pattern runs only over texts that can match it."""
        n = len(self.texts)
        named = np.bincount(self.text, self.named, n) > 0
        long_hex = np.bincount(self.text, self.hex >= MIN_HEX, n) > 0
        return [base_spans(t, bool(named[i]), "AKIA" in t, bool(long_hex[i])) for i, t in enumerate(self.texts)]

    def tagged(self, finds: list[list[tuple[int, int, int]]]) -> np.ndarray:
        """Each word's tag, from spans per text in code points."""
        tags = np.full(len(self.start), OUTSIDE)
        for first_character, spans in zip(self.text_character.tolist(), finds):
            if not spans:
                continue
            places = self.characters[np.array(spans)[:, [0, 2]] + first_character]
            firsts = np.searchsorted(self.end, places[:, 0], side="right").tolist()
            lasts = np.searchsorted(self.start, places[:, 1], side="left").tolist()
            for first, last in zip(firsts, lasts):
                tags[first:last] = np.where(tags[first:last] == OUTSIDE, INSIDE, tags[first:last])
                if last > first and (first == 0 or tags[first - 1] == OUTSIDE):
                    tags[first] = BEGIN
        return tags

    def spans(self, first: np.ndarray, last: np.ndarray) -> list[tuple[int, int, int]]:
        """Runs of words as (text, start, end) in code points."""
        text = self.text[first]
        places = [np.searchsorted(self.characters, at) - self.text_character[text] for at in (self.start[first], self.end[last])]
        return list(zip(text.tolist(), *[p.tolist() for p in places]))


def add_apart(spans: list[tuple[int, int, int]], more: list[tuple[int, int]], kind: int) -> list[tuple[int, int, int]]:
    """Sorted ``spans`` (start, kind, end) with those of ``more`` (start, end) that overlap none of them."""
    starts = [s for s, _, _ in spans]
    reach = list(accumulate((e for _, _, e in spans), max, initial=0))  # how far the spans up to each one go
    return sorted(spans + [(s, kind, e) for s, e in more if reach[bisect_left(starts, e)] <= s])


def train(docs: DataFrame) -> ChainField | None:
    """The tagger, fitted to chains of words around the patterns' finds and elsewhere."""

    def setup():
        def compute(texts):
            words = Words([t.as_py() or "" for t in texts])
            tags = words.tagged(words.patterns())
            features, labels = [[] for _ in words.texts], [[] for _ in words.texts]
            cuts = np.searchsorted(words.text, np.arange(len(words.texts) + 1))
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                secrets = np.flatnonzero(tags[a:b] == BEGIN) + a
                # One chain around each secret; elsewhere one around the word with the most digits.
                for at in secrets if len(secrets) else [a + int(np.argmax(words.digits[a:b]))] if b > a else []:
                    start = max(a, min(at - CHAIN // 2, b - CHAIN))
                    if start + CHAIN <= b:
                        features[i] += words.features[start:start + CHAIN].ravel().tolist()
                        labels[i] += tags[start:start + CHAIN].tolist()
            return [features, labels]

        return compute

    sample = docs.filter(sample_filter(docs, "doc_id", SAMPLE, salt=1))
    chains = annotate(sample, setup, "features array<int>, tags array<int>", ["doc_id"]).toPandas()
    chains = chains.sort_values("doc_id", kind="stable")
    if chains.empty or not any(BEGIN in t for t in chains["tags"]):
        return None
    tags = np.concatenate([np.asarray(t, int) for t in chains["tags"]]).reshape(-1, CHAIN)
    features = np.concatenate([np.asarray(f, int) for f in chains["features"]]).reshape(-1, CHAIN, len(SIZES))
    model = ChainField(SIZES)
    model.fit(features, tags)
    return model


def find_secrets(docs: DataFrame, model: ChainField | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (code points, end exclusive) in order.

    The tagger's spans have the kind "model" and never overlap a pattern's.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        model = shared.value

        def compute(texts):
            words = Words([t.as_py() or "" for t in texts])
            finds = words.patterns()
            if model and len(words.start):
                tags = model.decode(words.features)
                inside = np.flatnonzero(tags)
                begins = (np.diff(inside, prepend=-2) > 1) | (tags[inside] == BEGIN) | (np.diff(words.text[inside], prepend=-1) > 0)
                heads = np.flatnonzero(begins)
                more = defaultdict(list)
                if len(heads):
                    for i, start, end in words.spans(inside[heads], inside[np.r_[heads[1:], len(inside)] - 1]):
                        more[i].append((start, end))
                for i, found in more.items():
                    finds[i] = add_apart(finds[i], found, KINDS.index("model"))
            return [[[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in f] for f in finds]]

        return compute

    return annotate(docs, setup, "secrets array<struct<kind: string, start: int, end: int>>", keep)
