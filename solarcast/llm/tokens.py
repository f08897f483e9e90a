"""Token ids of texts, word by word, with known words looked up instead of encoded again."""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words kept per tokenizer in one Python worker; beyond that the memory starts afresh.
CACHE_WORDS = 1_200_000
END_ID = 2
# New words encoded as one text; the tokenizer is slower on longer texts.
TOGETHER = 50

# How byte-level vocabularies write the bytes that are no visible characters: as those from U+0100 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_SHOWN = "".join(chr(256 + _HIDDEN.index(b)) if b in _HIDDEN else chr(b) for b in range(256))

# Western letters with or without one mark after them; a tab says that no space goes before them.
_MARKS = ".,;:!?"
_WORD = rf"\A\t?[A-Za-zªµºÀ-ÖØ-öø-ÿ]+[{_MARKS}]?\z"
# Texts that have anything but single spaces and line breaks between words.
_OTHER_SPACE = (
    r"[\t\x0B-\x0D\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    r"|[ \n][ \n]|\A[ \n]|[ \n]\z|\A\z"
)

_CODERS: dict[str, "Coder"] = {}


def coder(path: str) -> "Coder":
    """This worker's coder for a tokenizer file; it outlives single tasks."""
    if path not in _CODERS:
        _CODERS[path] = Coder(path)
    return _CODERS[path]


def _strings(values: pa.Array) -> list[str]:
    """As ``to_pylist``, which is much slower."""
    return values.to_numpy(zero_copy_only=False).tolist()


class Coder:
    """Encodes texts to little-endian 32-bit ids, exactly as the tokenizer does on whole texts.

    Both kinds of tokenizer cut a text at white space before anything else, so
    pieces between single spaces and line breaks can be encoded alone. A
    byte-level tokenizer joins a space to the word after it: there a bare word
    stands for the word with its space, and one marked by a tab for the word at
    the start of a line. Texts with any other white space are encoded whole.

    Pieces are cut, numbered and put together by Arrow and NumPy; Python sees
    each different piece of a batch once.

    ``after_space`` encodes each text that is not empty with a space before it;
    ``plain`` takes the strings of special tokens in a text as plain text.
    """

    def __init__(self, path: str, after_space: bool = False, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.after_space = after_space
        self.model = self.tokenizer.model
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.spaced = len(ids(" ")) > 0
        # What stands between pieces when many are encoded at once; no piece holds it.
        self.between = "\n" if self.spaced else " \x1e "
        (self.mark,) = ids(self.between)
        self.line_break = ids("\n")
        self.marks = {m: ids("x" + m)[1:] for m in _MARKS}
        self._start_afresh()

    def _start_afresh(self) -> None:
        # Known pieces by number; the ids of piece k are those from ends[k] to ends[k + 1].
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])
        self._remember("\n", self.line_break)

    def _remember(self, piece: str, ids: list[int]) -> None:
        self.ids.extend(ids)
        self.known[piece] = len(self.ends) - 1
        self.ends.append(len(self.ids))

    def _learn_words(self, pieces: list[str]) -> None:
        """Encode new pieces of western letters.

        Such letters are one word to the tokenizer, so the model behind it can
        be asked directly, without the steps that prepare a text.
        """
        words = "\n".join([self._text(p).rstrip(_MARKS) for p in pieces])
        words = words if self.spaced else words.lower()
        words = words.encode().decode("latin-1").translate(_SHOWN).split(_SHOWN[10])
        tokenize, marks, first = self.model.tokenize, self.marks, len(self.ends) - 1
        for piece, word in zip(pieces, words):
            self.ids.extend([t.id for t in tokenize(word)])
            if piece[-1] in marks:
                self.ids.extend(marks[piece[-1]])
            self.ends.append(len(self.ids))
        self.known.update(zip(pieces, range(first, first + len(pieces))))

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and remember their ids."""
        found = pa.array(pieces, pa.large_string())
        words = pc.match_substring_regex(found, _WORD)
        if pc.any(words).as_py():
            self._learn_words(_strings(found.filter(words)))
        others = _strings(found.filter(pc.invert(words)))
        groups = [others[i:i + TOGETHER] for i in range(0, len(others), TOGETHER)]
        made = self.tokenizer.encode_batch_fast([self.between.join(map(self._text, g)) for g in groups], add_special_tokens=False)
        for group, encoded in zip(groups, made):
            ids = encoded.ids
            cuts = np.flatnonzero(np.array(ids) == self.mark).tolist()
            for piece, i, j in zip(group, [0, *[c + 1 for c in cuts]], [*cuts, len(ids)]):
                self._remember(piece, ids[i:j])

    def _text(self, piece: str) -> str:
        if not self.spaced:
            return piece
        return piece[1:] if piece[0] == "\t" else " " + piece

    def _marked(self, text: str) -> str:
        """A text whose pieces are those between its spaces."""
        if not self.spaced:
            return text.replace("\n", " ")
        return ("" if self.after_space else "\t") + text.replace("\n", " \n \t")

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """The number of each piece; new ones are learned."""
        coded = pieces.dictionary_encode()
        different = _strings(coded.dictionary)
        found = list(map(self.known.get, different))
        self._learn([p for p, k in zip(different, found) if k is None])
        found = [self.known[p] if k is None else k for p, k in zip(different, found)]
        return np.array(found, np.int64)[coded.indices.to_numpy()]

    def _encode_cut(self, texts: list[str]) -> list[bytes]:
        """The ids of texts that can be cut into pieces."""
        cut = pc.split_pattern(pa.array(map(self._marked, texts), pa.large_string()), " ")
        numbers = self._numbers(cut.flatten())
        ids, ends = np.frombuffer(self.ids, np.uint32), np.frombuffer(self.ends, np.int64)
        start, size = ends[numbers], ends[numbers + 1] - ends[numbers]
        reach = np.r_[0, np.cumsum(size)]
        data = ids[np.repeat(start - reach[:-1], size) + np.arange(reach[-1])].astype("<u4").tobytes()
        cuts = (reach[cut.offsets.to_numpy()] * 4).tolist()
        return [data[i:j] for i, j in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as bytes; a NULL text is empty."""
        if len(self.known) > CACHE_WORDS:
            self._start_afresh()
        texts = [t or "" for t in texts]
        whole = pc.match_substring_regex(pa.array(texts, pa.large_string()), _OTHER_SPACE).to_pylist()
        cut = [t for t, w in zip(texts, whole) if not w]
        cut = iter(self._encode_cut(cut) if cut else [])
        rest = [" " * self.after_space + t if t else "" for t, w in zip(texts, whole) if w]
        rest = (np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        return [next(rest if w else cut) for w in whole]
