"""Format-preserving pseudonyms for personal data in texts.

Validated numbers, addresses and dates are replaced by others of the same
format. A keyed Feistel network permutes all values of a format, so equal
values get equal pseudonyms in every document and different values stay
different. Values that fail their check (a card number's check digit, a
calendar date, an octet's range) are left alone.

Odd input: a NULL text stays NULL, an empty text stays empty, a text without
personal data is returned unchanged.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from hashlib import blake2b

from pyspark.sql import DataFrame

from solarcast.llm.texts import annotate

ROUNDS = 8
KINDS = ("email", "card", "iban", "ssn", "phone", "ip", "date")

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_FIRST_DAY, _LAST_DAY = dt.date(1900, 1, 1), dt.date(2099, 12, 31)

PATTERN = re.compile(
    r"""
      (?P<email>(?:(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+|[A-Za-z0-9._%+-]{1,64})@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})
    | (?P<iban>(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?![A-Za-z0-9]))
    | (?<![0-9.])(?P<ip>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9]|\.[0-9])
    | (?<![0-9])(?P<date>[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4})(?![0-9])
    | (?<![0-9-])(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])
    | (?<![0-9])(?P<card>[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])
    | (?<![0-9])(?P<phone>(?:\+?1[ .-]?)?(?:\([0-9]{3}\)[ ]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5})(?![0-9])
    """,
    re.VERBOSE,
)

# Characters of an account number by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
        22: "BG BH DE GB GE IE ME RS", 23: "AE GI IL", 24: "AD CZ ES MD PK RO SA SE SK TN", 25: "PT",
        26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ CY DO GT HU LB PL", 29: "BR PS QA UA", 30: "JO KW MU", 31: "MT",
    }.items()
    for country in countries.split()
}


class Permutation:
    """Keyed permutations of ``range(size)``, one for each ``tweak``."""

    def __init__(self, key: bytes):
        self.key = key

    def _round(self, tweak: str, i: int, half: int) -> int:
        text = f"{tweak}|{i}|{half}".encode()
        return int.from_bytes(blake2b(text, key=self.key, digest_size=16).digest(), "big")

    def __call__(self, value: int, size: int, tweak: str) -> int:
        """The image of ``value``: Feistel rounds on its two mixed-radix halves.

        The halves span a square at least as large as the range; values that
        land outside it are permuted again, which keeps the map one-to-one.
        """
        side = math.isqrt(size - 1) + 1
        while True:
            a, b = divmod(value, side)
            for i in range(ROUNDS):
                a, b = b, (a + self._round(tweak, i, b)) % side
            value = a * side + b
            if value < size:
                return value


def _refill(layout: str, digits: str, alphabet: str = "0123456789") -> str:
    """``layout`` with its characters from ``alphabet`` replaced in order by ``digits``."""
    rest = iter(digits)
    return "".join(next(rest) if c in alphabet else c for c in layout)


def luhn_digit(body: str) -> str:
    """The check digit that completes a card number."""
    total = 0
    for i, c in enumerate(reversed(body)):
        d = int(c) * (2 if i % 2 == 0 else 1)
        total += d - 9 if d > 9 else d
    return str(-total % 10)


def _iban_remainder(compact: str) -> int:
    """One for a valid account number."""
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97


class Pseudonymiser:
    """Replaces the personal data in texts, with the permutations of one key."""

    def __init__(self, key: bytes):
        self.permute = Permutation(key)

    def _digits(self, digits: str, tweak: str) -> str:
        return str(self.permute(int(digits), 10 ** len(digits), f"{tweak}{len(digits)}")).zfill(len(digits))

    def email(self, text: str) -> str | None:
        """Letters and digits of the name are permuted; the domain, often shared by many people, stays."""
        name, domain = text.rsplit("@", 1)
        lowered = name.lower()
        letters = "".join(c for c in lowered if c in _LETTERS)
        digits = "".join(c for c in lowered if c.isdigit())
        size = 26 ** len(letters) * 10 ** len(digits)
        value = 0
        for c in letters:
            value = value * 26 + _LETTERS.index(c)
        value = value * 10 ** len(digits) + int(digits or 0)
        # The tweak holds the layout and domain, so the map is one-to-one among equal layouts.
        layout = re.sub("[0-9]", "9", re.sub("[a-z]", "a", lowered))
        value = self.permute(value, size, f"email|{layout}|{domain.lower()}")
        value, number = divmod(value, 10 ** len(digits))
        made = []
        for _ in letters:
            value, c = divmod(value, 26)
            made.append(_LETTERS[c])
        out = _refill(layout.replace("9", "\0"), "".join(reversed(made)), "a")
        return _refill(out, str(number).zfill(len(digits)), "\0") + "@" + domain

    def card(self, text: str) -> str | None:
        digits = re.sub("[^0-9]", "", text)
        if luhn_digit(digits[:-1]) != digits[-1] or not digits.strip("0"):
            return None
        body = self._digits(digits[:-1], "card")
        return _refill(text, body + luhn_digit(body))

    def iban(self, text: str) -> str | None:
        """The pseudonym of the number that ``text`` starts with; words after the number are left out."""
        ends = [m.start() for m in re.finditer(" |$", text)]
        usual = IBAN_LENGTHS.get(text[:2])
        # A number of its country's length comes first, then the longest.
        for end in sorted(ends, key=lambda e: (len(text[:e].replace(" ", "")) != usual, -e)):
            compact = text[:end].replace(" ", "")
            if 15 <= len(compact) <= 34 and _iban_remainder(compact) == 1:
                return self._iban(text[:end], compact)
        return None

    def _iban(self, text: str, compact: str) -> str:
        account = compact[4:]
        digits = "".join(c for c in account if c.isdigit())
        account = _refill(account, self._digits(digits, "iban" + compact[:2])) if digits else account
        control = 98 - _iban_remainder(compact[:2] + "00" + account)
        rest = iter(f"{compact[:2]}{control:02d}{account}")
        return "".join(c if c == " " else next(rest) for c in text)

    def _walk(self, digits: str, tweak: str, valid) -> str | None:
        """Permute until the image is valid too; a valid value always comes back to one."""
        if not valid(digits):
            return None
        digits = self._digits(digits, tweak)
        while not valid(digits):
            digits = self._digits(digits, tweak)
        return digits

    def ssn(self, text: str) -> str | None:
        valid = lambda d: d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"
        digits = self._walk(text.replace("-", ""), "ssn", valid)
        return digits and _refill(text, digits)

    def phone(self, text: str) -> str | None:
        """The subscriber's digits are permuted; the country code stays."""
        digits = re.sub("[^0-9]", "", text)
        if len(digits) == 10 or len(digits) == 11 and digits[0] == "1":
            country, own = digits[:-10], digits[-10:]
            own = self._walk(own, "phone", lambda d: d[0] > "1" and d[3] > "1")
        elif text[0] == "+" and 8 <= len(digits) <= 15:
            country = re.match("[0-9]+", text[1:])[0][:3]
            own = digits[len(country):]
            own = self._digits(own, "phone" + country) if own else None
        else:
            return None
        return own and _refill(text, country + own)

    def ip(self, text: str) -> str | None:
        octets = [int(o) for o in text.split(".")]
        if max(octets) > 255:
            return None
        value = self.permute(int.from_bytes(bytes(octets), "big"), 1 << 32, "ip")
        return ".".join(map(str, value.to_bytes(4, "big")))

    def date(self, text: str) -> str | None:
        """A calendar date in the span 1900-2099 becomes another one, in the same notation."""
        mark = next(c for c in text if not c.isdigit())
        parts = [int(p) for p in text.split(mark)]
        order = {"-": (0, 1, 2), "/": (2, 0, 1), ".": (2, 1, 0)}[mark]
        year, month, day = (parts[i] for i in order)
        if mark == "/" and month > 12:
            order, month, day = (2, 1, 0), day, month
        try:
            ordinal = dt.date(year, month, day).toordinal() - _FIRST_DAY.toordinal()
        except ValueError:
            return None
        span = _LAST_DAY.toordinal() - _FIRST_DAY.toordinal() + 1
        if not 0 <= ordinal < span:
            return None
        made = dt.date.fromordinal(_FIRST_DAY.toordinal() + self.permute(ordinal, span, "date"))
        out = [""] * 3
        for place, value in zip(order, (f"{made.year:04d}", f"{made.month:02d}", f"{made.day:02d}")):
            out[place] = value
        return mark.join(out)

    def __call__(self, text: str | None) -> tuple[str | None, list[tuple[str, int, int]]]:
        """The text with pseudonyms, and what was replaced: (kind, start, end) in the original."""
        if text is None:
            return None, []
        found: list[tuple[str, int, int]] = []
        out, at, done = [], 0, 0
        while match := PATTERN.search(text, at):
            kind, start, at = match.lastgroup, match.start(), match.end()
            made = getattr(self, kind)(match[0])
            if made is None:
                continue
            if kind == "iban":
                # What follows the number may hold another value. Its pseudonym is as long as the number.
                at = start + len(made)
            out += [text[done:start], made]
            found.append((kind, start, at))
            done = at
        return "".join([*out, text[done:]]), found


# Every value that PATTERN finds holds a match of this; most texts hold none.
_HINT = re.compile(r"@|[0-9][0-9 ()./-]{4,}[0-9]|[A-Z]{2}[0-9]{2}[ ]?[A-Z0-9]{4}")


def pseudonymise(docs: DataFrame, key: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``spans`` of what was replaced.

    ``spans`` lists kind:start:end in the original text, in order.
    """

    def setup():
        replace = Pseudonymiser(key.encode())

        def one(text):
            if text is None or not _HINT.search(text):
                return text, []
            return replace(text)

        def compute(texts):
            made = [one(t.as_py()) for t in texts]
            return [[t for t, _ in made], [[f"{k}:{a}:{b}" for k, a, b in s] for _, s in made]]

        return compute

    return annotate(docs, setup, "text string, spans array<string>", keep)


def pseudonymise_documents(docs: DataFrame, key: str) -> DataFrame:
    """The documents with pseudonyms in their texts, and the columns they came with."""
    names = docs.columns
    others = {c: f"in_{c}" for c in names if c != "text"}
    return pseudonymise(docs.withColumnsRenamed(others), key).select(
        *["text" if c == "text" else f"`in_{c}`" for c in names]
    ).toDF(*names)
