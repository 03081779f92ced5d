"""Format-preserving pseudonyms for personal numbers and dates.

A value that passes its check (card number, phone, IP address, date, social
security number, bank account, e-mail) is replaced by another of the same format
through a keyed Feistel permutation. Equal values get equal pseudonyms in every
document, different values different ones, and only the key leads back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date
from hashlib import blake2b
from ipaddress import IPv6Address

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
KINDS = ("card", "phone", "address", "date", "email", "social", "account")
#: Dates of these years stay among them, and all others among the others.
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

NUMBERS = re.compile(r"""(?<![\w.+:-])(?:
    (?P<phone>(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]\d{4}|\+\d{1,3}(?:[ .-]\d{2,4}){2,5}|\+\d{8,15}|\d{3}([.-])\d{3}\2\d{4})
  | (?P<social>\d{3}-\d\d-\d{4})
  | (?P<address>\d{1,3}(?:\.\d{1,3}){3}|[0-9A-Fa-f]{1,4}:[0-9A-Fa-f:]*:[0-9A-Fa-f]{1,4})
  | (?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3})
  | (?P<date>\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})
  | (?P<account>[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?:[ ][A-Z0-9]{4}){2,7}(?:[ ][A-Z0-9]{1,3})?))
)(?![\w:-]|[.]\d)""", re.VERBOSE)
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)")


def permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of 0 .. size-1, or its inverse: a balanced Feistel network, repeated until inside."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8

    def mix(turn: int, x: int) -> int:
        data = b"%d:%d:%d" % (turn, size, x)
        out = b"".join(blake2b(data + b":%d" % i, key=key).digest() for i in range(-(-width // 64)))
        return int.from_bytes(out[:width], "big") & mask

    while True:
        left, right = value >> half, value & mask
        if back:
            for turn in reversed(range(ROUNDS)):
                left, right = right ^ mix(turn, left), left
        else:
            for turn in range(ROUNDS):
                left, right = right, left ^ mix(turn, right)
        value = left << half | right
        if value < size:
            return value


def luhn_sum(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))


def _refill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order."""
    new = iter(digits)
    return re.sub(r"\d", lambda _: next(new), pattern)


def _card(text: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_sum(digits) % 10 or not int(digits):
        return None
    body = str(permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, back)).zfill(len(digits) - 1)
    return _refill(text, body + str(-luhn_sum(body + "0") % 10))


def _phone(text: str, key: bytes, back: bool) -> str:
    """A country code set apart from the number stays."""
    kept = re.match(r"(?:\+\d{1,3}(?=\D))?", text)[0]
    digits = re.sub(r"\D", "", text[len(kept):])
    return kept + _refill(text[len(kept):], str(permute(int(digits), 10 ** len(digits), key, back)).zfill(len(digits)))


def _social(text: str, key: bytes, back: bool) -> str | None:
    """Areas 000, 666 and from 900 on, group 00 and serial 0000 are never given out."""

    def valid(n: int) -> bool:
        return n // 10**6 not in (0, 666) and n < 900 * 10**6 and n // 10**4 % 100 > 0 and n % 10**4 > 0

    number = int(text.replace("-", ""))
    if not valid(number):
        return None
    while not valid(number := permute(number, 10**9, key, back)):
        pass
    return _refill(text, str(number).zfill(9))


def _address(text: str, key: bytes, back: bool) -> str | None:
    """Addresses with colons come out in their usual short form."""
    if ":" in text:
        try:
            return str(IPv6Address(permute(int(IPv6Address(text)), 1 << 128, key, back)))
        except ValueError:
            return None
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, back).to_bytes(4, "big")))


def _date(text: str, key: bytes, back: bool) -> str | None:
    """Year first, else day first where that is a date, else month first.

    The new date can be read in that way only, and days and months written with one
    digit stay so; the permutation is repeated until both hold.
    """
    mark = re.search(r"\D", text)[0]
    fields = text.split(mark)
    for order in ((0, 1, 2),) if len(fields[0]) == 4 else ((2, 1, 0), (2, 0, 1)):
        try:
            day = date(*(int(fields[i]) for i in order)).toordinal()
        except ValueError:
            continue
        recent = FIRST_DAY <= day <= LAST_DAY
        first, last = (FIRST_DAY, LAST_DAY) if recent else (1, date.max.toordinal())
        while True:
            day = first + permute(day - first, last - first + 1, key, back)
            new = date.fromordinal(day)
            parts = dict(zip(order, (new.year, new.month, new.day)))
            if recent == (FIRST_DAY <= day <= LAST_DAY) and (order != (2, 0, 1) or new.day > 12) and all(
                    parts[i] < 10 ** len(fields[i]) for i in parts):
                return mark.join(str(parts[i]).zfill(len(fields[i])) for i in range(3))
    return None


def _letters(text: str, key: bytes, back: bool) -> str:
    """Letters stay letters of their case, digits digits, and all else as it is."""
    value, size = 0, 1
    sets = [next((s for s in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c in s), c) for c in text]
    for c, s in zip(text, sets):
        value, size = value * len(s) + s.index(c), size * len(s)
    value, out = permute(value, size, key, back), []
    for s in reversed(sets):
        value, i = divmod(value, len(s))
        out.append(s[i])
    return "".join(reversed(out))


def _account(text: str, key: bytes, back: bool) -> str | None:
    """An international bank account number: the country stays, and the check digits are worked out anew."""

    def rest(country: str, check: str, number: str) -> int:
        return int("".join(str(int(c, 36)) for c in number.replace(" ", "") + country + check)) % 97

    country, check, number = text[:2], text[2:4], text[4:]
    if rest(country, check, number) != 1:
        return None
    number = _letters(number, key, back)
    return f"{country}{98 - rest(country, '00', number):02}{number}"


def pseudonymise(text: str, key: bytes, back: bool = False) -> tuple[str, dict[str, int]]:
    """The text with pseudonyms, and how many values of each kind were replaced; ``back`` undoes it with the same key.

    Of an e-mail address the name is replaced and the domain stays.
    """
    counts = dict.fromkeys(KINDS, 0)
    change = {"card": _card, "phone": _phone, "address": _address, "date": _date, "social": _social, "account": _account}

    def number(found: re.Match) -> str:
        new = change[found.lastgroup](found[0], key, back)
        counts[found.lastgroup] += new is not None
        return found[0] if new is None else new

    def email(found: re.Match) -> str:
        counts["email"] += 1
        return _letters(found[0], key, back)

    text = NUMBERS.sub(number, text)
    return (EMAIL.sub(email, text) if "@" in text else text), counts


def pseudonymise_documents(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id>, text`` and the number of replaced values per kind, one row per document.

    Values are linked over all documents that were changed with the same ``key``
    (16 to 64 secret bytes). Null texts stay null. Other columns are not carried.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for value in batch.column(1):
                text, n = (None, dict.fromkeys(KINDS, 0)) if value.as_py() is None else pseudonymise(value.as_py(), key)
                texts.append(text)
                counts.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), *(pa.array([n[k] for n in counts], pa.int32()) for k in KINDS)],
                [id_col, "text", *KINDS])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        run, f"{id_col} long, text string, " + ", ".join(f"{k} int" for k in KINDS))
