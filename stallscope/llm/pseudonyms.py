"""Format-preserving pseudonyms for personal data in texts.

E-mail addresses, payment cards, phone numbers, network addresses, account and social security
numbers, dates and credentials are found by pattern and checked (check digits, ranges, calendar).
Each value is then permuted by a keyed Feistel network within its own format: a card number
becomes another valid card number, a date another date.  The permutation depends on the key and the
value alone, so one person's number stays one number in every document, and different numbers
stay different.  Texts keep their length, and texts without such data are returned as they are.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists, shared_dir, write_text
from .corpus import map_batches, read_documents

ROUNDS = 8
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1).toordinal(), (datetime.date(2100, 1, 1) - datetime.date(1900, 1, 1)).days


def permute(value: int, size: int, key: bytes, allowed: Callable[[int], bool] = lambda value: True) -> int:
    """A keyed permutation of the ``allowed`` numbers below ``size``.

    A balanced Feistel network permutes the next even number of bits; it is applied again until the
    result is allowed, which ends because ``value`` itself is.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            digest = hashlib.shake_128(key + bytes([i]) + half.to_bytes(4, "big") + right.to_bytes(width, "big")).digest(width)
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = left << half | right
        if value < size and allowed(value):
            return value


def permute_characters(text: str, key: bytes) -> str:
    """Permute a text among those with digits, small and capital letters in the same places."""
    alphabets = [next((a for a in _ALPHABETS if c in a), c) for c in text]
    value, size = 0, 1
    for c, alphabet in zip(text, alphabets):
        value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    if size == 1:
        return text
    value, out = permute(value, size, key), []
    for alphabet in reversed(alphabets):
        value, place = divmod(value, len(alphabet))
        out.append(alphabet[place])
    return "".join(reversed(out))


def _refill(text: str, digits: str) -> str:
    """Put ``digits`` where ``text`` has its own."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in text)


def _digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def luhn_sum(digits: str) -> int:
    """The Luhn checksum modulo 10; 0 for valid numbers."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def _card(match: re.Match, key: bytes) -> str | None:
    digits = _digits(match[0])
    if luhn_sum(digits) or not int(digits):
        return None
    body = digits[0] + str(permute(int(digits[1:-1]), 10 ** (len(digits) - 2), key)).zfill(len(digits) - 2)
    return _refill(match[0], body + str(-luhn_sum(body + "0") % 10))


def _inner(match: re.Match, change: Callable[[str], str]) -> str:
    """The match with its named group changed."""
    start, end = (at - match.start() for at in match.span(match.lastgroup))
    return match[0][:start] + change(match[match.lastgroup]) + match[0][end:]


def _phone(match: re.Match, key: bytes) -> str:
    """Phone numbers keep their country code; the rest is one number, however it is spaced."""

    def change(local: str) -> str:
        digits = _digits(local)
        return _refill(local, str(permute(int(digits), 10 ** len(digits), key)).zfill(len(digits)))

    return _inner(match, change)


#: The least and greatest part of a network address by its number of digits.
_PARTS = {1: (0, 9), 2: (10, 99), 3: (100, 255)}


def _address(match: re.Match, key: bytes) -> str | None:
    """Network addresses keep their number of digits in each part, so that texts keep their length."""
    parts = match[0].split(".")
    if any(int(p) > 255 or p != str(int(p)) for p in parts):
        return None
    value, size = 0, 1
    for part in parts:
        first, last = _PARTS[len(part)]
        value, size = value * (last - first + 1) + int(part) - first, size * (last - first + 1)
    value, new = permute(value, size, key), []
    for part in reversed(parts):
        first, last = _PARTS[len(part)]
        value, place = divmod(value, last - first + 1)
        new.append(str(first + place))
    return ".".join(reversed(new))


def iban_rest(text: str) -> int:
    """An account number's checksum modulo 97; 1 for valid numbers."""
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def _account(match: re.Match, key: bytes) -> str | None:
    if iban_rest(match[0]) != 1:
        return None
    country, rest = match[0][:2], permute_characters(match[0][4:], key)
    return f"{country}{98 - iban_rest(country + '00' + rest):02d}{rest}"


def _social(match: re.Match, key: bytes) -> str | None:
    valid = lambda n: n // 10**6 not in (0, 666) and n // 10**6 < 900 and n // 10**4 % 100 and n % 10**4
    number = int(_digits(match[0]))
    return _refill(match[0], f"{permute(number, 10**9, key, valid):09d}") if valid(number) else None


def _date(match: re.Match, key: bytes) -> str | None:
    """Dates from 1900 to 2099, year first, or last behind day and month (month first if there are slashes and it can be)."""
    a, mark, b, c = match.groups()
    orders = ("ymd",) if len(a) == 4 else ("mdy", "dmy") if mark == "/" else ("dmy",)
    for order in orders:
        part = dict(zip(order, map(int, (a, b, c))))
        try:
            day = datetime.date(part["y"], part["m"], part["d"]).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        if 0 <= day < _DAYS:
            new = datetime.date.fromordinal(_FIRST_DAY + permute(day, _DAYS, key))
            values = {"y": f"{new.year}", "m": f"{new.month:02d}", "d": f"{new.day:02d}"}
            return mark.join(values[x] for x in order)
    return None


def _characters(match: re.Match, key: bytes) -> str:
    return _inner(match, lambda value: permute_characters(value, key))


class Kind(NamedTuple):
    """A kind of personal data: characters that a text must have, pattern, and what makes the pseudonym (None: not valid)."""

    name: str
    needs: re.Pattern
    pattern: re.Pattern
    pseudonym: Callable[[re.Match, bytes], str | None]


_DIGIT = re.compile(r"[0-9]{2}")
KINDS = (
    Kind("secret", re.compile(r"[=:]|AKIA|ghp_"), re.compile(
        r"""(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)(?P<value>[0-9A-Z]{16})(?![0-9A-Z]))"""
        r"""|(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)["']?[ \t]*[=:][ \t]*["']?(?P<other>[^\s"'<>,;]{6,})"""), _characters),
    Kind("email", re.compile("@"), re.compile(r"(?<![\w.%+-])(?P<value>[A-Za-z0-9._%+-]+)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"), _characters),
    Kind("account", _DIGIT, re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}(?![A-Za-z0-9])"), _account),
    Kind("card", _DIGIT, re.compile(r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}(?![ -]?[0-9])"), _card),
    Kind("phone", _DIGIT, re.compile(
        r"(?<![\w])(?:\+[0-9]{1,3}[ .-]?)?(?P<local>\([0-9]{3}\)[ .-]?[0-9]{3}[ .-]?[0-9]{4}|(?<![0-9][.-])[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4})(?![0-9])"
        r"|\+[0-9]{1,3}[ .-]?(?P<other>[0-9](?:[ .-]?[0-9]){6,11})(?![0-9])"), _phone),
    Kind("address", re.compile(r"[0-9]\.[0-9]"), re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])"), _address),
    Kind("social", _DIGIT, re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), _social),
    Kind("date", _DIGIT, re.compile(r"(?<![0-9./-])([0-9]{4}|[0-9]{2})([-/.])([0-9]{2})\2((?<=[0-9]{4}.[0-9]{2}.)[0-9]{2}|[0-9]{4})(?![0-9]|[./-][0-9])"), _date),
)


def pseudonymise_text(text: str, key: bytes) -> tuple[str, int]:
    """The text with all personal data replaced, and how many values that were.

    A place belongs to the first kind that validates it; it is blanked before the next kind looks.
    """
    pieces: list[tuple[int, str]] = []
    needed = {needs: needs.search(text) is not None for needs in {kind.needs for kind in KINDS}}
    left = text
    for kind in KINDS:
        if needed[kind.needs]:

            def replace(match: re.Match) -> str:
                new = kind.pseudonym(match, key + kind.name.encode())
                if new is None:
                    return match[0]
                pieces.append((match.start(), new))
                return "\0" * len(new)

            left = kind.pattern.sub(replace, left)
    out, at = [], 0
    for start, new in sorted(pieces):
        out += [text[at:start], new]
        at = start + len(new)
    return "".join([*out, text[at:]]), len(pieces)


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text", count_column: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text_column`` replaced; all rows and columns stay.

    Null texts stay null.  ``count_column``, if given, is added and has the number of replaced values.
    Whoever knows ``key`` can find out which pseudonym belongs to a value, so keep it secret.
    """
    place, secret = docs.columns.index(text_column), key.encode()
    wide = docs.withColumn(count_column, F.lit(0).cast("long")) if count_column else docs

    def replace(batches):
        for batch in batches:
            texts = batch.column(place)
            done = [(None, 0) if text is None else pseudonymise_text(text, secret) for text in texts.to_pylist()]
            columns = list(batch.columns)
            if any(n for _, n in done):
                columns[place] = pa.array([text for text, _ in done], texts.type)
            if count_column:
                columns[-1] = pa.array([n for _, n in done], pa.int64())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return map_batches(wide, replace, wide.schema)


def pseudonymise_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms, under the session's key."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return pseudonymise(docs, pseudonym_key(spark), count_column="n_replaced")


def pseudonym_key(spark: SparkSession) -> str:
    """The key in ``spark.stallscope.pseudonymKey``; without one, a random key that is kept in the shared job folder."""
    key = spark.conf.get("spark.stallscope.pseudonymKey", None)
    if key:
        return key
    path = f"{shared_dir(spark, 'pseudonym-key')}/key"
    if not path_exists(spark, path):
        write_text(spark, path, secrets.token_hex(32))
    return spark.read.text(path).first()[0]
