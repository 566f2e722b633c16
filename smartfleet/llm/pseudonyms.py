"""Replace personal numbers, addresses and dates by keyed pseudonyms of the same format.

Each value that passes its validation is numbered within its format, moved by a
keyed permutation of that format and written back in its own layout.  Equal
values get equal pseudonyms in every document, different values different ones,
and no value is its own pseudonym.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import string
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smartfleet.llm import text_arrays as ta

ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1)
DAYS = (datetime.date(2100, 1, 1) - FIRST_DAY).days
#: Longer values are permuted in blocks of up to so many bits, of which one digest covers half.
BLOCK_BITS = 960
#: One alternative per kind, tried in this order at each position.
PATTERN = re.compile(
    r"""(?<![\w.+%\u0300-\u036f-])(?P<email>[\w.+%\u0300-\u036f-]++(?<=[\w\u0300-\u036f])@\w[\w-]*(?:\.[\w-]+)+)
      | (?<![\w])(?P<secret>(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,}+)(?![\w])
      | (?<![\w])(?P<iban>[A-Z]{2}[0-9]{2}(?:[ ]?[0-9A-Z]{4}){2,7}(?:[ ]?[0-9A-Z]{1,3})?)(?![\w])
      | (?<![\w.])(?P<ip>(?:[0-9]{1,3}\.){3}[0-9]{1,3})(?![\w]|\.[0-9])
      | (?<![\w./-])(?P<date>[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}(?P<mark>[./-])[0-9]{2}(?P=mark)[0-9]{4})(?![\w]|[./-][0-9])
      | (?<![\w+(-])(?P<phone>\+[0-9]{1,3}[ .-]?\(?[0-9][0-9 ().-]{5,16}[0-9]|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4})(?![\w]|-[0-9])
      | (?<![\w-])(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w]|-[0-9])
      | (?<![\w-])(?P<card>[0-9](?:[ -]?[0-9]){12,18})(?![\w]|-[0-9])""",
    re.VERBOSE,
)
#: Country code of a phone number, with the zero that is dialled only inside the country.
COUNTRY = re.compile(r"\+(?P<code>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}|[0-9]{1,2})(?:[ .-]?\(0\))?")
#: Fewest and most digits after the country code; 7 to 12 where a country is not listed.
PHONE_DIGITS = {code: (least, most) for least, most, codes in [
    (10, 10, "1 7 30 52 57 58 90 91 98"), (9, 9, "27 31 33 34 40 41 48 56 61 93 94 351 380 420 421 966"), (8, 8, "45 65 370 371 386 852"),
    (8, 9, "32 36 51 66 385 971 972"), (9, 10, "44 81 84 92"), (8, 10, "20 60 63 64 82"), (10, 11, "54 55 86"), (6, 11, "39 49"),
    (7, 10, "46 95"), (7, 9, "353 354 359"), (8, 12, "62"), (6, 8, "53"), (5, 12, "358"), (5, 13, "43"), (5, 8, "47"), (4, 11, "352"),
] for code in codes.split()}
#: Groups that a card or IBAN may consist of inside a longer run of groups, and what they form without separators.
#: One number in ten passes the check of cards, and tables of numbers have many parts. Such a part therefore has to
#: have groups of three digits or more and, unless it is one group or starts the run, first digits and a length of a card network.
PART = {
    "card": (re.compile("[0-9]{3,}(?![0-9])(?:[ -][0-9]{3,}(?![0-9]))*"), re.compile("4(?:[0-9]{12}|[0-9]{15}|[0-9]{18})|(?:5[0-8]|2[2-7])[0-9]{14}|3[47][0-9]{13}|3[0689][0-9]{12}|(?:35|6[0-9])[0-9]{14,17}")),
    "iban": (re.compile("[0-9A-Z]+(?: [0-9A-Z]+)*"), re.compile("[A-Z]{2}[0-9]{2}[0-9A-Z]{11,30}")),
}
#: Every kind holds a digit or an at sign; texts without either are passed on as they are.
MARKS = np.zeros(256, bool)
MARKS[list(b"0123456789@")] = True


def _feistel(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of 0 .. size - 1; results outside are permuted again."""
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    tweak = f"{kind}:{size}:".encode()

    def mixed(side: int, turn: int) -> int:
        return int.from_bytes(hashlib.blake2b(tweak + b"%d:%d" % (turn, side), key=key).digest(), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = right ^ mixed(left, turn), left
            else:
                left, right = right, left ^ mixed(right, turn)
        value = left << half | right
        if value < size:
            return value


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Like a Feistel permutation, but without fixed points.

    The values are placed on a ring in keyed order, and each moves one place on.
    """
    return _feistel((_feistel(value, size, key, kind) + 1) % size, size, key, kind, back=True) if size > 1 else value


def _home_of(alphabets: tuple[str, ...]) -> Callable[[str], str]:
    return lambda c: next((a for a in alphabets if c in a), "")


DIGITS = _home_of((string.digits,))


def _permute_characters(text: str, key: bytes, kind: str, home_of: Callable[[str], str] = DIGITS) -> str:
    """Permute the characters that have an alphabet, each within its own; others stay.

    Of a long text every block is permuted in a way that depends on the blocks before.
    """
    result, before, start = [], hashlib.blake2b(digest_size=16), 0
    while start < len(text):
        value, size, homes = 0, 1, []
        for at in range(start, len(text)):
            home = home_of(c := text[at])
            if home:
                if (size * len(home)).bit_length() > BLOCK_BITS:
                    break
                value, size = value * len(home) + home.index(c), size * len(home)
            homes.append(home)
        block = text[start : start + len(homes)]
        value = permute(value, size, key, f"{kind}:{before.hexdigest()}" if start else kind)
        new = []
        for c, home in zip(reversed(block), reversed(homes)):
            if home:
                value, place = divmod(value, len(home))
                c = home[place]
            new.append(c)
        result += reversed(new)
        before.update(block.encode("utf-8", "surrogatepass"))
        start += len(block)
    return "".join(result)


def _relaid(layout: str, characters: str) -> str:
    """``characters`` in the places of the letters and digits of ``layout``."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in layout)


def luhn_digit(digits: str) -> str:
    """The check digit that makes a card number of ``digits`` valid."""
    total = sum(d if i % 2 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits))))
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub("[ -]", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = _permute_characters(digits[:-1], key, "card")
    return _relaid(text, body + luhn_digit(body))


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    if _iban_check(plain[:2], plain[4:]) != plain[2:4]:
        return None
    account = _permute_characters(plain[4:], key, "iban", _home_of((string.digits, string.ascii_uppercase)))
    return _relaid(text, plain[:2] + _iban_check(plain[:2], account) + account)


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip").to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str | None:
    separator = text[4] if text[4] == "-" else text[2]
    parts = [int(p) for p in text.split(separator)]
    year_first = text[4] == "-"
    year, month, day = parts if year_first else parts[::-1]
    swapped = not year_first and month > 12
    try:
        moved = (datetime.date(year, day, month) if swapped else datetime.date(year, month, day)) - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= moved.days < DAYS:
        return None
    new = FIRST_DAY + datetime.timedelta(permute(moved.days, DAYS, key, "date"))
    return new.strftime("%Y-%m-%d" if year_first else separator.join(("%m", "%d", "%Y") if swapped else ("%d", "%m", "%Y")))


def _phone_end(text: str, start: int, end: int) -> int:
    """Where the phone number at ``start`` ends, ``end`` at the latest.

    It ends with a group of digits, at a length its country uses if there is one,
    and before the next address, date or other number.
    """
    if not (country := COUNTRY.match(text, start, end)):
        return end
    least, most = PHONE_DIGITS.get(country["code"], (7, 12))
    n, ends = 0, []
    for group in re.compile("[0-9]+").finditer(text, country.end(), end):
        if n >= min(least, 7) and PATTERN.match(text, group.start()):
            break
        n += len(group.group())
        ends.append((n, group.end()))
    usual = [at for n, at in ends if least <= n <= most]
    return max(usual or [at for n, at in ends if 7 <= n <= 14], default=end)


def _phone(text: str, key: bytes) -> str | None:
    country = found.group() if (found := COUNTRY.match(text)) else ""
    digits = re.sub("[^0-9]", "", text[len(country) :])
    if not 7 <= len(digits) <= 14:
        return None
    return country + _relaid(text[len(country) :], _permute_characters(digits, key, "phone"))


def _script(c: str) -> tuple[str, str]:
    """Kind of letter and script, by the first word of the character's name."""
    return unicodedata.category(c), unicodedata.name(c, "").partition(" ")[0]


@cache
def _scripts() -> dict[tuple[str, str], str]:
    """Letters and numbers beyond ASCII, by kind and script."""
    found = defaultdict(list)
    for c in map(chr, range(128, sys.maxunicode + 1)):
        if c.isalnum():
            found[_script(c)].append(c)
    return {script: "".join(letters) for script, letters in found.items()}


@cache
def _letters_like(c: str) -> str:
    """The letters that may stand for ``c``: of its script and case, so that names stay readable as names."""
    if not c.isalnum():
        return ""
    return next((a for a in (string.ascii_lowercase, string.ascii_uppercase, string.digits) if c in a), None) or _scripts()[_script(c)]


def _email(text: str, key: bytes) -> str | None:
    name, _, host = text.rpartition("@")
    return f"{_permute_characters(name, key, 'email', _letters_like)}@{host}" if any(map(str.isalnum, name)) else None


def _secret(text: str, key: bytes) -> str:
    digits = "0123456789ABCDEF" if text.upper() == text else "0123456789abcdef"
    return _permute_characters(text if digits[-1] == "F" else text.lower(), key, "secret", _home_of((digits,)))


def _ssn(text: str, key: bytes) -> str:
    return _permute_characters(text, key, "ssn")


KINDS = {"email": _email, "secret": _secret, "iban": _iban, "ip": _ip, "date": _date, "phone": _phone, "ssn": _ssn, "card": _card}


def _part_end(text: str, start: int, end: int, kind: str, key: bytes, network: bool = True) -> int | None:
    """Where the longest valid card or IBAN of whole groups ends that starts at ``start``, ``end`` at the latest."""
    groups, whole = PART[kind]
    end = found.end() if (found := groups.match(text, start, end)) else start
    for at in range(end, start + 12, -1):
        if at == end or text[at] in " -":
            plain = re.sub("[ -]", "", text[start:at])
            if (whole.fullmatch(plain) if network and not text[start:at].isdigit() else len(plain) > 12) and KINDS[kind](text[start:at], key):
                return at
    return None


def _replaced(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with pseudonyms, and how many.

    Cards and IBANs may stand among other numbers and words.  The parts of a
    match are tried too, and if none is valid, the search goes on behind its
    first group.
    """
    parts, done, at, count, tried = [], 0, 0, 0, 0
    while match := PATTERN.search(text, at):
        kind, (start, at) = match.lastgroup, match.span()
        if kind == "phone":
            at = _phone_end(text, start, at)
        if kind not in PART:
            new = KINDS[kind](text[start:at], key)
        elif end := _part_end(text, start, at, kind, key):
            at, new = end, KINDS[kind](text[start:end], key)
        else:
            groups = [start + g.start() for g in re.finditer("[0-9A-Z]+", match.group())]
            new, end = None, at
            if start >= tried and not any(_part_end(text, g, at, kind, key) for g in groups[1:]):
                if not KINDS[kind](match.group(), key):
                    end = _part_end(text, start, at, kind, key, network=False)
                new = end and KINDS[kind](text[start:end], key)
            tried = max(tried, at)
            at = end if new else groups[1] if len(groups) > 1 else at
        if new is not None:
            parts += text[done:start], new
            done, count = at, count + 1
    return "".join([*parts, text[done:]]), count


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Every row of ``docs`` with pseudonyms in its text, and ``n_pseudonyms``.

    Covers e-mail addresses (the part before the at sign, in any script), hexadecimal secrets,
    IBANs, IPv4 addresses, calendar dates from 1900 to 2099, phone numbers,
    social security numbers and card numbers.  Numbers that fail their check
    (Luhn, mod 97, octets, calendar) stay.  Check digits are computed anew, so
    pseudonyms are valid too.  Null texts stay null.  A column of ``docs`` named
    n_pseudonyms is replaced.
    """
    carried = docs.drop("n_pseudonyms")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.blocks(batch["text"]):
                rows = batch.slice(texts.first_row, len(texts))
                counts = np.zeros(len(texts), np.int32)
                new = rows["text"]
                if len(marked := np.flatnonzero(texts.sums(MARKS[texts.data]))):
                    values = new.to_pylist()
                    for i in marked:
                        values[i], counts[i] = _replaced(values[i], key)
                    new = pa.array(values, new.type)
                columns = [new if name == "text" else c for name, c in zip(rows.schema.names, rows.columns)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], [*rows.schema.names, "n_pseudonyms"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema)
    return carried.mapInArrow(replace, f"{fields}, n_pseudonyms int")
