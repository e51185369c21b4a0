"""Replaces personal data and secrets in texts by made-up values of the same kind.

Emails, phone and card numbers, bank accounts, IP addresses, secret tokens and names after a title or a common first
name are detected. Each gets the next value in a keyed order of all values of its form: characters change within their own class (digits,
vowels, consonants, capitals, letters of the same script), so length, script and format stay. Two values never share a
surrogate, no value is its own one, and one value has the same surrogate in every document, without a table of values
that machines would have to share. Common first names are exchanged for others of the same gender, and no other name
becomes one of them. Phone numbers keep their country code. Characters of scripts without a class stay.

Where a document has a detected name, its words are also replaced wherever else they stand in that document, so "Smith"
before or after "Dr. Smith" has the same surrogate.

Text without a detected value is unchanged. A null text stays null. Whole texts are searched. The key decides all
surrogates: keep it secret, as who has it can undo them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that stand in for each other; each also has its capitals.
CLASSES = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóú", "àèìòù", "âêîôû", "äöü",
           "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
#: First and last character of scripts without capitals, each a class of its own.
RANGES = (("一", "龥"), ("가", "힣"), ("ぁ", "ん"), ("ァ", "ン"), ("א", "ת"), ("ء", "ي"))
#: The values of a part of an IP address, as characters.
OCTETS = "".join(map(chr, range(256)))
#: International country codes have one, two or three digits; these are all of one and two.
COUNTRY_CODE = regex.compile(r"\+(?:1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
FEMALE = ("anna", "maria", "laura", "julia", "sarah", "emma", "sophie", "claire", "elena", "carmen", "mary", "linda", "susan", "petra", "ingrid", "marie")
MALE = ("john", "james", "peter", "thomas", "paul", "michael", "david", "robert", "jean", "pierre", "hans", "klaus", "carlos", "juan", "pedro", "luis")
_TITLES = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Monsieur|Madame|Señora?|Sra?|Srta|Don|Doña)\b\.?"
_FIRST = "|".join(n.capitalize() for n in FEMALE + MALE)
ENTITIES = regex.compile(rf"""
    (?P<email>(?<![\w.+%-])[\w.+%-]++@[\w-]+(?:\.[\w-]+)+)
  | (?P<secret>(?i:token|secret|password|passwd|api[_-]?key)["']?[ ]*[=:][ ]*["']?\K[\w+/=.-]{{8,}} | \b[0-9a-f]{{32,}}\b | \bAKIA[0-9A-Z]{{16}}\b)
  | (?P<iban>\b[A-Z]{{2}}\d{{2}}(?:[ ]?[A-Z0-9]{{4}}){{3,7}}(?:[ ]?[A-Z0-9]{{1,3}})?\b)
  | (?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))
  | (?P<phone>(?<![\w+])(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)[ ]?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}(?!\d)
        | \+(?:(?=(?:[ .-]?\d){{7}})\d{{1,3}}(?:[ .-]?\d{{1,4}}){{2,5}} | \d{{1,3}}(?:[ .-]?\d{{2,4}}){{2,5}})(?!\d))
  | (?P<number>(?<!\d)(?:\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{3}}-\d{{2}}-\d{{4}})(?!\d))
  | (?P<name>\b{_TITLES}[ ]+\K\p{{Lu}}[\p{{L}}'-]+(?:[ ]\p{{Lu}}[\p{{L}}'-]+){{0,2}} | \b(?:{_FIRST})[ ]\p{{Lu}}\p{{Ll}}[\p{{L}}'-]*)
""", regex.VERBOSE)
#: Every detected value has one of these in its line, which is quick to see.
HINTS = regex.compile(rf"\d{{3}}|\d\.\d|\+\d|[A-Z]{{2}}\d\d|@|[=:]|\b(?:{_TITLES}|{_FIRST})|[0-9a-f]{{32}}|AKIA")

#: A capitalised word, without a possessive ending.
NAME_WORD = regex.compile(r"\b\p{Lu}\p{L}*+(?:['-](?=\p{Lu})\p{L}++)*+")
#: Words that the capitals of a heading can make part of a name. They are replaced there, but not elsewhere.
NO_NAMES = frozenset("the and you your his her she they this that with from for but when then der die und sie ist mit nicht les des est pour dans los las que una por para".split())


def entities(text: str) -> Iterator[regex.Match]:
    """The detected values in order. None goes over the end of a line."""
    end = -1
    while hint := HINTS.search(text, end + 1):
        start = text.rfind("\n", 0, hint.start()) + 1
        end = text.find("\n", hint.start())
        yield from ENTITIES.finditer(text, start, end := len(text) if end < 0 else end)


def located(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of the detected values and, between them, of bare mentions of the names among them."""
    values = [(m.lastgroup, *m.span()) for m in entities(text)]
    known = {w.lower() for kind, start, end in values if kind == "name" for w in NAME_WORD.findall(text, start, end)} - NO_NAMES
    if not known:
        return values
    found, last = [], 0
    for value in (*values, ("", len(text), len(text))):
        found += [("name", *m.span()) for m in NAME_WORD.finditer(text, last, value[1]) if m[0].lower() in known]
        found.append(value)
        last = value[2]
    return found[:-1]


@lru_cache(maxsize=1)
def _classes() -> dict[str, str]:
    groups = [*CLASSES, *(c.upper() for c in CLASSES[1:]), *("".join(map(chr, range(ord(a), ord(b) + 1))) for a, b in RANGES)]
    return {c: group for group in groups for c in group}


def _shuffled(digits: list[int], sizes: list[int], form: bytes, key: bytes, back: bool = False) -> list[int]:
    """A keyed permutation of all numbers with digits of these sizes, or with ``back`` its inverse.

    One half of the digits is shifted by amounts that depend on the key and the other half, then the other way round.
    """
    digits, many = list(digits), len(digits) > 1
    turns = range(8 if many else 1)
    for turn in reversed(turns) if back else turns:
        fixed = digits[1 - turn % 2::2] if many else []
        state = blake2b(repr((turn, fixed)).encode() + form, key=key, digest_size=16).digest()
        for n, i in enumerate(range(turn % 2, len(digits), 2)):
            shift = int.from_bytes(blake2b(n.to_bytes(4), key=state, digest_size=4).digest())
            digits[i] = (digits[i] + (-shift if back else shift)) % sizes[i]
    return digits


def following(value: str, key: bytes, fits: Callable[[str], bool] = lambda _: True, classes: dict[str, str] | None = None) -> str:
    """The next string that fits, in a keyed circular order of all strings with the same classes in the same places.

    Different strings that fit are followed by different ones, and a string by itself only if no other fits.
    """
    classes = classes or _classes()
    places = [i for i, c in enumerate(value) if c in classes]
    groups = [classes[value[i]] for i in places]
    sizes = [len(g) for g in groups]
    form = repr([(i, g[:1]) for i, g in zip(places, groups)]).encode()
    place = _shuffled([g.index(value[i]) for g, i in zip(groups, places)], sizes, form, key)
    new = list(value)
    while True:
        for i, size in enumerate(sizes):
            place[i] = (place[i] + 1) % size
            if place[i]:
                break
        for i, group, digit in zip(places, groups, _shuffled(place, sizes, form, key, back=True)):
            new[i] = group[digit]
        found = "".join(new)
        if found == value or fits(found):
            return found


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _name(word: str, key: bytes) -> str:
    low = word.lower()
    for names in (FEMALE, MALE):
        if low in names:
            order = sorted(names, key=lambda n: blake2b(n.encode(), key=key).digest())
            new = order[(order.index(low) + 1) % len(order)]
            break
    else:
        new = following(low, key, lambda w: w not in FEMALE + MALE)
    return new.upper() if word.isupper() and len(word) > 1 else "".join(n.upper() if o.isupper() else n for n, o in zip(new, word)) if len(new) == len(word) else new.capitalize()


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The stand-in for a detected value."""
    if kind == "name":
        return regex.sub(r"[^\s'-]+", lambda m: _name(m[0], key), value)
    if kind == "email":
        local, _, domain = value.lower().rpartition("@")
        domain, _, top = domain.rpartition(".")
        return f"{following(local, key)}@{following(domain, key)}.{top}"
    if kind == "ip":
        octets = "".join(chr(int(o)) for o in value.split("."))
        return ".".join(str(ord(o)) for o in following(octets, key, classes=dict.fromkeys(OCTETS, OCTETS)))
    if kind in ("phone", "number"):
        digits = regex.sub(r"\D", "", value)
        if kind == "phone":
            code = COUNTRY_CODE.match(value)
            keep = len(code[0]) - 1 if code else max(0, len(digits) - 10)
            new = digits[:keep] + following(digits[keep:], key)
        else:
            valid = _luhn(digits)
            new = following(digits, key, lambda v: _luhn(v) == valid)
        left = iter(new)
        return "".join(next(left) if c.isdigit() else c for c in value)
    if regex.fullmatch(r"[0-9a-f]+", value):
        return following(value, key, classes=dict.fromkeys("0123456789abcdef", "0123456789abcdef"))
    return value[:2] + following(value[2:], key) if kind == "iban" else following(value, key)


def replaced(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the new ``text`` and ``entities``: kind, place in the new text and surrogate of each value replaced."""
    secret = blake2b(key.encode(), digest_size=32).digest()
    kind = docs.schema[id_col].dataType.simpleString()

    def rewrite(text: str | None) -> tuple[str | None, list[dict]]:
        if text is None:
            return None, []
        out, found, end, size = [], [], 0, 0
        for kind, start, stop in located(text):
            new = surrogate(kind, text[start:stop], secret)
            out += [text[end:start], new]
            size += start - end
            found.append({"kind": kind, "start": size, "surrogate": new})
            size, end = size + len(new), stop
        return "".join([*out, text[end:]]), found

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 1000):
                part = frame.iloc[start:start + 1000]
                texts, entities = zip(*map(rewrite, part["text"]))
                yield pd.DataFrame({"id": part["id"].to_numpy(), "text": texts, "entities": entities})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, f"id {kind}, text string, entities array<struct<kind: string, start: int, surrogate: string>>").withColumnRenamed("id", id_col)
