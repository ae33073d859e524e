"""Replacing personal data and secrets by surrogates of the same kind.

A surrogate keeps the form of what it replaces: digits stay digits, letters
letters of the same alphabet and case, punctuation stays, a valid card number or
account number gets valid check digits, and a given name becomes one of the same
gender. The same entity gets the same surrogate in every document.

Surrogates come from a keyed permutation of all strings of one form, so two
entities never share one, whatever the corpus holds, and no table of entities
has to be kept or compared. Each result is checked: where it breaks a rule of its
kind, or is the entity itself, the permutation is applied again, which keeps
distinct entities distinct.

People are found by a title before the name, by words that introduce a name, or by a
given name of the lists below before a capitalised surname, and then wherever parts of
that name stand alone. Other names stay, as do those with a title behind them or in
another script.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Given names by gender; each is replaced by another one of its list.
FEMALE_NAMES = ("Alice", "Anna", "Camille", "Carmen", "Charlotte", "Clara", "Elena", "Emma", "Greta", "Hannah", "Ines",
                "Julia", "Laura", "Lucía", "Marie", "Mary", "Nora", "Olivia", "Paula", "Sophie")
MALE_NAMES = ("Andreas", "Antoine", "Carlos", "Daniel", "David", "Diego", "Felix", "George", "Hans", "Jack", "James",
              "Javier", "John", "Julien", "Karl", "Louis", "Michael", "Pablo", "Pierre", "Thomas")
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "Sr", "Sra")
#: What stands before a given name and a surname in letters and introductions.
INTRODUCTIONS = ("my name is", "ich heiße", "mein Name ist", "je m'appelle", "me llamo", "mi nombre es", "Dear", "Liebe", "Lieber",
                 "Cher", "Chère", "Querido", "Querida", "Signed by", "Regards,", "Grüßen,", "Cordialement,", "Saludos,")
#: Words that may follow there and begin no name.
NO_NAMES = ("The", "A", "An", "All", "Sir", "Madam", "Der", "Die", "Das", "Ein", "Eine", "Le", "La", "Les", "Un", "Une", "El", "Los",
            "Las", "Una", "Our", "My", "Unser", "Mein", "Notre", "Mon", "Nuestro", "Mi")

#: Letters are replaced within their group, so that words stay pronounceable and keep their script.
ALPHABETS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "àâäáèéêëíîïóôöúùûü", "çñß", "0123456789",
             "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρσςτφχψ",
             "אבגדהוזחטיךכלםמןנסעףפץצקרשת", "ءآأؤإئابةتثجحخدذرزسشصضطظعغفقكلمنهوىي",
             *("".join(map(chr, range(a, b))) for a, b in (
                 (0x905, 0x93A), (0xE01, 0xE2F), (0x3041, 0x3097), (0x30A1, 0x30FB), (0x4E00, 0xA000), (0xAC00, 0xD7A4))))
_GROUP = {c: a for a in ALPHABETS for c in a}
_HEX = "0123456789abcdef"

_WORD = r"[^\W\d_]+(?:['’][^\W\d_]+)*"
_TITLED = rf"\b(?:{'|'.join(TITLES)})\b\.? (?P<name>{_WORD}(?:[ -]{_WORD})?)"
_GIVEN = rf"(?:{'|'.join((*FEMALE_NAMES, *MALE_NAMES))})"
_CAPITAL = r"(?![a-zß-öø-ÿ])[^\W\d_]"
_SURNAME = rf"{_CAPITAL}(?:['’]{_CAPITAL})?[^\W\d_]+"
_PERSON = (rf"(?=[A-Z])\b(?P<person>{_GIVEN}(?:-{_CAPITAL}[^\W\d_]+)?(?: {_CAPITAL}\.)?(?: (?:von|van|der|den|de|del|la|le|du))*"
           rf" {_SURNAME}(?:-{_SURNAME})?)")
_INTRODUCED = (rf"(?i:\b(?:{'|'.join(INTRODUCTIONS)}))\s{{1,3}}"
               rf"(?!(?:{'|'.join(NO_NAMES)})\b)(?P<introduced>{_CAPITAL}[^\W\d_]+(?: {_CAPITAL}\.)?(?: {_SURNAME}(?:-{_SURNAME})?){{1,2}})")
#: Scripts written without blanks between words.
_UNSPACED = re.compile("[\u0e01-\u0e2e\u3041-\u30fa\u4e00-\u9fff]")
_IP = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
_SSN = r"\d{3}-\d{2}-\d{4}(?![\w-])"
ENTITIES = re.compile("|".join((
    r"(?P<email>(?<![\w.+%-])[\w.+%-]+@[\w-]+(?:\.[\w-]+)+)",
    r"""(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key)\b["']?\s*[=:]\s*["']?)(?P<secret>[^\s"',;]{6,})""",
    r"(?P<key>\b(?:AKIA[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36})\b)",
    r"(?<![\w:])(?P<ipv6>(?i:(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}|(?:[0-9a-f]{1,4}:){2,6}(?::[0-9a-f]{1,4}){1,5}))(?![\w:])",
    r"(?P<hex>\b(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{32,}\b)",
    r"(?P<iban>\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?\b)",
    rf"(?<![\w.])(?P<ip>{_IP})",
    rf"(?<![\w-])(?P<ssn>{_SSN})",
    # Neighbouring numbers up to an entity of another kind; card_and_phone_numbers() takes them apart.
    rf"(?<!\w)(?<!\d\.)(?P<numbers>[+(]*\d+(?!\w)(?:[ .()/+-]{{1,4}}(?!{_IP}|{_SSN}|[\w.+%-]{{1,64}}@)\d+(?!\w))*)",
    _PERSON,
    _TITLED,
    _INTRODUCED,
)))
#: Country codes have one, two or three digits.
_COUNTRY = re.compile(r"\+([17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
#: A text without any of these holds no entity.
_HINT = re.compile(rf"[\d@]|(?i:password|passwd|pwd|secret|token|api[_-]?key)|AKIA|(?=[A-Z])\b(?:{'|'.join(TITLES)}|{_GIVEN})\b"
                   rf"|(?i:\b(?:{'|'.join(INTRODUCTIONS)}))\s")

_GAP = r"[ .()/-]{0,3}"
#: Phone numbers from the first digit, "+" or "(" on; the first form that fits counts. The lengths
#: by country keep a number that follows out.
PHONES = [re.compile(rf"(?:{form})(?!\w)") for form in (
    rf"\+[17](?:{_GAP}\d){{10}}",
    rf"\+3[34](?: ?\(0\))?(?:{_GAP}\d){{9}}",
    rf"\+44(?: ?\(0\))?(?:{_GAP}\d){{9,10}}",
    rf"\+49(?: ?\(0\))?(?:{_GAP}\d){{7,11}}",
    rf"\+\d(?:{_GAP}\d){{7,14}}",
    r"\(0\d{1,4}\)(?:[ /-]{0,3}\d){5,9}",
    r"\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}",
    r"[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{4}",  # North America
    r"0[1-9](?:[ .-]\d\d){4}",  # France
    r"[6-9]\d\d(?:(?:[ .-]\d{3}){2}|(?:[ .-]\d\d){3})|[89]\d[ .-]\d{3}(?:[ .-]\d\d){2}",  # Spain
    # Germany and Britain: an area code and up to twelve digits in all, if possible without another area code
    r"(?=0[1-9]\d{1,3}[ /-])0(?:(?:[ /-]{1,3}(?=\d\d)(?!0[1-9]))?\d){8,11}",
    r"(?=0[1-9]\d{1,3}[ /-])0(?:(?:[ /-]{1,3}(?=\d\d))?\d){8,11}",
    r"0[1-9]\d{8,10}",
    r"\d{2,4}[.-]\d{3,4}[.-]?\d{3,4}",
)]
UNDIVIDED_CARD = re.compile(r"\d{13,19}(?!\d)")
PLAIN_NUMBER = re.compile(r"(?<!\S)\d+(?!\S)")
_CARD_GROUP = re.compile(r"[ -]?(\d+)")


def luhn_valid(digits: str) -> bool:
    """Whether the last digit checks the others, as in card numbers."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def iban_valid(iban: str) -> bool:
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _card_end(row: str, at: int) -> int | None:
    """Where a card number ends that starts at ``at``."""
    if whole := UNDIVIDED_CARD.match(row, at):
        return whole.end()
    digits, end, ends = "", at, []
    while len(digits) < 19 and (group := _CARD_GROUP.match(row, end)):
        digits, end = digits + group[1], group.end()
        if 13 <= len(digits) <= 19 and re.match("[3-6]|2[2-7]", digits) and luhn_valid(digits):
            ends.append((len(digits), end))
        if len(group[1]) < 4:  # only the last group of a card number is short
            break
    usual = {"34": 15, "37": 15, "30": 14, "36": 14, "38": 14}.get(digits[:2], 16)
    return min(ends, key=lambda x: (x[0] != usual, -x[0]))[1] if ends else None


def _phone_end(row: str, at: int) -> int | None:
    """Where a phone number ends that starts at ``at``."""
    for form in PHONES:
        if (match := form.match(row, at)) and sum(map(str.isdigit, match[0])) >= 9:
            return match.end()
    return None


def _outside(row: str, found: list[tuple[int, int, str]]) -> str:
    """What stands between the numbers found."""
    cuts = [0, *(x for start, end, _ in found for x in (start, end)), len(row)]
    return " ".join(row[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def card_and_phone_numbers(row: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the card and phone numbers among neighbouring numbers."""
    found, end = [], 0
    for number in re.finditer(r"[+(]*(\d+)", row):
        if number.start(1) < end:
            continue
        if "+" not in number[0] and (card := _card_end(row, number.start(1))):
            end = card
            found.append((number.start(1), end, "card"))
            continue
        for start in range(number.start(), number.start(1) + 1):
            if phone := _phone_end(row, start):
                end = phone
                found.append((start, end, "phone"))
                break
    # In a longer row of plain numbers, some always look like a card or phone number.
    others = PLAIN_NUMBER.findall(_outside(row, found))
    for kind, many in (("card", sum(len(n) == 4 for n in others) >= 3), ("phone", len(others) >= 3)):
        if many:
            found = [x for x in found if x[2] != kind or not re.fullmatch(r"\d+(?: \d+)+", row[x[0]:x[1]])]
    if not found and re.fullmatch(r"\d(?:[ -]?\d){12,18}", row) and luhn_valid(re.sub(r"\D", "", row)):
        return [(0, len(row), "card")]  # a card number in unusual groups
    return found


def _name_after_title(words: str) -> str:
    """The part of one or two words after a title that is a name."""
    first, *second = re.split("[ -]", words)
    if first[0].islower():
        return ""
    if _UNSPACED.match(first):
        return first if len(first) <= 4 else first[:3]
    # Both words have capitals, or their script has none.
    return words if second and not second[0][0].islower() and second[0][0].isupper() == first[0].isupper() else first


def _iban_end(text: str) -> int:
    """The length of the longest valid account number that ``text`` starts with, or 0."""
    ends = (m.end() for m in re.finditer(r"\w\b", text))
    return max((e for e in ends if e >= 15 and iban_valid(text[:e].replace(" ", ""))), default=0)


class Surrogates:
    """Surrogates under one secret key."""

    def __init__(self, key: bytes):
        self.key = key

    def _shift(self, tweak: str, turn: int, value: int, size: int) -> int:
        """A pseudo-random number below ``size``."""
        length = size.bit_length() // 8 + 9
        said = f"{tweak}|{turn}|{value}|{size}".encode()
        return int.from_bytes(hashlib.shake_256(len(self.key).to_bytes(4, "big") + self.key + said).digest(length)) % size

    def _permute(self, value: int, size: int, tweak: str, back: bool = False) -> int:
        """A keyed permutation of the numbers below ``size``, or its inverse."""
        low = isqrt(size - 1) + 1
        high = -(-size // low)
        while True:
            a, b = divmod(value, low)
            for turn in reversed(range(6)) if back else range(6):
                sign = -1 if back else 1
                if turn % 2:
                    b = (b + sign * self._shift(tweak, turn, a, low)) % low
                else:
                    a = (a + sign * self._shift(tweak, turn, b, high)) % high
            value = a * low + b
            if value < size:
                return value

    def _next(self, value: int, size: int, tweak: str) -> int:
        """The value after this one on a keyed cycle through all numbers below ``size``."""
        return self._permute((self._permute(value, size, tweak) + 1) % size, size, tweak, back=True)

    def same_form(self, text: str, tweak: str, valid: Callable[[str], bool] = lambda _: True, hexadecimal: bool = False) -> str:
        """Another string with the same kinds of characters in the same places, for which ``valid`` holds."""
        low = text.lower()
        if len(low) != len(text):
            low = text
        groups = [_HEX if hexadecimal and c in _HEX else _GROUP.get(c, c) for c in low]
        size = value = 0
        for c, group in zip(low, groups):
            size = (size or 1) * len(group)
            value = value * len(group) + group.index(c)
        if size < 2:
            return text
        form = f"{tweak}|{'|'.join(g[:40] for g in groups)}"
        while True:
            value = self._next(value, size, form)
            rest, letters = value, []
            for group in reversed(groups):
                rest, at = divmod(rest, len(group))
                letters.append(group[at])
            found = "".join(b.upper() if a.isupper() and len(b.upper()) == 1 else b for a, b in zip(text, reversed(letters)))
            if valid(found):
                return found

    def _digits(self, text: str, tweak: str, keep: int = 0, valid: Callable[[str], bool] = lambda _: True) -> str:
        """New digits in the punctuation of ``text``; the first ``keep`` digits stay."""
        digits = re.sub(r"\D", "", text)
        new = iter(digits[:keep] + self.same_form(digits[keep:], f"{tweak}{digits[:keep]}", lambda d: valid(digits[:keep] + d)))
        return re.sub(r"\d", lambda _: next(new), text)

    def _name(self, word: str) -> str:
        for names in (FEMALE_NAMES, MALE_NAMES):
            if word in names:
                return names[self._next(names.index(word), len(names), "name")]
        if word[0].islower():
            return word  # "von", "de"
        if not word[0].isupper():
            return self.same_form(word, "name")
        known = {*FEMALE_NAMES, *MALE_NAMES}
        # The last letter stays; it carries the gender of many names.
        return self.same_form(word[:-1], f"name{word[-1:]}", lambda s: s + word[-1:] not in known) + word[-1:]

    def replace(self, kind: str, text: str) -> str:
        """The surrogate of one entity."""
        if kind == "email":
            user, _, domain = text.rpartition("@")
            labels = domain.split(".")
            kept = 2 if labels[-2].lower() == "example" and len(labels) > 2 else 1
            new = ".".join([self.same_form(x, "domain") for x in labels[:-kept]] + labels[-kept:])
            return f"{self.same_form(user, f'user{domain.lower()}')}@{new}"
        if kind == "ip":
            value = int.from_bytes(bytes(map(int, text.split("."))))
            while True:
                value = self._next(value, 1 << 32, "ip")
                if 1 <= value >> 24 <= 223 and value >> 24 not in (10, 127):
                    return ".".join(map(str, value.to_bytes(4)))
        if kind == "ipv6":
            network, _, rest = text.partition(":")
            return f"{network}:{self.same_form(rest, f'ipv6{network.lower()}', hexadecimal=True)}"
        if kind == "card":
            checked = luhn_valid(re.sub(r"\D", "", text))
            return self._digits(text, "card", 1, lambda d: luhn_valid(d) == checked)
        if kind == "phone":
            country = _COUNTRY.match(text)
            return self._digits(text, "phone", len(country[1]) if country else 0)
        if kind == "ssn":
            return self._digits(text, "ssn")
        if kind == "iban":
            plain = text.replace(" ", "")
            checked = iban_valid(plain)
            new = iter(plain[:2] + self.same_form(plain[2:], f"iban{plain[:2]}", lambda s: iban_valid(plain[:2] + s) == checked))
            return re.sub(r"[^ ]", lambda _: next(new), text)
        if kind == "key":
            return text[:4] + self.same_form(text[4:], "key")
        if kind == "name":
            return re.sub(r"[^\W\d_]+", lambda m: self._name(m[0]), text)
        return self.same_form(text, kind, hexadecimal=re.fullmatch(r"[0-9a-f]+", text) is not None)

    def rewrite(self, text: str) -> tuple[str, list[dict]]:
        """The text with surrogates, and the kind, start and end of each in the new text."""
        if not _HINT.search(text):
            return text, []
        found, at = [], 0
        while match := ENTITIES.search(text, at):
            kind = match.lastgroup
            start, value = match.start(kind), match[kind]
            if kind == "numbers":
                found += [(start + a, start + b, number) for a, b, number in card_and_phone_numbers(value)]
                at = match.end()
                continue
            if kind == "name":
                value = _name_after_title(value)
            if kind == "iban":
                value = value[:_iban_end(value)]
            if not value:
                at = match.start() + 1  # another entity may start within
                continue
            at = start + len(value)
            found.append((start, at, "name" if kind in ("person", "introduced") else kind))
        # A person named once in full or with a title is also meant where the name stands alone.
        names = {w for a, b, kind in found if kind == "name" for w in re.findall(r"[^\W\d_]+", text[a:b])
                 if not w[0].islower() and len(w) > (1 if _UNSPACED.match(w) else 2)}
        if names:
            taken = list(found)  # in order, and apart from each other
            unspaced = "".join(f"{w}|" for w in sorted(names) if _UNSPACED.match(w))
            for match in re.finditer(rf"{unspaced}\w+", text):
                if match[0] in names:
                    before = bisect_left(taken, match.end(), key=lambda x: x[0])
                    if not before or taken[before - 1][1] <= match.start():
                        found.append((match.start(), match.end(), "name"))
            found.sort()
        parts, spans, at, length = [], [], 0, 0
        for start, end, kind in found:
            new = self.replace(kind, text[start:end])
            length += start - at
            spans.append({"kind": kind, "start": length, "end": length + len(new)})
            parts += [text[at:start], new]
            length += len(new)
            at = end
        return "".join([*parts, text[at:]]), spans


def replace_personal_data(documents: DataFrame, key: bytes, text_col: str = "text",
                          entities_col: str | None = "entities") -> DataFrame:
    """``documents`` with surrogates in ``text_col``, all other columns as they are.

    ``entities_col`` lists kind, start and end of each surrogate in the new text;
    it replaces a column of that name, and with None it is left out. A NULL text
    stays NULL with an empty list. Texts without entities do not change.
    """
    kept = documents.drop(entities_col) if entities_col else documents
    at = kept.columns.index(text_col)
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    schema = kept.schema
    if entities_col:
        schema = kept.withColumn(entities_col, F.expr("cast(null as array<struct<kind:string,start:int,end:int>>)")).schema

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in batches:
            texts, spans = [], []
            for text in batch.column(at).to_pylist():
                new, found = (None, []) if text is None else surrogates.rewrite(text)
                texts.append(new)
                spans.append(found)
            columns = list(batch.columns)
            columns[at] = pa.array(texts, columns[at].type)
            names = list(batch.schema.names)
            if entities_col:
                columns.append(pa.array(spans, spans_type))
                names.append(entities_col)
            yield pa.RecordBatch.from_arrays(columns, names)

    return kept.mapInArrow(rewrite, schema)
