"""Personal data in text: patterns propose, checksums confirm, context decides.

E-mail addresses, IP addresses, card numbers and international phone numbers
are specific enough to stand on their own.  Account numbers (IBAN), short card
numbers and local phone numbers start with a lower score; a checksum (mod 97,
Luhn) and words such as "account" or "phone" just before them raise it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from torquelens.llm.arrow import add_columns

#: In the order in which results list them.
KINDS = ("email", "ip", "card", "phone", "iban", "short_card", "local_phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Characters of an account number by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ DZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
#: Looks ahead only, so that a wrong reading never hides a number that starts inside it.
IBAN = re.compile(r"(?<![A-Za-z0-9])(?=((?:" + "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
    for n, countries in IBAN_LENGTHS.items()) + r")(?![A-Za-z0-9])))")
LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?0?[0-9]{2,4}\)?[\x20./-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![\w-])")

#: Words that speak for a kind when they stand shortly before a match.
CONTEXT = {
    "email": ("mail", "contact"), "ip": ("ip", "host", "server"), "card": ("card", "visa", "credit", "karte", "tarjeta", "carte"),
    "phone": ("phone", "call", "tel", "mobile", "fax"), "iban": ("iban", "account", "bank", "konto", "cuenta", "compte"),
    "short_card": ("card", "amex", "credit", "karte", "tarjeta", "carte"),
    "local_phone": ("phone", "call", "tel", "mobile", "fax", "telefon", "teléfono", "téléphone"),
}
#: Score before context; a match counts from THRESHOLD, and context adds CONTEXT_SCORE.
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.6, "short_card": 0.3, "local_phone": 0.3}
CONTEXT_SCORE, CONTEXT_CHARS, THRESHOLD = 0.2, 40, 0.5


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """The check digit of card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """The check digits of international account numbers."""
    turned = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ backwards to where its local part can begin: linear even in long runs of letters."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def _candidates(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if len(m[0]) >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                yield "card" if len(digits) >= 16 else "short_card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", *m.span()
    for m in IBAN.finditer(text):
        if mod97(m[1].replace(" ", "")):
            yield "iban", *m.span(1)
    for m in LOCAL_PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 12:
            yield "local_phone", *m.span()


def find_spans(text: str | None) -> list[Span]:
    """Personal data in ``text`` by kind and start, offsets in code points; none in a null or empty text.

    Account, short card and local phone matches inside a stronger match are left out.
    """
    found: list[Span] = []
    taken: list[tuple[int, int]] = []
    for kind, start, end in _candidates(text or ""):
        score = SCORES[kind]
        before = text[max(0, start - CONTEXT_CHARS):start].lower()
        if any(word in before for word in CONTEXT[kind]):
            score += CONTEXT_SCORE
        weak = KINDS.index(kind) >= 4
        if score >= THRESHOLD and not (weak and any(start < e and s < end for s, e in taken)):
            found.append(Span(kind, start, end, round(score, 2)))
            taken.append((start, end))
    return sorted(found, key=lambda s: (KINDS.index(s.kind), s.start))


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                              StructField("end", IntegerType()), StructField("score", DoubleType())]))


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``pii``, the personal data in each whole text."""
    return add_columns(docs, [text], lambda texts: [([s._asdict() for s in find_spans(t)],) for t in texts],
                       [StructField("pii", SPANS)], keep)
