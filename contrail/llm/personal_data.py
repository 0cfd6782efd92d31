"""Personal data in texts: e-mail and IP addresses, card, phone and bank account numbers.

Patterns propose spans and validators confirm them: digit counts, the Luhn
sum for cards, the remainder modulo 97 for bank accounts (IBAN). Words near a
span that name its kind raise its score. Every pattern takes time in
proportion to the text, whatever it holds. NULL and empty texts have no spans.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban")
SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"

# Share of confirmed spans of a kind that can be expected to be real, before looking at the context.
_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9}
_NAMED_SCORE = 0.1
_CONTEXT_CHARS = 40
# Words that name a kind of data, in English, German, French and Spanish.
_CONTEXT = {
    "email": re.compile(r"mail|contact|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|adresse|host|server|serveur|servidor", re.I),
    "card": re.compile(r"card|karte|carte|tarjeta|visa|credit|kredit", re.I),
    "phone": re.compile(r"phone|tel|fax|call|mobil|anruf|appel|llam", re.I),
    "iban": re.compile(r"iban|account|konto|compte|cuenta|bank|banque|banco", re.I),
}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Runs of the characters that IP, card and phone numbers consist of.
_NUMERIC = re.compile(r"[+0-9][0-9 ().+-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
# Characters of an IBAN by country.
_IBAN_LENGTHS = {
    entry[:2]: int(entry[2:])
    for entry in (
        "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
        "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 "
        "LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 "
        "PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30"
    ).split()
}
_NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an IBAN's check digits fit."""
    compact = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str):
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def _numbers(text: str):
    for run in _NUMERIC.finditer(text):
        if run.end() - run.start() < 7:
            continue
        part, offset = run.group(), run.start()
        for m in _IP.finditer(part):
            if all(len(n.lstrip("0")) <= 3 and int(n[-3:]) <= 255 for n in m.group().split(".")):
                yield "ip", offset + m.start(), offset + m.end()
        for m in _CARD.finditer(part):
            digits = _NOT_DIGIT.sub("", m.group())
            if 14 <= len(digits) <= 19 and luhn(digits):
                yield "card", offset + m.start(), offset + m.end()
        for m in _PHONE.finditer(part):
            if 10 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
                yield "phone", offset + m.start(), offset + m.end()


def _account(groups: str) -> str | None:
    """The IBAN that a span begins with: words or numbers after a spaced one look like more groups of it."""
    length = _IBAN_LENGTHS.get(groups[:2])
    spans = [groups]
    while " " in spans[-1]:
        spans.append(spans[-1].rpartition(" ")[0])
    for span in spans:
        size = len(span.replace(" ", ""))
        if (size == length or length is None and size >= min(_IBAN_LENGTHS.values())) and mod_97(span):
            return span
    return groups if mod_97(groups) else None


def _accounts(text: str):
    m = _IBAN.search(text)
    while m:
        start = m.start()
        account = None if text[start - 1 : start].isalnum() else _account(m.group())
        if account:
            yield "iban", start, start + len(account)
        # What only looked like a part of this span can begin an account of its own.
        m = _IBAN.search(text, start + len(account or m.group()[:2]))


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (exclusive, in code points) and score of each span, in order."""
    if not text:
        return []
    found = [*_emails(text), *_numbers(text), *_accounts(text)]
    spans = []
    for kind, start, end in sorted(found, key=lambda s: (s[1], KINDS.index(s[0]))):
        near = text[max(0, start - _CONTEXT_CHARS) : start] + " " + text[end : end + _CONTEXT_CHARS]
        spans.append((kind, start, end, _SCORE[kind] + _NAMED_SCORE * bool(_CONTEXT[kind].search(near))))
    return spans


def personal_data(text: Column) -> Column:
    """The spans of a text column, as an array of (kind, start, end, score)."""

    def run(batch: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "score")
        return pd.Series([[dict(zip(names, span)) for span in find_spans(text)] for text in batch], dtype=object)

    run.__annotations__ = {"batch": pd.Series, "return": pd.Series}
    return F.pandas_udf(run, SPANS)(text)
