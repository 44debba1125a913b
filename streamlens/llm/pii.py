"""Personal data in texts: patterns propose spans, checksums confirm them, context weighs them.

Patterns propose e-mail addresses, IP addresses, payment cards, phone numbers, bank account
numbers (IBAN) and US social security numbers. Cards must pass the Luhn check and IBANs the
mod-97 check. Words near a span that name its kind raise its score. A social security number has
no checksum, so it counts only next to such a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.common import id_and_text

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match of these starts a run of digits, so looking back once per digit keeps long runs linear.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_HEAD = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_DIGIT = re.compile("[0-9]")

#: Country codes by the length of their IBANs without spaces.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO FK GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_of_length(length: int) -> re.Pattern:
    groups, rest = divmod(length - 4, 4)
    tail = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
    return re.compile(f"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{tail}")


_IBAN_OF = {country: _iban_of_length(n) for n, countries in IBAN_COUNTRIES.items() for country in countries.split()}

#: Score of a span before its context is read, and the words that raise it.
BASE_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.8, "ssn": 0.3}
CONTEXT_WORDS = {
    "email": ("mail", "contact", "write to"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "bank", "account"),
    "ssn": ("ssn", "social security"),
}
_CONTEXT = {k: re.compile(r"\b(?:" + "|".join(w) + r")", re.IGNORECASE) for k, w in CONTEXT_WORDS.items()}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.2
MIN_SCORE = 0.5


def luhn_valid(digits: str) -> bool:
    """Whether a string of digits passes the Luhn check of payment cards."""
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def mod97_valid(account: str) -> bool:
    """Whether an IBAN without spaces leaves 1 modulo 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, "@" and a dotted domain, found from each "@"."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Valid IBANs, each as long as its country prescribes, whatever follows it.

    A code without a known length takes all groups up to the next other character.
    """
    head = _IBAN_HEAD.search(text)
    while head:
        found = _IBAN_OF.get(head[0][:2], _IBAN).match(text, head.start())
        valid = found and mod97_valid(found[0].replace(" ", ""))
        if valid:
            yield found.span()
        head = _IBAN_HEAD.search(text, found.end() if valid else head.end())


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that match a kind's pattern and pass its checks."""
    for start, end in _emails(text):
        yield "email", start, end
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m.groups()):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn_valid(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield "phone", *m.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for m in _SSN.finditer(text):
        yield "ssn", *m.span()


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """All spans as (kind, start, end, score), by start and then kind; offsets in code points."""
    spans = []
    for kind, start, end in _proposed(text):
        near = text[max(0, start - CONTEXT_CHARS) : start] + "\n" + text[end : end + CONTEXT_CHARS]
        score = BASE_SCORE[kind] + CONTEXT_BONUS * bool(_CONTEXT[kind].search(near))
        if score >= MIN_SCORE:
            spans.append((kind, start, end, round(score, 2)))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _spans_of(texts: pd.Series) -> pd.Series:
    names = ("kind", "start", "end", "score")
    return pd.Series([[dict(zip(names, s)) for s in find_spans(t)] for t in texts])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``pii``, an array of (kind, start, end, score), for each row of ``docs``.

    A null or empty text has no spans. Rows are independent: repeated ids or texts give repeated
    rows, an empty table an empty result.
    """
    return id_and_text(docs, id_col, text_col).select("doc_id", F.pandas_udf(_spans_of, SPANS_TYPE)("text").alias("pii"))


def redact_text(text: str) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans merge under the first."""
    out, done = [], 0
    for kind, start, end, _ in find_spans(text):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def redacted(text: Column) -> Column:
    """A text column with its personal data replaced by placeholders; null stays null."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(redact_text, na_action="ignore")

    return redact(text)
