"""Fuzzy search for short licence notices.

A notice that occurs with at most k edits contains at least one of its k + 1 parts unchanged
(pigeonhole). Exact search for these parts finds candidate places fast; the ``regex`` library's
bounded-error matching then verifies the edits there and reports the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.common import id_and_text

#: Licence label, notice in plain lower-case words, and the edits (letters) it may differ by.
NOTICES = (
    ("gpl", "gnu general public license", 2),
    ("apache", "apache license", 1),
    ("cc-by", "cc by", 0),
    ("mit", "mit license", 0),
    ("agpl", "gnu affero general public license", 2),
    ("lgpl", "gnu lesser general public license", 2),
    ("mpl", "mozilla public license", 2),
    ("cc-by", "creative commons attribution", 2),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    ("bsd", "redistribution and use in source and binary forms with or without modification", 6),
    ("apache", "you may not use this file except in compliance with the license", 5),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", 6),
)
MATCH_TYPE = (
    "struct<n_words: long, matches: array<struct<label: string, notice: string, first_word: long, n_words: long, edits: int>>>"
)

# Keeps 0-9, a-z and all non-ASCII bytes, lower-cases A-Z and turns the rest into spaces.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def _search_plan(notice: bytes, edits: int) -> tuple[list[tuple[int, bytes]], regex.Pattern]:
    """The notice's parts with their offsets, and its bounded-error pattern between spaces."""
    cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
    parts = [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]
    return parts, regex.compile(rb"(?<= )(?:" + regex.escape(notice) + rb"){e<=%d}(?= )" % edits, regex.BESTMATCH)


_PLANS = {notice: _search_plan(notice.encode(), edits) for _, notice, edits in NOTICES if edits}


def _places(words: bytes, needle: bytes) -> Iterator[int]:
    at = words.find(needle)
    while at >= 0:
        yield at
        at = words.find(needle, at + 1)


@lru_cache(1 << 16)
def _closest(notice: str, window: bytes) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best inexact place of a notice in a short stretch of words."""
    found = _PLANS[notice][1].search(window)
    return (sum(found.fuzzy_counts), *found.span()) if found else None


def _notice_spans(words: bytes, notice: str, edits: int) -> list[tuple[int, int, int]]:
    """(start, end, edits) of each place of a notice in words joined and edged by single spaces.

    Places of one notice don't overlap, unless they are exact: those with fewer edits come first, then the leftmost.
    """
    exact = [at + 1 for at in _places(words, f" {notice} ".encode())]
    spans = [(at, at + len(notice), 0) for at in exact]
    if not edits:
        return spans
    taken = bytearray(len(words))
    for start, end, _ in spans:
        taken[start:end] = b"\1" * (end - start)
    near = set()
    for begin in {at - offset for offset, part in _PLANS[notice][0] for at in _places(words, part)}.difference(exact):
        first = max(0, begin - edits - 1)
        if found := _closest(notice, words[first : begin + len(notice) + edits + 1]):
            near.add((found[0], first + found[1], first + found[2]))
    for n, start, end in sorted(near):
        if taken.find(1, start, end) < 0:
            taken[start:end] = b"\1" * (end - start)
            spans.append((start, end, n))
    return spans


def find_notices(text: str) -> tuple[int, list[tuple[str, str, int, int, int]]]:
    """The number of words, and (label, notice, first word, words, edits) of each notice found."""
    split = text.encode().translate(_WORD_BYTES).split()
    words = b" " + b" ".join(split) + b" "
    spans = [(label, notice, *span) for label, notice, edits in NOTICES for span in _notice_spans(words, notice, edits)]
    if not spans:
        return len(split), []
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    first, last = (np.searchsorted(spaces, [s[i] for s in spans]).tolist() for i in (2, 3))
    found = [(label, notice, a - 1, b - a + 1, n) for (label, notice, _, _, n), a, b in zip(spans, first, last)]
    return len(split), sorted(found, key=lambda f: (f[2], f[0], f[1]))


def _notices_of(texts: pd.Series) -> pd.DataFrame:
    names = ("label", "notice", "first_word", "n_words", "edits")
    found = [find_notices(t) for t in texts]
    return pd.DataFrame(
        {"n_words": [n for n, _ in found], "matches": [[dict(zip(names, m)) for m in ms] for _, ms in found]}
    )


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``matches`` (label, notice, first_word, n_words, edits) per row.

    Words are runs of ASCII letters and digits and non-ASCII characters, lower-cased in A-Z and
    counted from 0. All exact places of a notice are reported; an inexact one only where it
    overlaps no exact place of the same notice. A null or empty text has no words and no matches.
    Rows are independent, so repeated rows repeat and an empty table gives an empty result.
    """
    found = id_and_text(docs, id_col, text_col).select("doc_id", F.pandas_udf(_notices_of, MATCH_TYPE)("text").alias("found"))
    return found.select("doc_id", "found.n_words", "found.matches")
