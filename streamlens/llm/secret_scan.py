"""Secrets in texts: known shapes, and strings that look random to a pair of character models.

Passwords and tokens that are assigned to a name, access keys and long hexadecimal strings are found by
their shape. Other secrets have no fixed shape, but they look random: two Markov models give the
probability of each character after the one before it, one learned from secrets and one from ordinary
identifiers. A string is reported if the first model explains it much better than the second.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.common import id_and_text

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"

_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_MIN_VALUE = 6

#: What a string without a known shape needs before the models judge it.
_UNKNOWN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_DIGIT, _LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
#: Log-likelihood ratio from which it is reported: secrets are rarer than one string in 100,000.
MIN_RATIO = 12.0

CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
#: A string's edge and all other characters share the last code.
_EDGE = len(CHARACTERS)
_CODES = np.full(256, _EDGE, np.int64)
_CODES[np.frombuffer(CHARACTERS.encode(), np.uint8)] = np.arange(_EDGE)
_WIDTH = _EDGE + 1

_IDENTIFIER = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")


def _assigned(text: str) -> Iterator[re.Match]:
    return (m for m in _ASSIGN.finditer(text) if len(m[2]) >= _MIN_VALUE)


def _mixed(string: str) -> bool:
    return bool(_DIGIT.search(string) and _LETTER.search(string))


def label_by_shape(text: str) -> tuple[list[str], list[str]]:
    """The secrets of a text that have a known shape, letters and digits, and its other strings of 8 characters or more."""
    shaped = [m[2] for m in _assigned(text) if len(m[2]) >= 16] + _ACCESS.findall(text) + _HEX.findall(text)
    secrets = set(filter(_mixed, shaped))
    return sorted(secrets), [s for s in _IDENTIFIER.findall(text) if s not in secrets]


def count_transitions(strings: list[str]) -> np.ndarray:
    """How often each character follows each other one, edges included; one number per pair of codes."""
    if not strings:
        return np.zeros(_WIDTH**2, np.int64)
    codes = _CODES[np.frombuffer(("\n" + "\n".join(strings) + "\n").encode(), np.uint8)]
    return np.bincount(codes[:-1] * _WIDTH + codes[1:], minlength=_WIDTH**2)


def log_ratios(secrets: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """What each pair of characters adds to the log-likelihood ratio, from both classes' counts.

    Half of the random model is uniform, so secrets over an alphabet that was never seen count as random too.
    """
    secrets, ordinary = (c.reshape(_WIDTH, _WIDTH).astype(float) for c in (secrets, ordinary))

    def chance(counts: np.ndarray) -> np.ndarray:
        """Of each character after each other one; what was seldom seen leans on how common the character is."""
        common = (counts.sum(0) + 0.5) / (counts.sum(0) + 0.5).sum()
        return (counts + 4 * common) / (counts.sum(1, keepdims=True) + 4)

    return np.log(0.5 * chance(secrets) + 0.5 / _WIDTH) - np.log(chance(ordinary))


def train(
    docs: DataFrame,
    labelled: Callable[[str], tuple[list[str], list[str]]] = label_by_shape,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> np.ndarray:
    """The models' log ratios, learned from all labelled strings in ``docs``.

    ``labelled`` gives the secrets and the ordinary strings of a text. Only the counts of character pairs leave
    the tasks. Null texts and an empty table add nothing; without any strings both models are uniform.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _WIDTH**2), np.int64)
        for batch in batches:
            for of_class, strings in zip(counts, zip(*(labelled(text.as_py()) for text in batch.column(0)))):
                of_class += count_transitions(list(chain.from_iterable(strings)))
        kind, pair = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(kind), pa.array(pair), pa.array(counts[kind, pair])], ["kind", "pair", "n"]
        )

    counted = id_and_text(docs, id_col, text_col).select("text").mapInArrow(run, "kind long, pair long, n long")
    totals = np.zeros((2, _WIDTH**2))
    for row in counted.groupBy("kind", "pair").agg(F.sum("n").alias("n")).collect():
        totals[row.kind, row.pair] = row.n
    return log_ratios(*totals)


def ratio(string: str, ratios: np.ndarray) -> float:
    """The log-likelihood ratio of a string: above 0 if it looks more like a secret than like an identifier."""
    codes = _CODES[np.frombuffer(string.encode(), np.uint8)]
    return float(ratios.reshape(-1)[codes[:-1] * _WIDTH + codes[1:]].sum())


def find_secrets(text: str, ratios: np.ndarray) -> list[tuple[str, int, int, float]]:
    """All spans as (kind, start, end, log-likelihood ratio), by start and then kind; offsets in code points."""
    spans = [("assign", *m.span(), ratio(m[2], ratios)) for m in _assigned(text)]
    spans += [("access", *m.span(), ratio(m[0], ratios)) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span(), ratio(m[0], ratios)) for m in _HEX.finditer(text)]
    spans.sort(key=lambda s: s[1])
    starts, reach = [s[1] for s in spans], list(accumulate((s[2] for s in spans), max))
    for m in _UNKNOWN.finditer(text):
        before = bisect_left(starts, m.end())
        free = not before or reach[before - 1] <= m.start()
        if free and _mixed(m[0]) and (r := ratio(m[0], ratios)) >= MIN_RATIO:
            spans.append(("random", *m.span(), r))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets(docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end, score), for each row of ``docs``.

    Spans of one kind don't overlap; ``random`` ones overlap no other. ``score`` is the log-likelihood ratio. A
    null or empty text has no spans. Rows are independent: repeated ids or texts give repeated rows, an empty
    table an empty result.
    """
    names = ("kind", "start", "end", "score")

    @F.pandas_udf(SPANS_TYPE)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, s)) for s in find_secrets(t, ratios)] for t in texts])

    return id_and_text(docs, id_col, text_col).select("doc_id", spans("text").alias("secrets"))
