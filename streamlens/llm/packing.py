"""Packing tokenised texts into training sequences of a fixed length.

Texts are cut into full sequences and one shorter rest. Packing the rests is a cutting-stock problem:
a linear program over patterns of rest lengths, to which a knapsack search adds the pattern that the
current prices call for until none helps. The program sees only the histogram of lengths, so its size
does not depend on the corpus. Its rounded patterns then meet the rests, which are ranked per length.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from streamlens.llm.common import id_and_text, runs, split_at_spaces, written

#: Rest lengths are rounded up to a multiple of this for the linear program.
LENGTH_STEP = 8
#: Most tasks for which the rank offsets are broadcast (at most 256 lengths each).
BROADCAST_TASKS = 2_000

#: Texts tokenised together, and the bytes of words and their ids that a task remembers.
TEXTS = 4_000
CACHED_BYTES = 32_000_000
WORD_END = "</w>"
#: How the tokenizer cuts words: contractions, letters, single digits, other signs.
_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{digits}]|[^{space}{letters}{digits}]+"
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_ANY_WORD = regex.compile(_WORD.format(letters=r"\p{L}", digits=r"\p{N}", space=_SPACE))
#: The same for Latin text. It is composed already, each letter has one lower-case letter, and short classes are fast.
_LATIN = "^[\x01-\u012f]*$"
_LATIN_WORD = _WORD.format(
    letters="a-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u012f", digits="0-9\xb2\xb3\xb9\xbc-\xbe", space="\t-\r \x85\xa0"
)

#: The visible letters that stand for bytes in the vocabulary, where they differ from the bytes' own: the n-th
#: byte without a visible sign is the n-th letter after Latin-1.
_UNSEEN = [*range(33), *range(127, 161), 173]
_BYTE_SIGNS = {byte: 256 + n for n, byte in enumerate(_UNSEEN) if byte != ord(" ")}


class WordTokenizer:
    """Token ids of texts under a lower-casing BPE tokenizer that drops white space and marks word ends.

    Texts are cut at spaces, the distinct strings into words, and each distinct word is encoded once; the ids
    then go back the same way as byte strings. Words go to the tokenizer many at a time; the ids that end a
    word tell them apart.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.tokenizer.normalizer = None  # words are normalised and cut before they get there
        self.tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.kind = np.dtype("<u2" if len(vocabulary) <= 1 << 16 else "<u4")
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._forget()

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        strings, of_text = split_at_spaces(texts)
        words, of_string = split_at_spaces(_spaced(strings.dictionary))
        by_string = runs(self._encoded(words.dictionary).take(words.indices), of_string)
        packed = runs(by_string.take(strings.indices), of_text)
        ends = np.frombuffer(packed.buffers()[1], np.int64) // self.kind.itemsize
        ids = np.frombuffer(packed.buffers()[2] or b"", self.kind)
        return (ids[a:b] for a, b in zip(ends, ends[1:]))

    def _forget(self) -> None:
        self.words, self.packed = pa.array([""]), pa.array([b""], pa.large_binary())

    def _encoded(self, words: pa.Array) -> pa.Array:
        """The packed ids of each word."""
        if self.words.nbytes + self.packed.nbytes > CACHED_BYTES:
            self._forget()
        new = words.filter(pc.invert(pc.is_in(words, value_set=self.words))).to_pylist()
        if new:
            new.sort(key=str.isascii)  # few blocks hold letters that need translating
            ids = np.concatenate([self._encode(" ".join(new[at : at + 200])) for at in range(0, len(new), 200)])
            ends = np.append(0, np.flatnonzero(self.ends_word[ids]) + 1) * self.kind.itemsize
            if len(ends) != len(new) + 1:
                raise ValueError("the tokenizer does not end every word with a word-end token")
            buffers = [None, pa.py_buffer(ends), pa.py_buffer(ids)]
            self.words = pa.concat_arrays([self.words, pa.array(new)])
            self.packed = pa.concat_arrays([self.packed, pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(new), buffers)])
        return self.packed.take(pc.index_in(words, value_set=self.words))

    def _encode(self, text: str) -> np.ndarray:
        if not (text.isascii() and text.isprintable()):
            text = text.encode().decode("latin-1").translate(_BYTE_SIGNS)
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)


def _spaced(strings: pa.Array) -> pa.Array:
    """Each string's words, normalised, with a space between them."""
    lower = pc.utf8_lower(strings)
    several = pc.invert(pc.utf8_is_alpha(lower))
    cut = pc.replace_substring_regex(lower.filter(several), f"({_LATIN_WORD})|[\t-\r\x85\xa0]", r"\1 ")
    spaced = pc.replace_with_mask(lower, several, pc.ascii_rtrim(cut, " "))
    other = pc.invert(pc.match_substring_regex(strings, _LATIN))
    words = [" ".join(_ANY_WORD.findall(_normalised(s))) for s in strings.filter(other).to_pylist()]
    return pc.replace_with_mask(spaced, other, pa.array(words, strings.type))


def _normalised(string: str) -> str:
    """A string composed and lower-cased letter by letter."""
    if not string.isascii():
        string = unicodedata.normalize("NFC", string).replace("\u03a3", "\u03c3")  # no final sigma
    return string.lower()


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The counts per size (ascending) of highest total price that fit the capacity: a knapsack."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fitting = np.searchsorted(sizes, room, "right")
        if fitting:
            totals = prices[:fitting] + best[room - sizes[:fitting]]
            top = int(totals.argmax())
            if totals[top] > best[room] + 1e-12:
                best[room], last[room] = totals[top], top
    counts, room = np.zeros(len(sizes), np.int64), capacity
    while room:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= sizes[last[room]]
    return counts, float(best[capacity])


def cutting_stock(sizes: np.ndarray, demand: np.ndarray, capacity: int, steps: int = 5_000) -> list[tuple[np.ndarray, int]]:
    """Patterns (counts per size) and how often to use each, meeting the demand exactly.

    Solves the linear program by column generation, rounds the uses down and packs what is left,
    a few rests per pattern at most, largest first.
    """
    if not len(sizes):
        return []
    patterns = np.diag(capacity // sizes)  # a column per pattern
    inverse = np.diag(1 / (capacity // sizes))
    for _ in range(steps):
        pattern, value = best_pattern(inverse.sum(0), sizes, capacity)
        if value <= 1 + 1e-7:
            break
        uses, change = inverse @ demand, inverse @ pattern
        ratio = np.where(change > 1e-9, uses / np.maximum(change, 1e-9), np.inf)
        leaves = int(ratio.argmin())
        patterns[:, leaves] = pattern
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
    uses = np.maximum(0, np.floor(np.linalg.solve(patterns.astype(float), demand.astype(float)) + 1e-6)).astype(np.int64)
    while (short := patterns @ uses > demand).any():  # only after numerical error
        uses[(patterns[short] > 0).any(0) & (uses > 0)] -= 1
    plan = [(patterns[:, i], int(n)) for i, n in enumerate(uses) if n]
    left = demand - patterns @ uses
    while left.any():
        counts, room = np.zeros_like(left), capacity
        for i in range(len(sizes) - 1, -1, -1):
            counts[i] = min(left[i], room // sizes[i])
            room -= counts[i] * sizes[i]
        times = int((left[counts > 0] // counts[counts > 0]).min())
        plan.append((counts, times))
        left = left - counts * times
    return plan


@dataclass
class Plan:
    """Where the n-th rest of each length goes: patterns with their first sequence number."""

    sizes: np.ndarray
    patterns: np.ndarray  # a row per pattern, a column per size
    uses: np.ndarray

    def place(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence of each rest, and its place among the sequence's rests, largest first."""
        first = np.cumsum(self.uses) - self.uses
        sequence, slot = np.empty(len(size), np.int64), np.empty(len(size), np.int64)
        for i in np.unique(np.searchsorted(self.sizes, size)):
            of_size = np.flatnonzero(size == self.sizes[i])
            each = self.patterns[:, i]
            reached = np.cumsum(each * self.uses)
            which = np.searchsorted(reached, rank[of_size], "right")
            within = rank[of_size] - (reached - each * self.uses)[which]
            sequence[of_size] = first[which] + within // each[which]
            slot[of_size] = self.patterns[which][:, i + 1 :].sum(1) + within % each[which]
        return sequence, slot


def token_pieces(
    docs: DataFrame, tokenizer_json: str, end_id: int, length: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every text's ids and ``end_id``, cut into pieces of ``length`` and a rest.

    Columns: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids`` (binary, little-endian: 2 bytes
    an id if the vocabulary allows, else 4), ``size`` (length in steps), and ``task`` and ``number``,
    which count the pieces of a size in each task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    names = ["doc_id", "start", "length", "doc_tokens", "ids", "size", "task", "number"]

    def tokenized(batch: pa.RecordBatch, tokenizer: WordTokenizer) -> Iterator[tuple[int, np.ndarray]]:
        for at in range(0, batch.num_rows, TEXTS):
            part = batch.slice(at, TEXTS)
            yield from zip(part.column(0).to_pylist(), tokenizer.ids(part.column(1)))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(shared.value)
        task, numbers = TaskContext.get().partitionId(), {}
        for batch in batches:
            rows, held = [], 0
            for doc_id, ids in tokenized(batch, tokenizer):
                ids = np.append(ids, end_id).astype(tokenizer.kind)
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    size = -(-len(piece) // LENGTH_STEP)
                    number = numbers[size] = numbers.get(size, -1) + 1
                    rows.append((doc_id, start, len(piece), len(ids), piece.tobytes(), size, task, number))
                    held += len(piece)
                if held > 1_000_000:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary, size long, task long, number long"
    return id_and_text(docs, id_col, text_col).mapInArrow(run, schema)


def pack(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int = 1,
    length: int = 2_048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all rows of ``docs`` into sequences of at most ``length`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` (ids of its text before it), ``length``,
    ``doc_tokens``, ``ids``, ``sequence_id`` and ``offset`` (its place in the sequence, gapless from 0).
    A null or empty text is its end id alone. Repeated rows are packed as often as they occur; an empty
    table gives an empty result. ``length`` must be a multiple of 8.
    """
    pieces = written(token_pieces(docs, tokenizer_json, end_id, length, id_col, text_col), "token-pieces")
    capacity = length // LENGTH_STEP
    counts = written(pieces.groupBy("size", "task").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {r["size"]: r.n for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    sizes = np.array(sorted(histogram), np.int64)
    planned = cutting_stock(sizes, np.array([histogram[s] for s in sizes], np.int64), capacity)
    patterns = np.array([p for p, _ in planned], np.int64).reshape(len(planned), len(sizes))
    uses = np.array([n for _, n in planned], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((sizes, patterns, uses))

    @F.pandas_udf("struct<sequence_id: long, slot: long>")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, slot = Plan(*shared.value).place(size.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "slot": slot})

    earlier = F.sum("n").over(Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("size", "task", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    if counts.select("task").distinct().count() <= BROADCAST_TASKS:
        offsets = F.broadcast(offsets)
    placed = pieces.join(offsets, ["size", "task"]).withColumn("at", place("size", F.col("number") + F.col("earlier")))
    columns = ["doc_id", "start", "length", "doc_tokens", "ids", F.col("at.sequence_id").alias("sequence_id")]
    full = placed.where(F.col("size") == capacity).select(*columns, F.lit(0).cast("long").alias("offset"))
    rests = placed.where(F.col("size") < capacity)
    before = Window.partitionBy("at.sequence_id").orderBy("at.slot").rowsBetween(Window.unboundedPreceding, -1)
    return full.unionByName(rests.select(*columns, F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")))
