"""Byte-level byte-pair encoding and decoding.

Each text is cut into words; the ranked merges are folded over the bytes of all distinct words of many texts
at once, and all occurrences of a word share the result. Decoding concatenates the byte strings of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.common import id_and_text, parts_of_size, runs, split_at_spaces

#: Unicode white space, as a character class body; Python's own ``\\s`` has four characters more.
_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Contractions, letters, digits and other signs, each with a leading space if there is one, and white space.
_WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACES}\p{{L}}\p{{N}}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
#: A space inside or at the end of a run of white space, where a text can't be cut.
_INNER_SPACE = f"[{_SPACES}] ([{_SPACES}]|$)"

#: Bytes of texts, or of ids, that are worked on together; they need about thirty times as much memory.
PART = 4_000_000
#: Longer words are merged one by one.
LONG_WORD = 200
NONE = 2**32 - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of each byte string, from lines of a base64 string and a rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


class Merges:
    """The ranked merges as arrays: which two neighbouring ids join, and to which id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces, self.piece_ids = pa.array(ranks, pa.binary()), np.fromiter(ranks.values(), np.int64, len(ranks))
        cuts = ((r, ranks.get(p[:i]), ranks.get(p[i:])) for p, r in ranks.items() for i in range(1, len(p)))
        joins = np.array([(a << 32 | b, r) for r, a, b in cuts if a is not None and b is not None], np.int64).reshape(-1, 2)
        self.pairs, self.joined = joins[joins[:, 0].argsort()].T.copy()
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        self.of_bytes = self.join(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256))

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id, which is also the rank, of each pair joined, or NONE."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.joined[at], NONE)

    def ids(self, words: pa.Array) -> pa.Array:
        """The packed ids of each word: join the neighbours of lowest rank, leftmost first, until none can be joined."""
        words = words.cast(pa.large_binary())
        whole = pc.index_in(words.cast(pa.binary()), value_set=self.pieces)
        known = np.flatnonzero(whole.is_valid())
        long = np.flatnonzero(pc.and_(whole.is_null(), pc.greater(pc.binary_length(words), LONG_WORD)))
        other = np.setdiff1d(np.arange(len(words)), np.append(known, long), assume_unique=True)
        found = [(known, self.piece_ids[whole.drop_null().to_numpy()])]
        for i in long.tolist():
            ids = _merge_long_word(words[i].as_py(), self.ranks)
            found.append((np.full(len(ids), i), np.array(ids)))
        found += [(other[word], ids) for word, ids in self._folded(words.take(pa.array(other)))]
        word, ids = map(np.concatenate, zip(*found))
        ends = np.append(0, np.bincount(word, minlength=len(words)).cumsum()) * 4
        packed = ids[word.argsort(kind="stable")].astype("<u4")
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(packed)])

    def _folded(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge once in every word at a time; yield the words' numbers and ids as words are finished."""
        data = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
        word = np.repeat(np.arange(len(words)), pc.binary_length(words).to_numpy())
        ids = self.byte_ids[data]
        rank = np.append(self.of_bytes[data[:-1].astype(np.int64) * 256 + data[1:]], NONE)[: len(ids)]
        rank[:-1][word[1:] != word[:-1]] = NONE
        while len(ids):
            starts = np.append(0, np.flatnonzero(word[1:] != word[:-1]) + 1)
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids)))
            keep = lowest < NONE
            yield word[~keep], ids[~keep]
            at = np.flatnonzero((rank == lowest) & keep)
            at = at[np.diff(word[at], prepend=-1) != 0]  # the leftmost in each word
            ids[at] = rank[at]
            rank[at] = rank[at + 1]  # the end of a word stays one
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            word, ids, rank = word[keep], ids[keep], rank[keep]
            for left in (at[at > 0] - 1, at[at < len(ids) - 1]):
                left = left[word[left] == word[left + 1]]
                rank[left] = self.join(ids[left], ids[left + 1])


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for words of any length: candidate joins wait in a heap, parts in a linked list."""
    from heapq import heapify, heappop, heappush

    end = dict(zip(range(len(word)), range(1, len(word) + 1)))  # start of a part -> its end
    before = {i: i - 1 for i in end}
    joins = [(ranks[word[i : i + 2]], i, i + 2) for i in range(len(word) - 1) if word[i : i + 2] in ranks]
    heapify(joins)
    while joins:
        _, i, stop = heappop(joins)
        middle = end.get(i)
        if middle is None or end.get(middle) != stop:
            continue  # one of the two parts has been joined since
        end[i] = stop
        del end[middle]
        if stop < len(word):
            before[stop] = i
        for a, b in ((before[i], stop), (i, end.get(stop))):
            if a >= 0 and b and word[a:b] in ranks:
                heappush(joins, (ranks[word[a:b]], a, b))
    return [ranks[word[i:j]] for i, j in sorted(end.items())]


def _cut_and_encode(strings: pa.Array, merges: Merges) -> pa.Array:
    """The packed ids of each string."""
    cut = [[s] if s[s[:1] == " " :].isalpha() else _WORD.findall(s) for s in strings.to_pylist()]
    words = pa.array(chain.from_iterable(cut), pa.string()).dictionary_encode()
    offsets = np.append(0, np.fromiter(map(len, cut), np.int64, len(cut)).cumsum())
    return runs(merges.ids(words.dictionary).take(words.indices), offsets)


def encode_texts(texts: pa.Array, merges: Merges) -> pa.Array:
    """The ids of each text as little-endian unsigned 32-bit numbers.

    Texts are cut before each space, and distinct strings encoded once. Where white space would be cut that
    belongs together, the text stays whole.
    """
    whole = pc.match_substring_regex(texts, _INNER_SPACE)
    strings, of_text = split_at_spaces(texts.filter(pc.invert(whole)))
    codes, first = strings.indices.to_numpy().astype(np.int64), of_text[:-1]
    without_space = strings.dictionary.take(pa.array(codes[first]))
    codes[first] = len(strings.dictionary) + np.arange(len(first))
    with_space = pc.binary_join_element_wise("", strings.dictionary, " ")
    by_string = _cut_and_encode(pa.concat_arrays([with_space, without_space]), merges)
    encoded = pa.concat_arrays([runs(by_string.take(pa.array(codes)), of_text), _cut_and_encode(texts.filter(whole), merges)])
    return encoded.take(pa.array(np.argsort(np.argsort(whole, kind="stable"))))


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (binary: little-endian unsigned 32-bit) for each row of ``docs``.

    A null or empty text has no ids. Rows are independent: repeated rows repeat, an empty table gives
    an empty result. No string has a special meaning.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = Merges(shared.value)
        for batch in batches:
            for start, end in parts_of_size(batch.column(1), PART):
                part = batch.slice(start, end - start)
                ids = encode_texts(part.column(1), merges).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, ids binary")


def _decoded(packed: pa.Array, pieces: pa.Array) -> pa.Array:
    """The byte string of each row's ids."""
    ids = np.frombuffer(b"".join(packed.drop_null().to_pylist()), "<u4")
    ends = np.append(0, pc.fill_null(pc.binary_length(packed), 0).to_numpy().cumsum(dtype=np.int64) // 4)
    texts = runs(pieces.take(pa.array(ids)).cast(pa.large_binary()), ends).cast(pa.binary())
    return pc.if_else(packed.is_valid(), texts, None)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``text_bytes``: the byte strings of its ``ids``, concatenated. Null ids give null."""
    pieces = [b""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    @F.arrow_udf("binary")
    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = pa.array(shared.value, pa.binary())
        for batch in batches:
            texts = [_decoded(batch.slice(start, end - start), known) for start, end in parts_of_size(batch, PART)]
            yield pa.concat_arrays([pa.array([], pa.binary()), *texts])

    return encoded.withColumn("text_bytes", join("ids"))
