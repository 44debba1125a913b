"""Removal of byte strings that repeat across documents, by suffix sorting.

A string of ``length`` bytes is removed where a document with a smaller id holds it too. Sorting every
suffix of a corpus would move each byte many times, so suffixes are compared only where two documents can
agree: the *anchor* of a string is its 20-byte part with the smallest hash, which depends on the string
alone. Neighbouring strings mostly share an anchor; together they form a *fragment*.

1. Each chunk of documents sends its anchors' hashes, each once, to find those that other chunks have.
2. Fragments around repeated anchors are sent to the anchor's bucket, equal ones of a chunk once; the
   places of the others stay with the chunk. Anchors that very many chunks share are sent string by string
   instead, so no bucket gathers them.
3. Each bucket sorts the suffixes of its differing fragments: a multikey quicksort to a shallow depth,
   then blind tries for the groups that still agree. Equal strings become neighbours, and the smallest id
   among them decides.
4. Each chunk applies the verdict on a fragment to all places where the document repeats it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.common import id_and_text

CHUNK_BYTES = 5 << 20
BUCKET_BYTES = 8 << 20
#: Chunks that share an anchor from which on its fragments are sent string by string.
HOT_CHUNKS = 1_000
BLOCK = 1 << 20
#: Suffixes sorted at a time; an anchor with more is sorted alone.
SORTED = 200_000
#: Bytes that the multikey quicksort looks at before blind tries take over.
SHALLOW = 16

_NO_ID = -(2**63)
#: Repeated strings of a row: the first one's start, and the place after the last one's start.
_RANGE = np.dtype([("row", "<i4"), ("start", "<i4"), ("end", "<i4")])
#: ``times`` copies, end to end from ``start`` on, of the ``strings`` strings from ``source`` on.
_COPIES = np.dtype([("source", "<i4"), ("start", "<i4"), ("strings", "<i4"), ("times", "<i4")])
_FRAGMENT = np.dtype([("doc_id", "<i8"), ("anchor", "<u4"), ("row", "<i4"), ("start", "<i4"), ("size", "<i4")])


def _words(data: np.ndarray, offset: int, n: int) -> np.ndarray:
    """The 8 bytes from each of ``n`` places on, as numbers."""
    return np.ndarray(n, "<u8", data, offset, (1,))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _recurring(block: np.ndarray, first: np.ndarray, last: np.ndarray, anchors: np.ndarray, length: int) -> np.ndarray:
    """Whether each fragment follows an equal one directly, as in a run of one sign."""
    strings = last - first + 1
    same = np.zeros(len(first), bool)
    same[1:] = (np.diff(anchors) == 0) & (np.diff(strings) == 0) & (first[1:] == last[:-1] + 1)
    at = np.flatnonzero(same)
    words = _words(block, 0, len(block) - 7)
    size = strings[at] + length - 1
    for depth in range(0, size.max(initial=0), 8):
        here = first[at] + np.minimum(depth, size - 8)
        same[at] &= words[here] == words[here - strings[at]]
    return same


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the strings that share an anchor, the anchor's hash, and how often they follow in a row.

    ``data`` holds documents end to end, ``ends`` where they end. Strings lie within one document.
    """
    part = max(8, 2 * length // 5)
    inside = np.ones(len(data), bool)
    for end in ends:
        inside[max(0, end - length + 1) : end] = False
    found = []
    for at in range(0, len(data) - length + 1, BLOCK):
        block = np.ascontiguousarray(data[at : at + BLOCK + length - 1])
        n = len(block) - part + 1
        hashes = np.zeros(n, np.uint64)
        for offset in (*range(0, part - 8, 8), part - 8):
            hashes += _words(block, offset, n)
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(31)
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        ranked = (hashes & np.uint64(-(1 << 24) % (1 << 64))) | np.arange(n, dtype=np.uint64)
        anchor = (_window_minimum(ranked, length - part + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
        starts = np.flatnonzero(inside[at : at + len(anchor)])
        if not len(starts):
            continue
        cut = np.flatnonzero((np.diff(anchor[starts]) != 0) | (np.diff(starts) != 1)) + 1
        first, last = starts[np.append(0, cut)], starts[np.append(cut, len(starts)) - 1]
        anchors = hashes[anchor[first]]
        heads = np.flatnonzero(~_recurring(block, first, last, anchors, length))
        found.append((first[heads] + at, last[heads] + at, anchors[heads], np.diff(np.append(heads, len(first)))))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first, last, anchors, times = map(np.concatenate, zip(*found))
    # Anchors have small hashes; multiplying spreads them evenly, so that their top bits can choose a bucket.
    return first, last, anchors * np.uint64(0x9E3779B97F4A7C15), times


def sort_suffixes(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of suffixes by their first ``length`` bytes, and the group of equal ones at each place."""
    # Multikey quicksort with characters of eight bytes, down to the shallow depth.
    words = _words(text, 0, max(0, len(text) - 7))
    keys = [words[starts + depth].byteswap() for depth in range(0, SHALLOW, 8)]
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    group = np.cumsum(new)
    # Blind tries, all groups at a time: a node knows only where its members first differ, and branches there.
    active = np.flatnonzero(_sizes(group)[group] > 1)
    while len(active):
        members, of = starts[order[active]], group[active]
        heads = np.flatnonzero(np.append(True, np.diff(of) != 0))
        head = np.repeat(members[heads], np.diff(np.append(heads, len(of))))
        differs = np.full(len(active), length)
        for depth in range(length - 1, SHALLOW - 1, -1):
            differs[text[members + depth] != text[head + depth]] = depth
        branch = np.minimum.reduceat(differs, heads)
        branch = np.repeat(branch, np.diff(np.append(heads, len(of))))
        open_ = branch < length  # the others are leaves: all their members are equal
        active, of, branch = active[open_], of[open_], branch[open_]
        byte = text[starts[order[active]] + branch].astype(np.int64)
        ranked = np.lexsort((byte, of))
        order[active] = order[active[ranked]]
        apart = np.flatnonzero((np.diff(of) == 0) & (np.diff(byte[ranked]) != 0)) + 1
        new = np.zeros(len(order), bool)
        new[1:] = np.diff(group) != 0
        new[active[apart]] = True
        group = np.cumsum(new)
        active = active[_sizes(group)[group[active]] > 1]
    return order, group


def _sizes(group: np.ndarray) -> np.ndarray:
    return np.bincount(group) if len(group) else np.zeros(0, np.int64)


def _chunk(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Ids, all bytes and ends of a chunk's documents by id and text, and their places in the table."""
    rows = sorted(zip(texts["doc_id"].to_pylist(), (t.as_buffer().to_pybytes() for t in texts["text"]), range(len(texts))))
    ends = np.cumsum([len(t) for _, t, _ in rows])
    return np.array([i for i, _, _ in rows]), np.frombuffer(b"".join(t for _, t, _ in rows), np.uint8), ends, [r for *_, r in rows]


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the places that have it, in order."""
    order = np.argsort(buckets, kind="stable")
    values, first = np.unique(buckets[order], return_index=True)
    yield from zip(values.tolist(), np.split(order, first[1:]) if len(values) else [])


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Returns a row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept`` (binary, the remaining bytes; a cut may fall inside a character). Texts are UTF-8; a null text
    is empty. Strings are judged on the input, never on what is left. Rows that repeat an id are not
    compared with each other; a null id is the smallest. An empty table gives an empty result. ``length``
    must be at least 25.
    """
    texts = id_and_text(docs, id_col, text_col).select(
        F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text")
    )
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (total // BUCKET_BYTES).bit_length())  # 2 ** bits buckets
    chunks = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(total // CHUNK_BYTES + 1)))
    shift = np.uint64(32 - bits)

    def send_anchors(key: tuple, rows: pa.Table) -> pa.Table:
        _, data, ends, _ = _chunk(rows)
        marks = np.unique(anchored_runs(data, ends, length)[2] >> shift)
        out = [(b, key[0].as_py(), marks[at].astype("<u4").tobytes()) for b, at in _by_bucket(marks >> np.uint64(32))]
        return pa.Table.from_pylist([dict(zip(("bucket", "chunk", "anchors"), r)) for r in out], anchor_schema)

    def find_shared(key: tuple, rows: pa.Table) -> pa.Table:
        lists = [np.frombuffer(a, "<u4") for a in rows["anchors"].to_pylist()]
        values, counts = np.unique(np.concatenate(lists), return_counts=True)
        shared, hot = values[counts > 1], values[counts >= HOT_CHUNKS]
        pick = lambda own, some: own[np.isin(own, some, assume_unique=True)].tobytes()
        return pa.Table.from_arrays(
            [rows["bucket"], rows["chunk"], pa.array([pick(a, shared) for a in lists], pa.binary()), pa.array([pick(a, hot) for a in lists], pa.binary())],
            schema=shared_schema,
        )

    def send_fragments(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        ids, data, ends, _ = _chunk(rows)
        first, last, hashes, times = anchored_runs(data, ends, length)
        marks = hashes >> shift
        again = times > 1
        in_a_row = _copies(first[again], last[again] + 1, (last - first)[again] + 1, times[again] - 1)
        known = {c: _marks(answers["bucket"], answers[c]) for c in ("anchors", "hot")}
        values, place, counts = np.unique(marks, return_inverse=True, return_counts=True)
        hot = np.isin(marks, known["hot"])
        wanted = (np.isin(values, known["anchors"]) | (counts > 1))[place] & ~hot
        for_strings = [np.arange(a, b + 1) for a, b in zip(first[hot], last[hot])]
        strings = np.concatenate(for_strings) if for_strings else np.zeros(0, np.int64)
        first, last = np.append(first[wanted], strings), np.append(last[wanted], strings)
        marks = np.append(marks[wanted], np.zeros(len(strings), np.uint64))
        row = np.searchsorted(ends, first, "right")
        begin = np.append(0, ends)[row]

        buffer, seen, sent, gone, pieces, copied, source = data.tobytes(), {}, [], [], [], [], []
        held_by = ids[row].tolist()
        for i, (a, b) in enumerate(zip(first.tolist(), (last + length).tolist())):
            piece = buffer[a:b]
            earlier = seen.setdefault(piece, i)
            if earlier == i:
                sent.append(i)
                pieces.append(piece)
            elif held_by[earlier] < held_by[i]:
                gone.append(i)
            else:
                copied.append(i)
                source.append(earlier)
        single = len(first) - len(strings)
        for j, i in enumerate(sent):
            if i >= single:
                marks[i] = np.uint64(xxhash.xxh64_intdigest(pieces[j])) >> shift
        local = np.zeros(len(gone), _RANGE)
        local["row"], local["start"], local["end"] = row[gone], (first - begin)[gone], (last - begin)[gone] + 1
        copies = np.append(_copies(first[source], first[copied], (last - first)[copied] + 1, 1), in_a_row)
        # What the chunk knows itself goes past the buckets, under a number of its own.
        chunk = key[0].as_py()
        own = {"gone": _merged(local).tobytes(), "copies": copies.tobytes()}
        out = [{"bucket": -1 - chunk, "chunk": chunk, "fragments": b"", "bytes": b"", **own}]
        about = np.zeros(len(sent), _FRAGMENT)
        about["doc_id"], about["row"], about["start"] = ids[row[sent]], row[sent], (first - begin)[sent]
        about["size"], about["anchor"] = (last - first)[sent] + length, marks[sent] & np.uint64(0xFFFFFFFF)
        for bucket, at in _by_bucket(marks[sent] >> np.uint64(32)):
            text = b"".join(map(pieces.__getitem__, at.tolist()))
            out.append({"bucket": bucket, "chunk": chunk, "fragments": about[at].tobytes(), "bytes": text, "gone": b"", "copies": b""})
        return pa.Table.from_pylist(out, fragment_schema)

    def judge(key: tuple, rows: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return rows.select(["chunk", "gone", "copies"])
        per_row = [np.frombuffer(f, _FRAGMENT) for f in rows["fragments"].to_pylist()]
        gone = _repeated(np.concatenate(per_row), b"".join(rows["bytes"].to_pylist()), length)
        of_row = np.searchsorted(np.cumsum([len(f) for f in per_row]), gone[0], "right")
        cuts = np.searchsorted(of_row, np.arange(len(per_row) + 1))
        found = [_merged(gone[1][a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]
        return pa.Table.from_arrays([rows["chunk"], pa.array(found, pa.binary()), rows["copies"]], ["chunk", "gone", "copies"])

    def cut(key: tuple, rows: pa.Table, verdicts: pa.Table) -> pa.Table:
        ids, data, ends, _ = _chunk(rows)
        begins = np.append(0, ends)[:-1]
        gone = np.frombuffer(b"".join(verdicts["gone"].to_pylist()), _RANGE)
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, begins[gone["row"]] + gone["start"], 1)
        np.add.at(change, begins[gone["row"]] + gone["end"], -1)
        repeated = np.cumsum(change) > 0
        # Copies of single fragments come first, as they may head copies in a row.
        for source, start, strings, times in np.frombuffer(b"".join(verdicts["copies"].to_pylist()), _COPIES).tolist():
            for k in np.flatnonzero(repeated[source : source + strings]).tolist():
                repeated[start + k : start + strings * times : strings] = True
        change[:] = 0
        change[np.flatnonzero(repeated[1:] & ~repeated[:-1]) + 1] = 1
        change[0] = repeated[0]
        change[np.flatnonzero(repeated[:-1] & ~repeated[1:]) + length] -= 1
        covered = np.cumsum(change[:-1]) > 0
        out = []
        for doc_id, a, b in zip(ids.tolist(), begins.tolist(), ends.tolist()):
            own = covered[a:b]
            spans = np.count_nonzero(own[1:] & ~own[:-1]) + int(own[:1].any())
            out.append((None if doc_id == _NO_ID else doc_id, b - a, int(own.sum()), spans, data[a:b][~own].tobytes()))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), result_schema)], schema=result_schema)

    long, binary = pa.int64(), pa.binary()
    anchor_schema = pa.schema({"bucket": long, "chunk": long, "anchors": binary})
    shared_schema = pa.schema({"bucket": long, "chunk": long, "anchors": binary, "hot": binary})
    fragment_schema = pa.schema({"bucket": long, "chunk": long, "fragments": binary, "bytes": binary, "gone": binary, "copies": binary})
    result_schema = pa.schema({"doc_id": long, "n_bytes": long, "n_removed": long, "n_spans": long, "kept": binary})

    anchors = chunks.groupBy("chunk").applyInArrow(send_anchors, "bucket long, chunk long, anchors binary")
    shared = anchors.groupBy("bucket").applyInArrow(find_shared, "bucket long, chunk long, anchors binary, hot binary")
    fragments = (
        chunks.groupBy("chunk")
        .cogroup(shared.groupBy("chunk"))
        .applyInArrow(send_fragments, "bucket long, chunk long, fragments binary, bytes binary, gone binary, copies binary")
    )
    verdicts = fragments.groupBy("bucket").applyInArrow(judge, "chunk long, gone binary, copies binary")
    return (
        chunks.groupBy("chunk")
        .cogroup(verdicts.groupBy("chunk"))
        .applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def _marks(buckets: pa.ChunkedArray, lists: pa.ChunkedArray) -> np.ndarray:
    """Bucket and anchor list of each row as the anchors' full marks."""
    parts = [
        np.frombuffer(a, "<u4").astype(np.uint64) | np.uint64(b << 32)
        for b, a in zip(buckets.to_pylist(), lists.to_pylist())
    ]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _copies(source: np.ndarray, start: np.ndarray, strings: np.ndarray, times: np.ndarray | int) -> np.ndarray:
    copies = np.zeros(len(start), _COPIES)
    copies["source"], copies["start"], copies["strings"], copies["times"] = source, start, strings, times
    return copies


def _merged(ranges: np.ndarray) -> np.ndarray:
    """Ranges in order of row and start, with those that follow each other joined."""
    ranges = ranges[np.lexsort((ranges["start"], ranges["row"]))]
    if not len(ranges):
        return ranges
    new = (np.diff(ranges["row"]) != 0) | (ranges["start"][1:] > ranges["end"][:-1])
    heads = np.append(0, np.flatnonzero(new) + 1)
    joined = ranges[heads].copy()
    joined["end"] = np.maximum.reduceat(ranges["end"], heads)
    return joined


def _repeated_runs(
    text: np.ndarray, source: np.ndarray, begins: np.ndarray, counts: np.ndarray, lowest: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that a fragment of a smaller id holds too: fragment, first and last string.

    Each fragment (named by ``source``) has ``counts`` strings from ``begins`` on and the id ``lowest``.
    """
    owner = np.repeat(np.arange(len(source)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    order, group = sort_suffixes(text, begins[owner] + within, length)
    held = lowest[owner]
    least = np.full(len(_sizes(group)), 2**63 - 1)
    np.minimum.at(least, group, held[order])
    repeated = np.zeros(len(owner), bool)
    repeated[order] = held[order] > least[group]
    hits = np.flatnonzero(repeated)
    apart = (np.diff(hits) != 1) | (np.diff(owner[hits]) != 0)
    first = hits[np.append(True, apart)] if len(hits) else hits
    last = hits[np.append(apart, True)] if len(hits) else hits
    return source[owner[first]], within[first], within[last]


def _repeated(fragments: np.ndarray, text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The fragment of each range of strings that a smaller id holds too, and the ranges, in order."""
    ends = np.cumsum(fragments["size"], dtype=np.int64)
    begins = ends - fragments["size"]
    numbers: dict[bytes, int] = {}
    kind = np.array([numbers.setdefault(text[a:b], len(numbers)) for a, b in zip(begins.tolist(), ends.tolist())], np.int64)
    lowest = np.full(len(numbers), 2**63 - 1)
    np.minimum.at(lowest, kind, fragments["doc_id"])
    whole = np.flatnonzero(fragments["doc_id"] > lowest[kind])

    # Of each kind one fragment is sorted, where its anchor has other kinds too. Equal strings share their
    # anchor, so whole anchors are sorted a batch at a time.
    _, one = np.unique(kind, return_index=True)
    one = one[np.argsort(fragments["anchor"][one], kind="stable")]
    anchor = np.cumsum(np.append(0, np.diff(fragments["anchor"][one].astype(np.int64)) != 0)) if len(one) else one
    one, anchor = one[_sizes(anchor)[anchor] > 1], anchor[_sizes(anchor)[anchor] > 1]
    strings = np.cumsum(fragments["size"][one] - length + 1)
    batch = strings[np.searchsorted(anchor, anchor)] // SORTED if len(one) else one
    bytes_of = np.frombuffer(text, np.uint8)
    runs = [
        _repeated_runs(bytes_of, part, begins[part], fragments["size"][part] - length + 1, lowest[kind[part]], length)
        for part in np.split(one, np.flatnonzero(np.diff(batch)) + 1)
    ]
    source, a, b = map(np.concatenate, zip(*runs))

    # Every fragment of the lowest id of its kind takes over its kind's repeated strings.
    runs_of = kind[source]
    holders = np.flatnonzero(fragments["doc_id"] == lowest[kind])
    holders = holders[np.argsort(kind[holders], kind="stable")]
    left, right = (np.searchsorted(kind[holders], runs_of, side) for side in ("left", "right"))
    times = right - left
    run = np.repeat(np.arange(len(runs_of)), times)
    which = holders[np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times) + left[run]]

    source = np.append(whole, which)
    found = np.zeros(len(source), _RANGE)
    found["row"] = fragments["row"][source]
    start = fragments["start"][source]
    found["start"] = start + np.append(np.zeros(len(whole), np.int64), a[run])
    found["end"] = start + np.append(fragments["size"][whole] - length, b[run]) + 1
    ordered = np.argsort(source, kind="stable")
    return source[ordered], found[ordered]
