"""Document fingerprints that tell how much of a text changed: invertible Bloom lookup sketches.

Every paragraph is hashed into three cells, one in each third of a small table, by exclusive or. Two
versions' tables subtract: shared paragraphs cancel out, and what is left is peeled. A cell that holds a
single paragraph passes its checksum and gives the paragraph's digest, which is then taken out of its other
cells, freeing more. Where peeling gets stuck the table was too small: the paragraphs are sketched again over
two tables, chosen by the next bit of their digests. So the work grows with what changed, not with the text.
All of it is Spark SQL functions over arrays within a row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cells in each third of a table, a power of two.
THIRD = 4
#: How often tables are split: by the digest bits from 28 on, below those that choose cells.
SPLITS = 30

_CHECK = (1 << 28) - 1


def _check(digest: Column) -> Column:
    return F.xxhash64(F.shiftrightunsigned(digest, 28)).bitwiseAND(_CHECK)


def paragraph_digests(text: Column) -> Column:
    """Digests of the distinct lines of a text that aren't empty: 36 bits of hash, 28 of checksum.

    A null or empty text has none.
    """
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda p: p != "")
    hashes = F.transform(lines, lambda p: F.xxhash64(p).bitwiseAND(~_CHECK))
    return F.array_distinct(F.transform(hashes, lambda h: h.bitwiseOR(_check(h))))


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _cell_bits(cell: int) -> tuple[int, int]:
    """The digest bits that choose a cell in this cell's third, and their value for this cell."""
    third, place = divmod(cell, THIRD)
    shift = 28 + SPLITS + 2 * third
    signed = lambda bits: bits - (1 << 64) if bits >> 63 else bits
    return signed((THIRD - 1) << shift), signed(place << shift)


def _cells(digests: Column) -> Column:
    """A table of the digests."""
    return _take_out(None, digests)


def _take_out(cells: Column | None, digests: Column) -> Column:
    """The cells, empty if None, with the digests added or, if they are in, removed."""

    def changed(cell: int) -> Column:
        bits, value = _cell_bits(cell)
        own = F.filter(digests, lambda d: d.bitwiseAND(bits) == value)
        return F.aggregate(own, F.lit(0).cast("long") if cells is None else cells[cell], _xor)

    return F.array(*map(changed, range(3 * THIRD)))


def _peeled(cells: Column) -> Column:
    """How many digests a subtracted table holds, or null if peeling gets stuck."""

    def peel(state: Column, _: Column) -> Column:
        pure = F.array_distinct(
            F.filter(state["cells"], lambda c: (c != 0) & (c.bitwiseAND(_CHECK) == _check(c)))
        )
        return F.when(state["done"], state).otherwise(
            _bind(
                pure,
                lambda found: F.struct(
                    _take_out(state["cells"], found).alias("cells"),
                    (state["n"] + F.size(found)).alias("n"),
                    (F.size(found) == 0).alias("done"),
                ),
            )
        )

    start = F.struct(cells.alias("cells"), F.lit(0).alias("n"), F.lit(False).alias("done"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(3 * THIRD)),
        start,
        peel,
        lambda end: F.when(~F.exists(end["cells"], lambda c: c != 0), end["n"]),
    )


def fingerprint(digests: Column) -> Column:
    """A text's sketch as a string: its paragraph count and the cells of one table, in hexadecimal."""
    return F.concat_ws("-", F.size(digests), F.array_join(F.transform(_cells(digests), lambda c: F.lpad(F.hex(c), 16, "0")), ""))


def compared(old: Column, new: Column) -> Column:
    """``n``, how many paragraphs only one of two versions has, recovered from their subtracted sketches.

    Also ``tables``, how many tables that took: one if the fingerprints' own were large enough.
    """

    def attempt(part: Column) -> Column:
        subtracted = F.zip_with(_cells(part["old"]), _cells(part["new"]), _xor)
        return _bind(subtracted, _peeled)

    def halves(part: Column, split: Column) -> Column:
        def half(value: int) -> Column:
            own = lambda d: F.call_function("shiftrightunsigned", d, split).bitwiseAND(1) == value
            return F.struct(F.filter(part["old"], own).alias("old"), F.filter(part["new"], own).alias("new"))

        return F.array(half(0), half(1))

    def step(state: Column, split: Column) -> Column:
        tried = F.transform(state["parts"], lambda p: F.struct(p["old"], p["new"], attempt(p).alias("n")))
        return F.when(F.size(state["parts"]) == 0, state).otherwise(
            _bind(
                tried,
                lambda parts: F.struct(
                    F.flatten(
                        F.transform(F.filter(parts, lambda p: p["n"].isNull()), lambda p: halves(p, split))
                    ).alias("parts"),
                    F.aggregate(parts, state["n"], lambda n, p: n + F.coalesce(p["n"], F.lit(0))).alias("n"),
                    (state["tables"] + F.size(parts)).alias("tables"),
                ),
            )
        )

    def total(end: Column) -> Column:
        """With the paragraphs of tables that all splits left stuck, compared one by one."""
        exact = lambda p: F.size(F.array_except(p["old"], p["new"])) + F.size(F.array_except(p["new"], p["old"]))
        return F.struct(F.aggregate(end["parts"], end["n"], lambda n, p: n + exact(p)).alias("n"), end["tables"].alias("tables"))

    whole = F.array(F.struct(old.alias("old"), new.alias("new")))
    start = F.struct(whole.alias("parts"), F.lit(0).alias("n"), F.lit(0).alias("tables"))
    return F.aggregate(F.sequence(F.lit(28), F.lit(27 + SPLITS)), start, step, total)


def likeness(old: Column, new: Column) -> Column:
    """From 0 (no shared paragraph) to 1 (the same ones); two texts without paragraphs are alike."""
    both = F.size(old) + F.size(new)
    return F.when(both == 0, F.lit(1.0)).otherwise(1 - compared(old, new)["n"] / both)
