"""Collocations: phrases whose words stand together more often than their parts suggest.

Only the longest windows are counted: each word with the two that follow it, padded where its piece of text
ends. Spark's ROLLUP then adds them up over ever shorter prefixes, which gives the counts of all pairs and
single words, so no shorter phrase is ever listed by itself.

Most windows of three words occur once or twice, and shuffling them all would take many times the size of the
texts. So the hashes of pairs, and then of windows whose pairs are frequent, are counted first: a bit filter of
the frequent ones cuts every window short that certainly occurs too seldom. It changes no count that is returned.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.common import join_groups, parts_of_size, sorted_runs, split_at_spaces, written

#: Bytes of text whose words are counted together in a task before they are shuffled.
PART_BYTES = 2 << 20
#: Parts in which a language's phrases are ranked before the best of each are ranked together.
RANK_PARTS = 64

#: Marks the end of a piece among the words; it can't be part of one.
_END = "."
_ENDS = ".,;:!?\n\x0b\x0c\r"
_BYTES = bytes.maketrans(
    (string.ascii_uppercase + _ENDS + "\t").encode(), (string.ascii_lowercase + _END * len(_ENDS) + " ").encode()
)


class _Words:
    """The words of one language's texts in a row: codes into ``distinct``, and ``ends`` where a piece ends."""

    def __init__(self, texts: pa.Array, lang: str):
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "\n")[0].as_py()
        plain = joined.encode().translate(_BYTES).replace(b".", b" . ") + b" . "
        coded, _ = split_at_spaces(pa.array([plain], pa.large_binary()).cast(pa.large_string()))
        self.distinct = coded.dictionary
        codes = coded.indices.to_numpy()
        self.codes = codes[codes != pc.index(self.distinct, "").as_py()]
        self.ends = self.codes == pc.index(self.distinct, _END).as_py()
        self.seed = xxhash.xxh32_intdigest(lang.encode())

    def leads(self, filters: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of 2 and 3 words from each word on: their hash, and whether they may be frequent.

        A phrase has to stand in one piece and to pass its length's filter and those of its parts; filters that
        are still missing let all pass. Stops after the first missing one.
        """
        words = np.array([xxhash.xxh64_intdigest(w, self.seed) for w in self.distinct.to_pylist()], np.uint64)[self.codes]
        hashes, maybe = words, ~self.ends
        for k, passed in enumerate([*filters, None][:2], 1):
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[k:]
            maybe = maybe[:-1] & maybe[1:]
            if passed is None:
                yield hashes, maybe
                return
            spots = hashes >> np.uint64(64 - (passed.size * 8).bit_length() + 1)
            maybe &= (passed[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8)) & 1 == 1
            yield hashes, maybe


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, _Words]]:
    """The words of ``lang``, ``text`` batches by language, some megabytes of text at a time."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            texts = batch.column(1).filter(pc.equal(langs.indices, code))
            for start, end in parts_of_size(texts, PART_BYTES):
                yield lang, _Words(texts[start:end], lang)


def _frequent(texts: DataFrame, shorter: list[np.ndarray], min_count: int, filter_bits: int) -> np.ndarray:
    """A bit filter, packed, of the hashes of all phrases that occur ``min_count`` times or more.

    They have two words, or one more than the phrases of the last filter in ``shorter``.

    The top bits of a hash are its place in the filter, so each bucket of hashes fills a stretch of its own.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 << min(20, max(8, (size >> 24).bit_length()))
    to_bucket, to_spot = (np.uint64(64 - n.bit_length() + 1) for n in (buckets, filter_bits))
    known = texts.sparkSession.sparkContext.broadcast(shorter)

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _parts(batches):
            *_, (hashes, maybe) = words.leads(known.value)
            found, counts = np.unique(hashes[maybe], return_counts=True)
            found = np.repeat(found, np.minimum(counts, min_count))  # more copies say no more
            used, starts = np.unique(found >> to_bucket, return_index=True)
            packed = [part.tobytes() for part in np.split(found, starts[1:])] if len(found) else []
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int64)), pa.array(packed, pa.binary())], ["bucket", "hashes"])

    def marked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, run in sorted_runs(batches):
            found, counts = np.unique(np.frombuffer(b"".join(run.column(1).to_pylist()), np.uint64), return_counts=True)
            bits = np.zeros(filter_bits // buckets, bool)
            bits[(found[counts >= min_count] >> to_spot) % np.uint64(len(bits))] = True
            filled = np.packbits(bits, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int64()), pa.array([filled], pa.binary())], ["bucket", "hashes"])

    schema = "bucket long, hashes binary"
    dealt = texts.mapInArrow(hashed, schema).repartition("bucket").sortWithinPartitions("bucket")
    packed = np.zeros((buckets, filter_bits // buckets // 8), np.uint8)
    for row in dealt.mapInArrow(marked, schema).toLocalIterator():
        packed[row.bucket] = np.frombuffer(row.hashes, np.uint8)
    return packed.reshape(-1)


def phrase_counts(
    docs: DataFrame, min_count: int = 10, filter_bits: int = 1 << 27, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """How often each phrase of one to three words occurs within the pieces of a language's texts.

    Returns ``lang``, ``first``, ``second`` and ``third`` (null beyond the phrase's end) and ``f`` for every phrase
    with ``f >= min_count``, and a row without words for each language, whose ``f`` counts all its words.
    ``filter_bits``, a power of two from 2^23 on, bounds what is broadcast; a fuller filter cuts fewer windows short
    and changes no count.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    filters: list[np.ndarray] = []
    for _ in range(2):
        filters.append(_frequent(texts, filters, min_count, filter_bits))
    known = docs.sparkSession.sparkContext.broadcast(filters)

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _parts(batches):
            # Lead columns: each word, and the next ones as long as they may be part of a frequent phrase.
            leads = [pa.array(words.codes)]
            for k, (_, maybe) in enumerate(words.leads(known.value), 1):
                following, shown = np.append(words.codes[k:], [0] * k), np.append(maybe, [False] * k)
                leads.append(pa.array(following[: len(words.codes)], mask=~shown[: len(words.codes)]))
            names = ["first", "second", "third"]
            counted = pa.table(leads, names).filter(pa.array(~words.ends)).group_by(names, use_threads=False).aggregate([([], "count_all")])
            columns = [words.distinct.take(counted[c].combine_chunks()).cast(pa.string()) for c in names]
            langs = pa.array([lang], pa.string()).take(pa.array(np.zeros(len(counted), np.int64)))
            yield pa.RecordBatch.from_arrays([langs, *columns, counted["count_all"].combine_chunks()], ["lang", *names, "n"])

    schema = "lang string, first string, second string, third string, n long"
    longest = texts.mapInArrow(windows, schema).groupBy("lang", "first", "second", "third").agg(F.sum("n").alias("n"))
    summed = longest.rollup("lang", "first", "second", "third").agg(F.sum("n").alias("f"), F.grouping_id().alias("level"))
    # A level counts the phrases of its length; shorter windows that were padded to it are whole only one level up.
    whole = "(level = 0 AND third IS NOT NULL) OR (level = 1 AND second IS NOT NULL) OR level = 3"
    return summed.where(f"level = 7 OR (f >= {min_count} AND ({whole}))").drop("level")


def collocations(
    docs: DataFrame,
    min_count: int = 10,
    top: int = 2_000,
    covered_percent: int = 50,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of two and three words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase occurs ``a >= min_count`` times; its parts occur ``l`` and ``r`` times, cut where the score
    ``floor(1000000 a a / (l r))`` is lowest (ties: after fewer words). ``n`` counts the language's words. Phrases
    inside a longer one that makes up ``covered_percent`` of their places are left out. Ties in score go to the larger
    ``a``, then to the phrase that sorts first by bytes.

    A null text counts as empty, a null language as ``und``. Repeated rows count each time. An empty table, or one
    without frequent phrases, gives an empty result.
    """
    phrase = F.concat_ws(" ", "first", "second", "third")
    key = lambda part: F.concat("lang", F.lit("\n"), part)  # no phrase holds a line feed
    counts = written(phrase_counts(docs, min_count, text_col=text_col, lang_col=lang_col), "phrase-counts")
    totals = counts.where("first IS NULL").select("lang", F.col("f").alias("n"))
    counts = counts.where("first IS NOT NULL").withColumn("phrase", phrase)
    total = totals.agg(F.sum("n")).first()[0] or 0

    cut = lambda k, left, right: F.struct(F.lit(k).alias("k"), key(left).alias("left"), key(right).alias("right"))
    after_one = cut(1, F.col("first"), F.concat_ws(" ", "second", "third"))
    after_two = F.when(F.col("third").isNotNull(), cut(2, F.concat_ws(" ", "first", "second"), F.col("third")))
    cuts = counts.where("second IS NOT NULL").select(
        "lang", "phrase", F.col("f").alias("a"), F.inline(F.array_compact(F.array(after_one, after_two)))
    )
    for side, n in (("left", "l"), ("right", "r")):
        cuts = join_groups(cuts, counts.select(key(F.col("phrase")).alias(side), F.col("f").alias(n)), side, n, total)
    exact = {c: F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r")}
    score = F.call_function("div", exact["a"] * exact["a"] * 1_000_000, exact["l"] * exact["r"])
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.array(F.concat_ws(" ", "first", "second"), F.concat_ws(" ", "second", "third"))
    longer = counts.where("third IS NOT NULL").select("lang", F.explode(inner).alias("phrase"), "f")
    longer = longer.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = best.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * covered_percent, F.lit(True))
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    for keys in (["lang", part], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


# What ``collocations`` returns over the table ``documents``, for DuckDB.
COLLOCATIONS_SQL = """
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[.,;:!?\\n\\x0B\\f\\r]')) AS piece
  FROM documents),
words AS (SELECT lang, list_filter(regexp_split_to_array(piece, '[ \\t]+'), lambda w: w <> '') AS w FROM pieces),
phrases AS (
  SELECT lang, w[i : i + k - 1] AS p
  FROM (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM words), range(1, 4) AS s(k) WHERE i + k - 1 <= len(w)),
f AS (SELECT lang, p, count(*)::HUGEINT AS f FROM phrases GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM f WHERE len(p) = 1 GROUP BY lang),
c AS (SELECT lang, p, f AS a FROM f WHERE len(p) > 1 AND f >= 10),
cuts AS (
  SELECT c.lang, c.p, c.a, k, l.f AS l, r.f AS r, (1000000 * c.a * c.a) // (l.f * r.f) AS score
  FROM (SELECT *, unnest(range(1, len(p))) AS k FROM c) c
  JOIN f l ON l.lang = c.lang AND l.p = c.p[1 : k] JOIN f r ON r.lang = c.lang AND r.p = c.p[k + 1 :]),
best AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, p ORDER BY score, k) = 1),
covered AS (
  SELECT lang, p[j : j + 1] AS p, max(a) AS longer FROM c, range(1, 3) AS s(j) WHERE len(p) = 3 GROUP BY ALL),
kept AS (
  SELECT best.*, array_to_string(best.p, ' ') AS phrase FROM best LEFT JOIN covered USING (lang, p)
  WHERE longer IS NULL OR 100 * longer < 50 * a),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank FROM kept)
SELECT lang, rank, phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n, score::BIGINT AS score
FROM ranked JOIN totals USING (lang) WHERE rank <= 2000
"""
