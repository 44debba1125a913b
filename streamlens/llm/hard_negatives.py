"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

For each anchor vector the closest rows of its own label are its positives; rows of other labels that score
a little below a positive are that positive's hard negatives. Rows are dealt into blocks, and every block keeps
one list of its rows per dimension, sorted by value. An anchor reads these lists from the end that its sign
prefers, scores each row it meets, and stops once no unread row can score enough to matter.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.common import written

#: Rows that one task searches, and anchors that it searches for.
BLOCK_ROWS = 4_096
BLOCK_ANCHORS = 1_024

#: Components are scaled by this and rounded down; integer scores don't depend on the order of additions.
SCALE = 256
#: Largest scaled component, so that scores of up to 500 dimensions stay exact in 64-bit floats.
MAX_COMPONENT = 1 << 22


class SortedLists:
    """A block of rows with its rows sorted by value in every dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, 0)

    def best(
        self, anchor: np.ndarray, allowed: np.ndarray, windows: Sequence[tuple[float, float]], k: int, ids: np.ndarray
    ) -> tuple[list[np.ndarray], int]:
        """The ``k`` best allowed rows of each window of scores (ends included), ties by smaller id.

        Also returns how many rows were scored. Reading doubles its depth at each step. It stops when the
        threshold, the most that an unread row can score, is below every window's k-th score or its lower end.
        """
        n = len(self.vectors)
        dims = np.flatnonzero(anchor)
        rising = anchor[dims] < 0  # small values first where the anchor is negative
        scores = np.full(n, -np.inf)
        depth, seen, threshold = 0, np.zeros(n, bool), np.inf
        while True:
            ahead = min(n, max(16, 2 * depth)) if len(dims) else n
            places = np.arange(depth, ahead)[:, None]
            met = self.order[np.where(rising, places, n - 1 - places), dims] if len(dims) else np.arange(n)
            new = np.zeros(n, bool)
            new[met.ravel()] = True
            new &= ~seen
            seen |= new
            found = np.flatnonzero(new & allowed)
            scores[found] = self.vectors[found] @ anchor
            depth = ahead
            if depth < n:
                threshold = anchor[dims] @ self.values[np.where(rising, depth, n - 1 - depth), dims]
            picked = [self._first(scores, low, high, k, ids) for low, high in windows]
            if depth == n or all(
                low > high or threshold < low or (len(rows) == k and threshold < scores[rows[-1]])
                for rows, (low, high) in zip(picked, windows)
            ):
                return picked, int(seen.sum())

    @staticmethod
    def _first(scores: np.ndarray, low: float, high: float, k: int, ids: np.ndarray) -> np.ndarray:
        rows = np.flatnonzero((scores >= low) & (scores <= high) & (scores > -np.inf))
        if len(rows) > k:
            rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
        return rows[np.lexsort((ids[rows], -scores[rows]))][:k]


def _vectors(table: pa.Table, width: int) -> np.ndarray:
    """The ``vector`` column as a matrix; short vectors end in zeros."""
    out = np.zeros((len(table), width))
    lists = table["vector"].combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def scaled(vector: Column) -> Column:
    """A vector's components times ``SCALE``, rounded down, within ``MAX_COMPONENT``; null if one isn't finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(MAX_COMPONENT))), F.lit(float(-MAX_COMPONENT))))
    return F.when(finite, F.transform(vector, lambda x: whole(x).cast("double")))


def _blocks(rows: DataFrame, size: int) -> tuple[Column, int]:
    """A block number of about ``size`` rows by a hash of the id, and the number of blocks."""
    n = rows.count() // size + 1
    return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"), n


def _search(rows: DataFrame, anchors: DataFrame, width: int, same_label: bool, k: int) -> DataFrame:
    """``anchor_id``, ``window``, ``id`` and ``score`` of each block's ``k`` best rows per anchor and window."""
    row_block, n_rows = _blocks(rows, BLOCK_ROWS)
    anchor_block, n_anchors = _blocks(anchors, BLOCK_ANCHORS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("r", row_block).withColumn("a", every(n_anchors))
    right = anchors.withColumn("a", anchor_block).withColumn("r", every(n_rows))
    right = right.toDF(*right.columns)  # anchors are rows too; columns of their own tell the sides apart

    def run(block: pa.Table, asking: pa.Table) -> pa.Table:
        out: dict[str, list[np.ndarray]] = {"anchor_id": [], "window": [], "id": [], "score": []}
        if len(block) and len(asking):
            lists, ids, labels = SortedLists(_vectors(block, width)), block["id"].to_numpy(), block["label"].to_numpy()
            asked = zip(asking["id"].to_pylist(), asking["label"].to_pylist(), _vectors(asking, width), asking["windows"].to_pylist())
            for anchor_id, label, vector, windows in asked:
                allowed = (labels == label) & (ids != anchor_id) if same_label else labels != label
                picked, _ = lists.best(vector, allowed, [(w["low"], w["high"]) for w in windows], k, ids)
                for at, found in enumerate(picked):
                    out["anchor_id"].append(np.full(len(found), anchor_id))
                    out["window"].append(np.full(len(found), at))
                    out["id"].append(ids[found])
                    out["score"].append(lists.vectors[found] @ vector)
        return pa.table({c: pa.array(np.concatenate(v or [[]]).astype(np.int64)) for c, v in out.items()})

    found = left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(run, "anchor_id long, window long, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Scores are inner products of the scaled vectors; higher ones come first, ties by smaller id. Each anchor has
    its best ``positives`` other rows of the same label, and each of these the best ``negatives`` rows of other
    labels that score from ``low_percent`` to ``high_percent`` of the positive's score. ``is_anchor`` is a
    condition on the columns of ``vectors``.

    Rows with a null id, label or vector, or a component that isn't finite, take no part. Of rows that repeat an id
    the one with the smallest label and then vector counts. Shorter vectors end in zeros, and components beyond
    16,384 count as that. An empty table gives an empty result.
    """
    usable = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        scaled(F.col(vector_col)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    ).where("id is not null and label is not null and vector is not null")
    once = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*")
    rows = written(once, "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    asking, rows = rows.where("asks").drop("asks"), rows.drop("asks")

    window = lambda low, high: F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))
    everything = F.array(window(F.lit(float("-inf")), F.lit(float("inf"))))
    near = written(_search(rows, asking.withColumn("windows", everything), width, True, positives), "positives")

    # Whole scores from low to high percent of the positive's, rounded inwards; none if that is negative.
    low, high = F.col("score") * low_percent, F.col("score") * high_percent
    low, high = (low + F.pmod(-low, F.lit(100))) / 100, (high - F.pmod(high, F.lit(100))) / 100
    listed = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", window(low, high).alias("w")))).alias("all"))
    windows = listed.select(F.col("anchor_id").alias("id"), F.transform("all", lambda p: p["w"]).alias("windows"))
    far = _search(rows, asking.join(windows, "id"), width, False, negatives)
    pairs = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(pairs, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
