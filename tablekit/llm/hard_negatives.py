"""Mine hard negatives: items of other labels that score nearly as high as a positive.

Scores are exact integer inner products of anchors with all items.  Anchors and items are
dealt into blocks, and each pair of blocks is one piece of work, cut into tiles that are
multiplied by Strassen's method.  The best of each tile go into small heaps, which are
merged within a piece and then across pieces.  The first pass finds each anchor's
positives, the second what lies in the window below each positive.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ANCHORS, _ITEMS = 2_000, 10_000  # in a block, about
_TILE = 2_048  # items
_LEAF = 32
_NONE = np.iinfo(np.int64).min  # below every score


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two int64 matrices, with seven products of halves instead of eight."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= _LEAF:
        largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * inner
        if largest < 2**53:  # then sums of doubles are exact too, and faster
            return (a.astype(float) @ b.astype(float)).astype(np.int64)
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    m1 = product(a11 + a22, b11 + b22)
    m2 = product(a21 + a22, b11)
    m3 = product(a11, b12 - b22)
    m4 = product(a22, b21 - b11)
    m5 = product(a11 + a12, b22)
    m6 = product(a21 - a11, b11 + b12)
    m7 = product(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j] = m1 + m4 - m5 + m7
    out[:i, j:] = m3 + m5
    out[i:, :j] = m2 + m4
    out[i:, j:] = m1 - m2 + m3 + m6
    return out[:rows, :columns]


class Heaps:
    """For each of several rows, the ``size`` best (score, id) seen so far, best first.

    Higher scores are better; of equal ones, smaller ids.  Ids must arrive in ascending order.
    """

    def __init__(self, rows: int, size: int):
        self.scores = np.full((rows, size), _NONE)
        self.ids = np.zeros((rows, size), np.int64)

    def push(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a tile of scores; ``_NONE`` marks what doesn't count."""
        size, rows = self.scores.shape[1], np.flatnonzero(scores.max(axis=1, initial=_NONE) > self.scores[:, -1])
        scores = np.hstack([self.scores[rows], scores[rows]])
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        every = np.arange(len(rows))
        for k in range(size):
            best = scores.argmax(axis=1)  # the first of equal ones, so the smallest id
            self.scores[rows, k], self.ids[rows, k] = scores[every, best], ids[every, best]
            scores[every, best] = _NONE

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row numbers, scores and ids of all that is held."""
        row, column = np.nonzero(self.scores != _NONE)
        return row, self.scores[row, column], self.ids[row, column]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def _tiles(anchors: pd.DataFrame, items: pd.DataFrame):
    """Scores, same-label marks and ids of the items tile by tile, ids ascending."""
    items = items.sort_values("vec_id", ignore_index=True)
    vectors = _matrix(anchors["vector"])
    for at in range(0, len(items), _TILE):
        tile = items.iloc[at : at + _TILE]
        same = anchors["label"].to_numpy()[:, None] == tile["label"].to_numpy()
        yield product(vectors, _matrix(tile["vector"]).T), same, tile["vec_id"].to_numpy()


def _positives(k: int):
    def run(anchors: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        heaps, own = Heaps(len(anchors), k), anchors["vec_id"].to_numpy()
        if len(anchors) and len(items):
            for scores, same, ids in _tiles(anchors, items):
                heaps.push(np.where(same & (own[:, None] != ids), scores, _NONE), ids)
        row, score, other = heaps.found()
        return pd.DataFrame({"anchor_id": own[row], "positive_id": other, "positive_score": score})

    return run


def _negatives(k: int, percent: int):
    def run(anchors: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        """``anchors`` has the arrays positive_ids and positive_scores."""
        n = anchors["positive_ids"].str.len().to_numpy(np.int64)
        row = np.repeat(np.arange(len(n)), n)
        place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        top = np.concatenate([*anchors["positive_scores"], np.zeros(0)]).astype(np.int64)
        low = -((-percent * top) // 100)
        heaps = Heaps(len(row), k)
        if len(anchors) and len(items):
            for scores, same, ids in _tiles(anchors, items):
                scores[same] = _NONE
                for turn in range(n.max(initial=0)):  # the first positives of all anchors, then the second, ...
                    at = np.flatnonzero(place == turn)
                    part = scores[row[at]]
                    inside = (part >= low[at, None]) & (part <= top[at, None])
                    some = Heaps(0, k)
                    some.scores, some.ids = heaps.scores[at], heaps.ids[at]
                    some.push(np.where(inside, part, _NONE), ids)
                    heaps.scores[at], heaps.ids[at] = some.scores, some.ids
        at, score, other = heaps.found()
        positive = np.concatenate([*anchors["positive_ids"], np.zeros(0)]).astype(np.int64)
        columns = [anchors["vec_id"].to_numpy()[row[at]], positive[at], other, top[at], score]
        return pd.DataFrame(dict(zip(["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"], columns)))

    return run


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Return anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and embedding; anchors are those that meet ``is_anchor``.
    Components are scaled by 256 and rounded down; scores must fit into 64 bits.  An anchor's
    positives are the ``positives`` best other items of its label.  The negatives of a
    positive are the ``negatives`` best items of other labels that score at least
    ``percent`` % of it, and no more than it.  Of equal scores, the smaller vec_id is better.
    rank counts a positive's negatives from 1.

    Items without a label or vector take no part, nor do those with a NULL or non-finite
    component.  Equal rows count once.  An anchor without positives, or a positive without
    negatives, gives no rows; so does an empty table.  All vectors have one length.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = vectors.filter(F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad)
    valid = valid.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.transform(numbers, lambda x: F.floor(256 * x)).alias("vector"), is_anchor.alias("_anchor"))
    valid = valid.distinct().checkpoint()
    counts = valid.agg(F.count("*"), F.count_if("_anchor")).first()
    item_blocks, anchor_blocks = (int(n // most + 1) for n, most in zip(counts, (_ITEMS, _ANCHORS)))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        rows = rows.toDF(*rows.columns)  # with columns of its own, as both sides come from one table
        return rows.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1)))})

    items = dealt(valid.drop("_anchor"), "_items", item_blocks, "_anchors", anchor_blocks).groupBy("_anchors", "_items")
    anchors = valid.filter("_anchor").drop("_anchor")

    def compared(rows: DataFrame, run, schema: str) -> DataFrame:
        return dealt(rows, "_anchors", anchor_blocks, "_items", item_blocks).groupBy("_anchors", "_items").cogroup(items).applyInPandas(run, schema)

    def best(found: DataFrame, keys: list[str], score: str, ident: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), ident)
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    near = compared(anchors, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = best(near, ["anchor_id"], "positive_score", "positive_id", positives)
    held = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("_held"))
    held = held.select("vec_id", F.col("_held.positive_id").alias("positive_ids"), F.col("_held.positive_score").alias("positive_scores")).checkpoint()
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = compared(anchors.join(held, "vec_id"), _negatives(negatives, percent), schema)
    ranked = best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
