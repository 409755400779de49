"""Find nearest neighbours by cosine with balanced posting lists.

Centroids are fitted on a bounded sample of the vectors.  Every vector goes to the list of
its nearest centroid, and also to others that are nearly as near, so that vectors at a
border are found from both sides.  The centroids nearest to a vector are searched in a
neighbour graph held in memory.  A query reads the lists whose centroid is at most a given
ratio farther than its nearest one, and more if those hold too few vectors.  Scores are exact, from the original vectors.

Equal vectors are stored once, with the smallest ids that a result can need.  Long lists
are cut into blocks, each with all queries of the list, so no task gets a whole list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.text_statistics import let

SAMPLE = 50_000  # vectors that centroids are fitted on, at most
LISTS = 1_000  # centroids, at most
_LINKS = 24
_BLOCK = 20_000


def _fit(sample: np.ndarray, lists: int, seed: int = 7) -> np.ndarray:
    """Centroids of length 1 by k-means; an overfull one gives up its place next to an empty one."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(8):
        nearest = np.concatenate([np.argmax(part @ centroids.T, axis=1) for part in np.array_split(sample, len(sample) // 5000 + 1)])
        counts = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        small = np.flatnonzero(counts < 0.2 * len(sample) / lists)
        crowded = np.argsort(-counts)[: len(small)]
        sums[small] = sums[crowded] + 0.05 * np.linalg.norm(sums[crowded], axis=1, keepdims=True) * rng.standard_normal(sums[small].shape)
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def _graph(centroids: np.ndarray) -> np.ndarray:
    """Each centroid's nearest others, and a few random ones that join distant parts."""
    near = np.argsort(-(centroids @ centroids.T), axis=1)[:, : _LINKS + 1]
    return np.hstack([near, np.random.default_rng(1).integers(0, len(centroids), (len(centroids), 4))])


def _walk(vectors: np.ndarray, centroids: np.ndarray, graph: np.ndarray, keep: int, steps: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` best centroids of each vector and their cosines, walking the graph for all at once."""
    start = np.arange(0, len(centroids), max(1, len(centroids) // 32))
    rows = np.arange(len(vectors))[:, None]
    found = start[np.argsort(-(vectors @ centroids[start].T), axis=1)[:, :4]]
    for _ in range(steps):
        near = np.sort(np.hstack([found, graph[found[:, :4]].reshape(len(vectors), -1)]), axis=1)
        cosine = np.einsum("nd,nkd->nk", vectors, centroids[near])
        cosine[:, 1:][near[:, 1:] == near[:, :-1]] = -np.inf
        best = np.argsort(-cosine, axis=1)[:, :keep]
        found = near[rows, best]
    return found, cosine[rows, best]


def _lists(
    pdf: pd.DataFrame, centroids: np.ndarray, graph: np.ndarray, keep: int, ratio: float, sizes: np.ndarray | None = None, least: int = 0
) -> pd.DataFrame:
    """One row for each vector and list whose centroid is within ``ratio`` of the nearest distance.

    With the ``sizes`` of all lists, the next nearest are added until they hold ``least`` vectors.
    """
    out = []
    for at in range(0, len(pdf), 1000):
        part = pdf.iloc[at : at + 1000]
        found, cosine = _walk(np.stack(part["unit"].to_numpy()), centroids, graph, min(keep, len(centroids)))
        distance = np.sqrt(np.maximum(2 - 2 * cosine, 0))
        near = np.isfinite(distance) & (distance <= ratio * distance[:, :1] + 1e-9)
        if sizes is not None:
            held = np.cumsum(np.where(np.isfinite(distance), sizes[found], 0), axis=1)
            near[:, 1:] |= np.isfinite(distance[:, 1:]) & (held[:, :-1] < least)
            for i in np.flatnonzero(held[:, -1] < least):  # too few in all lists that the walk found
                order = np.argsort(-(centroids @ part["unit"].iloc[i]))
                order = order[: np.searchsorted(np.cumsum(sizes[order]), least) + 1]
                out.append(part.iloc[np.full(len(order), i)].assign(list=order, nearest=False))
                near[i] &= ~np.isin(found[i], order)
        row, column = np.nonzero(near)
        out.append(part.iloc[row].assign(list=found[row, column], nearest=column == 0))
    return pd.concat(out) if out else pdf.assign(list=0, nearest=False)


def search(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` nearest of ``vectors`` (vec_id, embedding) to each that meets ``is_query``.

    Columns: query_id, rank (from 1), vec_id, score (cosine in double precision); ties
    go to the smaller vec_id and a vector isn't its own neighbour.  NULL or zero vectors
    and those with a NULL or non-finite component take no part.  All vectors have one length.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    length = let(numbers, lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x)))
    valid = vectors.select("vec_id", numbers.alias("vector"), length.alias("length"), is_query.alias("query")).filter(~bad & (F.col("length") > 0))
    valid = valid.select("vec_id", "vector", "query", F.transform("vector", lambda x: x / F.col("length")).alias("unit")).checkpoint()

    # Equal vectors are one entry with the k + 1 smallest ids.
    order = Window.partitionBy("vector").orderBy("vec_id")
    kept = valid.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= k + 1)
    stored = kept.groupBy("vector").agg(F.first("unit").alias("unit"), F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint()
    n = stored.count()
    spark = vectors.sparkSession
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = stored.select("unit").orderBy(F.xxhash64("unit")).limit(SAMPLE).toPandas()["unit"]
    sample = np.stack(sample.to_numpy())
    centroids = _fit(sample, int(min(LISTS, max(1, len(sample) ** 0.5))))
    index = spark.sparkContext.broadcast((centroids, _graph(centroids)))

    def listed(keep: int, ratio: float, *enough):
        def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                yield _lists(part, *index.value, keep, ratio, *enough)

        return run

    entries = stored.mapInPandas(listed(4, 1.2), "vector array<double>, unit array<double>, ids array<long>, list long, nearest boolean")
    entries = entries.drop("unit").checkpoint()
    sizes = np.zeros(len(centroids), int)  # each vector counts in its nearest list only
    for row in entries.filter("nearest").groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    blocks = entries.groupBy("list").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    entries = entries.join(blocks, "list").select("list", F.pmod(F.xxhash64("ids"), "blocks"), "vector", "ids").toDF("list", "block", "vector", "ids")
    asked = valid.filter("query").select("vec_id", "vector", "unit").mapInPandas(
        listed(64, 1.7, sizes, k + 1), "vec_id long, vector array<double>, unit array<double>, list long, nearest boolean"
    )
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    asked = asked.join(blocks, "list").select("list", every, "vec_id", "vector").toDF("list", "block", "vec_id", "vector")

    def nearest(queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or items.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        q, v = np.stack(queries["vector"].to_numpy()), np.stack(items["vector"].to_numpy())
        lengths, ids, out = np.linalg.norm(v, axis=1), items["ids"].to_numpy(), []
        for query, vector in zip(queries["vec_id"], q):
            cosine = v @ vector / (lengths * np.linalg.norm(vector))
            most = min(k + 1, len(cosine))
            least = np.partition(cosine, -most)[-most]
            for i in np.flatnonzero(cosine >= least - 1e-12):
                score = float(np.dot(v[i], vector) / (np.linalg.norm(v[i]) * np.linalg.norm(vector)))
                out += [(query, other, score) for other in ids[i] if other != query]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    keys = ["list", "block"]
    found = asked.groupBy(*keys).cogroup(entries.groupBy(*keys)).applyInPandas(nearest, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
