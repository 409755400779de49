"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles.

Each aggregate keeps a fixed-size sketch per group and input split, so memory does
not grow with the rows scanned.  Sketches are merged in two steps: first in
``MERGERS`` parts per group, then those.  So no task has to merge the sketches of
all splits, which on a large table would be hundreds of thousands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MERGERS = 1024


def in_two_steps(df: DataFrame, keys: Sequence[str], sketches: Sequence[Column], merged: Sequence[Column]) -> DataFrame:
    """Aggregate ``df`` by ``keys`` into ``sketches`` per part, and those into ``merged``."""
    parts = df.withColumn("_part", F.spark_partition_id() % MERGERS).groupBy(*keys, "_part").agg(*sketches)
    return parts.groupBy(*keys).agg(*merged)


def lg_config_k_for(relative_error: float) -> int:
    """Smallest HLL register exponent whose standard error is under a sixth of the bound.

    The standard error of an HLL sketch with 2**lg registers is about
    1.04 / sqrt(2**lg); keeping it at a sixth of the allowed error makes a
    miss a six-sigma event.
    """
    lg = 4
    while 1.04 / (2 ** lg) ** 0.5 > relative_error / 6 and lg < 21:
        lg += 1
    return lg


def distinct_sketch(c: str | Column, relative_error: float) -> Column:
    """Sketch of the distinct non-NULL values; duplicates never change it."""
    return F.hll_sketch_agg(c, lg_config_k_for(relative_error))


def approx_distinct(sketch: str) -> Column:
    """Estimated number of distinct values in all of a group's sketches; small ones are exact."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def heavy_hitters(
    df: DataFrame, item: str, k: int, max_items_tracked: int = 65_536
) -> DataFrame:
    """Approximate ``k`` most frequent non-NULL values of ``item`` and their counts.

    Each frequent-items sketch has ``max_items_tracked`` counters;
    a count is off by at most about 3.5 / max_items_tracked of the rows.
    Returns ``item`` and ``count`` ordered by count descending, then item.
    """
    tracked = F.lit(max_items_tracked)
    merged = in_two_steps(
        df.withColumn("_all", F.lit(0)),  # grouped, as sketches can't be merged where there are none
        ["_all"],
        [F.call_function("approx_top_k_accumulate", F.col(item), tracked).alias("sketch")],
        [F.call_function("approx_top_k_combine", F.col("sketch"), tracked).alias("sketch")],
    )
    top = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k))
    return (
        merged.select(F.explode(top).alias("entry"))
        .select(F.col("entry.item").alias(item), F.col("entry.count").alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_first(item))
    )


def quantile_sketch(c: str | Column, rank_error: float) -> Column:
    """Sketch of the values of ``c`` that tells ranks within ``rank_error`` of their number.

    The error is about 2.3 / k**0.9 for a sketch of size k; aiming at a sixth of the
    allowed one leaves room for chance and merging.
    """
    size = int((6 * 2.3 / rank_error) ** (1 / 0.9)) + 1
    return F.kll_sketch_agg_double(c, min(max(size, 8), 65_535))


def approx_quantiles(sketch: str, probabilities: Sequence[float]) -> Column:
    """Values present in the data at the given ranks; fails on a sketch without values."""
    return F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit(float(p)) for p in probabilities]))
