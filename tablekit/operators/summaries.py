"""Grouped summaries: counts and means per key, yearly rollups, rankings, shares, top-k.

Each takes a DataFrame and column names, so it applies to any fact table.
Aggregations are planned as partial (map-side) plus final hash aggregates, so
a hot key -- one zip holding a tenth of all trips, say -- is collapsed to one
row per input partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.columns import calendar_year


def count_rows(df: DataFrame) -> DataFrame:
    """One row, ``n``: the number of rows of ``df`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    count_name: str,
    mean_name: str,
    decimals: int | None = None,
) -> DataFrame:
    """Per distinct ``keys`` (NULL is a group): row count and mean of non-NULL ``measure``.

    With ``decimals`` the mean is rounded half away from zero; the mean is
    rounded, never the single values.
    """
    mean: Column = F.avg(measure)
    if decimals is not None:
        mean = F.round(mean, decimals)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), mean.alias(mean_name)
    )


def yearly_summary(
    df: DataFrame,
    time_col: str,
    key: str,
    measure: str,
    year_name: str = "trip_year",
    key_name: str | None = None,
    count_name: str = "total_trips",
    mean_name: str = "avg_distance",
) -> DataFrame:
    """Count and mean of ``measure`` per calendar year of ``time_col`` and ``key``.

    NULL years and NULL keys are groups of their own.  Ordered by year, then
    key, ascending with NULLs first.
    """
    key_name = key_name or key
    framed = df.select(
        calendar_year(time_col).alias(year_name),
        F.col(key).alias(key_name),
        F.col(measure).alias("_measure"),
    )
    return summarize(framed, [year_name, key_name], "_measure", count_name, mean_name).orderBy(
        F.asc_nulls_first(year_name), F.asc_nulls_first(key_name)
    )


def ranked_summary(
    df: DataFrame,
    key: str,
    measure: str,
    key_name: str | None = None,
    count_name: str = "trips",
    mean_name: str = "avg_dist",
    decimals: int | None = 2,
    k: int | None = None,
) -> DataFrame:
    """Groups of ``key`` ranked busiest first, ties by key ascending with NULL first.

    ``k`` keeps only the first ``k`` groups (planned as a top-k, not a full sort).
    """
    key_name = key_name or key
    framed = df.select(F.col(key).alias(key_name), F.col(measure).alias("_measure"))
    ranked = summarize(framed, [key_name], "_measure", count_name, mean_name, decimals).orderBy(
        F.desc(count_name), F.asc_nulls_first(key_name)
    )
    return ranked.limit(k) if k is not None else ranked


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1 without ties.

    Spark plans the rank filter as a per-partition group limit ahead of the
    shuffle, so only up to ``k`` rows per group and partition move.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(window)).filter(
        F.col(rank_name) <= k
    )


def share_within(
    df: DataFrame, group_cols: Sequence[str], count_col: str, share_name: str = "share"
) -> DataFrame:
    """Add ``count_col`` divided by its total over rows with equal ``group_cols``.

    Totals come from a partially aggregated ``groupBy`` joined back on the
    group columns, so no task ever holds a whole group, however many rows it
    has.  Both sides are keyed by one struct of the group columns, whose
    equality matches NULL parts, so the join reuses the totals' shuffle.
    """
    keyed = df.withColumn("_group_key", F.struct(*group_cols))
    totals = keyed.groupBy("_group_key").agg(F.sum(count_col).alias("_group_total"))
    return keyed.join(totals, "_group_key").select(
        *[keyed[c] for c in df.columns], (F.col(count_col) / F.col("_group_total")).alias(share_name)
    )
