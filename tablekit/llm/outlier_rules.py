"""Reject documents whose form is far from that of their language and source.

Each document is a point of five transformed statistics.  For every language and
source the minimum-covariance-determinant method estimates centre and spread from the
three quarters of its documents that lie closest together, so junk can't pull the
estimate towards itself.  Documents beyond a Mahalanobis distance are rejected.

The subset is found by concentration steps: measure distances, keep the nearest three
quarters, estimate again; no step raises the determinant.  Languages start from their
medians.  Sources start from their language's estimate, which also counts as
``PRIOR_DOCS`` documents of theirs, so that a source with few documents gets sound
limits.  Only grouped sums, quantiles and joins with one row per group are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.text_statistics import with_statistics

# Least spread of each statistic: smaller differences never count as unusual.
LEAST_SPREAD = {"word_length": 0.05, "symbols": 0.01, "dup_lines": 0.2, "repeats": 0.2, "capitals": 0.02}
PRIOR_DOCS = 20
STEPS = 3

_NAMES = list(LEAST_SPREAD)
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i + 1)]
_SHARE = 0.75
# Variances of the nearest three quarters of a 5-dimensional normal distribution, times this, are those of all.
_CONSISTENCY = 1.41
# Chi-squared with 5 degrees of freedom: one clean document in 10,000 lies beyond.
_LIMIT = 25.74


def _points(stats: DataFrame) -> DataFrame:
    """Add the transformed statistics x0, x1, ... and the keys of both kinds of group."""

    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    values = [
        F.log(F.greatest(share("word_chars", "n_words"), F.lit(1.0))),
        share("n_symbols", "word_chars"),
        share("n_dup_lines", "n_lines"),
        share("n_repeat_words", "n_words"),
        share("n_capitals", "word_chars"),
    ]
    keys = {"_language": F.struct("lang"), "_group": F.struct("lang", "source")}
    return stats.withColumns({f"x{i}": v for i, v in enumerate(values)} | keys)


def _with_factor(estimates: DataFrame) -> DataFrame:
    """Add the Cholesky factor l_ij of the covariance c_ij, least spreads included."""
    for i, j in _PAIRS:
        rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        least = LEAST_SPREAD[_NAMES[i]] ** 2
        entry = F.sqrt(F.greatest(rest + least, F.lit(least))) if i == j else rest / F.col(f"l{j}{j}")
        estimates = estimates.withColumn(f"l{i}{j}", entry)
    return estimates.checkpoint()


def _with_distance(points: DataFrame, estimates: DataFrame, key: str) -> DataFrame:
    """Add the squared Mahalanobis distance of each point from its group's centre."""
    factors = estimates.select(F.col(key).alias("_key"), *[f"m{i}" for i in range(len(_NAMES))], *[f"l{i}{j}" for i, j in _PAIRS])
    joined = points.join(factors, F.col(key) == F.col("_key"), "left")
    for i in range(len(_NAMES)):
        rest = F.col(f"x{i}") - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * F.col(f"_z{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"_z{i}", rest / F.col(f"l{i}{i}"))
    distance = sum((F.col(f"_z{i}") * F.col(f"_z{i}") for i in range(len(_NAMES))), F.lit(0.0))
    return joined.select(*points.columns, distance.alias("distance"))


def _concentrate(points: DataFrame, estimates: DataFrame, key: str, prior: DataFrame | None) -> DataFrame:
    """One concentration step: estimate again from the nearest three quarters of each group."""
    measured = _with_distance(points, estimates, key)
    near = measured.groupBy(F.col(key).alias("_near")).agg(F.percentile_approx("distance", _SHARE, 1000).alias("_most"))
    subset = measured.join(near, F.col(key) == F.col("_near")).filter("distance <= _most")
    means = [F.avg(f"x{i}").alias(f"m{i}") for i in range(len(_NAMES))]
    spreads = [(F.covar_pop(f"x{i}", f"x{j}") * _CONSISTENCY).alias(f"c{i}{j}") for i, j in _PAIRS]
    found = subset.groupBy(key).agg(F.count("*").alias("_n"), *means, *spreads)
    if prior is None:
        return _with_factor(found)
    names = [f"m{i}" for i in range(len(_NAMES))] + [f"c{i}{j}" for i, j in _PAIRS]
    known = prior.select(F.col("_language").alias("_of"), *[F.col(n).alias(f"_prior_{n}") for n in names])
    both = found.join(known, F.struct(F.col(f"{key}.lang")) == F.col("_of"))
    blended = {n: (F.col(n) * F.col("_n") + F.col(f"_prior_{n}") * PRIOR_DOCS) / (F.col("_n") + PRIOR_DOCS) for n in names}
    return _with_factor(both.withColumns(blended).select(key, *names))


def estimate(stats: DataFrame) -> DataFrame:
    """Centre and spread of each language and source, from documents with the counts of ``with_statistics``."""
    points = _points(stats)
    medians = [F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in range(len(_NAMES))]
    languages = _with_factor(points.groupBy("_language").agg(*medians, *[F.lit(0.0).alias(f"c{i}{j}") for i, j in _PAIRS]))
    for _ in range(STEPS):
        languages = _concentrate(points, languages, "_language", None)
    groups = points.select("_group").distinct()
    sources = groups.join(languages, F.struct("_group.lang") == F.col("_language")).drop("_language").checkpoint()
    for _ in range(STEPS):
        sources = _concentrate(points, sources, "_group", languages)
    return sources


def verdicts(docs: DataFrame, base_failed: Column) -> DataFrame:
    """Judge ``docs`` (doc_id, text, lang, source): the counts of ``with_statistics`` and a verdict each.

    ``base_failed`` is a condition on the counts: documents that meet it are rejected
    and take no part in the estimates.  ``kept`` tells whether a document passes both
    the condition and the outlier limit on its ``distance``.  Each text is read once.

    NULL languages and sources are groups like others.  A NULL or empty text has zero
    counts.  Repeated rows are judged each.  An empty table gives no rows.
    """
    counted = with_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text")
    counted = counted.withColumn("base_failed", base_failed).checkpoint()
    measured = _with_distance(_points(counted), estimate(counted.filter("not base_failed")), "_group")
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= _LIMIT, F.lit(False))
    return measured.withColumn("kept", kept).drop("_language", "_group", *[f"x{i}" for i in range(len(_NAMES))])
