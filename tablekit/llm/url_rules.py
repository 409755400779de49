"""Allow or block web addresses by a list of host and path rules.

An address is spelled out as expressions: an ending of its host, from a dot on, followed
by the beginning of its path.  A rule fits if it equals one of them.  Both sides are
hashed.  They are joined on the first digits of the hash, which keeps the keys of long
rule lists short, and a pair counts only if the full digests agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_KEY_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty for NULL or without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, _ADDRESS, part), F.lit("")) for part in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _keyed(digest: Column) -> list[Column]:
    return [F.left(digest, F.lit(_KEY_DIGITS)).alias("_key"), digest.alias("_digest")]


def _expressions(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The endings of ``host`` with the beginnings of ``path``, of the given (labels, characters)."""
    spelled = [
        F.when((labels <= _labels(host)) & (n <= F.length(path)), F.concat(F.substring_index(host, ".", -labels), F.left(path, F.lit(n))))
        for labels, n in shapes
    ]
    return F.array_compact(F.array(*spelled).cast("array<string>"))


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Return ``pages`` (url and any other columns) with host, path, rule and verdict.

    ``rules`` has the columns rule and verdict.  A rule is a host and the beginning of a
    path, like ``example.org/es/``.  It holds for the host and all its subdomains.  Of
    several that fit, the longest wins; of the same rule with two verdicts, ``block``.
    Pages without a fitting rule get a NULL rule and the verdict ``otherwise``: those with
    a NULL or malformed url too, and all of them if there are no rules.  Repeated pages
    are judged each.  Columns of ``pages`` named like the new ones are replaced.  An empty
    table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")

    cut = F.instr("rule", "/")
    rule_host = F.translate(F.when(cut > 0, F.left("rule", cut - 1)).otherwise(F.col("rule")), _UPPER, _LOWER)
    rules = rules.filter("rule is not null").select(rule_host.alias("_host"), F.when(cut > 0, F.substr("rule", cut)).otherwise(F.lit("")).alias("_path"), "verdict")
    rules = rules.groupBy(F.concat("_host", "_path").alias("rule"), "_host", "_path").agg(F.max("verdict").alias("verdict"))
    # What lengths of hosts and paths the rules have: as many as addresses can have, however long the list is.
    shapes = rules.select(_labels(F.col("_host")), F.length("_path")).distinct().collect()
    rules = rules.select("rule", "verdict", *_keyed(F.sha2("rule", 256)))

    # Each address is judged once, on however many pages it stands.
    addresses = pages.filter("host != ''").select("host", "path").distinct()
    spelled = addresses.select("host", "path", F.explode(_expressions(F.col("host"), F.col("path"), [tuple(s) for s in shapes])).alias("_text"))
    spelled = spelled.select("host", "path", *_keyed(F.sha2("_text", 256)))
    found = spelled.join(rules.withColumnRenamed("_digest", "_full"), "_key").filter("_digest = _full")
    best = found.groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("_best"))
    verdict = F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict")
    return pages.join(best, ["host", "path"], "left").select(*pages.columns, F.col("_best.rule").alias("rule"), verdict)
