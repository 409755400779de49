"""Counts that describe a text's form, as native column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.corpus import WORD, words

SYMBOL = r"[#*$%&|<>]"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    A column that a lambda function refers to is otherwise computed again for each element.
    """
    return F.transform(F.array(value), use)[0]


def repeated_words(w: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the array ``w``, first included.

    ``w`` must be a plain column or a bound value (``let``).
    """
    hashed = F.transform(w, lambda a, i: F.struct(F.xxhash64(a, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
    windows = F.array_sort(F.slice(hashed, 1, F.greatest(F.size(w) - 2, F.lit(0))))

    def starts(s: Column) -> Column:
        """Windows next to an equal one in hash order, as their ascending positions."""
        same = F.filter(s, lambda x, k: (x["h"] == F.get(s, k + 1)["h"]) | (x["h"] == F.get(s, k - 1)["h"]))
        return F.array_sort(F.transform(same, lambda x: x["i"]))

    def covered(p: Column) -> Column:
        own = F.transform(p, lambda at, k: F.least(F.coalesce(F.get(p, k + 1) - at, F.lit(3)), F.lit(3)))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    return let(let(windows, starts), covered)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts below to ``docs``, from the column ``text``; all are 0 for NULL.

    n_words; word_chars, the code points in words; n_symbols; n_lines, those with a
    word; n_dup_lines, those equal to an earlier line; n_repeat_words, as in
    ``repeated_words``; n_capitals.
    """
    text = F.coalesce("text", F.lit(""))

    def of_words(w: Column) -> Column:
        return F.struct(F.size(w), F.length(F.array_join(w, "")), repeated_words(w))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines), F.size(lines) - F.size(F.array_distinct(lines)))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = docs.withColumns({"_words": let(words(text), of_words), "_lines": let(lines, of_lines)})
    counts = {
        "n_words": F.col("_words.col1"),
        "word_chars": F.col("_words.col2"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_lines": F.col("_lines.col1"),
        "n_dup_lines": F.col("_lines.col2"),
        "n_repeat_words": F.col("_words.col3"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    return split.withColumns({name: count.cast("long") for name, count in counts.items()}).drop("_words", "_lines")
