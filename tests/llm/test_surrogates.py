"""Surrogates differ from what they replace and agree across formats.  All names and numbers are made up."""

from __future__ import annotations

import itertools
import re

import pytest
from pyspark.sql import functions as F

from tablekit.llm import surrogates


@pytest.mark.parametrize("key", ["a", "b"])
def test_no_name_is_its_own_surrogate_and_none_is_shared(spark, key):
    names = [(a + b + c,) for a, b, c in itertools.product("ABCDEFGHIJKLMNOPQRSTUVWXYZАБ", "aeiolnrst", ["", "a", "n", "ov"])]
    found = spark.createDataFrame(names, "n string").select("n", surrogates.surrogate(F.concat(F.lit("Mr "), "n"), key).alias("s")).collect()
    assert not [r for r in found if r.s == f"Mr {r.n}"] and len({r.s for r in found}) == len(names)


def test_one_entity_has_one_surrogate_in_all_formats(spark):
    same = [
        ["212-555-0199", "(212) 555-0199", "212.555.0199", "+1 212 555 0199", "+12125550199", "1-212-555-0199"],
        ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"],
    ]
    for formats in same:
        rows = spark.createDataFrame([(f"call {f} now", f) for f in formats], "text string, n_entities string")
        found = [r.text for r in surrogates.replace(rows.coalesce(1), "key").collect()]
        digits = {re.sub(r"\D", "", text)[-10:] for text in found}
        assert len(digits) == 1 and digits != {re.sub(r"\D", "", formats[0])[-10:]}
        assert [re.sub(r"\d", "0", text) for text in found] == [re.sub(r"\d", "0", f"call {f} now") for f in formats]
    mails = spark.createDataFrame([("Ann.B@Mail.com",), ("ann.b@mail.com",)], "text string")
    assert surrogates.replace(mails, "key").select("text").distinct().count() == 1
    with pytest.raises(ValueError):
        surrogates.replace(mails, "")
