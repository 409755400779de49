"""Rearranged texts against a plain version that lists all units."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm import fill_in_middle

SCHEMA = "doc_id long, text string, output string"


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, other, changed, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or changed % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if order % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_arranged_texts_match_a_plain_version_and_restore(spark):
    rng = random.Random(3)
    parts = ["a", "Wort", "é", "\U0001f600", "語", " ", "\n", "7", "<", "P>", "<S", "x" * 3000]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(200)]
    texts += [None, "", "<P>", "mark <M> inside", " ", "é" * 5000, "word, " * 50_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    arranged = fill_in_middle.transform(spark.createDataFrame([*rows, rows[0]], SCHEMA))
    found = arranged.withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) + 1 and {r.form for r in found} == {"psm", "spm", "plain"}
    for r in found:
        assert tuple(r)[1:6] == expected(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")
    assert fill_in_middle.transform(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("block", [1, 3, 8, 1024])
def test_every_cut_is_found_in_blocks_of_any_length(block):
    text = "one, zwei; große 語語 letters" + "y" * 40 + "!"
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    blocks = fill_in_middle.Blocks(np.frombuffer(text.encode(), np.uint8), block)
    assert blocks.n == len(units)
    for n in range(len(units) + 1):
        before = "".join(units[:n])
        assert blocks.cut(n) == (len(before.encode()), len(before))
