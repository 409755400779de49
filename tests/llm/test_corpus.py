"""Word hashing against words found by a pattern."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from tablekit.llm import corpus


@pytest.mark.parametrize("block", [corpus._BLOCK, 7])
def test_equal_words_have_equal_hashes_wherever_they_stand(monkeypatch, block):
    monkeypatch.setattr(corpus, "_BLOCK", block)
    rng = random.Random(1)
    texts = [None, "", "  ", "Ab aB\x0bab", "x" * 50 + " y", "É é"]
    texts += ["".join(rng.choices("aAbB \n\t\x1cé", k=rng.randrange(40))) for _ in range(500)]
    hashes, offsets = corpus.hashed_words(pa.array(["left out", *texts])[1:])
    known = {}
    for text, start, end in zip(texts, offsets[:-1], offsets[1:]):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(corpus.WORD, text or "")]
        assert len(words) == end - start
        assert all(known.setdefault(w, h) == h for w, h in zip(words, hashes[start:end].tolist()))
    assert len(set(known.values())) == len(known) > 100


def test_no_texts_have_no_words():
    for texts in ([], [None, ""]):
        hashes, offsets = corpus.hashed_words(pa.array(texts, pa.string()))
        assert len(hashes) == 0 and offsets.tolist() == [0] * (len(texts) + 1)
