"""Large groups of near copies, a chain and shared passages against a comparison of all pairs."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from tablekit.llm import ngram_join


def expected(texts: list[str]) -> list[int]:
    """The smallest index that links lead to, from the overlap of all pairs of sets."""
    shingles = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in map(str.split, texts)]
    number = {gram: k for k, gram in enumerate(set().union(*shingles))}
    holds = np.zeros((len(texts), len(number)), np.float32)
    for i, grams in enumerate(shingles):
        holds[i, [number[g] for g in grams]] = 1
    both, size = holds @ holds.T, holds.sum(axis=1)
    linked = 4 * both >= 3 * (size[:, None] + size - both)
    label = np.arange(len(texts))
    while True:
        nearest = np.where(linked, label, len(texts)).min(axis=1)
        if (nearest == label).all():
            return label.tolist()
        label = nearest


def test_large_groups_are_linked_as_a_comparison_of_all_pairs_does(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(5000)]
    texts = []
    for changes in (1, 2, 3, 4, 5):  # from nearly all linked to hardly any
        base = rng.choices(words, k=90)
        for _ in range(130):
            copy = list(base)
            for _ in range(rng.randint(0, changes)):
                copy[rng.randrange(90)] = rng.choice(words)
            texts.append(" ".join(copy))
    chain = rng.choices(words, k=200)
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 100, 5)]  # the ends have nothing in common
    passage = rng.choices(words, k=60)
    texts += [" ".join(passage + rng.choices(words, k=rng.randint(5, 60))) for _ in range(300)]
    found = ngram_join.link(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)).collect()
    components = [r.component_id for r in sorted(found)]
    assert components == expected(texts)
    assert len(set(components[650:670])) == 1 and 300 < len(set(components)) < 700


def test_what_few_texts_share_does_not_bring_them_together(spark):
    """Half of each text is also in one other; in a large table that is still rare, but not as rare as the rest."""
    rng = np.random.default_rng(7)
    own, shared = rng.integers(1 << 40, size=(2000, 600)), rng.integers(1 << 40, size=(1000, 600))
    texts = [" ".join(map(str, np.append(w, shared[i // 2]))) for i, w in enumerate(own)]
    levels = ngram_join._levels(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4))
    grams, ends = ngram_join.ngrams(pa.array(texts[:200]))
    grams = ngram_join._in_order(grams, levels)
    first = [np.sort(grams[start:end])[: (end - start) // 4 + 1] for start, end in zip(ends, ends[1:])]
    assert not any(len(np.intersect1d(a, b)) for a, b in zip(first[::2], first[1::2]))


def test_counting_ngrams_takes_little_memory():
    rng = np.random.default_rng(8)
    texts = [" ".join(map(str, rng.integers(1 << 20, size=2000))) for _ in range(1000)]
    tracemalloc.start()
    (counts,) = ngram_join._counted(iter([pa.record_batch([pa.array(texts)], ["text"])]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
    assert sum(int(ngram_join._unpacked(c.as_py()).sum()) for c in counts.column("counts")) == 1000 * 1996


def test_levels_are_sent_compressed():
    counts = np.zeros(1 << 16, np.uint8)
    counts[:3] = 0, 1, 255
    part = pa.table({"part": [7, 7], "counts": [pa.compress(counts.tobytes(), "zstd", asbytes=True)] * 2})
    (found,) = ngram_join._summed(part).to_pylist()
    assert found["part"] == 7 and len(found["level"]) < 1000
    assert ngram_join._unpacked(found["level"])[:4].tolist() == [0, 6, 35, 0]


def test_shared_grams_form_pairs_or_large_groups_wherever_batches_end():
    rng = np.random.default_rng(2)
    sizes = [1, 2, 3, 49, 50, 51, 52, 120, 1, 2]
    # Those with an odd number are too long to link with the others.
    rows = sorted((gram, int(i), 8 + i % 2 * 3, 8) for gram, n in enumerate(sizes) for i in [*range(n), *rng.integers(0, n, 3)])
    expected = {(g, i, None, 8 + i % 2 * 3, 8, None, None) for g, n in enumerate(sizes) if n > 50 for i in range(n)}
    pairs = sorted((i, j) for n in sizes if n <= 50 for j in range(n) for i in range(j) if i % 2 == j % 2)
    for length in (1, 7, 50, 1000):
        parts = [rows[at : at + length] for at in range(0, len(rows), length)]
        batches = (pa.record_batch([pa.array(c, pa.int64()) for c in zip(*part)], ["gram", "id", "n", "rest"]) for part in parts)
        found = [tuple(r.values()) for batch in ngram_join._meetings(batches) for r in batch.to_pylist()]
        large = [r for r in found if r[2] is None]
        assert len(large) == len(expected) and set(large) == expected
        assert sorted(r[1:3] for r in found if r[2] is not None) == pairs
        assert all(r[6] == (r[1] % 2 == 0) for r in found if r[2] is not None)


def test_outlines_never_differ_more_than_the_sets():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(1 << 62, size=n)) for n in (1, 5, 60, 64, 65, 400, 500, 700)]
    sets += [np.unique(np.append(s[: len(s) * 9 // 10], rng.integers(1 << 62, size=len(s) // 20))) for s in sets]
    pairs = [(a, b) for a in sets for b in sets]
    found = ngram_join.least_difference(*([ngram_join.outline(s) for s in side] for side in zip(*pairs)))
    for (a, b), least in zip(pairs, found):
        assert least <= len(np.setxor1d(a, b)) and (least > 0 or len(a) == 1 or a is b or len(np.setxor1d(a, b)) < 10)


def test_texts_that_only_share_a_passage_are_not_fetched():
    rng = np.random.default_rng(5)
    passage = rng.integers(1 << 62, size=100)
    sets = [np.unique(np.append(passage, rng.integers(1 << 62, size=150))) for _ in range(60)]
    sets += [np.unique(np.append(sets[0][3:], k)) for k in range(2)]  # near copies of the first
    n, every = len(sets), np.ones(len(sets), np.int64)
    columns = {"gram": every, "i": 0 * every, "j": 0 * every, "probe": every == 1, "id": np.arange(n), "component": np.arange(n)}
    columns |= {"before": -every, "n": 250 * every, "rest": 250 * every}
    piece = pa.table(columns | {"outline": [ngram_join.outline(s) for s in sets]})
    assert ngram_join._promising(piece).column("id").to_pylist() == [0, 60, 61]
