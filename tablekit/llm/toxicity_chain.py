"""Predict toxicity categories with a chain of linear classifiers.

The categories have an order.  Each model sees the words of a text and the probabilities
that the models before it gave.  In training those come from models that didn't see the
document (out-of-fold), as for new documents; trained on in-fold ones, a later model would
trust the earlier ones too much.

The models are fitted on a bounded sample of the labelled documents and then applied to
every document.  A text counts as the set of its words, so one insult weighs as much in a
long text as in a short one.  The models know every word, however many there are, that is
found in toxic documents clearly more or less often than chance would have it.  The weaker
that evidence, the more the word's weight is held back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.corpus import slices, words

LABELLED = 8_000  # documents that the models are fitted on, at most
_LEAST_DOCUMENTS = 3  # labelled ones that hold a word, for the models to know it
_EVIDENCE = 2.0  # standard deviations from the usual share of toxic documents, for the same
_FOLDS = 5


def _bare(texts: Column) -> Column:
    """The distinct words of a text in lower case, without punctuation around them."""
    return F.array_distinct(F.transform(words(F.lower(texts)), lambda w: F.regexp_replace(w, r"^\p{Punct}+|\p{Punct}+$", "")))


class Found(NamedTuple):
    """Known words of some texts: the text and the word of each, every pair once."""

    text: np.ndarray
    word: np.ndarray
    words: int  # number of all known words


def _probability(found: Found, more: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``weights`` are those of the words, then those of the columns of ``more``."""
    margin = np.bincount(found.text, weights[found.word], len(more)) + more @ weights[found.words :]
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _solve(product: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Solve ``product(x) = wanted`` by conjugate gradients, to a hundredth."""
    x, rest = np.zeros_like(wanted), wanted
    scaled = rest / diagonal
    way, size = scaled, rest @ scaled
    enough = 1e-4 * size
    for _ in range(50):
        if size <= enough:
            break
        along = product(way)
        step = size / (way @ along)
        x, rest = x + step * way, rest - step * along
        scaled = rest / diagonal
        before, size = size, rest @ scaled
        way = scaled + size / before * way
    return x


def _logistic(found: Found, more: np.ndarray, y: np.ndarray, used: np.ndarray, penalty: float = 30.0, steps: int = 15) -> np.ndarray:
    """Weights of a logistic regression on the ``used`` texts, by Newton steps; the first column of ``more`` is 1."""

    def per_weight(value: np.ndarray, columns: np.ndarray = more) -> np.ndarray:
        return np.concatenate([np.bincount(found.word, value[found.text], found.words), columns.T @ value])

    usual = (y @ used) / max(used.sum(), 1)
    n, surplus = per_weight(used), per_weight((y - usual) * used)
    ridge = penalty / np.clip(surplus**2 / np.maximum(n * usual * (1 - usual), 1e-9), 0.1, 40) ** 2
    ridge[found.words :] = 0.1
    ridge[found.words] = 1e-6
    weights = np.zeros(len(ridge))
    for _ in range(steps):
        p = _probability(found, more, weights)
        curve = (p * (1 - p) + 1e-9) * used

        def product(v: np.ndarray, curve: np.ndarray = curve) -> np.ndarray:
            return per_weight(curve * (np.bincount(found.text, v[found.word], len(more)) + more @ v[found.words :])) + ridge * v

        move = _solve(product, per_weight(curve, more**2) + ridge, per_weight((y - p) * used) - ridge * weights)
        weights += move
        if np.abs(move).max() < 0.05:
            break
    return weights


def fit_chain(found: Found, y: np.ndarray) -> list[np.ndarray]:
    """One model for each column of ``y``; each also sees the out-of-fold probabilities before it."""
    fold, more, models = np.arange(len(y)) % _FOLDS, np.ones((len(y), 1)), []
    for k, target in enumerate(y.T, 1):
        models.append(_logistic(found, more, target, np.ones(len(y))))
        if k < y.shape[1]:
            held_out = np.zeros(len(y))
            for f in range(_FOLDS):
                weights = _logistic(found, more, target, (fold != f).astype(float))
                held_out[fold == f] = _probability(found, more, weights)[fold == f]
            more = np.hstack([more, held_out[:, None]])
    return models


def apply_chain(found: Found, texts: int, models: list[np.ndarray]) -> np.ndarray:
    """Probability of each category, one column each."""
    more = np.ones((texts, 1))
    for model in models:
        more = np.hstack([more, _probability(found, more, model)[:, None]])
    return more[:, 1:]


def score(docs: DataFrame, labelled: DataFrame, categories: Mapping[str, Column]) -> DataFrame:
    """Return doc_id, a probability for each category, and ``toxic`` for each of ``docs`` (doc_id, text).

    ``labelled`` has doc_id and labels.  ``categories`` are conditions on those and the text, in chain order;
    the last category is the verdict, ``toxic`` from a probability of 0.3.  NULL labels
    count as no.  A NULL or empty text has no words.  Without labelled documents, or
    with none that is toxic, no document is.  Repeated rows are scored each.
    """
    names = list(categories)
    labels = [F.coalesce(c, F.lit(False)).cast("double").alias(n) for n, c in categories.items()]
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    sample = docs.join(F.broadcast(chosen), "doc_id").select(_bare(F.col("text")).alias("_words"), *labels).checkpoint()

    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum(names[-1]), F.lit(0.0))).first()
    usual = toxic / max(n, 1)
    counts = sample.select(F.explode("_words").alias("word"), names[-1]).groupBy("word").agg(F.count("*").alias("n"), F.sum(names[-1]).alias("toxic"))
    surplus = F.col("toxic") - F.col("n") * usual
    telling = surplus * surplus >= F.col("n") * (_EVIDENCE**2 * usual * (1 - usual))
    known = counts.filter((F.col("n") >= _LEAST_DOCUMENTS) & (F.col("word") != "") & telling)
    known = known.select("word", F.xxhash64("word").alias("hash")).toPandas().sort_values("hash")
    rows = sample.select(F.transform("_words", lambda w: F.xxhash64(w)).alias("hashes"), *names).toPandas()
    models = None
    if toxic and len(known):
        hashes, own = known["hash"].to_numpy(), np.concatenate(rows["hashes"].to_list())
        at = np.minimum(np.searchsorted(hashes, own), len(known) - 1)
        hit = hashes[at] == own
        text = np.repeat(np.arange(len(rows)), rows["hashes"].map(len))
        models = fit_chain(Found(text[hit], at[hit], len(known)), rows[names].to_numpy(float))
    learnt = docs.sparkSession.sparkContext.broadcast((known["word"].to_list(), models))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, models = learnt.value
        index = pa.array(known, pa.string())
        for batch in batches:
            for part in slices(batch, "text"):
                text = pc.utf8_lower(pc.fill_null(part.column("text"), ""))
                split = pc.ascii_split_whitespace(text)
                word = split.flatten().dictionary_encode()
                column = pc.index_in(pc.utf8_trim(word.dictionary, "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"), index)
                column = pc.fill_null(column, -1).to_numpy(zero_copy_only=False)[word.indices.to_numpy()]
                row = np.repeat(np.arange(len(text)), np.diff(split.offsets.to_numpy()))
                pairs = np.unique((row * len(known) + column)[column >= 0])
                found = Found(*np.divmod(pairs, max(len(known), 1)), len(known))
                p = apply_chain(found, len(text), models) if models else np.zeros((len(text), len(names)))
                yield pa.record_batch([part.column("doc_id"), *map(pa.array, p.T.copy()), pa.array(p[:, -1] >= 0.3)], ["doc_id", *names, "toxic"])

    columns = ", ".join(f"{name} double" for name in names)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, f"doc_id long, {columns}, toxic boolean")
