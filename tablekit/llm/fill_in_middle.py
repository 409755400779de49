"""Rearrange texts for fill-in-the-middle training.

A text is cut in two places, chosen by a hash of its id, and its parts are marked and put
in another order, so that a model learns to write what belongs between two given parts.
Cuts fall between units: runs of letters, and single other characters.

A cut is given as a number of units.  To find its place, the text is divided into blocks
of equal length, whose numbers of units and characters are kept in a Fenwick tree.  The
tree is descended to the block that holds the cut, and only that block is searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.corpus import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_BLOCK = 1024  # bytes
_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class Blocks:
    """Where the units of a UTF-8 text begin, by blocks of equal length."""

    def __init__(self, text: np.ndarray, block: int = _BLOCK):
        letter = ((text | 32) >= ord("a")) & ((text | 32) <= ord("z"))
        self.chars = (text & 0xC0) != 0x80
        self.units = self.chars.copy()
        self.units[1:] &= ~(letter[1:] & letter[:-1])
        self.block = block
        starts = np.arange(0, len(text), block)
        counts = np.stack([np.add.reduceat(marks, starts, dtype=np.int64) for marks in (self.units, self.chars)], axis=1)
        total = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(counts, axis=0)])
        self.n = int(total[-1, 0])
        # Node i sums the blocks after i without its lowest bit, up to i.
        node = np.arange(len(total))
        self.tree = (total - total[node & (node - 1)]).tolist()

    def cut(self, units: int) -> tuple[int, int]:
        """The place, in bytes and in characters, before which there are ``units`` whole units."""
        at, chars, left = 0, 0, units
        step = 1 << len(self.tree).bit_length()
        while step:
            if at + step < len(self.tree) and self.tree[at + step][0] <= left:
                at += step
                left -= self.tree[at][0]
                chars += self.tree[at][1]
            step >>= 1
        start = at * self.block
        if start >= len(self.units):
            return len(self.units), chars
        within = int(np.flatnonzero(self.units[start : start + self.block])[left])
        return start + within, chars + int(np.count_nonzero(self.chars[start : start + within]))


def arrange(doc_id: int, text: bytes, seed: int, plain: int, suffix_first: int) -> tuple:
    """(n, form, prefix_chars, middle_chars, output) of one text, see ``transform``."""
    if not text:
        return 0, "plain", None, None, text
    blocks = Blocks(np.frombuffer(text, np.uint8))
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    one, other, changed, order = (int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))
    if changed % 100 >= 100 - plain or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return blocks.n, "plain", None, None, text
    (a, a_chars), (b, b_chars) = (blocks.cut(cut) for cut in sorted(h % (blocks.n + 1) for h in (one, other)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return blocks.n, form, a_chars, b_chars - a_chars, b"".join(parts)


def transform(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Return doc_id, n (units), form, prefix_chars, middle_chars and output of each of ``docs``.

    Of each hundred texts about ``plain`` stay as they are.  Of the others ``suffix_first``
    in a hundred have the form spm (suffix, prefix, middle), the rest psm (prefix, suffix,
    middle).  Equal ids and seeds give equal choices.  Empty texts stay plain, and so do
    texts that hold a mark already; a NULL text counts as empty.  Plain rows have no
    prefix_chars and middle_chars.  Repeated rows are changed each, other columns are left
    out, and an empty table gives no rows.
    """

    def arranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids = part.column("doc_id").to_pylist()
                texts = pc.fill_null(part.column("text"), "").cast(pa.large_binary()).to_pylist()
                n, form, prefix, middle, output = zip(*(arrange(i, t, seed, plain, suffix_first) for i, t in zip(ids, texts)))
                counts = [pa.array(c, pa.int64()) for c in (n, prefix, middle)]
                columns = [part.column("doc_id"), counts[0], pa.array(form), *counts[1:], pa.array(output, pa.binary()).cast(pa.string())]
                yield pa.record_batch(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(arranged, _SCHEMA)


def restore(output: Column, form: Column) -> Column:
    """The text that ``transform`` made ``output`` of."""
    parts = F.split(output, "<[PSM]>")
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
