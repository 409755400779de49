"""What the text operators share: the word definition, table reads and batch slicing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import workspace
from tablekit.sources.tables import read_parquet

# White space is the six ASCII characters; everything else belongs to words.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the folder and make sure checkpoints have a shared folder."""
    workspace.ensure_checkpoint_dir(spark)
    return read_parquet(spark, source_dir, name)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Like a checkpoint this cuts the lineage, but it also lets Spark know the table's real
    size.  A checkpoint keeps the size estimated for its plan, and in a loop of joins these
    estimates grow until computing them takes most of the time and of the driver's memory.
    """
    folder = workspace.fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def words(text: Column) -> Column:
    """The words of a text in order, as an array; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that ``column`` holds about ``most_bytes`` of text in each slice.

    A single longer text is a slice of its own, so nothing is cut or left out.
    """
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size, dtype=np.int64) // most_bytes
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + lengths[i] - 1`` of all i, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values[offsets[i]:offsets[i + 1]]`` for each i; 0 for an empty range."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random number for each byte, the same for A-Z as for a-z; 0 for white space.
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_BYTES[[0x20, *range(0x09, 0x0E)]] = 0
_FACTOR = 0xD1342543DE82EF95
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BLOCK = 1 << 18  # bytes whose words are hashed at once, about


def _powers(factor: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, factor, np.uint64)))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, A-Z in lower case, and the offsets of each text.

    A word's hash is a polynomial of its bytes, taken as the difference of two running sums.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or borders[0] == borders[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[borders[0] : borders[-1]]
    borders = borders - borders[0]

    inside = _BYTES[data] != 0
    first = np.zeros(len(data) + 1, bool)  # where a text begins, and the end
    first[borders] = True
    starts = np.flatnonzero(inside & (first[:-1] | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & (first[1:] | ~np.append(inside[1:], False))) + 1

    words = np.zeros(len(starts), np.uint64)
    up, down = _powers(_FACTOR, _BLOCK), _powers(_INVERSE, _BLOCK)
    cuts = np.flatnonzero(np.diff(starts // _BLOCK, prepend=-1))
    for low, high in zip(cuts, [*cuts[1:], len(starts)]):
        begin, end = starts[low], ends[high - 1]
        if end - begin > len(up):  # the last word of a block may be long
            up = _powers(_FACTOR, end - begin)
        sums = np.append(np.uint64(0), np.cumsum(_BYTES[data[begin:end]] * up[: end - begin]))
        own = slice(low, high)
        words[own] = (sums[ends[own] - begin] - sums[starts[own] - begin]) * down[starts[own] - begin]
    return mixed(words), np.searchsorted(starts, borders)
