"""Pack documents into training sequences by best fit, merging the underfull ones in a tree.

The pieces are spread over the partitions by a hash, so that each sees the whole mix of
lengths.  Each partition packs its own by best fit, longest first.  Its fullest
sequences are final.  The others go on as items of the next, smaller round,
where the rest of several partitions is packed again, until one partition is left.

How much goes on is bounded.  After a best-fit round at most one sequence of a
partition is at most half full, as two would have been merged.  A later merge
needs such a sequence, so that of ``fan_in`` partitions at most ``fan_in``
merges can follow, each with one sequence that is over half full.  Passing on the
``fan_in`` emptiest of those therefore loses no merge, and no task gets more than
``fan_in * (fan_in + 1)`` of them.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm import bpe
from tablekit.llm.corpus import slices

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_BINS = "items array<long>, offsets array<long>, used long, final boolean"


def pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text), close each with ``end_id`` and cut those over ``capacity``.

    Pieces are full but for a document's first one, which holds what is over.
    A NULL or empty text gives one piece with only ``end_id``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                rows = []
                ids, offsets = bpe.encode(tokenizer, part.column("text"))
                for doc_id, low, high in zip(part.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
                    own = np.append(ids[low:high], end_id).astype("<u4")
                    borders = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    rows += [
                        (doc_id, k, start, end - start, zlib.crc32(own[start:end].tobytes()))
                        for k, (start, end) in enumerate(zip(borders, borders[1:]))
                    ]
                columns = zip(*rows)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Indices of the items of each bin, packed by best fit, longest first."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, place = capacity, len(bins)
            bins.append([])
        bins[place].append(item)
        by_room[room - length].append(place)
        rooms |= 1 << room - length
    return bins


def _round(batches: Iterator[pa.RecordBatch], capacity: int, passed_on: int) -> Iterator[pa.RecordBatch]:
    """Pack one partition; all but the ``passed_on`` emptiest bins that are over half full are final."""
    table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    if table is None or not len(table):
        return
    used = table.column("used").to_numpy()
    items, offsets = table.column("items").to_pylist(), table.column("offsets").to_pylist()
    out = []
    for members in best_fit(used, capacity):
        ids, places, at = [], [], 0
        for m in members:
            ids += items[m]
            places += [at + o for o in offsets[m]]
            at += int(used[m])
        out.append((ids, places, at))
    out.sort(key=lambda b: b[2])
    open_bins = sum(2 * b[2] <= capacity for b in out) + passed_on if passed_on else 0
    for at in range(0, len(out), 10_000):
        ids, places, filled = zip(*out[at : at + 10_000])
        final = [k >= open_bins or n == capacity for k, n in enumerate(filled, at)]
        yield pa.record_batch(
            [pa.array(ids, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int64())), pa.array(filled, pa.int64()), pa.array(final)],
            ["items", "offsets", "used", "final"],
        )


def pack(parts: DataFrame, capacity: int, fan_in: int = 32) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Every row is placed once, repeated rows too.  Ids are any numbers; the
    pieces of a sequence fill it from 0 without gaps.  Other columns stay.
    """
    parts = parts.withColumn("_item", F.monotonically_increasing_id()).checkpoint()
    waiting = parts.select(
        F.array("_item").alias("items"), F.array(F.lit(0).cast("long")).alias("offsets"), F.col("length").alias("used")
    )
    waiting = waiting.repartition(parts.rdd.getNumPartitions() or 1, F.xxhash64("items")).checkpoint()
    partitions, done = waiting.rdd.getNumPartitions(), []
    while True:
        last = partitions == 1
        step = functools.partial(_round, capacity=capacity, passed_on=0 if last else fan_in)
        packed = waiting.mapInArrow(step, _BINS).checkpoint()
        done.append(packed.filter("final"))
        if last:
            break
        partitions = -(-partitions // fan_in)
        waiting = packed.filter("not final").drop("final").coalesce(partitions)
    bins = functools.reduce(DataFrame.union, done)
    places = bins.select(F.array_min("items").alias("sequence_id"), F.explode(F.arrays_zip("items", "offsets")).alias("at"))
    places = places.select("sequence_id", F.col("at.items").alias("_item"), F.col("at.offsets").alias("offset"))
    return parts.join(places, "_item").drop("_item")
