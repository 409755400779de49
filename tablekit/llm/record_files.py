"""Store token ids as length-delimited binary records with an offset index, and read them back.

One record holds one document::

    length        8 bytes   unsigned, of the payload
    length check  4 bytes   masked CRC-32 of those 8 bytes
    payload       doc_id (8 bytes, signed), id width (1 byte: 2 or 4), ids
    payload check 4 bytes   masked CRC-32 of the payload
    newline       1 byte

All numbers are little-endian.  A checksum is masked by rotating it right by 15
bits and adding a constant, so that data which itself holds checksums is still
checked well.  Documents are in ascending ``doc_id`` order within a file and
from file to file.  Spark's own writer stores the files: they work on every
file system, and the files of a lost or repeated task are never seen.

The index is a Parquet table beside the records, one row per document: file,
offset, length and the number of ids before it in the file.  A shuffled reader
can fetch any record with one ranged read.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm import bpe
from tablekit.llm.corpus import slices

_HEAD = struct.Struct("<QI")
_CHECK = struct.Struct("<I")
_DOC = struct.Struct("<qB")
_ID_TYPES = {2: "<u2", 4: "<u4"}

INDEX_COLUMNS = "file string, offset long, length long, doc_id long, n_tokens long, tokens_before long"


def masked(data: bytes) -> int:
    """Masked CRC-32 of ``data``."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int, ids: np.ndarray, width: int) -> bytes:
    """One record, without the newline that the writer adds."""
    payload = _DOC.pack(doc_id, width) + ids.astype(_ID_TYPES[width]).tobytes()
    length = struct.pack("<Q", len(payload))
    return length + _CHECK.pack(masked(length)) + payload + _CHECK.pack(masked(payload))


def unframe(data: bytes | memoryview) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Yield (offset, length, doc_id, ids) of each record of a file; raise on a broken one."""
    at = 0
    while at < len(data):
        length, check = _HEAD.unpack_from(data, at)
        payload = data[at + 12 : at + 12 + length]
        if check != masked(data[at : at + 8]) or len(payload) < length:
            raise ValueError(f"broken record length at byte {at}")
        if _CHECK.unpack_from(data, at + 12 + length)[0] != masked(payload):
            raise ValueError(f"broken record at byte {at}")
        doc_id, width = _DOC.unpack_from(payload)
        yield at, length + 16, doc_id, np.frombuffer(payload, _ID_TYPES[width], offset=_DOC.size)
        at += length + 17


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int, bytes_per_file: int = 4 << 20) -> None:
    """Encode ``docs`` (doc_id, text) and store records and index under the new ``folder``.

    ``end_id`` closes each document.  A NULL or empty text gives a record with
    only that id; an empty table gives no records.  Rows that repeat a ``doc_id``
    are all stored, ordered by text.  Other columns are ignored.  A file is closed
    once it holds ``bytes_per_file``: a task reads it back whole, which takes
    several times its size in memory.
    """
    width = bpe.id_bytes(tokenizer)

    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written, row = 0, 0
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                ids, offsets = bpe.encode(tokenizer, part.column("text"))
                records = [
                    frame(doc_id, np.append(ids[start:end], end_id), width)
                    for doc_id, start, end in zip(part.column("doc_id").to_pylist(), offsets[:-1], offsets[1:])
                ]
                ends = written + np.cumsum([len(record) + 1 for record in records])
                number = np.append(written, ends[:-1]) // bytes_per_file
                rows = np.arange(row, row + len(records))
                yield pa.record_batch([pa.array(records, pa.binary()), pa.array(number), pa.array(rows)], ["record", "number", "row"])
                written, row = int(ends[-1]), row + len(records)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        ordered.mapInArrow(framed, "record binary, number long, row long")
        .sortWithinPartitions("number", "row")
        .select(F.col("record").cast("string"), "number")
        .write.partitionBy("number")
        .option("lineSep", "\n")
        .text(f"{folder}/records")
    )
    spark = docs.sparkSession
    read(spark, folder).drop("ids_crc32").write.parquet(f"{folder}/index")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document, from the record files: the index columns and ``ids_crc32``.

    ``ids_crc32`` is the CRC-32 of the ids as unsigned 32-bit numbers.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows, before = [], 0
                for offset, length, doc_id, ids in unframe(memoryview(content.as_buffer())):
                    rows.append((path.as_py(), offset, length, doc_id, len(ids), before, zlib.crc32(ids.astype("<u4").tobytes())))
                    before += len(ids)
                if rows:
                    yield pa.record_batch(
                        [pa.array(c, pa.string() if k == 0 else pa.int64()) for k, c in enumerate(zip(*rows))],
                        ["file", "offset", "length", "doc_id", "n_tokens", "tokens_before", "ids_crc32"],
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/records")
    return files.select("path", "content").mapInArrow(parsed, f"{INDEX_COLUMNS}, ids_crc32 long")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The stored offset index."""
    return spark.read.schema(INDEX_COLUMNS).parquet(f"{folder}/index")


def positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the whole stored sequence, from the files read back.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.
    The running total is taken over one row per file, not per document.
    """
    files = read_index(spark, folder).groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("files_before"))
    return (
        read(spark, folder)
        .join(files, "file")
        .select("doc_id", (F.col("files_before") + F.col("tokens_before")).alias("start"), "n_tokens", "ids_crc32")
    )
