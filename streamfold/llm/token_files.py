"""Token ids in files that give access to any token without decoding others.

An id is cut into bytes, lowest first. The first level holds the lowest byte of
every id. A bitmap says which ids go on, and the next level holds the next byte
of just those. A directory of bit counts every 512 places turns a place in one
level into its place in the next one, so a token takes one step per byte.

A file is a row of segments. A segment has, in little-endian numbers: the mark
``DACT``; the number of levels and the size of the document table, 32 bits
each; the document table (a compressed Arrow stream of keys and token counts);
per level its length in 64 bits, the bytes, the bitmap and, in 32 bits each, the
directory; and the mark ``TCAD``.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import read_table
from .binary_files import read_binary_files, write_binary_files, writing_order
from .chunks import materialize, pack_table, unpack_table
from .tokenizing import WordEncoder, ship_tokenizer, tokenizer_path
from .words import text_slices

#: Places between two entries of a rank directory.
STEP = 512
END = "TCAD"


def pack_segment(keys: pa.Array, ids: list[bytes]) -> bytes:
    """Encode the ids (unsigned 32-bit numbers) of some documents."""
    values = np.frombuffer(b"".join(ids), "<u4")
    docs = pack_table(pa.table({"key": keys, "n_tokens": pa.array([len(x) // 4 for x in ids],
                                                                  pa.int64())}))
    levels = []
    while not levels or len(values):
        more = values > 255
        counts = np.add.reduceat(more, np.arange(0, len(more), STEP), dtype=np.uint32) \
            if len(more) else np.empty(0, np.uint32)
        levels.append(b"".join([
            struct.pack("<Q", len(values)), values.astype(np.uint8).tobytes(),
            np.packbits(more, bitorder="little").tobytes(),
            (np.cumsum(counts, dtype=np.uint32) - counts).astype("<u4").tobytes()]))
        values = values[more] >> 8
    return b"".join([b"DACT", struct.pack("<II", len(levels), len(docs)), docs, *levels])


class Segment:
    """A view of an encoded segment inside a file's bytes."""

    def __init__(self, data: bytes, start: int = 0):
        mark, levels, size = struct.unpack_from("<4sII", data, start)
        if mark != b"DACT":
            raise ValueError(f"no segment at byte {start}")
        self.docs = unpack_table(data[start + 12:start + 12 + size])
        at, self.levels = start + 12 + size, []
        for _ in range(levels):
            (length,) = struct.unpack_from("<Q", data, at)
            parts = []
            for kind, count in (("u1", length), ("u1", -(-length // 8)), ("<u4", -(-length // STEP))):
                parts.append(np.frombuffer(data, kind, count, at + 8 if not parts else at))
                at += parts[-1].nbytes + 8 * (len(parts) == 1)
            self.levels.append(parts)
        self.end = at + len(END)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from place ``start`` up to ``stop``; nothing before them is decoded."""
        found = np.zeros(max(0, stop - start), np.uint32)
        places = np.arange(len(found))
        for level, (chunks, bitmap, directory) in enumerate(self.levels):
            if start >= stop:
                break
            found[places] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * level)
            first = start // 8
            more = np.unpackbits(bitmap[first:-(-stop // 8)], bitorder="little")[
                start - 8 * first:stop - 8 * first].astype(bool)
            block = start // STEP
            before = np.unpackbits(bitmap[block * STEP // 8:-(-start // 8)], bitorder="little")
            start = int(directory[block]) + int(before[:start - block * STEP].sum())
            stop = start + int(more.sum())
            places = places[more]
        return found


def write_token_files(docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int,
                      path: str) -> None:
    """Encode every whole text and write the ids, with ``end_id`` after each text, in
    ascending order of ``key``.

    A null text counts as empty and has the end id alone. Null keys come first; rows with
    equal keys follow one another. An empty table gives files without segments.
    """
    local = ship_tokenizer(docs.sparkSession, tokenizer)
    last = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cut in text_slices(batch["text"]):
                ids = WordEncoder.of(local()).encode(batch["text"][cut])
                yield pa.RecordBatch.from_pydict({"segment": pa.array(
                    [pack_segment(batch["key"][cut], [x + last for x in ids])], pa.binary())})

    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange(
        "key").sortWithinPartitions("key")
    write_binary_files(ordered.mapInArrow(encode, "segment binary"), "segment", path, END,
                       records_per_file=16)


def read_token_files(spark: SparkSession, path: str, key_type: str = "long") -> DataFrame:
    """The documents of ``write_token_files``: (key, start, n_tokens, ids), where ``start``
    counts the ids before the document in its file, and ``file``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"]):
                data, at, before = content.as_py(), 0, 0
                while at < len(data):
                    segment = Segment(data, at)
                    lengths = segment.docs["n_tokens"].to_numpy()
                    ends = np.cumsum(lengths)
                    yield pa.RecordBatch.from_pydict({
                        "file": pa.array([file.as_py()] * len(ends), pa.string()),
                        "key": segment.docs["key"].combine_chunks(),
                        "start": pa.array(ends - lengths + before, pa.int64()),
                        "n_tokens": segment.docs["n_tokens"].combine_chunks(),
                        "ids": pa.array([segment.ids(e - n, e).astype("<u4").tobytes()
                                         for e, n in zip(ends.tolist(), lengths.tolist())],
                                        pa.binary())})
                    at, before = segment.end, before + int(ends[-1])

    return read_binary_files(spark, path).mapInArrow(
        decode, f"file string, key {key_type}, start long, n_tokens long, ids binary")


def token_places(spark: SparkSession, path: str, key_type: str = "long") -> DataFrame:
    """Where every document lies in the ids of all files of ``path``: (key, start, n_tokens,
    ids_crc32). The checksum covers the ids as little-endian unsigned 32-bit numbers."""
    docs = materialize(read_token_files(spark, path, key_type).select(
        "file", "key", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")), "token-places")
    # One row per file: files are far fewer than documents.
    files = docs.groupBy("file").agg(F.sum("n_tokens").alias("size")).select(
        "file", (F.sum("size").over(Window.orderBy(*writing_order("file"))) - F.col("size"))
        .alias("before"))
    return docs.join(files, "file").select(
        "key", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents, read the files back, and return per document its
    place in the whole stream of ids, its number of ids and their CRC-32."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), "doc_id", "text",
                      tokenizer_path("word_bpe_49k.json"), 1, path)
    return token_places(spark, path).withColumnRenamed("key", "doc_id")
