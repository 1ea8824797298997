"""Corpus-wide counts of word windows, at a few bytes a window.

Rows are written once as chunks of some megabytes of text. Each chunk sends the
distinct codes of its windows with their counts, sorted and cut into ranges of
the code space. The task that gets a range adds up the counts of every code in
it and answers each chunk with one byte a code. So what a chunk learns about its
windows moves as small arrays, however often a window occurs, and no row is made
for a pair of occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .words import return_memory, returning_memory

#: Bytes of text in a chunk. A single longer text is a chunk of its own.
CHUNK_BYTES = 3_000_000
ROW_BYTES = 50
#: Bytes of text whose windows one counting task takes.
RANGE_BYTES = 32_000_000


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them back.

    Later steps then start from files that all executors share, whichever
    executor is lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("parquet.block.size", 16 << 20).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pack_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 1))
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack_table(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(pa.py_buffer(data)).read_all().combine_chunks()


def write_chunks(docs: DataFrame, text: str) -> DataFrame:
    """Store whole rows as (chunk, data, n_bytes), each chunk a compressed table."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, TaskContext.get().partitionId() << 24

        def chunk() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "chunk": pa.array([number], pa.int64()),
                "data": pa.array([pack_table(pa.Table.from_batches(held))], pa.binary()),
                "n_bytes": pa.array([size], pa.int64())})

        for batch in batches:
            lengths = pc.binary_length(batch.column(batch.schema.names.index(text)))
            # A row counts as some bytes itself, which bounds the rows of a chunk.
            ends = np.cumsum(lengths.fill_null(0).to_numpy(zero_copy_only=False) + ROW_BYTES,
                             dtype=np.int64)
            start = 0
            while start < len(ends):
                before = ends[start - 1] if start else 0
                stop = int(np.searchsorted(ends, before + CHUNK_BYTES - size, "right"))
                if stop == start and not held:
                    stop += 1
                if stop > start:
                    held.append(batch.slice(start, stop - start))
                    size += int(ends[stop - 1] - before)
                if stop < len(ends):
                    yield chunk()
                    held, size, number = [], 0, number + 1
                start = stop
        if held:
            yield chunk()

    return materialize(docs.mapInArrow(returning_memory(pack),
                                       "chunk long, data binary, n_bytes long"), "chunks")


def range_bits(chunks: DataFrame) -> int:
    """Into how many ranges the code space is cut, as a power of two."""
    size = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    return max(5, math.ceil(math.log2(max(1, size / RANGE_BYTES))))


def _distinct(codes: np.ndarray, bits: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct codes, cut to the bits that are sent, in ascending order; the order
    that sorts all codes; and where in it each distinct code begins."""
    cut = codes >> np.uint64(max(0, 64 - bits - 8 * width))
    order = np.argsort(cut)
    cut = cut[order]
    begins = np.flatnonzero(np.append(True, cut[1:] != cut[:-1])[:len(cut)])
    return cut[begins], order, begins


def _planes(values: np.ndarray, width: int) -> bytes:
    """Sorted numbers byte by byte, highest bytes together, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(data: bytes, width: int) -> np.ndarray:
    """The numbers again, 4 or 8 bytes wide."""
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    values = np.zeros((planes.shape[1], 4 if width <= 4 else 8), np.uint8)
    values[:, :width] = planes.T
    return values.reshape(-1).view("<u4" if width <= 4 else "<u8")


Codes = Callable[[dict], tuple[np.ndarray, np.ndarray | None]]


def count_codes(rows: DataFrame, codes_of: Codes, bits: int, width: int, name: str,
                least: int | None = None) -> DataFrame:
    """Tell every chunk how often each of its codes occurs in all chunks.

    ``codes_of`` gets a row of ``rows`` (chunk, data and any earlier answers) and
    returns codes, and which of them are reference entries (None: all). A code
    without a reference entry anywhere counts as occurring once. ``width`` bytes
    of a code are compared besides the ``bits`` of its range; with 8, all 64 bits.

    Returns (chunk, answers). ``answered`` turns the answers into one number per
    code: how many binary digits the count has, so 1 stands for a single occurrence. With
    ``least``, the number is 1 if the code occurs at least so often, else 0; such answers take
    less room.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                row = {k: batch.column(i)[row].as_py() for i, k in enumerate(batch.schema.names)}
                codes, reference = codes_of(row)
                cut, order, begins = _distinct(codes, bits, width)
                counts = np.diff(np.append(begins, len(order)))
                counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
                marked = None if reference is None else np.logical_or.reduceat(reference[order], begins)
                ranges = codes[order[begins]] >> np.uint64(64 - bits)
                bounds = np.searchsorted(ranges, np.arange((1 << bits) + 1, dtype=np.uint64))
                full = np.flatnonzero(np.diff(bounds))
                spans = [slice(bounds[i], bounds[i + 1]) for i in full]
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array(full, pa.int32()),
                    "chunk": pa.array([row["chunk"]] * len(full), pa.int64()),
                    "codes": pa.array([_planes(cut[s], width) for s in spans], pa.binary()),
                    "counts": pa.array([counts[s].tobytes() for s in spans], pa.binary()),
                    "reference": pa.array(
                        [None if marked is None else np.packbits(marked[s]).tobytes()
                         for s in spans], pa.binary())})

    def answer(messages: pa.Table) -> pa.Table:
        parts = [_from_planes(x.as_py(), width) for x in messages["codes"]]
        lengths = [len(x) for x in parts]
        codes = np.concatenate(parts)
        del parts
        order = np.argsort(codes)
        codes = codes[order]
        begins = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        del codes
        counts = np.concatenate([np.frombuffer(x, f"u{len(x) // n}") for x, n in zip(
            messages["counts"].to_pylist(), lengths)])
        counts = np.add.reduceat(counts[order], begins, dtype=np.int64)
        digits = np.frexp(counts.astype(np.float64))[1].astype(np.uint8)
        if messages["reference"].null_count == 0:
            marked = np.concatenate([np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=n)
                                     for x, n in zip(messages["reference"], lengths)])
            unmarked = np.maximum.reduceat(marked[order], begins) == 0
            counts[unmarked], digits[unmarked] = 1, 1
        if least is not None:
            digits = (counts >= least).astype(np.uint8)
        found = np.empty(len(order), np.uint8)
        found[order] = np.repeat(digits, np.diff(np.append(begins, len(order))))
        del order, begins, counts
        return_memory()
        ends = np.cumsum(lengths)
        return pa.table({
            "chunk": messages["chunk"], "range": messages["range"],
            "digits": pa.array([found[e - n:e].tobytes() for e, n in zip(ends, lengths)],
                               pa.binary())})

    found = (rows.mapInArrow(returning_memory(send),
                             "range int, chunk long, codes binary, counts binary, reference binary")
             .groupBy("range").applyInArrow(answer, "chunk long, range int, digits binary"))
    return materialize(found.groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("range", "digits"))).alias(name)), name)


def answered(codes: np.ndarray, answers: list[dict] | None, bits: int, width: int) -> np.ndarray:
    """The number that ``count_codes`` gave for each code, in the order of ``codes``."""
    digits = np.empty(len(codes), np.uint8)
    if len(codes):
        _, order, begins = _distinct(codes, bits, width)
        digits[order] = np.repeat(np.frombuffer(b"".join(x["digits"] for x in answers), np.uint8),
                                  np.diff(np.append(begins, len(order))))
    return digits
