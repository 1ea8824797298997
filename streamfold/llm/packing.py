"""Packing of documents into token sequences of equal length.

Only the histogram of lengths is packed, so the plan has the same size for any
corpus. Lengths are placed from longest to shortest, each into the packs that
are shortest so far. Packs that hold the same lengths form one pattern with a
count. Documents then find their place by their rank among those of their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..sources.tables import read_table
from .chunks import materialize
from .tokenizing import WordEncoder, ship_tokenizer, tokenizer_path
from .words import text_slices

#: Groups in which pieces of one length are ranked side by side.
RANK_GROUPS = 1024


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns of packs as (packs, [(length, copies), ...]), for all lengths and counts."""
    by_size: list[list] = [[] for _ in range(capacity + 1)]
    shortest = capacity + 1
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        size = shortest
        while left:
            while size <= capacity and not by_size[size]:
                size += 1
            if size + length > capacity:
                # It fits nowhere: open packs with as many copies as they hold.
                copies = min(capacity // length, left)
                packs = left // copies
                by_size[copies * length].append((packs, [(length, copies)]))
                shortest = min(shortest, copies * length)
                left -= packs * copies
                size = shortest
                continue
            packs, held = by_size[size].pop()
            # Fill all of these packs evenly, or one copy in as many as are needed.
            copies = max(1, min((capacity - size) // length, left // packs))
            used = min(packs, left // copies)
            by_size[size + copies * length].append((used, [*held, (length, copies)]))
            if used < packs:
                by_size[size].append((packs - used, held))
            left -= used * copies
        while shortest <= capacity and not by_size[shortest]:
            shortest += 1
    return [pattern for group in by_size for pattern in group]


def _places(patterns: list[tuple[int, list[tuple[int, int]]]]) -> tuple[np.ndarray, ...]:
    """For each run of ranks of a length: length and first rank as one sortable number,
    first sequence, and offset in the sequence."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for packs, held in patterns:
        offset = 0
        for length, copies in held:
            for _ in range(copies):
                rank = taken.get(length, 0)
                rows.append(((length << 44) + rank, sequence, offset))
                taken[length] = rank + packs
                offset += length
        sequence += packs
    rows.sort()
    return tuple(np.array(x, np.int64) for x in zip(*rows)) if rows else (np.empty(0, np.int64),) * 3


def cut_documents(docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int,
                  capacity: int) -> DataFrame:
    """Encode every whole text with ``end_id`` after it, and cut the ids every ``capacity``.

    Returns a row per piece: ``key``, start, length, ids (little-endian unsigned 32-bit
    numbers) and doc_tokens. A null text counts as empty and has the end id alone.
    """
    local = ship_tokenizer(docs.sparkSession, tokenizer)
    last = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                ids = [x + last for x in WordEncoder.of(local()).encode(batch["text"][part])]
                spans = [(i, at) for i, x in enumerate(ids) for at in range(0, len(x), 4 * capacity)]
                pieces = [ids[i][at:at + 4 * capacity] for i, at in spans]
                numbers = lambda values: pa.array(values, pa.int64())
                yield pa.RecordBatch.from_arrays([
                    batch["key"][part].take(numbers([i for i, _ in spans])),
                    numbers([at // 4 for _, at in spans]), numbers([len(x) // 4 for x in pieces]),
                    pa.array(pieces, pa.binary()), numbers([len(ids[i]) // 4 for i, _ in spans])],
                    [key, "start", "length", "ids", "doc_tokens"])

    schema = StructType([StructField(key, docs.schema[key].dataType), *StructType.fromDDL(
        "start long, length long, ids binary, doc_tokens long").fields])
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a sequence_id and its offset in that sequence.

    ``pieces`` has a column length of 1 to ``capacity``. Sequences are numbered from 0 and
    filled from offset 0 without gaps; existing columns of the two names are replaced.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset").withColumn(
        "__piece", F.monotonically_increasing_id()), "pieces").withColumn(
        "__group", F.pmod(F.xxhash64("__piece"), F.lit(RANK_GROUPS)))
    counts = materialize(pieces.groupBy("length", "__group").agg(F.count("*").alias("rows")), "lengths")
    # At most one row for each length up to the capacity.
    histogram = {x[0]: x[1] for x in counts.groupBy("length").agg(F.sum("rows")).collect()}
    first, sequence, offset = _places(plan_packs(histogram, capacity))
    before = counts.select("length", "__group", (F.sum("rows").over(
        Window.partitionBy("length").orderBy("__group")) - F.col("rows")).alias("__before"))
    ranked = pieces.withColumn("__rank", F.row_number().over(
        Window.partitionBy("length", "__group").orderBy("__piece")) - 1).join(
        before, ["length", "__group"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = (batch["length"].to_numpy() << 44) + batch["__slot"].to_numpy()
            at = np.searchsorted(first, key, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch[x] for x in names), pa.array(sequence[at] + key - first[at], pa.int64()),
                 pa.array(offset[at], pa.int64())], [*names, "sequence_id", "offset"])

    names = [x for x in pieces.columns if not x.startswith("__")]
    return ranked.select(*names, (F.col("__rank") + F.col("__before")).alias("__slot")).mapInArrow(
        place, StructType([*(pieces.schema[x] for x in names), StructField("sequence_id", LongType()),
                           StructField("offset", LongType())]))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Pack the documents (doc_id, text) into sequences of at most ``capacity`` tokens."""
    pieces = cut_documents(docs, "doc_id", "text", tokenizer, 2, capacity)
    return pack_pieces(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                     "doc_tokens"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document: where it starts, its length and checksum, and its place in
    the packed sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"),
                          tokenizer_path("word_bpe_49k.json"))
