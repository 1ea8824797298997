"""Removal of passages that occur more than once in a corpus.

A passage is a run of ``window`` words. Every text is cut into non-overlapping
reference blocks of about half that length, so that any passage holds a whole
block of its own text. All rolling windows of block length are probed against
the blocks of the corpus. Around blocks that occur again, the full passages are
compared. Passages found this way overlap into maximal exact repeats, and their
words are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..sources.tables import read_table
from .chunks import answered, count_codes, range_bits, unpack_table, write_chunks
from .words import PLAIN, Words, ranges_of, returning_memory, split_words, spread

REPORT = "n_words long, n_removed long, repeats array<struct<start:int,end:int>>"


def _anchors(words: Words, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rolling windows of block length: start, code, and whether it is a reference block."""
    starts, codes = words.windows(block)
    place = starts - words.first[np.searchsorted(words.first, starts, "right") - 1]
    return starts, codes, place % block == 0


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = 35,
                             report: str = "repeat_report") -> DataFrame:
    """Remove every word inside a passage that also starts anywhere else.

    Words are runs of anything but ASCII white space, compared as written. A
    passage is ``window`` consecutive words of one text; it counts as repeated
    when the same words start at another place of any text, the same one
    included. All copies go. Passages are judged on the input.

    Returns the rows and columns of ``docs``. ``text`` is unchanged where nothing
    was removed, otherwise it holds the kept words joined by single spaces. A
    column named ``report`` (replaced if it exists) has the number of words, the
    number removed, and the repeats as ranges of word positions. Null and empty
    texts have no words and stay as they are; an empty table gives an empty one.
    Rows may repeat; each row is a text of its own.
    """
    if report in docs.columns:
        docs = docs.drop(report)
    block = (window + 1) // 2
    chunks = write_chunks(docs, text)
    bits = range_bits(chunks)

    def probe(row: dict) -> tuple[np.ndarray, np.ndarray]:
        _, codes, reference = _anchors(split_words(unpack_table(row["data"])[text], PLAIN), block)
        return codes, reference

    def candidates(words: Words, row: dict) -> tuple[np.ndarray, np.ndarray]:
        """Passages around reference blocks that occur again: start and code."""
        anchors, codes, reference = _anchors(words, block)
        again = answered(codes, row["anchors"], bits, 4) > 1
        near = spread(anchors[again & reference], window - block, 1, len(words.code))
        starts, codes = words.windows(window)
        return starts[near[starts]], codes[near[starts]]

    def passages(row: dict) -> tuple[np.ndarray, None]:
        return candidates(split_words(unpack_table(row["data"])[text], PLAIN), row)[1], None

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {x: batch[x][at].as_py() for x in ("data", "anchors", "passages")}
                table = unpack_table(row["data"])
                words = split_words(table[text], PLAIN)
                starts, codes = candidates(words, row)
                again = answered(codes, row["passages"], bits, 8) > 1
                gone = spread(starts[again], 0, window, len(words.code))
                yield from _without(table, text, words, gone, report).to_batches()

    anchors = count_codes(chunks, probe, bits, 4, "anchors")
    found = chunks.join(anchors, "chunk", "left")
    full = count_codes(found, passages, bits, 8, "passages")
    schema = StructType([*docs.schema.fields, StructField(report, StructType.fromDDL(REPORT))])
    return found.join(full, "chunk", "left").mapInArrow(returning_memory(clean), schema)


def _without(table: pa.Table, text: str, words: Words, gone: np.ndarray,
             report: str) -> pa.Table:
    """The rows with the words that are ``gone`` taken out, and what was taken."""
    first = words.first
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
    kept = table[text].to_pylist()
    data = words.data.tobytes()
    for i in np.flatnonzero(removed):
        left = np.flatnonzero(~gone[first[i]:first[i + 1]]) + first[i]
        kept[i] = b" ".join([data[a:b] for a, b in zip(
            words.start[left].tolist(), words.end[left].tolist())]).decode()
    at = table.schema.get_field_index(text)
    return table.set_column(at, table.schema.field(at), pa.array(kept, table.schema.field(at).type)
                            ).append_column(report, pa.StructArray.from_arrays(
        [pa.array(np.diff(first), pa.int64()), pa.array(removed, pa.int64()),
         ranges_of(gone, first)],
        ["n_words", "n_removed", "repeats"]))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as part of a repeated passage of 35 words
    or more, and the SHA-256 of the kept words joined by single spaces."""
    docs = remove_repeated_passages(read_table(spark, tables_dir, "documents")
                                    .select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "repeat_report.n_words", "repeat_report.n_removed",
                       F.sha2(kept, 256).alias("kept_sha256"))
