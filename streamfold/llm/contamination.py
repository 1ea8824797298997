"""Detection of benchmark passages in a corpus by multi-pattern search.

The passages of the benchmark are searched all at once with Wu and Manber's
method, on words instead of characters. The last two words of the current
position index a table of safe shifts, so most words are never looked at as an
end. Where the shift is zero, the passages that end in these two words are
compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..sources.tables import read_table
from .chunks import materialize
from .words import (ALPHANUMERIC, Words, ranges_of, returning_memory, split_words, spread, text_slices,
                    window_codes)

#: Bytes of benchmark text that are sent to every task at once.
BLOCK_BYTES = 32_000_000
#: Words that one search position moves over before another takes its place.
LANE = 512
REPORT = "n_words long, n_hit long, items array<string>, hits array<struct<start:int,end:int>>"


@dataclass
class Passages:
    """Distinct passages of one length, ready for the search."""

    size: int
    words: np.ndarray   # a row of word codes for each passage, ordered by its last block
    suffix: np.ndarray  # code of the last block of each passage
    shift: np.ndarray   # by the low bits of a block's code: words to move on safely
    owner: list[list[str]]

    @property
    def block(self) -> int:
        return min(2, self.size)


def build_passages(items: list[tuple[str | None, str | None]], window: int) -> list[Passages]:
    """Cut items into windows of ``window`` words; shorter items are one passage each."""
    words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    owners: dict[int, dict[tuple, set]] = {}
    for i, (name, _) in enumerate(items):
        codes = words.code[words.first[i]:words.first[i + 1]].tolist()
        size = min(window, len(codes))
        for at in range(len(codes) - size + 1 if size else 0):
            owners.setdefault(size, {}).setdefault(tuple(codes[at:at + size]), set()).update(
                [] if name is None else [name])
    found = []
    for size, group in sorted(owners.items()):
        codes = np.array(list(group), np.uint64)
        block = min(2, size)
        blocks = np.stack([window_codes(row, block) for row in codes])
        order = np.argsort(blocks[:, -1])
        bits = max(10, int(blocks.size * 4).bit_length())
        shift = np.full(1 << bits, size - block + 1, np.uint8)
        for place in range(blocks.shape[1]):
            slot = (blocks[:, place] & np.uint64(len(shift) - 1)).astype(np.int64)
            np.minimum.at(shift, slot, blocks.shape[1] - 1 - place)
        names = [sorted(x) for x in group.values()]
        found.append(Passages(size, codes[order], blocks[order, -1], shift,
                              [names[i] for i in order]))
    return found


def search(words: Words, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence: the first word's place and the number of the passage."""
    size, block = passages.size, passages.block
    none = np.empty(0, np.int64)
    if len(words.code) < size:
        return none, none
    blocks = window_codes(words.code, block)
    slots = passages.shift[(blocks & np.uint64(len(passages.shift) - 1)).astype(np.int64)]
    # Positions are the first word of the last block. Long texts get several lanes.
    lengths = np.maximum(np.diff(words.first) - size + 1, 0)
    lanes = -(-lengths // LANE)
    part = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    begin = np.repeat(words.first[:-1] + size - block, lanes)
    stop = np.minimum(begin + (part + 1) * LANE, begin + np.repeat(lengths, lanes))
    at = begin + part * LANE
    hits = []
    while len(at):
        step = slots[at]
        hits.append(at[step == 0])
        at = at + np.maximum(step, 1)
        live = at < stop
        at, stop = at[live], stop[live]
    at = np.concatenate([none, *hits])
    low = np.searchsorted(passages.suffix, blocks[at], "left")
    many = np.searchsorted(passages.suffix, blocks[at], "right") - low
    number = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
    start = np.repeat(at, many) + block - size
    for word in range(size):
        same = words.code[start + word] == passages.words[number, word]
        start, number = start[same], number[same]
    return start, number


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                            item_id: str = "item_id", item_text: str = "text", window: int = 13,
                            report: str = "benchmark_report",
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find the words of each text that lie in a passage of the benchmark.

    Words are runs of ASCII letters, digits and all non-ASCII characters, with A-Z
    lower-cased. A passage is ``window`` consecutive words of an item; an item of
    fewer words is one passage.

    Returns the rows of ``docs`` with a column ``report`` (replaced if it exists):
    the number of words, how many lie in a passage, the ids of the items found,
    sorted as text, and the hits as ranges of word positions. Null and empty texts
    have no words. Items without words never occur. Words of an item without an id
    are marked, but no id is listed; equal ids count as one item.

    The benchmark is sent to every task. One of more than ``block_bytes`` bytes of
    text is searched in several passes over the corpus.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("name"),
                             F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // block_bytes) or 1
    schema = StructType([*(f for f in docs.schema.fields if f.name != report),
                         StructField(report, StructType.fromDDL(REPORT))])
    for turn in range(passes):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == turn)
        groups = build_passages([tuple(x) for x in part.collect()], window)
        docs = docs.mapInArrow(_marker(groups, text, report, turn > 0), schema)
        if turn + 1 < passes:
            docs = materialize(docs, "benchmark-pass")
    return docs


def _marker(groups: list[Passages], text: str, report: str, again: bool):
    """A task that adds the report, or extends that of earlier passes."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cut in text_slices(batch.column(batch.schema.names.index(text))):
                yield from marked(pa.Table.from_batches([batch[cut]])).to_batches()

    def marked(table: pa.Table) -> pa.Table:
        words = split_words(table[text], ALPHANUMERIC)
        texts = len(table)
        hit = np.zeros(len(words.code), bool)
        items: list[set] = [set() for _ in range(texts)]
        if again:
            for i, old in enumerate(table[report].to_pylist()):
                items[i].update(old["items"])
                for x in old["hits"]:
                    hit[words.first[i] + x["start"]:words.first[i] + x["end"]] = True
        for passages in groups:
            start, number = search(words, passages)
            hit |= spread(start, 0, passages.size, len(hit))
            owner = np.searchsorted(words.first, start, "right") - 1
            for pair in np.unique(owner * len(passages.owner) + number).tolist():
                items[pair // len(passages.owner)].update(passages.owner[pair % len(passages.owner)])
        counts = np.diff(np.concatenate([[0], np.cumsum(hit)])[words.first])
        found = pa.StructArray.from_arrays(
            [pa.array(np.diff(words.first), pa.int64()), pa.array(counts, pa.int64()),
             pa.array([sorted(x) for x in items], pa.list_(pa.string())),
             ranges_of(hit, words.first)], ["n_words", "n_hit", "items", "hits"])
        if report in table.column_names:
            table = table.drop_columns([report])
        return table.append_column(report, found)

    return returning_memory(mark)


def contaminated(report: str = "benchmark_report"):
    """Whether at least a twentieth of a text's words lie in benchmark passages."""
    hit, words = F.col(f"{report}.n_hit"), F.col(f"{report}.n_words")
    return (hit > 0) & (20 * hit >= words)


def documents_with_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much of it lies in benchmark passages of 13 words, and whether
    that makes it contaminated."""
    docs = mark_benchmark_passages(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        read_table(spark, tables_dir, "benchmark"))
    items = F.col("benchmark_report.items")
    return docs.select("doc_id", "benchmark_report.n_words", "benchmark_report.n_hit",
                       F.size(items).cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                       contaminated().alias("contaminated"))
