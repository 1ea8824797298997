"""Words and word windows of many texts at once, as numpy arrays.

A word gets a 64-bit code computed from its bytes. A window of n consecutive
words gets a 64-bit code computed from the word codes. Equal codes stand for
equal words: among a billion distinct windows, a false match has a chance of
about 3 in 100.
"""

from __future__ import annotations

import ctypes
import gc
import sys
import types
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Words whose codes are computed at once. The arrays for it take 32 bytes a byte of text.
BLOCK_WORDS = 20_000


def worker_cache(purpose: str | None = None) -> dict:
    """A dictionary that the Python process keeps between tasks.

    Code shipped with a task is rebuilt for every task; what is costly to make (a
    tokenizer, a table of powers) is kept here. A process keeps the data of one purpose
    only, so a worker that Spark reuses for another operator gives its memory back. Without
    a purpose, this is the dictionary of the present one.
    """
    name = "_streamfold_worker_cache"
    held = sys.modules.setdefault(name, types.ModuleType(name)).__dict__
    if "data" not in held or purpose not in (None, held["purpose"]):
        held.update(purpose=purpose, data={})
        gc.collect()
        return_memory()
    return held["data"]


def return_memory() -> None:
    """Give freed memory back to the machine; allocators keep it until they are told."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def returning_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A task over word windows that takes over no tables of other operators from the Python
    process, which Spark reuses, and leaves no freed memory with it."""

    def run(batches: Iterator) -> Iterator:
        worker_cache("windows")
        try:
            yield from task(batches)
        finally:
            return_memory()

    return run


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over all bits, one to one."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


@dataclass(frozen=True)
class WordRule:
    """Which bytes of UTF-8 text form words, and whether A-Z count as a-z."""

    letters_and_digits: bool
    lower: bool

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Per byte: whether it belongs to a word, and its share of the code."""
        byte = np.arange(256)
        upper = (byte >= 65) & (byte <= 90)
        if self.letters_and_digits:
            inside = (upper | (byte >= 128) | ((byte >= 97) & (byte <= 122))
                      | ((byte >= 48) & (byte <= 57)))
        else:
            inside = ~((byte == 32) | ((byte >= 9) & (byte <= 13)))
        folded = np.where(upper & self.lower, byte + 32, byte)
        return inside, mix((folded + 1).astype(np.uint64) * _ODD)


#: Runs of anything but ASCII white space, as written.
PLAIN = WordRule(letters_and_digits=False, lower=False)
#: The same runs, with A-Z lower-cased.
FOLDED = WordRule(letters_and_digits=False, lower=True)
#: Runs of ASCII letters and digits and of all non-ASCII characters, lower-cased.
ALPHANUMERIC = WordRule(letters_and_digits=True, lower=True)


@dataclass
class Words:
    """The words of a batch of texts, one after another."""

    data: np.ndarray   # bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray    # byte after each word
    code: np.ndarray   # 64-bit code of each word
    first: np.ndarray  # first word of each text, and the number of words at the end

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where windows of ``size`` words of one text start, and their codes."""
        if len(self.code) < size:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        text = self.text_of()
        inside = np.flatnonzero(text[:len(text) - size + 1] == text[size - 1:])
        return inside, window_codes(self.code, size)[inside]


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 to the 64."""
    cache = worker_cache()
    if len(cache.get("powers", ((), ()))[0]) < length:
        base = 0x5851F42D4C957F2D
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            table = np.full(length, factor, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        cache["powers"] = tuple(tables)
    return cache["powers"]


def split_words(texts: pa.Array, rule: WordRule) -> Words:
    """Find the words of every text. A null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    size = int(bounds[-1] - bounds[0])
    if not size:
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint8), none, none, np.empty(0, np.uint64),
                     np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(bounds[0]))
    bounds = bounds - bounds[0]
    inside_table, share = rule.tables()
    inside = inside_table[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    # A word never crosses from one text into the next.
    edge = bounds[(bounds > 0) & (bounds < size)]
    opens[edge] = inside[edge]
    closes[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    code = np.empty(len(start), np.uint64)
    for at in range(0, len(start), BLOCK_WORDS):
        block = slice(at, at + BLOCK_WORDS)
        code[block] = _word_codes(data, start[block], end[block], share)
    return Words(data, start, end, code, np.searchsorted(start, bounds))


def _word_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                share: np.ndarray) -> np.ndarray:
    """The code of each word, from running sums over the bytes between the first and the last."""
    data, start, end = data[start[0]:end[-1]], start - start[0], end - start[0]
    powers, inverse = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.multiply(share[data], powers[:len(data)], out=total[1:])
    np.cumsum(total, out=total)
    return mix((total[end] - total[start]) * inverse[start])


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """The code of each run of ``size`` consecutive codes, by repeated doubling."""
    factor = 0xD6E8FEB86659FD95
    runs, length = codes, 1
    for bit in bin(size)[3:]:
        runs = runs[:-length] * np.uint64(pow(factor, length, 1 << 64)) + runs[length:]
        length *= 2
        if bit == "1":
            runs = runs[:-1] * np.uint64(factor) + codes[length:]
            length += 1
    return mix(runs)


def text_slices(texts: pa.Array, limit: int = 3_000_000) -> list[slice]:
    """Cut a batch into runs of texts of about ``limit`` bytes; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    cuts, start = [], 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        cuts.append(slice(start, stop))
        start = stop
    return cuts


def ranges_of(marks: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """Runs of marked words in each text, as lists of (start, end) word positions."""
    begins = marks & ~np.concatenate([[False], marks[:-1]])
    closes = marks & ~np.concatenate([marks[1:], [False]])
    edge = first[(first > 0) & (first < len(marks))]
    begins[edge], closes[edge - 1] = marks[edge], marks[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    own = first[np.searchsorted(first, start, "right") - 1]
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(start, first), pa.int32()),
        pa.StructArray.from_arrays([pa.array(start - own, pa.int32()),
                                    pa.array(end - own, pa.int32())], ["start", "end"]))


def spread(starts: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie from ``before`` ahead of a start to ``after`` behind it."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, np.maximum(starts - before, 0), 1)
    np.add.at(steps, np.minimum(starts + after, size), -1)
    return np.cumsum(steps[:-1]) > 0
