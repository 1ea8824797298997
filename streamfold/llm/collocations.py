"""Phrases whose words stand together more often than their frequency explains.

Every word opens a window of four words, which ends early at punctuation. Only these longest
windows are counted. A phrase of three, two or one words is the beginning of such windows, so
ROLLUP adds up its count from theirs.

Nearly all windows of four words are unique. They are cut short before they are counted: where
a pair, triple or four of words is too rare to be a phrase, the rest of the window is padding,
and so is a word that belongs to no frequent pair.
The corpus-wide counts of window codes tell where that is. They may be too high, never too
low, so every phrase that is frequent enough keeps its exact count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .chunks import answered, count_codes, materialize, range_bits, unpack_table, write_chunks
from .words import Words, WordRule, mix, returning_memory, split_words, window_codes

LONGEST = 4
UNKNOWN = "und"
#: Bytes of a window's code that are compared within a range of codes. A false match only lets
#: a rare window be counted in full.
CODE_BYTES = 3
_PLACES = [f"w{i}" for i in range(1, LONGEST + 1)]


class PhraseWords(WordRule):
    """Runs of anything but spaces, tabs and the marks at which phrases end, with A-Z as a-z."""

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        inside, share = super().tables()
        inside[list(b".,;:!?")] = False
        return inside, share


def _linked(words: Words) -> np.ndarray:
    """Whether each word is followed by another one of the same text with no mark between."""
    if len(words.code) < 2:
        return np.zeros(len(words.code), bool)
    mark = np.zeros(256, np.int32)
    mark[list(b".,;:!?\n\x0b\x0c\r")] = 1
    marks = np.cumsum(mark[words.data], dtype=np.int32)[words.start]
    text = words.text_of()
    return np.append((marks[1:] == marks[:-1]) & (text[1:] == text[:-1]), False)


def _ahead(flags: np.ndarray, places: int) -> np.ndarray:
    """The flag so many words further on; false beyond the last word."""
    return np.concatenate([flags[places:], np.zeros(min(places, len(flags)), bool)])


class _Windows:
    """The windows of a chunk, with the codes that tell how frequent they are."""

    def __init__(self, row: dict, text: str, group: str):
        table = unpack_table(row["data"])
        self.words = split_words(table[text], PhraseWords(letters_and_digits=False, lower=True))
        self.groups = [UNKNOWN if x is None else x for x in table[group].to_pylist()]
        text_codes = np.array([zlib.crc32(x.encode()) for x in self.groups], np.uint64)
        self.group_of = self.words.text_of()
        self.code = mix(self.words.code ^ mix(text_codes[self.group_of] + np.uint64(1)))
        self.linked = _linked(self.words)

    def codes(self, size: int, starts: np.ndarray) -> np.ndarray:
        """The codes of the windows of ``size`` words at the marked starts."""
        found = window_codes(self.code, size) if len(self.code) >= size else self.code[:0]
        return found[np.flatnonzero(starts)]

    def short(self) -> np.ndarray:
        """Codes of all words, then of all pairs."""
        return np.concatenate([self.codes(1, self.linked | True), self.codes(2, self.linked)])

    def frequent_short(self, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word, pair = often[:len(self.code)], self.linked.copy()
        pair[self.linked] = often[len(self.code):]
        return word, pair & word

    def long_starts(self, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where three and four words may be frequent, as all pairs in them are."""
        triple = pair & _ahead(pair, 1)
        return triple, triple & _ahead(pair, 2)

    def long(self, word: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of frequent words, marked where a frequent pair holds them, then of longer windows."""
        triple, four = self.long_starts(pair)
        paired = (pair | np.concatenate([[False], pair[:-1]])[:len(pair)])[word]
        codes = np.concatenate([self.codes(1, word), self.codes(3, triple), self.codes(4, four)])
        return codes, np.concatenate([paired, np.ones(len(codes) - len(paired), bool)])

    def lengths(self, word: np.ndarray, pair: np.ndarray, often: np.ndarray) -> np.ndarray:
        """How many words of each window are kept."""
        triple, four = self.long_starts(pair)
        cuts = np.cumsum([word.sum(), triple.sum()])
        word = word.copy()
        word[word], triple[triple], four[four] = np.split(often, cuts)
        return word.astype(np.int8) + (pair & word) + (triple & word) + (four & triple & word)

    def counted(self, lengths: np.ndarray) -> pa.Table:
        """The distinct padded windows with their counts."""
        _, places, ids = np.unique(self.words.code, return_index=True, return_inverse=True)
        kept = {"group": pa.DictionaryArray.from_arrays(
            pa.array(self.group_of, pa.int32()), pa.array(self.groups, pa.string())).cast(pa.string())}
        for at, name in enumerate(_PLACES):
            ahead = np.concatenate([ids[at:], np.zeros(min(at, len(ids)), ids.dtype)])
            kept[name] = pa.array(ahead, pa.int32(), mask=lengths <= at)
        windows = pa.table(kept).group_by(["group", *_PLACES]).aggregate([([], "count_all")])
        data = self.words.data.tobytes()
        spelt = pa.array([data[a:b].lower() for a, b in zip(
            self.words.start[places].tolist(), self.words.end[places].tolist())],
            pa.binary()).cast(pa.string())
        return pa.table({"group": windows["group"],
                         **{name: spelt.take(windows[name].combine_chunks()) for name in _PLACES},
                         "count": windows["count_all"]})


def count_phrases(docs: DataFrame, text: str = "text", group: str = "lang",
                  least: int = 30) -> DataFrame:
    """Count all phrases of one to four words: (group, words, count).

    Words are runs of anything but spaces and tabs, with A-Z as a-z. A phrase is a run of words
    of one text without a line end or any of ``.,;:!?`` between them. Overlapping occurrences
    count. Phrases that occur less than ``least`` times in their group are left out, and single
    words that occur in no other phrase may be. The row of no words has the number of all words.

    A null group is ``und``. Null and empty texts have no words; an empty table gives no rows.
    """
    chunks = write_chunks(docs.select(F.col(text).alias("text"), F.col(group).alias("group")), "text")
    bits = range_bits(chunks)
    windows = lambda row: _Windows(row, "text", "group")

    def often(codes: np.ndarray, answers: list[dict] | None) -> np.ndarray:
        return answered(codes, answers, bits, CODE_BYTES) > 0

    def short(row: dict) -> tuple[np.ndarray, None]:
        return windows(row).short(), None

    def long(row: dict) -> tuple[np.ndarray, np.ndarray]:
        held = windows(row)
        return held.long(*held.frequent_short(often(held.short(), row["short"])))

    def padded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {x: batch[x][at].as_py() for x in ("data", "short", "long")}
                held = windows(row)
                word, pair = held.frequent_short(often(held.short(), row["short"]))
                lengths = held.lengths(word, pair, often(held.long(word, pair)[0], row["long"]))
                yield from held.counted(lengths).to_batches()

    found = chunks.join(count_codes(chunks, short, bits, CODE_BYTES, "short", least), "chunk", "left")
    found = found.join(count_codes(found, long, bits, CODE_BYTES, "long", least), "chunk", "left")
    longest = found.mapInArrow(returning_memory(padded), "group string, " + "".join(
        f"{x} string, " for x in _PLACES) + "count long")
    # Added up first, a window is copied for its beginnings once, not once for every chunk.
    longest = longest.groupBy("group", *_PLACES).agg(F.sum("count").alias("count"))
    # A level sums over the last columns, whose bits are set in its id. Windows count for the
    # levels that they reach without padding.
    reached = F.col("level") == (1 << LONGEST) - 1
    for size, name in enumerate(_PLACES, 1):
        reached |= (F.col("level") == (1 << LONGEST - size) - 1) & F.col(name).isNotNull()
    totals = longest.rollup("group", *_PLACES).agg(
        F.sum("count").alias("count"), F.grouping_id().alias("level")).where(reached)
    return totals.where((F.col(_PLACES[0]).isNull()) | (F.col("count") >= least)).select(
        "group", F.filter(F.array(*_PLACES), lambda word: word.isNotNull()).alias("words"), "count")


def find_collocations(phrases: DataFrame, most: int = 2000) -> DataFrame:
    """Rank the phrases of two to four words by how closely their parts belong together.

    ``phrases`` come from ``count_phrases``. A phrase that is cut in two scores two million times
    its count over the summed counts of both parts, rounded down. The cut with the lowest score
    counts, the first one of several. A phrase is dropped if a longer one that contains it is at
    least four fifths as frequent.

    Returns (group, rank, phrase, a, l, r, n, score), the first ``most`` of each group: the counts
    of the phrase, of its parts and of all words. Ties go to the more frequent phrase, then to
    the first in code-point order.
    """
    known = phrases.where(F.size("words") > 0)
    all_words = phrases.where(F.size("words") == 0).select("group", F.col("count").alias("n"))
    candidates = known.where(F.size("words") > 1).withColumnRenamed("count", "a")
    size = F.size("words")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "*", F.slice("words", 1, F.col("cut")).alias("left"),
        F.slice("words", F.col("cut") + 1, size).alias("right"))
    part = lambda name, count: known.select("group", F.col("words").alias(name),
                                            F.col("count").alias(count))
    # Decimals, as the product may exceed 64 bits.
    score = F.expr("cast(a AS decimal(19, 0)) * 2000000 div (cast(l AS decimal(19, 0)) + r)")
    scored = (cuts.join(part("left", "l"), ["group", "left"]).join(part("right", "r"), ["group", "right"])
              .groupBy("group", "words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r"))
                                                  .alias("worst")))
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: F.slice("words", start, length)))))
    covered = candidates.where(size > 2).select("group", inner.alias("words"), "a").groupBy(
        "group", "words").agg(F.max("a").alias("longer"))
    best = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(covered, ["group", "words"], "left")
            .where("longer IS NULL OR 5 * longer < 4 * a").join(all_words, "group")
            .select("group", F.array_join("words", " ").alias("phrase"), "a", "worst.l", "worst.r", "n",
                    "worst.score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("group", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 closest phrases of every language of the documents."""
    phrases = count_phrases(read_table(spark, tables_dir, "documents").select("lang", "text"))
    return find_collocations(materialize(phrases, "phrases")).withColumnRenamed("group", "lang")
