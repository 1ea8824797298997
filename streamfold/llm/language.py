"""Language identification by rank-order profiles of character sequences.

A profile lists a language's most frequent sequences of one to three bytes, the
most frequent first. A text gets a profile of its own. The text's language is the
one where its sequences are the least out of place in sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ..sources.tables import read_table
from .words import text_slices, worker_cache

#: Sequences in a profile.
RANKS = 400
#: Distinct texts of each language that profiles are learned from.
SAMPLE_TEXTS = 2000
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """Per byte: its lower-case form if it can be part of a letter, else a space."""
    byte = np.arange(256)
    upper, lower = (byte >= 65) & (byte <= 90), (byte >= 97) & (byte <= 122)
    return np.where(upper, byte + 32, np.where(lower | (byte >= 128), byte, 32)).astype(np.uint8)


def sequences(text: bytes, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences of up to three bytes of a text's words, and their counts."""
    data = table[np.frombuffer(b" " + text + b" ", np.uint8)]
    space = data == 32
    # Runs of anything but letters count as one space.
    data = data[~(space & np.append(False, space[:-1]))].astype(np.uint32)
    pairs = (data[:-1] << 8) | data[1:]
    triples = (pairs[:-1] << 8) | data[2:]
    return np.unique(np.concatenate([data[data != 32], pairs, triples]), return_counts=True)


def _ranked(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent sequences in order; of equally frequent ones the lower code first."""
    return codes[np.argsort(-counts, kind="stable")[:RANKS]]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang",
                   sample_texts: int = SAMPLE_TEXTS) -> dict[str, np.ndarray]:
    """Learn a profile for every value of ``lang``.

    Rows without a text or a language teach nothing. At most ``sample_texts`` distinct
    texts of each language are used, chosen by their hash.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    by_hash = Window.partitionBy("lang").orderBy("hash")
    last = rows.select("lang", "hash").distinct().withColumn("at", F.row_number().over(by_hash)).where(
        F.col("at") <= sample_texts).groupBy("lang").agg(F.max("hash").alias("last"))
    sample = rows.join(F.broadcast(last), "lang").where("hash <= last").dropDuplicates(["lang", "hash"])
    table = _letters()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                codes, counts = sequences(text.as_py(), table)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([name] * len(codes), pa.string()),
                    "code": pa.array(codes, pa.int64()), "n": pa.array(counts, pa.int64())})

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, code long, n long")
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = counts.groupBy("lang", "code").agg(F.sum("n").alias("n")).withColumn(
        "at", F.row_number().over(best)).where(F.col("at") <= RANKS)
    profiles: dict[str, list] = {}
    for row in top.orderBy("lang", "at").collect():  # RANKS rows for each language
        profiles.setdefault(row["lang"], []).append(row["code"])
    return {name: np.array(codes, np.uint32) for name, codes in profiles.items()}


def has_letter(text: str):
    """Whether a text has a letter of any script. A null text has none."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text",
                       lang_pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the language of each whole text and a score from 0 to 1 (1: ranks all agree).

    Null texts, texts without a letter, and all texts if there are no profiles, get the
    language ``und`` with score 0. Of equally close languages, the first by name wins.
    Columns of the two names are replaced.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.empty(0, np.uint32), *profiles.values()]))
    # Place of every known sequence in each profile; RANKS where it is missing.
    places = np.full((len(known) + 1, max(1, len(names))), RANKS, np.int64)
    for i, name in enumerate(names):
        places[np.searchsorted(known, profiles[name]), i] = np.arange(len(profiles[name]))
    table = _letters()

    def closest(text: bytes | None, has_letter: bool) -> tuple[str, float]:
        if not has_letter or not names:
            return UNKNOWN, 0.0
        own = _ranked(*sequences(text, table))
        at = np.searchsorted(known, own)
        at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
        ranks = places[at]
        away = np.where(ranks == RANKS, RANKS, np.abs(ranks - np.arange(len(own))[:, None])).sum(0)
        best = int(away.argmin())
        return names[best], 1 - float(away[best]) / (RANKS * len(own))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_cache("language")  # frees what another operator kept in this process
        for batch in batches:
            for cut in text_slices(batch["__text"]):
                part = batch[cut]
                found = [closest(*x) for x in zip(part["__text"].cast(pa.binary()).to_pylist(),
                                                  part["__has_letter"].to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*(part[x] for x in kept), pa.array([x for x, _ in found], pa.string()),
                     pa.array([x for _, x in found], pa.float64())], [*kept, lang_pred, score])

    kept = [x for x in docs.columns if x not in (lang_pred, score)]
    return docs.select(*kept, F.col(text).alias("__text"), has_letter(text).alias("__has_letter")).mapInArrow(
        identify, StructType([*(docs.schema[x] for x in kept), StructField(lang_pred, StringType()),
                              StructField(score, DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by the checksum of their id, that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the predicted language, learned from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    profiles = learn_profiles(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"),
                              profiles).drop("text")
